"""Run any query or job from the command line: ``python -m classwright NAME INPUT_DIR [OUTPUT_DIR]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from classwright import plans, streaming
from classwright.session import get_session
from classwright.sources.runs import new_run


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public job functions, whose only required parameters are ``spark`` and ``data_dir``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def main(argv: Sequence[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(
        prog="classwright", description="Classification work on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("input_dir", help="the folder of the input tables")
        subparser.add_argument("output_dir", nargs="?", help="the folder to write to")
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        for option, default in _get_int_options(job).items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=int, default=default, metavar="N", help=f"default: {default}"
            )
    args = parser.parse_args(argv)

    job_kwargs = {
        option: getattr(args, option) for option in _get_int_options(jobs[args.name])
    }
    spark = get_session()
    job = partial(jobs[args.name], **job_kwargs)
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, args.input_dir, args.output_dir)
    elif args.output_dir:
        with new_run(spark, args.name, args.output_dir) as run:
            result_df = run.store("result", job(spark, args.input_dir))
    else:
        result_df = job(spark, args.input_dir)
    result_df.show(args.show)


def _get_int_options(job: Callable[..., DataFrame]) -> dict[str, int]:
    """Return a job's integer options, such as ``workers``, mapped to their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if type(parameter.default) is int
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and member.__module__.startswith(
        (plans.__name__, streaming.__name__)
    )
