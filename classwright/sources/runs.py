"""Job output layout: each run writes to its own subdirectory of the job's output directory."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from classwright.session import run_concurrently, get_checkpoint_dir
from classwright.sources.csv import read_csv, write_csv
from classwright.sources.folders import VersionedDirectory


@dataclass(frozen=True)
class Run:
    """The output directory of one run. Tables are stored as Parquet, or as CSV if their name ends in ``_csv``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, **tables: DataFrame) -> None:
        """Write independent tables concurrently."""
        run_concurrently(
            self.spark,
            [partial(self._write_one, name, frame) for name, frame in tables.items()],
        )

    def store(
        self,
        name: str,
        frame: DataFrame,
        partition_by: Sequence[str] = (),
        **options: int,
    ) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps don't recompute it."""
        frame.write.options(**options).partitionBy(*partition_by).parquet(
            self.path(name)
        )
        return (
            self.spark.read.schema(frame.schema)
            .parquet(self.path(name))
            .select(*frame.columns)
        )

    def read(self, name: str) -> DataFrame:
        """Read one of the run's tables. The schema of a CSV table is inferred."""
        if name.endswith("_csv"):
            return read_csv(self.spark, self.path(name))
        return self.spark.read.parquet(self.path(name))

    def _write_one(self, name: str, frame: DataFrame) -> None:
        if name.endswith("_csv"):
            write_csv(frame, self.path(name))
        else:
            frame.write.parquet(self.path(name))


def resolve_output_dir(
    spark: SparkSession, job: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"


@contextmanager
def new_run(spark: SparkSession, job: str, output_dir: str | None) -> Iterator[Run]:
    """Start a new run of a job. On success it becomes the run returned by :func:`get_latest_run`."""
    with VersionedDirectory(spark, resolve_output_dir(spark, job, output_dir)).new(
        "run"
    ) as run_dir:
        yield Run(spark, run_dir)


def get_latest_run(spark: SparkSession, output_dir: str) -> Run:
    """Return the latest successfully completed run in ``output_dir``."""
    run_dir = VersionedDirectory(spark, output_dir).latest()
    if run_dir is None:
        raise FileNotFoundError(f"{output_dir} holds no finished run")
    return Run(spark, run_dir)
