"""Versioned directories, scratch directories and JSON metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from classwright.session import eager_shuffle_cleanup, get_checkpoint_dir

_COMPLETION_MARKER = "_COMPLETE"
_VERSION_DIGITS = 8


class VersionedDirectory:
    """A directory of ``<version>-<suffix>`` subdirectories, each visible to readers only once it is complete.

    Nothing is overwritten: a newer version supersedes the older ones, and an interrupted write leaves a directory
    with no completion marker, which readers ignore. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self._folder = directory
        self._as_path, self._files = _get_file_system(spark, directory)
        self._written: list[str] = []

    def newest_first(self) -> Iterator[str]:
        """Yield the paths of the complete versions, newest first."""
        for name in reversed(self._names()):
            path = f"{self._folder}/{name}"
            if self._files.exists(self._as_path(path, _COMPLETION_MARKER)):
                yield path

    def latest(self) -> str | None:
        """Return the path of the latest complete version, or ``None`` if there is none."""
        return next(self.newest_first(), None)

    @contextmanager
    def new(self, suffix: str) -> Iterator[str]:
        """Yield the path of the next version, and mark it complete if the block exits without an exception."""
        version = (
            max((int(name[:_VERSION_DIGITS]) for name in self._names()), default=0) + 1
        )
        path = f"{self._folder}/{version:0{_VERSION_DIGITS}d}-{suffix}"
        yield path
        self._files.create(self._as_path(path, _COMPLETION_MARKER), False).close()
        self._written.append(path)

    def discard_own_superseded(self) -> None:
        """Delete all but the latest of the versions written by this instance. Other versions are left untouched."""
        while len(self._written) > 1:
            self._files.delete(self._as_path(self._written.pop(0)), True)

    def _names(self) -> list[str]:
        directory = self._as_path(self._folder)
        entries = (
            self._files.listStatus(directory) if self._files.exists(directory) else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(
            name
            for name in names
            if name[:_VERSION_DIGITS].isdecimal()
            and name[_VERSION_DIGITS:].startswith("-")
        )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique temporary path under the checkpoint directory, and delete only that path on exit."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    as_path, fs = _get_file_system(spark, scratch_dir)
    try:
        yield scratch_dir
    finally:
        fs.delete(as_path(scratch_dir), True)


def store(frame: DataFrame, path: str) -> DataFrame:
    """Write a large intermediate result as compressed Parquet, clean up its shuffle files, and read it back."""
    with eager_shuffle_cleanup(frame.sparkSession):
        frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_metadata(
    spark: SparkSession, directory: str, name: str, metadata: Any
) -> None:
    """Write a small JSON file to a directory, with a leading underscore so that Spark's table readers skip it."""
    as_path, fs = _get_file_system(spark, directory)
    stream = fs.create(as_path(directory, f"_{name}.json"), False)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, directory: str, name: str) -> Any:
    """Read a JSON file written by :func:`write_metadata`."""
    as_path, fs = _get_file_system(spark, directory)
    stream = fs.open(as_path(directory, f"_{name}.json"))
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def get_subdirectory_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Return the size in bytes of each immediate subdirectory, keyed by name."""
    as_path, fs = _get_file_system(spark, directory)
    paths = [
        entry.getPath()
        for entry in fs.listStatus(as_path(directory))
        if entry.isDirectory()
    ]
    return {path.getName(): fs.getContentSummary(path).getLength() for path in paths}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    as_path, fs = _get_file_system(spark, path)
    return fs.makeQualified(as_path(path)).toString()


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of a file or directory, based on its file count, total size and modification time."""
    as_path, fs = _get_file_system(spark, path)
    summary = fs.getContentSummary(as_path(path))
    status = fs.getFileStatus(as_path(path))
    return (
        f"{summary.getFileCount()}-{summary.getLength()}-{status.getModificationTime()}"
    )


def _get_file_system(spark: SparkSession, path: str):
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    return as_path, as_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
