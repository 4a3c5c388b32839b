"""Parquet input tables with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_STREAM_BYTES_PER_CORE = 256 << 20


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True)
class Table:
    """A table stored at ``<data_dir>/<name>.parquet``, which may be a single file or a directory of files."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table without deduplicating it."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a file stream. A backlog is processed in micro-batches sized to the cluster."""
        batch_bytes = _STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        # The file source treats a plain path as a directory, whereas a glob also matches a single file.
        glob_pattern = f"{data_dir}/{{{self.name}.parquet}}"
        return (
            spark.readStream.schema(self.schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(glob_pattern)
        )

    def check_schema(self, spark: SparkSession, data_dir: str) -> None:
        """Raise :class:`SchemaMismatchError` if any declared column is missing or has a different type."""
        actual_types = dict(spark.read.parquet(self.path(data_dir)).dtypes)
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }
        mismatches = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in expected_types.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")
