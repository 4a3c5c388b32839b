"""Bucketing of static tables by join key, so that later joins do not shuffle them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from classwright.session import get_shuffle_partitions
from classwright.sources.folders import (
    VersionedDirectory,
    qualify_path,
    read_metadata,
    write_metadata,
)


def get_or_create_bucketed_copy(
    df: DataFrame, key: str, directory: str, fingerprint: str
) -> DataFrame:
    """Return a copy of ``df`` bucketed and sorted by ``key``, reusing the latest one if its ``fingerprint`` matches.

    Spark reads bucketing metadata from the catalog, so the files are registered as a table just long enough to load.
    """
    spark = df.sparkSession
    table_name = f"classwright_{uuid.uuid4().hex}"
    # The catalog would resolve a relative path against the warehouse directory.
    versions = VersionedDirectory(spark, qualify_path(spark, directory))
    try:
        if (path := versions.latest()) and (
            metadata := read_metadata(spark, path, "layout")
        )["stamp"] == fingerprint:
            bucket_spec = f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {metadata['buckets']} BUCKETS"
            spark.sql(
                f"CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet {bucket_spec} LOCATION {{at}}",
                at=path,
            )
        else:
            with versions.new("copy") as path:
                num_buckets = get_shuffle_partitions(spark)
                writer = (
                    df.repartition(num_buckets, key)
                    .write.format("parquet")
                    .option("path", path)
                )
                writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(table_name)
                write_metadata(
                    spark,
                    path,
                    "layout",
                    {"stamp": fingerprint, "buckets": num_buckets},
                )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
