"""A merge-on-read Parquet table that supports upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from classwright.operators.selection import get_latest_records
from classwright.session import create_local_df, get_shuffle_partitions
from classwright.sources.folders import (
    VersionedDirectory,
    read_metadata,
    get_subdirectory_sizes,
    write_metadata,
)

# A directory of rows from one bucket: (path relative to the table root, size in bytes).
_Segment = tuple[str, int]

_MAX_BUCKETS = 1024


class KeyedTable:
    """A table that keeps the latest record for each non-null ``key``, as ordered by ``recency_cols``.

    Rows are hash-bucketed by the first key column. An upsert appends a segment only to the buckets it affects.
    A bucket with more than ``max_parts`` segments compacts its newest ones, and includes an older segment only once
    they total half its size. The amount rewritten therefore scales with the change volume, not the table size.

    Because ``recency_cols`` resolve conflicts, upserts are idempotent and can arrive in any order. An interrupted
    upsert is never visible. Nulls sort as oldest. Rows with the same key and recency must be exact duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        schema: StructType | str,
        key: Sequence[str],
        recency_cols: Sequence[str] = (),
        max_parts: int = 16,
    ):
        self._spark = spark
        self._folder = directory
        self._versions = VersionedDirectory(spark, directory)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = key
        self._recency = recency_cols
        self._max_parts = max_parts

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table; later upserts don't affect the returned DataFrame.

        ``matching`` contains the first key column and filters the table to its values. Other buckets are pruned,
        and row groups outside the min/max range of those values are skipped.
        """
        buckets, bucket_col, in_range = self._buckets(), self._key[0], lit(True)
        if matching is not None:
            bucket_ids, min_key, max_key = matching.agg(
                collect_set(self._bucket(buckets)), F.min(bucket_col), F.max(bucket_col)
            ).first()
            buckets, in_range = [buckets[bucket_id] for bucket_id in bucket_ids], col(
                bucket_col
            ).between(min_key, max_key)
        delta_segments = [segment for segments in buckets for segment in segments[1:]]
        delta_df, base_df = self._scan(delta_segments), self._scan(
            segment for segments in buckets for segment in segments[:1]
        )
        if matching is not None:
            delta_df, base_df = (
                df.filter(in_range).join(matching, bucket_col, "semi")
                for df in (delta_df, base_df)
            )
        if delta_segments:
            # Deduplicate only the keys that have changed since the base segment was written.
            keys_df = delta_df.select(*self._key).distinct()
            changed_df, unchanged_df = (
                base_df.join(keys_df, keys_df.columns, how) for how in ("semi", "anti")
            )
            base_df = unchanged_df.unionByName(
                self._resolve(changed_df.unionByName(delta_df))
            )
        return base_df.select(*self._schema.names)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with new keys, and replace existing rows when the incoming ones are more recent."""
        df = df.select(
            *[
                col(field.name).cast(field.dataType.simpleString())
                for field in self._schema
            ]
        )
        buckets = self._buckets()
        with self._versions.new("upsert") as path:
            self._add_parts(buckets, df, f"{path}/changes")
            to_compact = [
                segment
                for segments in buckets
                if len(segments) > self._max_parts
                for segment in _pop_segments_to_compact(segments)
            ]
            if to_compact:
                self._add_parts(buckets, self._scan(to_compact), f"{path}/merged")
            write_metadata(self._spark, path, "buckets", buckets)

    def _buckets(self) -> list[list[_Segment]]:
        """List each bucket's live segments, oldest first. The number of buckets is fixed by the first upsert."""
        if latest_path := self._versions.latest():
            return read_metadata(self._spark, latest_path, "buckets")
        return [
            [] for _ in range(min(get_shuffle_partitions(self._spark), _MAX_BUCKETS))
        ]

    def _bucket(self, buckets: Sequence) -> Column:
        key_field = self._schema[self._key[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)), lit(len(buckets))
        )

    def _add_parts(
        self, buckets: list[list[_Segment]], df: DataFrame, path: str
    ) -> None:
        bucketed_df = (
            self._resolve(df)
            .withColumn("bucket", self._bucket(buckets))
            .hint("rebalance", "bucket")
        )
        bucketed_df.sortWithinPartitions("bucket", *self._key).write.partitionBy(
            "bucket"
        ).parquet(path)
        for name, size in get_subdirectory_sizes(self._spark, path).items():
            buckets[int(name.partition("=")[2])].append(
                (f"{path.removeprefix(self._folder)}/{name}", size)
            )

    def _scan(self, segments: Iterable[_Segment]) -> DataFrame:
        if not (paths := [self._folder + path for path, _ in segments]):
            return create_local_df(self._spark, [], self._schema.toDDL())
        # Spark would infer this filter for the semi join. Making it explicit lets the anti join reuse the same shuffle.
        key_not_null = " AND ".join(f"`{name}` IS NOT NULL" for name in self._key)
        return (
            self._spark.read.schema(self._schema).parquet(*paths).filter(key_not_null)
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        return (
            get_latest_records(df, self._key, self._recency)
            if self._recency
            else df.distinct()
        )


def _pop_segments_to_compact(segments: list[_Segment]) -> list[_Segment]:
    """Pop and return the two newest segments, plus older ones while each is at most twice the total popped so far."""
    selected = [segments.pop(), segments.pop()]
    while segments and segments[-1][1] <= 2 * sum(size for _, size in selected):
        selected.append(segments.pop())
    return selected
