"""Helpers for keying documents with null or duplicate ids, and for partitioning them into shards of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    named_struct,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from classwright.functions.scalars import ColumnOrName
from classwright.llm.arrays import find_run_starts
from classwright.operators.groups import (
    join_lookup_table,
    salted_join,
    unique_column_name,
)
from classwright.session import materialize, get_shuffle_partitions, with_setting

# Per-row memory overhead in a task, added to the text size so that a shard of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 32
_NUMBERED_AT_ONCE = 1 << 16
_COPY_BATCH_SIZE = 1024


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def document_key(id_column: ColumnOrName, *content: ColumnOrName) -> Column:
    """Build a non-null join key that is equal for rows with the same id and content."""
    return named_struct(lit("id"), id_column, lit("digest"), xxhash64(*content))


def row_key(frame: DataFrame, id_column: str) -> Column:
    """Build a :func:`document_key` that is equal only for rows that match in every column, of any data type."""
    hash_inputs = []
    for field in frame.schema:
        column = quoted_col(field.name)
        # xxhash64 skips nulls and rejects maps. JSON disambiguates nested values, and a string cast keeps microseconds.
        is_nested = isinstance(
            field.dataType, ArrayType | MapType | StructType | VariantType
        )
        hash_inputs += [
            column.isNull(),
            *([to_json(column), column.cast("string")] if is_nested else [column]),
        ]
    return document_key(quoted_col(id_column), *hash_inputs)


def replicate_rows(rows: DataFrame, key: str, quotas_df: DataFrame) -> DataFrame:
    """Repeat one row per ``key`` ``copies`` times, given a materialized ``quotas_df`` of ``key`` and ``copies``.

    Rows are deduplicated by key within each task before the shuffle, and large quotas are split into batches and
    repartitioned, so no single task reads or writes all the rows of a hot key.
    """
    quota_col = unique_column_name(rows, "_quota")
    offset_col = unique_column_name(rows, "_portion")
    quotas_df = quotas_df.select(
        col("key").alias(key), col("copies").alias(quota_col)
    ).filter(col(quota_col) > 0)
    deduped_df = rows.dropDuplicates([key])
    is_large = col(quota_col) > _COPY_BATCH_SIZE
    batches_df = deduped_df.join(quotas_df.filter(~is_large), key)
    if not quotas_df.filter(is_large).isEmpty():
        offsets = sequence(lit(0), col(quota_col) - 1, lit(_COPY_BATCH_SIZE))
        large_df = deduped_df.join(quotas_df.filter(is_large), key).withColumn(
            offset_col, explode(offsets)
        )
        repartitioned_df = large_df.repartition(
            get_shuffle_partitions(rows.sparkSession), key, offset_col
        )
        batch_size = least(col(quota_col) - col(offset_col), lit(_COPY_BATCH_SIZE))
        batches_df = batches_df.union(
            repartitioned_df.withColumn(quota_col, batch_size).drop(offset_col)
        )
    return batches_df.withColumn(
        quota_col, explode(array_repeat(lit(0), col(quota_col).cast("int")))
    ).drop(quota_col)


def row_number_within_key(frame: DataFrame, key: str, text: str) -> Column:
    """Return a 1-based row number within each ``key``, ordered by all columns except ``text``."""
    sort_key = struct(*[quoted_col(name) for name in frame.columns if name != text])
    return row_number().over(Window.partitionBy(key).orderBy(sort_key.cast("string")))


def explode_by_count(df: DataFrame, rows: str) -> DataFrame:
    """Repeat each row by the count in column ``rows``, adding a 1-based ``number``. Array sizes stay bounded."""
    batch_starts_df = df.withColumn(
        "number", explode(sequence(lit(1), rows, lit(_NUMBERED_AT_ONCE)))
    )
    batch_end = least(col("number") + (_NUMBERED_AT_ONCE - 1), rows)
    return batch_starts_df.withColumn("number", explode(sequence("number", batch_end)))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to 8 MB, because the JVM and the Python worker each hold several copies of a batch."""
    return with_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def measure_text_bytes(frame: DataFrame, text: ColumnOrName) -> int:
    """Estimate the total in-memory size of a text column in bytes, including per-row overhead."""
    return frame.agg(F.sum(_estimate_row_bytes(text))).first()[0] or 0


def shard_count(total_size: int, shard_size: int) -> int:
    """Return the number of shards needed to keep the average shard within ``shard_size``."""
    return max(math.ceil(total_size / shard_size), 1)


def assign_shard(n_shards: int | Column, *key: ColumnOrName) -> Column:
    """Assign a shard by hashing ``key``, so the assignment is deterministic across reruns and task retries."""
    return pmod(xxhash64(*key), lit(n_shards))


def process_in_shards(
    texts_df: DataFrame, shard_bytes: int, func: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Call ``func`` with rows of ``key`` (a :func:`document_key`) and ``text``, and the number of shards to use.

    For each row, ``func`` returns its ``key``, a ``result`` that depends on no other part of the row, and its other
    columns. Rows with the same key would all land in one shard. To avoid skew, a hot key whose rows exceed a shard on
    their own is deduplicated to one row, and the result is joined back to the rest.
    """
    sizes_df = materialize(
        texts_df.groupBy("key").agg(
            count("*").alias("rows"), F.sum(_estimate_row_bytes("text")).alias("bytes")
        )
    )
    is_hot_key = (col("rows") > 1) & (col("bytes") > shard_bytes)
    effective_bytes = when(is_hot_key, col("bytes") / col("rows")).otherwise(
        col("bytes")
    )
    total_bytes, has_hot_keys = sizes_df.agg(
        F.sum(effective_bytes), bool_or(is_hot_key)
    ).first()
    n_shards = shard_count(total_bytes or 0, shard_bytes)
    if not has_hot_keys:
        return func(texts_df, n_shards)

    def split_hot_keys(rows: DataFrame) -> list[DataFrame]:
        hot_keys_df = sizes_df.filter(is_hot_key).select("key")
        salt = spark_partition_id()
        return [
            join_lookup_table(rows, hot_keys_df, ["key"], salt, how)
            for how in ("left_anti", "left_semi")
        ]

    regular_df, hot_df = split_hot_keys(texts_df)
    results_df, hot_results_df = split_hot_keys(
        materialize(func(regular_df.union(hot_df.dropDuplicates(["key"])), n_shards))
    )
    joined_df = salted_join(
        hot_df.drop("text"),
        hot_results_df.select("key", "result"),
        ["key"],
        spark_partition_id(),
    )
    return results_df.unionByName(joined_df)


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[list[pa.RecordBatch]]:
    """Group a partition's rows, which must be sorted by ``key``, and yield the groups completed by each batch."""
    group_slices: list[pa.RecordBatch] = []
    for batch in batches:
        complete_groups = []
        for start, end in pairwise(
            [*find_run_starts(batch[key].to_numpy()), len(batch)]
        ):
            if group_slices and (start or group_slices[0][key][0] != batch[key][0]):
                complete_groups.append(pa.concat_batches(group_slices))
                group_slices = []
            group_slices.append(batch.slice(start, end - start))
        if complete_groups:
            yield complete_groups
    if group_slices:
        yield [pa.concat_batches(group_slices)]


def _estimate_row_bytes(text: ColumnOrName) -> Column:
    return coalesce(octet_length(text), lit(0)) + _ROW_OVERHEAD_BYTES
