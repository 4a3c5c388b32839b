"""Shared streaming utilities: deduplication, sinks, and running queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from classwright.operators.groups import join_group_summary
from classwright.sources.keyed_table import KeyedTable

DataFrameTransform = Callable[[DataFrame], DataFrame]


def deduplicate_by_key(stream: DataFrame, key_column: str) -> DataFrame:
    """Emit one row per non-null key, however late its duplicates arrive. The state store holds one entry per key.

    Spark shuffles all rows of a stream before dropping duplicates, so each Arrow batch is deduplicated locally
    first. This prevents a hot key from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[key_column].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [key_column]
    )


def append_to_table(stream: DataFrame, folder: str, name: str) -> DataFrame:
    """Append a stream's rows to a Parquet table exactly once, and return the table."""
    path = f"{folder}/{name}"
    _run_to_completion(
        stream.writeStream.format("parquet").option("path", path), folder, name
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def update_running_totals(
    stream: DataFrame,
    key_columns: Sequence[str],
    count_fn: DataFrameTransform,
    derive_fn: DataFrameTransform,
    folder: str,
    name: str,
) -> DataFrame:
    """Incrementally update a stored table of running totals, and return it.

    ``count_fn`` aggregates a micro-batch into one row of counts per key. These are added to the stored totals, and
    ``derive_fn`` adds the derived columns. Each row records the last batch id applied, so replays are idempotent.
    """
    count_columns = [
        column for column in count_fn(stream).columns if column not in key_columns
    ]
    schema = derive_fn(count_fn(stream)).withColumn("batch", lit(0).cast("long")).schema
    table = KeyedTable(
        stream.sparkSession, f"{folder}/{name}", schema, key_columns, ["batch"]
    )

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = join_group_summary(
            count_fn(batch_df),
            table.read().select(
                *key_columns, struct(*count_columns, "batch").alias("stored")
            ),
            key_columns,
            "left",
        )
        totals = {
            column: col(column) + coalesce(f"stored.{column}", lit(0))
            for column in count_columns
        }
        is_new_batch = ~col("stored.batch").eqNullSafe(batch_id)
        table.upsert(
            derive_fn(joined_df.filter(is_new_batch).withColumns(totals)).withColumn(
                "batch", lit(batch_id)
            )
        )

    _run_to_completion(stream.writeStream.foreachBatch(upsert_totals), folder, name)
    return table.read().drop("batch")


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    name: str,
) -> None:
    """Call ``process_batch`` with each cached micro-batch and its id. The last batch is replayed after a crash."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    _run_to_completion(
        stream.writeStream.foreachBatch(process_cached_batch), folder, name
    )


def _run_to_completion(writer: DataStreamWriter, folder: str, name: str) -> None:
    query = (
        writer.option("checkpointLocation", f"{folder}/checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
