"""Reading and writing Parquet tables with large rows, such as feature maps.

Spark's vectorized reader decodes 4,096 rows per batch regardless of row size, and needs several times the batch size
in memory to do so. For feature maps this exceeds the executor memory available to a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from classwright.session import bind_to_session, clone_session

BATCH_BYTES = 8 << 20

_READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


def rows_per_batch(row_bytes: int) -> int:
    """Return the number of rows of this size that fit in ``BATCH_BYTES``, with a minimum of one."""
    return max(BATCH_BYTES // row_bytes, 1)


def read_in_batches(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame], row_bytes: int
) -> DataFrame:
    """Return the result of ``read_fn`` with a capped reader batch size. Other tables keep the session's batch size.

    Spark has no per-table batch size option, but a scan keeps the settings of the session that created it.
    """
    batch_size = rows_per_batch(row_bytes)
    if batch_size >= int(spark.conf.get(_READER_BATCH_SIZE_KEY)):
        return read_fn(spark)
    return bind_to_session(
        spark, read_fn(clone_session(spark, {_READER_BATCH_SIZE_KEY: str(batch_size)}))
    )


def row_group_options(row_bytes: int) -> dict[str, int]:
    """Return writer options that limit each row group to one batch, so any session can read it with little memory."""
    return {"parquet.block.row.count.limit": rows_per_batch(row_bytes)}
