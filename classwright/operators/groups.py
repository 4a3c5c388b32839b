"""Helpers for joining group-level statistics onto rows without shuffling an entire group into one task."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from classwright.functions.scalars import ColumnOrName, number_literal
from classwright.session import get_shuffle_partitions

BROADCAST_ROWS = 10_000

# Detect hot keys by sampling this many rows per partition, then salt them into buckets of a quarter partition each.
_SAMPLES_PER_PARTITION = 64
_SAMPLES_PER_SALT = 16
_MAX_PARTITIONS = 25_000


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression by its key."""
    return [column.alias(name) for name, column in columns.items()]


def union_with_source(frames: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union the DataFrames by position, prepending a ``source_col`` column with the name of each row's source."""
    return reduce(
        DataFrame.union,
        [
            frame.select(lit(name).alias(source_col), "*")
            for name, frame in frames.items()
        ],
    )


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``frame``, ignoring case."""
    existing_names = {column.lower() for column in frame.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Eagerly evaluate a narrow DataFrame and add a broadcast hint if it has at most :data:`BROADCAST_ROWS` rows.

    A larger DataFrame is returned unchanged, so joining it requires a shuffle.
    """
    collected = summary.limit(BROADCAST_ROWS + 1).toArrow()
    if collected.num_rows > BROADCAST_ROWS:
        return summary
    return broadcast(summary.sparkSession.createDataFrame(collected, summary.schema))


def join_group_summary(
    frame: DataFrame, summary: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``summary``, which has one row per group, onto the rows of each group.

    The join is null-safe. If ``by`` is empty, the single row of ``summary`` is added to every row.
    """
    summary_cols = [name for name in summary.columns if name not in by]
    if not by:
        global_summary = summary.select(struct(*summary_cols)).scalar()
        return frame.withColumn("_whole", global_summary).select(
            *frame.columns, "_whole.*"
        )
    renamed_df = summary.withColumnsRenamed({name: f"_key_{name}" for name in by})
    join_condition = [col(name).eqNullSafe(col(f"_key_{name}")) for name in by]
    return frame.join(renamed_df, join_condition, how).select(
        *frame.columns, *summary_cols
    )


def salted_join(
    frame: DataFrame,
    table: DataFrame,
    by: Sequence[str],
    salt_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join ``table`` to a ``frame`` with skewed join keys. ``how`` must not keep unmatched rows from ``table``.

    Rows with a hot key are salted by hashing ``salt_by``, and only those keys' rows in ``table`` are replicated. Hot
    keys are detected eagerly from a bounded sample, which affects load balancing but not the result. Detection scans
    the keys of ``frame`` two extra times, so pass a DataFrame that is materialized or cheap to recompute.
    """
    salt_col = unique_column_name(frame, "_salt")
    salted_df, replicated_df = add_salt(frame, table, by, salt_by, salt_col)
    return salted_df.join(replicated_df, [*by, salt_col], how).drop(salt_col)


def add_salt(
    frame: DataFrame,
    table: DataFrame,
    by: Sequence[str],
    salt_by: ColumnOrName,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a :func:`salted_join`, each with the extra join key ``salt_col``."""
    key_hash = xxhash64(
        *[col(name).cast(frame.schema[name].dataType.simpleString()) for name in by]
    )
    num_partitions = min(get_shuffle_partitions(frame.sparkSession), _MAX_PARTITIONS)
    sample_fraction = min(
        _SAMPLES_PER_PARTITION * num_partitions / max(frame.count(), 1), 1.0
    )
    key_counts_df = (
        frame.select(key_hash.alias("key"))
        .sample(sample_fraction, seed=0)
        .groupBy("key")
        .count()
    )
    keys_by_salt_count = defaultdict(list)
    for hot_key, count in key_counts_df.filter(
        col("count") > _SAMPLES_PER_SALT
    ).collect():
        keys_by_salt_count[2 ** math.ceil(math.log2(count / _SAMPLES_PER_SALT))].append(
            number_literal(hot_key)
        )
    # A few IN predicates are much cheaper than joining every row to the list of hot keys.
    salt_count_exprs = [
        f"if(`{salt_col}` IN ({', '.join(keys)}), {salt_count}, NULL)"
        for salt_count, keys in keys_by_salt_count.items()
    ]
    salt_count = coalesce(*map(expr, salt_count_exprs), lit(1))
    return (
        frame.withColumn(salt_col, key_hash).withColumn(
            salt_col, pmod(F.hash(salt_by), salt_count)
        ),
        table.withColumn(salt_col, key_hash).withColumn(
            salt_col, explode(sequence(lit(0), salt_count - 1))
        ),
    )


def join_lookup_table(
    frame: DataFrame,
    table: DataFrame,
    by: Sequence[str],
    salt_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow, materialized lookup table, broadcasting it if small enough and using :func:`salted_join` if not."""
    if table.count() <= BROADCAST_ROWS:
        return frame.join(broadcast(table), list(by), how)
    return salted_join(frame, table, by, salt_by, how)
