"""Row selection: the top N, latest or best rows per group, and exact-size random samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, struct, when

from classwright.functions.draws import DEFAULT_SEED, random_bits
from classwright.functions.scalars import ColumnOrName, is_finite
from classwright.operators.groups import join_group_summary, broadcast_if_small
from classwright.session import materialize


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    For ``n`` below 1,000, Spark applies the group limit in each task before the shuffle, so skewed groups are cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by ``recency_cols``. Nulls are treated as oldest."""
    return top_n_per_group(
        df, key_cols, [desc_nulls_last(name) for name in recency_cols], 1
    ).drop("place")


def sample_exact(
    df: DataFrame, key_cols: Sequence[str], n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``n`` rows without replacement, or all if there are fewer. Each task emits only its local top ``n``."""
    return df.orderBy(random_bits("sample", *key_cols, seed=seed), *key_cols).limit(n)


def flag_best_per_group(
    df: DataFrame,
    by: Sequence[str],
    metric: str,
    tiebreakers: Sequence[str],
    flag: str = "is_best",
) -> DataFrame:
    """Flag the row with the highest ``metric`` in each group. Rows with a non-finite metric are never flagged.

    Ties go to the row with the lowest ``tiebreakers``, which must uniquely identify the rows within a group.
    ``df`` is materialised eagerly, so the result is cheap to reuse across reports.
    """
    df = materialize(df)
    row_key = struct(*tiebreakers)
    sort_key = when(
        is_finite(metric),
        struct((-col(metric)).alias("lead"), row_key.alias("identity")),
    )
    best_df = broadcast_if_small(
        df.groupBy(*by).agg(F.min(sort_key)["identity"].alias("_winner"))
    )
    return (
        join_group_summary(df, best_df, by)
        .withColumn(flag, row_key.eqNullSafe(col("_winner")))
        .drop("_winner")
    )


def add_rank(
    df: DataFrame, by: Sequence[str], metric: str, tolerance: float = 1e-12
) -> DataFrame:
    """Add a rank ``place``: 1 plus the number of rows in the group whose metric is greater by more than ``tolerance``.

    Intended for metrics tables, where each group has one row per model.
    """
    partition_clause = f"PARTITION BY {', '.join(f'`{name}`' for name in by)}"
    frame_clause = f"ORDER BY `{metric}` RANGE BETWEEN UNBOUNDED PRECEDING AND {tolerance:e} FOLLOWING"
    rank = expr(
        f"1 + count(*) OVER ({partition_clause}) - count(*) OVER ({partition_clause} {frame_clause})"
    )
    return df.withColumn("place", rank.cast("int"))
