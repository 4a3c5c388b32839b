"""Distributed running totals, quantiles and row numbers that avoid sorting a whole group in one task.

A window partitioned only by class or model would process each group in a single task. Instead, rows are aggregated
by value and the distinct values are bucketed into ranges of roughly equal size. Windows run within each range, and
a small table of range totals supplies the cumulative offsets between ranges.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    floor,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    percentile,
    shiftright,
    when,
)

from classwright.functions.scalars import as_double, is_finite, array_literal
from classwright.operators.groups import join_group_summary, broadcast_if_small, named
from classwright.session import materialize, get_shuffle_partitions

RANGE_COLUMN = "_range"

# Constant grouping key used when aggregating over the whole table.
GLOBAL_GROUP_COLUMN = "_whole_table"

_MAX_RANGES = 16_384
_SAMPLES_PER_RANGE = 64
_LOW_CARDINALITY_THRESHOLD = 10_000

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class ValueCounts:
    """One row per group and distinct finite value, with its aggregated amounts and range ID.

    ``size`` is an upper bound on the row count.
    """

    rows: DataFrame
    by: tuple[str, ...]
    value: str
    amounts: tuple[str, ...]
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], value_col: str, **amounts: Column
    ) -> ValueCounts:
        """Aggregate ``amounts`` per group and value, defaulting to a row count ``n``. Eagerly scans ``df`` once."""
        amounts = amounts or {"n": count("*")}
        counts_df = df.groupBy(*by, value_col).agg(*named(amounts))
        counts_df = materialize(
            counts_df if by else counts_df.withColumn(GLOBAL_GROUP_COLUMN, lit(True))
        ).filter(is_finite(value_col))
        row_count = counts_df.count()
        splits = [
            -math.inf,
            *_sample_range_bounds(counts_df, value_col, row_count),
            math.inf,
        ]
        counts_df = Bucketizer(
            splits=splits, inputCol=value_col, outputCol=RANGE_COLUMN
        ).transform(counts_df)
        counts_df = counts_df.withColumn(RANGE_COLUMN, col(RANGE_COLUMN).cast("int"))
        return cls(
            counts_df,
            tuple(by) or (GLOBAL_GROUP_COLUMN,),
            value_col,
            tuple(amounts),
            row_count,
        )

    def regroup(self, by: Sequence[str]) -> ValueCounts:
        """Roll up the amounts to ``by``, a subset of the current grouping columns."""
        sums = {name: F.sum(name) for name in self.amounts}
        return replace(
            self,
            rows=self.rows.groupBy(*by, RANGE_COLUMN, self.value).agg(*named(sums)),
            by=tuple(by),
        )

    def running_totals(
        self, descending: bool = False, ranges_where: Column | None = None
    ) -> DataFrame:
        """Add ``a_running`` (inclusive cumulative sum), ``a_total`` and ``a_next`` for each amount ``a``.

        ``ranges_where`` prunes whole ranges before sorting. It can reference ``a_before``, ``a_within`` and ``a_total``.
        """
        keys = [*self.by, RANGE_COLUMN]
        values_df = self.rows
        ranges_df = self._range_totals(descending)
        if ranges_where is not None:
            ranges_df = materialize(ranges_df.filter(ranges_where))
            values_df = join_group_summary(
                values_df, broadcast_if_small(ranges_df.select(*keys)), keys
            )

        # Prepend a null-valued sentinel row to each range that carries the other ranges' totals, avoiding a join.
        sentinels_df = ranges_df.withColumnsRenamed(
            {f"{name}_before": name for name in self.amounts}
        )
        nulls_first = desc_nulls_first if descending else asc_nulls_first
        range_window = Window.partitionBy(*keys).orderBy(nulls_first(self.value))
        running_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        window_cols = {}
        for name in self.amounts:
            window_cols[f"{name}_running"] = F.sum(name).over(running_window)
            window_cols[f"{name}_total"] = F.max(f"{name}_total").over(running_window)
            window_cols[f"{name}_next"] = coalesce(
                lead(name).over(range_window),
                F.max(f"{name}_beyond").over(running_window),
            )
        return (
            values_df.unionByName(sentinels_df, allowMissingColumns=True)
            .select(*self.by, self.value, *self.amounts, *named(window_cols))
            .filter(col(self.value).isNotNull())
        )

    def _range_totals(self, descending: bool) -> DataFrame:
        """Compute each amount's range sum, preceding sum, group total and first entry in the next range."""
        direction, first_by = (desc, max_by) if descending else (asc, min_by)
        group_window = Window.partitionBy(*self.by)
        ordered_window = group_window.orderBy(direction(RANGE_COLUMN))
        range_aggs, window_cols = {}, {}
        for name in self.amounts:
            range_aggs[f"{name}_within"] = F.sum(name)
            range_aggs[f"{name}_first"] = first_by(name, self.value)
            window_cols[f"{name}_before"] = F.sum(f"{name}_within").over(
                ordered_window
            ) - col(f"{name}_within")
            window_cols[f"{name}_total"] = F.sum(f"{name}_within").over(group_window)
            window_cols[f"{name}_beyond"] = lead(f"{name}_first").over(ordered_window)
        return (
            self.rows.groupBy(*self.by, RANGE_COLUMN)
            .agg(*named(range_aggs))
            .withColumns(window_cols)
        )


def exact_quantiles(
    counts: ValueCounts,
    probabilities: Mapping[str, float],
    cardinality_threshold: int = _LOW_CARDINALITY_THRESHOLD,
) -> DataFrame:
    """Return each group's size ``n`` and exact quantiles, interpolated at position p*(n-1) of the sorted values.

    Spark's exact percentile holds a group's distinct values in memory, so it is only used up to
    ``cardinality_threshold``. Above that, only the ranges containing a requested position are sorted.
    """
    if counts.size <= cardinality_threshold:
        percentiles = percentile(
            counts.value, array_literal(map(float, probabilities.values())), col("n")
        )
        columns = [
            percentiles[index].alias(name) for index, name in enumerate(probabilities)
        ]
        return (
            counts.rows.groupBy(*counts.by)
            .agg(F.sum("n").alias("n"), *columns)
            .drop(GLOBAL_GROUP_COLUMN)
        )

    positions = {name: (col("n_total") - 1) * p for name, p in probabilities.items()}
    start = col("n_before")
    end = col("n_before") + col("n_within")
    range_filter = reduce(
        operator.or_,
        [(start <= ceil(pos)) & (floor(pos) < end) for pos in positions.values()],
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("n_running") > position, as_double(counts.value)))

    def interpolate(position: Column) -> Column:
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return (
        counts.running_totals(ranges_where=range_filter)
        .groupBy(*counts.by, "n_total")
        .agg(
            *[interpolate(position).alias(name) for name, position in positions.items()]
        )
        .withColumnRenamed("n_total", "n")
        .drop(GLOBAL_GROUP_COLUMN)
    )


def exact_median(
    df: DataFrame, column: str, weight: Column | None = None
) -> float | None:
    """Return the median of a column's finite values, averaging the middle two for an even count.

    ``weight`` is an optional frequency weight for each row.
    """
    counts = ValueCounts.of(
        df, [], column, n=count("*") if weight is None else F.sum(weight)
    )
    rows = exact_quantiles(counts, {"median": 0.5}).collect()
    return rows[0]["median"] if rows else None


def add_row_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Add a contiguous, zero-based row index. The ``order_by`` columns must uniquely identify each row."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(index_col, monotonically_increasing_id())
    )
    partition_id = shiftright(index_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    return sorted_df.withColumn(
        index_col,
        array_literal(offsets)[partition_id] + col(index_col) % (1 << _ROW_BITS),
    )


def _sample_range_bounds(df: DataFrame, value_col: str, row_count: int) -> list[float]:
    """Estimate range boundaries from a bounded sample. They affect only load balancing, not the results."""
    num_ranges = min(2 * get_shuffle_partitions(df.sparkSession), _MAX_RANGES)
    fraction = min(_SAMPLES_PER_RANGE * num_ranges / max(row_count, 1), 1.0)
    sample = (
        df.select(as_double(value_col)).sample(fraction, seed=0).toArrow()[0].to_numpy()
    )
    return (
        np.unique(
            np.quantile(sample, np.arange(1, num_ranges) / num_ranges, method="lower")
        ).tolist()
        if row_count
        else [0.0]
    )
