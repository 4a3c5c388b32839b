"""Resample data sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Among all per-document sampling rates that meet each source's target word count, entropy balancing picks those closest
in relative entropy to sampling every document once. The rates are exponential tilts,
``min(max_copies, exp(tilt * size))``, with one Lagrange multiplier per source. The multipliers minimize a convex dual
whose gradient is the sampled word count minus the target and whose Hessian is diagonal, so each Newton iteration is a
single aggregation over the document size histogram.

The rates are then converted to integer copy counts by dependent randomized rounding, so that rounding errors cancel.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, floor, least, lit, when

from classwright.functions.draws import DEFAULT_SEED, uniform
from classwright.llm.rows import (
    quoted_col,
    replicate_rows,
    explode_by_count,
    row_key,
    shard_count,
    assign_shard,
)
from classwright.llm.words import word_count
from classwright.operators.groups import join_group_summary, unique_column_name
from classwright.session import create_local_df, materialize

Weights = Mapping[str | None, float]

# Sources are user-weighted, so there should be few. Their totals and multipliers are collected and broadcast.
MAX_SOURCES = 200_000

_MAX_ITERATIONS = 200
_HISTOGRAM_TASK_ROWS = 100_000
_ROUNDING_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class MixConfig:
    """Data mixture configuration. ``weights`` maps sources to weights, or builds that mapping from the source names.

    The output has ``share`` times as many words as the corpus, with at most ``max_copies`` copies of any document.
    With ``size_power=1``, entropy is measured over documents, so long documents are tilted most and the fewest
    documents are dropped or repeated. With ``size_power=0``, it is measured over words, and all documents in a source
    have the same sampling rate.

    A null source is treated as a separate source, and missing weights default to 0. Null and empty texts have size 0
    and are kept once. Long texts count in full and are never truncated. Copies are distributed evenly across exact
    duplicate rows, however many there are, and null ids need no special handling. The result does not depend on row
    order or partitioning. Empty input returns an empty result.
    """

    weights: Weights | Callable[[Sequence[str | None]], Weights]
    share: float = 1.0
    max_copies: int = 3
    size_power: float = 1.0
    tolerance: float = 1e-6
    seed: int = DEFAULT_SEED

    def plan(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        source: str = "source",
        text: str = "text",
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies``."""
        exploded = explode_by_count(
            self._planned(docs, id_column, source, text), "rows"
        )
        copies = floor(
            (col("copies") + col("rows") - col("number")) / col("rows")
        ).cast("int")
        doc_id = col("key.id").alias("doc_id")
        return exploded.select(
            doc_id,
            "source",
            "size",
            "source_size",
            "target",
            "rate",
            copies.alias("copies"),
        )

    def apply(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        source: str = "source",
        text: str = "text",
    ) -> DataFrame:
        """Replicate each row by the copy count from :meth:`plan`, preserving all columns."""
        key = unique_column_name(docs, "_key")
        copy_counts = materialize(
            self._planned(docs, id_column, source, text).select("key", "copies")
        )
        return replicate_rows(
            docs.withColumn(key, row_key(docs, id_column)), key, copy_counts
        ).drop(key)

    def _planned(
        self, docs: DataFrame, id_column: str, source: str, text: str
    ) -> DataFrame:
        """Return one row per distinct document, with its input count (``rows``) and total output count (``copies``)."""
        key = row_key(docs, id_column).alias("key")
        source_col = quoted_col(source).cast("string").alias("source")
        doc_sizes = docs.select(
            key, source_col, word_count(quoted_col(text)).alias("size")
        )
        distinct_docs = materialize(
            doc_sizes.groupBy("key", "source", "size").agg(F.count("*").alias("rows"))
        )
        histogram = materialize(
            distinct_docs.groupBy("source", "size").agg(F.sum("rows").alias("rows"))
        )
        histogram = histogram.coalesce(
            shard_count(histogram.count(), _HISTOGRAM_TASK_ROWS) + 1
        )

        totals = histogram.groupBy("source").agg(
            F.sum(col("rows") * col("size")), F.sum("rows")
        )
        totals = sorted(
            totals.limit(MAX_SOURCES + 1).collect(),
            key=lambda row: (row[0] is None, row[0]),
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"a mix can weigh {MAX_SOURCES} sources at most; group them first"
            )
        names, sizes, rows = ([row[i] for row in totals] for i in range(3))
        weights = self.weights(names) if callable(self.weights) else self.weights
        caps = self.max_copies * np.array(sizes, float)
        targets = allocate_capped_shares(
            self.share * sum(sizes),
            np.array([weights.get(name, 0.0) for name in names]),
            caps,
        )
        tilts = self._balance(
            histogram, names, np.array(sizes, float), np.array(rows, float), targets
        )

        block_counts = [shard_count(count, _ROUNDING_BLOCK_ROWS) for count in rows]
        schema = (
            "source string, source_size long, target double, tilt double, blocks long"
        )
        sources = create_local_df(
            docs.sparkSession,
            zip(names, sizes, targets, tilts, block_counts, strict=True),
            schema,
        )
        sampling_cols = {
            "rate": self._rate(),
            "draw": uniform("mix rounding", "key", seed=self.seed),
            "block": assign_shard(col("blocks"), "key"),
        }
        rates_df = (
            join_group_summary(distinct_docs, broadcast(sources), ["source"])
            .withColumns(sampling_cols)
            .drop("tilt", "blocks")
        )
        output_schema = rates_df.withColumn("copies", lit(0).cast("long")).schema
        return rates_df.groupBy("source", "block").applyInArrow(
            _round_block, output_schema
        )

    def _feature(self) -> Column:
        return F.pow("size", lit(self.size_power))

    def _rate(self) -> Column:
        capped_rate = least(
            exp(col("tilt") * self._feature()), lit(float(self.max_copies))
        )
        return when(col("size") > 0, capped_rate).otherwise(1.0)

    def _balance(
        self,
        histogram: DataFrame,
        names: list,
        sizes: np.ndarray,
        rows: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Solve the dual with a safeguarded Newton method. Excluded or capped sources get an infinite multiplier."""
        tilts = np.where(targets > 0, math.inf, -math.inf)
        active = np.flatnonzero((targets > 0) & (targets < self.max_copies * sizes))
        scale = np.maximum(sizes / rows, 1) ** -self.size_power
        tilts[active] = np.log(targets[active] / sizes[active]) * scale[active]
        # Bracket the solution. At the upper bound, even a one-word document reaches max_copies.
        low = np.log(targets.clip(1e-300) / sizes.clip(1)).clip(max=0)
        high = np.full(len(names), np.log(self.max_copies))

        expected_words = col("rows") * col("size") * self._rate()
        curvature = when(
            self._rate() < self.max_copies, expected_words * self._feature()
        ).otherwise(0.0)
        for _ in range(_MAX_ITERATIONS):
            if not len(active):
                return tilts
            active_tilts = [(int(idx), names[idx], tilts[idx]) for idx in active]
            active_tilts = create_local_df(
                histogram.sparkSession,
                active_tilts,
                "place int, source string, tilt double",
            )
            grouped = join_group_summary(
                histogram, broadcast(active_tilts), ["source"]
            ).groupBy("place")
            _, word_totals, hessian = np.array(
                sorted(
                    grouped.agg(
                        _fixed_point_sum(expected_words), _fixed_point_sum(curvature)
                    ).collect()
                )
            ).T

            gradient = word_totals - targets[active]
            current = tilts[active]
            low[active], high[active] = np.where(
                gradient < 0, [current, high[active]], [low[active], current]
            )
            newton_tilts = current - gradient / np.maximum(hessian, 1e-100)
            in_bracket = (low[active] < newton_tilts) & (newton_tilts < high[active])
            unconverged = np.abs(gradient) > np.maximum(
                self.tolerance * targets[active], 0.01
            )
            tilts[active[unconverged]] = np.where(
                in_bracket, newton_tilts, (low[active] + high[active]) / 2
            )[unconverged]
            active = active[unconverged]
        raise ArithmeticError(
            f"entropy balancing did not converge in {_MAX_ITERATIONS} iterations"
        )


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap among the entries that still have capacity."""
    if (weights < 0).any() or not np.isfinite(weights).all():
        raise ValueError("weights must be finite and not negative")
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (total - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        if not (exceeds_cap := shares > caps).any():
            break
        shares[exceeds_cap], is_active = caps[exceeds_cap], is_active & ~exceeds_cap
    return shares


def dependent_round(
    expected_counts: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Randomly round counts while approximately preserving their sum weighted by ``sizes``, which must be descending.

    Each count is rounded up with probability equal to its fractional part, adjusted for the accumulated error. If the
    remaining smaller documents could not compensate for rounding in one direction, the other direction is chosen.
    """
    rounded = np.floor(expected_counts).astype(np.int64)
    fractions = expected_counts - rounded
    indices = np.flatnonzero(fractions * sizes > 0)
    remaining_target = remaining_expected = float(fractions @ sizes)
    capacity = int(sizes[indices].sum())
    pending = (values[indices].tolist() for values in (sizes, fractions, draws))
    for idx, size, fraction, draw in zip(indices, *pending, strict=True):
        probability = fraction + (remaining_target - remaining_expected) / capacity
        capacity = capacity - size
        remaining_expected = remaining_expected - fraction * size
        excess = max(size - remaining_target, 0)
        shortfall = max(remaining_target - capacity, 0)
        if excess < shortfall or (excess == shortfall and draw < probability):
            rounded[idx] += 1
            remaining_target -= size
    return rounded


def _round_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    rate, rows, sizes, draws = (
        block[name].to_numpy() for name in ("rate", "rows", "size", "draw")
    )
    return block.append_column(
        "copies", pa.array(dependent_round(rate * rows, sizes, draws))
    )


def _fixed_point_sum(values: Column) -> Column:
    """Sum using fixed-point arithmetic so that the result does not depend on row order."""
    return F.sum(values.cast("decimal(38, 9)")).cast("double")
