"""Standardise feature vectors by mean and population standard deviation."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, posexplode

from classwright.functions.scalars import array_literal, number_literal
from classwright.session import create_local_df

SCALING_SCHEMA = "position int, feature string, mean double, deviation double"

# Min-max normalised values use fixed point with scale 2**62, finer than double precision near 1. Each is summed
# as three 21-bit digits, so the sums stay exact for up to 2**42 rows.
_FIXED_POINT_SCALE = 2**62
_DIGIT_BITS = 21
_DIGIT_SHIFTS = (0, _DIGIT_BITS, 2 * _DIGIT_BITS)


@dataclass(frozen=True)
class FeatureScaler:
    """The mean and standard deviation of each feature. Both are ``None`` if fitted on an empty DataFrame.

    MLlib's scaler is not equivalent: it divides by n - 1 and zeroes features that are constant in the training data.
    """

    names: tuple[str, ...]
    means: tuple[float | None, ...]
    deviations: tuple[float | None, ...]

    @classmethod
    def fit(
        cls, frame: DataFrame, names: Sequence[str], vector: str = "features"
    ) -> FeatureScaler:
        """Fit the scaler on an array column of finite features. Constant features get a standard deviation of 1.

        Floating-point sums are order-dependent, so the first pass finds each feature's range and the second sums
        the normalised values as fixed-point integers. The result is bit-identical regardless of partitioning.
        """
        exploded_df = frame.select(posexplode(vector).alias("position", "value"))
        ranges = sorted(
            exploded_df.groupBy("position")
            .agg(F.min("value"), F.max("value"))
            .collect()
        )
        if not ranges:
            return cls(tuple(names), (None,) * len(names), (None,) * len(names))
        minimums = [low for _, low, _ in ranges]
        widths = [(high - low) or 1.0 for _, low, high in ranges]

        normalised = (
            col("value") - array_literal(minimums)[col("position")]
        ) / array_literal(widths)[col("position")]
        fixed_point_df = exploded_df.select(
            "position", normalised.alias("share")
        ).selectExpr(
            "position",
            f"bigint(share * {_FIXED_POINT_SCALE}) AS first",
            f"bigint(share * share * {_FIXED_POINT_SCALE}) AS second",
        )
        digit_sums = [
            array(
                *[
                    expr(f"sum({moment} >> {shift} & {2**_DIGIT_BITS - 1})")
                    for shift in _DIGIT_SHIFTS
                ]
            )
            for moment in ("first", "second")
        ]
        means, deviations = [], []
        for position, row_count, *sums in sorted(
            fixed_point_df.groupBy("position").agg(count("*"), *digit_sums).collect()
        ):
            totals = (
                sum(map(operator.lshift, digits, _DIGIT_SHIFTS)) for digits in sums
            )
            mean, mean_square = (
                Fraction(total, row_count * _FIXED_POINT_SCALE) for total in totals
            )
            means.append(
                float(Fraction(minimums[position]) + Fraction(widths[position]) * mean)
            )
            deviations.append(
                widths[position] * math.sqrt(max(mean_square - mean**2, 0)) or 1.0
            )
        return cls(tuple(names), tuple(means), tuple(deviations))

    @classmethod
    def from_frame(cls, frame: DataFrame) -> FeatureScaler:
        """Load a scaler from a DataFrame produced by :meth:`to_frame`."""
        rows = sorted(
            frame.select("position", "feature", "mean", "deviation").collect()
        )
        _, names, means, deviations = zip(*rows, strict=True)
        return cls(names, means, deviations)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the scaler to a DataFrame with one row per feature."""
        rows = zip(
            range(len(self.names)), self.names, self.means, self.deviations, strict=True
        )
        return create_local_df(spark, rows, SCALING_SCHEMA)

    def apply(self, frame: DataFrame, vector: str = "features") -> DataFrame:
        """Replace the array column with its standardised values."""
        scaled_exprs = [
            f"(`{vector}`[{position}] - {number_literal(mean)}) / {number_literal(deviation)}"
            for position, (mean, deviation) in enumerate(
                zip(self.means, self.deviations, strict=True)
            )
        ]
        return frame.withColumn(vector, expr(f"array({', '.join(scaled_exprs)})"))
