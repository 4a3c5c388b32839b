"""Imputation of missing values in feature vectors using exact medians."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, transform, when

from classwright.functions.scalars import is_finite, array_literal
from classwright.operators.ordered import ValueCounts, exact_quantiles
from classwright.session import create_local_df

FILL_SCHEMA = "position int, feature string, fill_value double"


@dataclass(frozen=True)
class MedianImputer:
    """Replaces null, NaN and infinite values with a per-feature fill value."""

    names: tuple[str, ...]
    values: tuple[float, ...]

    @classmethod
    def fit(
        cls, frame: DataFrame, names: Sequence[str], vector: str = "features"
    ) -> MedianImputer:
        """Compute the exact median of each feature's finite values, or 0 if it has none.

        MLlib's ``Imputer`` only approximates the median.
        """
        exploded_df = frame.select(posexplode(vector).alias("position", "value"))
        medians_df = exact_quantiles(
            ValueCounts.of(exploded_df, ["position"], "value"), {"median": 0.5}
        )
        median_by_position = dict(medians_df.select("position", "median").collect())
        return cls(
            tuple(names),
            tuple(
                median_by_position.get(position, 0.0) for position in range(len(names))
            ),
        )

    @classmethod
    def from_frame(cls, frame: DataFrame) -> MedianImputer:
        """Rebuild an imputer from the output of :meth:`to_frame`."""
        _, names, values = zip(
            *sorted(frame.select("position", "feature", "fill_value").collect()),
            strict=True,
        )
        return cls(names, values)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the fill values as a DataFrame for storage, with one row per feature."""
        return create_local_df(
            spark,
            zip(range(len(self.names)), self.names, self.values, strict=True),
            FILL_SCHEMA,
        )

    def apply(self, frame: DataFrame, vector: str = "features") -> DataFrame:
        """Impute missing values in the array column and list the affected feature names, in order, in ``imputed``."""
        fill_values = array_literal(self.values)
        filled_vector = transform(
            vector,
            lambda value, i: when(is_finite(value), value).otherwise(fill_values[i]),
        )
        imputed_names = F.filter(
            lit(list(self.names)), lambda _, i: ~is_finite(col(vector)[i])
        )
        return frame.withColumns({vector: filled_vector, "imputed": imputed_names})
