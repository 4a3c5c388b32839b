"""Logistic regression: fitted with MLlib, saved as a coefficient table, and scored as a native column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from classwright.functions.scalars import number_literal, sigmoid
from classwright.models.base import TrainingRows
from classwright.operators.scaling import FeatureScaler
from classwright.session import create_local_df

TERM_SCHEMA = "feature string, center double, spread double, weight double"
INTERCEPT = "intercept"


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model over features standardised by ``scaling``."""

    scaling: FeatureScaler
    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def from_frame(cls, terms_df: DataFrame, names: Sequence[str]) -> LogisticModel:
        """Build the model from a DataFrame with one row per feature in ``names`` and one for the intercept."""
        rows = (
            terms_df.select("feature", "center", "spread", "weight")
            .limit(len(names) + 2)
            .collect()
        )
        if sorted(row.feature for row in rows) != sorted([*names, INTERCEPT]):
            raise ValueError("the saved terms don't match the features")
        terms_by_name = {row.feature: row for row in rows}
        _, means, stddevs, weights = zip(
            *(terms_by_name[name] for name in names), strict=True
        )
        return cls(
            FeatureScaler(tuple(names), means, stddevs),
            weights,
            terms_by_name[INTERCEPT].weight,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, names: Sequence[str]
    ) -> LogisticModel:
        """Load a model written by :meth:`save`."""
        return cls.from_frame(spark.read.schema(TERM_SCHEMA).parquet(path), names)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights and scaling parameters to Parquet."""
        create_local_df(
            spark, [*self._terms(), (INTERCEPT, 0.0, 1.0, self.intercept)], TERM_SCHEMA
        ).write.parquet(path)

    def margin(self, vector: str = "features") -> Column:
        """Return the log odds of class 1."""
        terms = [number_literal(self.intercept)]
        for index, (_, *params) in enumerate(self._terms()):
            mean, stddev, weight = map(number_literal, params)
            terms.append(f"{weight} * (`{vector}`[{index}] - {mean}) / {stddev}")
        return expr(" + ".join(terms))

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn("score", sigmoid(self.margin()))

    def importances(self) -> None:
        return None

    def _terms(self) -> list[tuple[str, float, float, float]]:
        return list(
            zip(
                self.scaling.names,
                self.scaling.means,
                self.scaling.deviations,
                self.weights,
                strict=True,
            )
        )


@dataclass(frozen=True)
class LogisticLearner:
    """Standardises the features, then minimises the summed log loss with L2 regularisation.

    The L2 term is ``penalty`` times half the sum of squared weights; the intercept is not regularised.
    """

    penalty: float = 1.0
    max_iterations: int = 1_000
    tolerance: float = 1e-8

    def fit(self, rows: TrainingRows) -> LogisticModel:
        rows.require_both_classes()
        scaler = FeatureScaler.fit(rows.frame, rows.names)
        # MLlib averages the loss over the rows, so divide the penalty by the row count.
        mllib_model = LogisticRegression(
            regParam=self.penalty / rows.count,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(replace(rows, frame=scaler.apply(rows.frame)).as_vectors())
        return LogisticModel(
            scaler,
            tuple(mllib_model.coefficients.toArray().tolist()),
            mllib_model.intercept,
        )
