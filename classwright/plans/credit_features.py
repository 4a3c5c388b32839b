"""Feature engineering for loan applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from classwright.datasets import applicants
from classwright.datasets.applicants import FEATURES, ID, LABEL
from classwright.operators import features
from classwright.operators.groups import named
from classwright.operators.scaling import FeatureScaler
from classwright.session import materialize
from classwright.sources.runs import new_run

_MONETARY_COLUMNS = ("income", "savings", "total_debt")


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five affordability ratios for each application."""
    return applicants.load_applications(
        spark, data_dir, *named(applicants.build_ratio_columns())
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode education, employment and marital status for each application."""
    return applicants.load_applications(
        spark, data_dir, *named(applicants.encode_categoricals())
    )


def max_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise income, savings and debt by dividing each by its global maximum."""
    return features.max_normalize(
        applicants.load_applications(spark, data_dir, *_MONETARY_COLUMNS),
        _MONETARY_COLUMNS,
    ).drop(*_MONETARY_COLUMNS)


def credit_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 21 features and the label of each complete, labelled application to the ``features`` table."""
    labelled_df = applicants.load_complete_applications(spark, data_dir).filter(
        applicants.is_labelled()
    )
    with new_run(spark, "credit_feature_matrix", output_dir) as run:
        return run.store("features", labelled_df.select(ID, *FEATURES, LABEL))


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise all complete applications with a scaler fitted on the labelled ones.

    Writes the fitted means and standard deviations to the ``scaling`` table.
    """
    complete_df = applicants.load_complete_applications(spark, data_dir)
    complete_df = materialize(
        complete_df.select(ID, applicants.is_labelled().alias("in_fit"), "features")
    )
    scaler = FeatureScaler.fit(complete_df.filter("in_fit"), FEATURES)
    with new_run(spark, "standard_scale", output_dir) as run:
        run.write(scaling=scaler.to_frame(spark))
    feature_cols = [
        col("features")[position].alias(name) for position, name in enumerate(FEATURES)
    ]
    return scaler.apply(complete_df).select(ID, "in_fit", *feature_cols)
