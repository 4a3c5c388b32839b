"""Rule-based credit scorecard: scores, derived probabilities and labels, and classification metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from classwright.datasets import applicants
from classwright.datasets.applicants import (
    CATEGORIES,
    FORM_COLUMN_TYPES,
    ID,
    LABEL,
    SCORECARD,
)
from classwright.datasets.logs import CREDIT_PREDICTIONS
from classwright.functions import draws
from classwright.operators import binary, features, profiling
from classwright.operators.ordered import exact_median
from classwright.session import materialize
from classwright.sources.runs import new_run

SCORE_NOISE = 15.0


def credit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's scorecard value from 300 to 850, or null if an input is missing."""
    scored_df = applicants.with_base_score(
        applicants.load_applications(spark, data_dir, *SCORECARD)
    )
    return scored_df.select(
        ID, applicants.as_credit_score("base_score").alias("scorecard")
    )


def median_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each bureau score to a probability using a logistic function centred on the exact median score."""
    return features.add_median_centered_probability(
        applicants.load_applications(spark, data_dir, "credit_score"), "credit_score"
    )


def bernoulli_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a deterministic Bernoulli label for each logged credit prediction, using its score as the probability."""
    scores_df = (
        CREDIT_PREDICTIONS.read(spark, data_dir)
        .select("prediction_id", "score")
        .distinct()
    )
    return scores_df.withColumn(
        "label", draws.bernoulli("score", "outcome", "prediction_id")
    )


def credit_dataset_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a labelled dataset from applicant attributes: a noisy score, its probability, and a sampled label.

    Writes the applications with the new score and label to ``credit_dataset_csv``, and the label distribution to
    ``class_balance``.
    """
    applications_df = applicants.with_base_score(
        applicants.load_applications(spark, data_dir, *FORM_COLUMN_TYPES)
    ).dropna(subset="base_score")
    noisy_score = col("base_score") + SCORE_NOISE * draws.normal("score noise", ID)
    scored_df = materialize(
        applications_df.withColumn("new_score", applicants.as_credit_score(noisy_score))
    )
    sampled_label = draws.bernoulli("probability", "outcome", ID)
    labelled_df = features.add_median_centered_probability(
        scored_df, "new_score"
    ).withColumn("label", sampled_label)
    output_df = labelled_df.withColumns(
        {"credit_score": col("new_score"), LABEL: col("label")}
    ).select(*FORM_COLUMN_TYPES)
    balance_df = profiling.class_distribution(labelled_df, "label")
    with new_run(spark, "credit_dataset_build", output_dir) as run:
        run.write(
            credit_dataset_csv=output_df,
            class_balance=balance_df.withColumn(
                "n_rows", balance_df.agg(F.sum("n")).scalar()
            ),
        )
    return labelled_df.select(ID, "base_score", "new_score", "probability", "label")


def scorecard_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard's binary classification metrics for each education level.

    An application is predicted creditworthy if its score exceeds the median score of all labelled applications.
    """
    education_level = when(
        col("education").isin(*CATEGORIES["education"]), col("education")
    ).otherwise("other")
    applications_df = applicants.load_applications(
        spark, data_dir, *SCORECARD, LABEL, education_level.alias("education_level")
    )
    scored_df = applicants.with_base_score(applications_df).filter(
        applicants.is_labelled()
    )
    scored_df = scored_df.withColumns(
        {"label": col(LABEL), "score": applicants.as_credit_score("base_score")}
    )
    score_counts = binary.count_by_score(scored_df, ["education_level"])
    median = exact_median(
        score_counts.rows, "score", weight=col("positives") + col("negatives")
    )
    return binary.evaluate_scores(score_counts, threshold=median).select(
        "education_level", "n", *binary.METRICS
    )
