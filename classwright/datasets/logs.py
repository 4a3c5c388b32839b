"""Experiment logs: predictions, training epochs and the model catalog.

A prediction is valid if its output is well-formed and its sample exists and is labelled. Exact duplicate rows are
removed, but separate predictions for the same sample are all kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from classwright.datasets import applicants
from classwright.datasets.samples import CLIPS, IMAGES, SampleSet
from classwright.functions.scalars import is_finite, predicted_class
from classwright.functions.tensors import all_finite, argmax, has_length
from classwright.operators.binary import count_by_score
from classwright.operators.ordered import ValueCounts
from classwright.operators.selection import get_latest_records
from classwright.sources.tables import Table

CREDIT_PREDICTIONS = Table(
    "credit_predictions",
    "prediction_id bigint, model_id bigint, application_id bigint, scored_at timestamp, score double",
)
DIGIT_PREDICTIONS = Table(
    "digit_predictions",
    "prediction_id bigint, model_id bigint, image_id bigint, scored_at timestamp, probabilities array<float>",
)
EMOTION_PREDICTIONS = Table(
    "emotion_predictions",
    "prediction_id bigint, model_id bigint, clip_id bigint, scored_at timestamp, probabilities array<float>",
)
TRAINING_EPOCHS = Table(
    "training_epochs",
    "entry_id bigint, run_id bigint, model_id bigint, epoch int, logged_at timestamp, "
    "loss double, accuracy double, val_loss double, val_accuracy double",
)
MODEL_CATALOG = Table(
    "model_catalog",
    "model_id bigint, task string, experiment string, model_no int, model_name string",
)

# Tie-breaker columns for ranking the models of an experiment; the lowest values rank first.
CATALOG_ORDER = ("model_no", "model_id")

_PREDICTION_TABLES = {IMAGES: DIGIT_PREDICTIONS, CLIPS: EMOTION_PREDICTIONS}


def credit_outcomes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the ID, the outcome as ``label``, and any extra ``columns`` of each labelled application."""
    outcomes_df = applicants.load_applications(
        spark, data_dir, applicants.LABEL, *columns
    ).filter(applicants.is_labelled())
    return outcomes_df.withColumnRenamed(applicants.LABEL, "label")


def load_valid_credit_predictions(
    spark: SparkSession, data_dir: str, *applicant_columns: str
) -> DataFrame:
    """Load valid credit predictions with their ``model_id``, ``score``, ``prediction`` and ``label``.

    Neither side is pre-partitioned by the join key, so Spark can split skewed partitions caused by frequently
    scored applications.
    """
    scores_df = (
        CREDIT_PREDICTIONS.read(spark, data_dir)
        .filter(is_finite("score"))
        .drop("scored_at")
        .distinct()
    )
    labelled_df = scores_df.join(
        credit_outcomes(spark, data_dir, *applicant_columns), applicants.ID
    )
    return labelled_df.withColumn("prediction", predicted_class("score"))


def aggregate_credit_scores(spark: SparkSession, data_dir: str) -> ValueCounts:
    """Count the valid credit predictions by model and score."""
    return count_by_score(load_valid_credit_predictions(spark, data_dir), ["model_id"])


def has_valid_probabilities(sample_set: SampleSet) -> Column:
    """Check whether a logged prediction has exactly one finite probability per class."""
    return has_length("probabilities", len(sample_set.classes)) & all_finite(
        "probabilities"
    )


def load_predicted_classes(
    spark: SparkSession, data_dir: str, sample_set: SampleSet
) -> DataFrame:
    """Load the IDs and the most probable class, as ``prediction``, of each logged row with valid probabilities."""
    log_df = (
        _PREDICTION_TABLES[sample_set]
        .read(spark, data_dir)
        .filter(has_valid_probabilities(sample_set))
    )
    return log_df.select(
        "prediction_id",
        "model_id",
        sample_set.key,
        argmax("probabilities").alias("prediction"),
    ).distinct()


def load_valid_class_predictions(
    spark: SparkSession, data_dir: str, sample_set: SampleSet
) -> DataFrame:
    """Load valid digit or emotion predictions, with ``prediction`` and ``label`` as class indices."""
    labels_df = sample_set.labelled(spark, data_dir).select(
        sample_set.key, sample_set.code().alias("label")
    )
    return load_predicted_classes(spark, data_dir, sample_set).join(
        labels_df, sample_set.key
    )


def load_training_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest entry for each run and epoch, since a restarted run can log an epoch again."""
    return get_latest_records(
        TRAINING_EPOCHS.read(spark, data_dir), ["run_id", "epoch"], ["entry_id"]
    )
