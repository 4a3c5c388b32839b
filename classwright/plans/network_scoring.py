"""Batch inference on the current clips and images with the saved neural networks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from classwright.datasets.samples import (
    CLIPS,
    EMOTIONS,
    UPSCALED_SIZE,
    IMAGES,
    SampleSet,
    compute_upscaled_max,
    upscale_and_normalize,
)
from classwright.datasets.saved_models import saved_network
from classwright.functions.scalars import decode_category
from classwright.functions.tensors import argmax
from classwright.operators.multiclass import loss_and_accuracy
from classwright.plans.sampling import sample_exact
from classwright.session import run_concurrently, materialize
from classwright.sources.runs import new_run

SAVED_NETWORKS = {
    IMAGES: ("simple_cnn", "deep_cnn"),
    CLIPS: ("emotion_cnn", "emotion_bilstm"),
}


def digit_network_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every well-formed image with both saved digit networks and write ``predictions``."""
    scored_df = _score_with_all_networks(
        spark, data_dir, IMAGES, IMAGES.well_formed(spark, data_dir)
    )
    predictions_df = scored_df.select(
        "image_id",
        "model_name",
        "probabilities",
        argmax("probabilities").alias("prediction"),
    )
    with new_run(spark, "digit_network_predict", output_dir) as run:
        return run.store("predictions", predictions_df)


def emotion_cnn_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the emotion of every well-formed clip with the saved CNN and write ``predictions``."""
    return _predict_emotions(spark, data_dir, output_dir, "emotion_cnn")


def emotion_bilstm_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the emotion of every well-formed clip with the saved BiLSTM and write ``predictions``."""
    return _predict_emotions(spark, data_dir, output_dir, "emotion_bilstm")


def network_validation_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-entropy loss and accuracy of the four saved networks on all trainable samples."""

    def score_samples(samples: SampleSet) -> DataFrame:
        scored_df = _score_with_all_networks(
            spark, data_dir, samples, samples.trainable(spark, data_dir)
        )
        return scored_df.select(
            "model_name", samples.code().alias("label"), "probabilities"
        )

    digits_df, emotions_df = run_concurrently(
        spark, [partial(score_samples, samples) for samples in (IMAGES, CLIPS)]
    )
    return loss_and_accuracy(digits_df.union(emotions_df), ["model_name"])


def prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved deep CNN's predictions with the true labels of 16 randomly sampled images."""
    (probabilities,) = build_probability_columns(spark, data_dir, IMAGES, ["deep_cnn"])
    # Materialize the sample first; otherwise Spark plans sampling after inference and scores every image.
    audit_df = materialize(sample_exact(spark, data_dir)).withColumn(
        "prediction", argmax(probabilities)
    )
    return audit_df.withColumn("is_correct", col("prediction") == col("digit"))


def build_probability_columns(
    spark: SparkSession, data_dir: str, samples: SampleSet, names: Sequence[str]
) -> list[Column]:
    """Build a class probability column for each named network, to be applied to well-formed samples.

    Clips need no preprocessing. Images are upscaled and divided by the maximum upscaled pixel value in the table.
    """

    def build_network_input() -> tuple[Column, tuple[int, int]]:
        if samples is CLIPS:
            return col(CLIPS.values), CLIPS.shape
        return (
            upscale_and_normalize(
                compute_upscaled_max(IMAGES.well_formed(spark, data_dir)), "double"
            ),
            UPSCALED_SIZE,
        )

    load_tasks = [partial(saved_network, spark, data_dir, name) for name in names]
    (input_column, input_shape), *networks = run_concurrently(
        spark, [build_network_input, *load_tasks]
    )
    return [
        network.probabilities(spark, input_column, input_shape) for network in networks
    ]


def _score_with_all_networks(
    spark: SparkSession, data_dir: str, samples: SampleSet, rows: DataFrame
) -> DataFrame:
    """Return one row per sample and saved network for its task, with ``model_name`` and ``probabilities``."""
    names = SAVED_NETWORKS[samples]
    probability_columns = dict(
        zip(
            names,
            build_probability_columns(spark, data_dir, samples, names),
            strict=True,
        )
    )
    scored_df = samples.spread(rows).withColumns(probability_columns)
    return scored_df.unpivot(
        [samples.key, samples.label], names, "model_name", "probabilities"
    )


def _predict_emotions(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    (probabilities,) = build_probability_columns(spark, data_dir, CLIPS, [name])
    predictions_df = (
        CLIPS.spread(CLIPS.well_formed(spark, data_dir))
        .select("clip_id", probabilities.alias("probabilities"))
        .withColumn("prediction", argmax("probabilities"))
        .withColumn("predicted_emotion", decode_category("prediction", EMOTIONS))
    )
    with new_run(spark, f"{name}_predict", output_dir) as run:
        return run.store("predictions", predictions_df)
