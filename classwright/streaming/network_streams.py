"""Streaming jobs for digit images and the epoch logs of active training runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, lit

from classwright.datasets.logs import TRAINING_EPOCHS
from classwright.datasets.samples import (
    UPSCALED_SIZE,
    IMAGES,
    compute_upscaled_max,
    upscale_and_normalize,
)
from classwright.datasets.saved_models import saved_network
from classwright.functions.tensors import argmax
from classwright.operators.histories import replay_early_stopping
from classwright.session import run_concurrently, create_local_df
from classwright.sources.folders import VersionedDirectory
from classwright.sources.keyed_table import KeyedTable
from classwright.sources.runs import resolve_output_dir
from classwright.streaming.runner import append_to_table, for_each_batch

_DECISION_SCHEMA = "run_id bigint, stopped boolean, last_epoch int, best_epoch int, best_val_loss double, batch bigint"


def stream_digit_recognition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each new image with the saved simple CNN and append the result to ``predictions``.

    Malformed images go to ``quarantine``.
    """
    folder = resolve_output_dir(spark, "stream_digit_recognition", output_dir)
    max_pixel, network = run_concurrently(
        spark,
        [
            partial(_load_or_compute_max_pixel, spark, data_dir, folder),
            partial(saved_network, spark, data_dir, "simple_cnn"),
        ],
    )
    images = IMAGES.table.stream(spark, data_dir)
    probabilities = network.probabilities(
        spark, upscale_and_normalize(max_pixel, "double"), UPSCALED_SIZE
    )
    # Repartition for parallelism: a micro-batch may be a single file, and shuffling is cheap compared with inference.
    valid_df = images.filter(IMAGES.is_well_formed()).repartition(
        spark.sparkContext.defaultParallelism, "image_id"
    )
    predictions = valid_df.withColumn("probabilities", probabilities).select(
        "image_id",
        argmax("probabilities").alias("prediction"),
        array_max("probabilities").alias("confidence"),
    )
    malformed_df = images.filter(~IMAGES.is_well_formed()).withColumn(
        "status", IMAGES.status()
    )
    queries = [
        partial(append_to_table, predictions, folder, "predictions"),
        partial(append_to_table, malformed_df, folder, "quarantine"),
    ]
    return run_concurrently(spark, queries)[0]


def stream_early_stopping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each run's early-stopping decision and best epoch in the ``decisions`` table.

    A late-arriving entry can change a decision, so losses are stored in the ``epochs`` table and each micro-batch
    replays early stopping for the affected runs only.
    """
    folder = resolve_output_dir(spark, "stream_early_stopping", output_dir)
    entries = TRAINING_EPOCHS.stream(spark, data_dir).select(
        "run_id", "epoch", "entry_id", "val_loss"
    )
    epochs = KeyedTable(
        spark, f"{folder}/epochs", entries.schema, ["run_id", "epoch"], ["entry_id"]
    )
    decisions = KeyedTable(
        spark, f"{folder}/decisions", _DECISION_SCHEMA, ["run_id"], ["batch"]
    )

    def update_decisions(batch_df: DataFrame, batch_id: int) -> None:
        epochs.upsert(batch_df)
        affected_epochs = epochs.read(matching=batch_df.select("run_id").distinct())
        decisions.upsert(
            replay_early_stopping(affected_epochs, "run_id").withColumn(
                "batch", lit(batch_id)
            )
        )

    for_each_batch(entries, update_decisions, folder, "decisions")
    return decisions.read().drop("batch")


def _load_or_compute_max_pixel(
    spark: SparkSession, data_dir: str, folder: str
) -> float:
    """Return the maximum upscaled pixel value, saved on the first run so that restarts normalize consistently."""
    versions = VersionedDirectory(spark, f"{folder}/maximum")
    if latest_path := versions.latest():
        return spark.read.parquet(latest_path).first().maximum
    max_pixel = compute_upscaled_max(IMAGES.well_formed(spark, data_dir))
    with versions.new("maximum") as path:
        create_local_df(spark, [(max_pixel,)], "maximum double").write.parquet(path)
    return max_pixel
