"""Reports on the per-epoch logs of past neural network training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classwright.datasets.logs import load_training_epochs
from classwright.operators import histories
from classwright.operators.selection import flag_best_per_group


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch at which early stopping would have ended each run, and the best epoch it would have restored."""
    return histories.replay_early_stopping(
        load_training_epochs(spark, data_dir), "run_id"
    )


def reduce_lr_on_plateau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learning rate for each logged epoch under a schedule that halves it on a plateau."""
    return histories.replay_plateau(load_training_epochs(spark, data_dir), "run_id")


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loss and accuracy by run, epoch and split, ready for plotting."""
    curves_df = histories.training_curves(
        load_training_epochs(spark, data_dir), ["run_id", "model_id"]
    )
    return curves_df.select("run_id", "epoch", "split", "model_id", "loss", "accuracy")


def best_val_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's highest validation accuracy and flag the best run of each model."""
    runs_df = histories.best_val_accuracy(
        load_training_epochs(spark, data_dir), ["model_id", "run_id"]
    )
    return flag_best_per_group(
        runs_df, ["model_id"], "best_val_accuracy", ["run_id"], flag="is_best_run"
    )
