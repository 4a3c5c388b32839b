"""Evaluate logged credit model predictions against ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from classwright.datasets.applicants import CLASS_NAMES
from classwright.datasets.logs import (
    CATALOG_ORDER,
    MODEL_CATALOG,
    aggregate_credit_scores,
    load_valid_credit_predictions,
)
from classwright.operators import binary, multiclass
from classwright.operators.ordered import ValueCounts
from classwright.operators.selection import flag_best_per_group
from classwright.sources.runs import Run, new_run

_MODEL_KEY = ["model_id"]


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix counts, accuracy, precision, recall and F1 for each model."""
    return binary.binary_metrics(
        load_valid_credit_predictions(spark, data_dir), _MODEL_KEY
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC for each model."""
    metrics_df = binary.evaluate_scores(aggregate_credit_scores(spark, data_dir))
    return metrics_df.select("model_id", "positives", "negatives", "roc_auc")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC curve for each model."""
    return binary.roc_curve(aggregate_credit_scores(spark, data_dir))


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 101-point approximate ROC curve and estimated AUC for each model."""
    return binary.approx_roc_curve(
        load_valid_credit_predictions(spark, data_dir), _MODEL_KEY
    )


def lender_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and ROC AUC per model and lender, along with the model's overall ROC AUC."""
    score_counts = binary.count_by_score(
        load_valid_credit_predictions(spark, data_dir, "lender_id"),
        [*_MODEL_KEY, "lender_id"],
    )
    model_auc_df = binary.evaluate_scores(score_counts.regroup(_MODEL_KEY)).select(
        "model_id", col("roc_auc").alias("model_roc_auc")
    )
    lender_metrics_df = binary.evaluate_scores(score_counts).select(
        "model_id", "lender_id", "n", "positives", "accuracy", "roc_auc"
    )
    return lender_metrics_df.join(model_auc_df, "model_id")


def credit_evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return five rounded metrics per catalogued model, flagging the highest ROC AUC in each experiment.

    Also writes the tables listed in :func:`write_credit_reports`.
    """
    score_counts = aggregate_credit_scores(spark, data_dir)
    metrics_df = binary.round_metrics(binary.evaluate_scores(score_counts)).join(
        MODEL_CATALOG.read(spark, data_dir), "model_id"
    )
    metrics_df = flag_best_per_group(
        metrics_df, ["experiment"], "roc_auc", CATALOG_ORDER
    )
    report_df = metrics_df.select(
        "model_id", "experiment", "model_name", "n", *binary.METRICS, "is_best"
    )
    with new_run(spark, "credit_evaluation_report", output_dir) as run:
        write_credit_reports(run, report_df, score_counts, metrics_df.filter("is_best"))
    return report_df


def write_credit_reports(
    run: Run, report_df: DataFrame, score_counts: ValueCounts, best_models_df: DataFrame
) -> None:
    """Write ``metrics_csv``, ``roc_curves``, and the best models' ``confusion_matrix`` and ``classification_report``."""
    counts_df = multiclass.decode_class_names(
        binary.unpivot_outcomes(best_models_df, score_counts.by), CLASS_NAMES
    )
    run.write(
        metrics_csv=report_df,
        roc_curves=binary.roc_curve(score_counts),
        confusion_matrix=multiclass.confusion_matrix(counts_df, score_counts.by),
        classification_report=multiclass.classification_report(
            counts_df, score_counts.by
        ),
    )
