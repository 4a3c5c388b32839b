"""Multiclass classification metrics.

:func:`confusion_counts` aggregates the predictions once, and the reports are derived from its small result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    log,
    struct,
    when,
)

from classwright.functions.scalars import ColumnOrName, decode_category, ratio_or_zero
from classwright.functions.tensors import argmax
from classwright.operators.groups import join_group_summary, named
from classwright.operators.selection import top_n_per_group

_CLASS_METRIC_NAMES = ("precision", "recall", "f1")

# Probabilities are clipped to this minimum so that a single zero probability can't make the loss infinite.
PROBABILITY_FLOOR = 1e-7


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` for each observed (``label``, ``prediction``) pair."""
    return predictions.groupBy(*by, "label", "prediction").agg(count("*").alias("n"))


def decode_class_names(counts: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Replace the class codes in ``label`` and ``prediction`` with class names."""
    return counts.withColumns(
        {
            column: decode_category(column, class_names)
            for column in ("label", "prediction")
        }
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Zero-fill the counts into a square matrix over each group's true and predicted classes."""
    class_pairs_df = (
        counts.groupBy(*by)
        .agg(
            array_union(collect_set("label"), collect_set("prediction")).alias(
                "classes"
            )
        )
        .withColumn("label", explode("classes"))
        .select(*by, "label", explode("classes").alias("prediction"))
    )
    return join_group_summary(
        class_pairs_df, counts, [*by, "label", "prediction"], "left"
    ).fillna(0, "n")


def class_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class ``support``, ``correct``, precision, recall and F1. A metric is 0 if its denominator is zero."""
    exploded_df = counts.withColumn(
        "class", explode(array_distinct(array("label", "prediction")))
    )
    is_actual = col("class") == col("label")
    is_predicted = col("class") == col("prediction")
    conditions = {
        "support": is_actual,
        "predicted": is_predicted,
        "correct": is_actual & is_predicted,
    }
    return (
        exploded_df.groupBy(*by, "class")
        .agg(
            *[
                F.sum(when(condition, col("n")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .select(
            *by,
            col("class").alias("label"),
            "support",
            "correct",
            ratio_or_zero("correct", "predicted").alias("precision"),
            ratio_or_zero("correct", "support").alias("recall"),
            ratio_or_zero(2 * col("correct"), col("support") + col("predicted")).alias(
                "f1"
            ),
        )
    )


def overall_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's size ``n``, ``accuracy`` and ``weighted_f1`` (per-class F1 weighted by support)."""
    # Sum as decimals, which is exact, so that models with equal counts tie exactly.
    weighted_f1 = F.sum((col("f1") * col("support")).cast("decimal(36,20)")).cast(
        "double"
    ) / F.sum("support")
    return (
        class_metrics(counts, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("n"),
            _accuracy().alias("accuracy"),
            weighted_f1.alias("weighted_f1"),
        )
    )


def per_class_accuracy(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the size ``n``, ``n_correct`` and their ratio ``class_accuracy`` for each true class."""
    n_correct = F.sum(when(col("label") == col("prediction"), col("n")).otherwise(0))
    metric_exprs = {
        "n": F.sum("n"),
        "n_correct": n_correct,
        "class_accuracy": n_correct / F.sum("n"),
    }
    return counts.groupBy(*by, "label").agg(*named(metric_exprs))


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus 'accuracy', 'macro avg' and 'weighted avg' rows."""
    per_class_df = class_metrics(counts, by)
    total_support = F.sum("support")
    summaries = {
        "accuracy": {name: _accuracy() for name in _CLASS_METRIC_NAMES},
        "macro avg": {name: avg(name) for name in _CLASS_METRIC_NAMES},
        "weighted avg": {
            name: F.sum(col(name) * col("support")) / total_support
            for name in _CLASS_METRIC_NAMES
        },
    }
    summary_rows = [
        struct(
            lit(label).alias("label"),
            *named(metric_exprs),
            total_support.alias("support"),
        )
        for label, metric_exprs in summaries.items()
    ]
    summary_df = (
        per_class_df.groupBy(*by)
        .agg(array(*summary_rows).alias("rows"))
        .select(*by, inline("rows"))
    )
    return per_class_df.select(
        *by, col("label").cast("string"), *_CLASS_METRIC_NAMES, "support"
    ).unionByName(summary_df)


def loss_and_accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, the mean cross-entropy ``loss`` and the ``accuracy`` of ``probabilities`` against ``label``."""
    true_class_prob = greatest(
        col("probabilities")[col("label")], lit(PROBABILITY_FLOOR)
    )
    is_correct = argmax("probabilities") == col("label")
    metric_exprs = {
        "n": count("*"),
        "loss": avg(-log(true_class_prob)),
        "accuracy": avg(is_correct.cast("int")),
    }
    return predictions.groupBy(*by).agg(*named(metric_exprs))


def get_first_misclassified(
    predictions: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` misclassified rows per group, with a 1-based row number in ``place``."""
    return top_n_per_group(
        predictions.filter(col("label") != col("prediction")), by, order_by, limit
    )


def _accuracy() -> Column:
    return F.sum("correct") / F.sum("support")
