"""Binary classification metrics: confusion counts, derived rates, ROC curves and ROC AUC.

Inputs have a ``label`` of 0 or 1 and either a ``prediction`` or a ``score``. Metrics have one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
)

from classwright.functions.scalars import (
    as_double,
    is_finite,
    array_literal,
    ratio_or_zero,
)
from classwright.operators.groups import named
from classwright.operators.ordered import RANGE_COLUMN, GLOBAL_GROUP_COLUMN, ValueCounts

OUTCOMES = ("tp", "fp", "fn", "tn")
RATE_METRICS = ("accuracy", "precision", "recall", "f1")
METRICS = (*RATE_METRICS, "roc_auc")

# Maps each outcome to its (label, prediction) pair.
_CONFUSION_CELLS = dict(zip(OUTCOMES, [(1, 1), (0, 1), (1, 0), (0, 0)], strict=True))

_QUANTILES_PER_STEP = 10


def binary_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion counts and their derived rates in a single aggregation."""
    return with_rates(count_outcomes(predictions, by))


def count_outcomes(
    predictions: DataFrame, by: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Count true and false positives and negatives, weighting each row by ``weight``."""
    counts = {
        outcome: F.sum(
            when(
                (col("label") == label) & (col("prediction") == prediction), weight
            ).otherwise(0)
        )
        for outcome, (label, prediction) in _CONFUSION_CELLS.items()
    }
    return predictions.groupBy(*by).agg(*named(counts))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy and the positive class's precision, recall and F1. A metric is 0 if its denominator is zero."""
    tp, fp, fn, tn = (col(name) for name in OUTCOMES)
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def unpivot_outcomes(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the confusion counts into the (``label``, ``prediction``, ``n``) rows that per-class reports expect."""
    cells = [
        struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            col(outcome).alias("n"),
        )
        for outcome, (label, prediction) in _CONFUSION_CELLS.items()
    ]
    return metrics.select(*by, inline(array(*cells))).filter(col("n") > 0)


def count_by_score(predictions: DataFrame, by: Sequence[str] = ()) -> ValueCounts:
    """Count ``positives`` and ``negatives`` per distinct score. These counts are sufficient for exact evaluation."""
    label = col("label")
    return ValueCounts.of(
        predictions,
        by,
        "score",
        positives=count_if(label == 1),
        negatives=count_if(label == 0),
    )


def evaluate_scores(score_counts: ValueCounts, threshold: float = 0.5) -> DataFrame:
    """Compute class sizes, confusion counts, rates and the exact ``roc_auc``, predicting 1 above ``threshold``.

    AUC is the fraction of (positive, negative) pairs ranked correctly, with ties counting as half, and is null if
    either class is missing. Pairs are counted with cumulative sums, first within each score range, then across ranges.
    """
    positives = col("positives")
    negatives = col("negatives")
    is_predicted_positive = col(score_counts.value) > threshold
    preceding_rows = (Window.unboundedPreceding, -1)
    within_range_window = (
        Window.partitionBy(*score_counts.by, RANGE_COLUMN)
        .orderBy(score_counts.value)
        .rowsBetween(*preceding_rows)
    )
    across_ranges_window = (
        Window.partitionBy(*score_counts.by)
        .orderBy(RANGE_COLUMN)
        .rowsBetween(*preceding_rows)
    )

    range_totals_df = (
        score_counts.rows.withColumn(
            "below", coalesce(F.sum(negatives).over(within_range_window), lit(0))
        )
        .groupBy(*score_counts.by, RANGE_COLUMN)
        .agg(
            F.sum(positives * (col("below") + negatives / 2)).alias("ordered_pairs"),
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.sum(when(is_predicted_positive, positives).otherwise(0)).alias("tp"),
            F.sum(when(is_predicted_positive, negatives).otherwise(0)).alias("fp"),
        )
    )
    group_totals_df = (
        range_totals_df.withColumn(
            "below", coalesce(F.sum(negatives).over(across_ranges_window), lit(0))
        )
        .groupBy(*score_counts.by)
        .agg(
            F.sum(col("ordered_pairs") + as_double(positives) * col("below")).alias(
                "ordered_pairs"
            ),
            *[
                F.sum(name).alias(name)
                for name in ("positives", "negatives", "tp", "fp")
            ],
        )
    )
    derived_cols = {
        "n": positives + negatives,
        "fn": positives - col("tp"),
        "tn": negatives - col("fp"),
        "roc_auc": try_divide("ordered_pairs", as_double(positives) * negatives),
    }
    output_cols = [*score_counts.by, "n", "positives", "negatives", *OUTCOMES, *METRICS]
    return (
        with_rates(group_totals_df.withColumns(derived_cols))
        .select(*output_cols)
        .drop(GLOBAL_GROUP_COLUMN)
    )


def round_metrics(metrics: DataFrame, decimals: int = 4) -> DataFrame:
    """Round the five metrics for reporting, using half-even rounding."""
    return metrics.withColumns({name: bround(name, decimals) for name in METRICS})


def roc_curve(score_counts: ValueCounts) -> DataFrame:
    """Compute the exact ROC curve: the origin, with a null ``threshold``, then one point per distinct score.

    An intermediate point is dropped if the next score adds the same counts, since it is collinear with its neighbors.
    """
    positives = col("positives")
    negatives = col("negatives")
    is_first = (col("positives_running") == positives) & (
        col("negatives_running") == negatives
    )
    is_collinear = positives.eqNullSafe(col("positives_next")) & negatives.eqNullSafe(
        col("negatives_next")
    )
    point_schema = (
        "struct<false_positives: bigint, true_positives: bigint, threshold: double>"
    )
    point = struct("negatives_running", "positives_running", score_counts.value).cast(
        point_schema
    )
    origin = struct(lit(0), lit(0), lit(None)).cast(point_schema)
    points = when(is_first, array(origin, point)).otherwise(array(point))
    return (
        score_counts.running_totals(descending=True)
        .filter(is_first | ~is_collinear)
        .select(*score_counts.by, inline(points), "negatives_total", "positives_total")
        .withColumn("fpr", try_divide("false_positives", "negatives_total"))
        .withColumn("tpr", try_divide("true_positives", "positives_total"))
        .drop("negatives_total", "positives_total", GLOBAL_GROUP_COLUMN)
    )


def approx_roc_curve(
    predictions: DataFrame, by: Sequence[str], steps: int = 100
) -> DataFrame:
    """Estimate the AUC and the ``tpr`` at ``steps + 1`` evenly spaced false positive rates, in a single pass.

    Each class's scores are summarized as ten quantiles per step using a mergeable sketch, and the exact curve is
    computed over those quantiles. The error in both rates is under a tenth of a step, regardless of score scale.
    Groups missing either class produce no rows.
    """
    num_quantiles = steps * _QUANTILES_PER_STEP
    quantile_levels = array_literal(
        (i + 0.5) / num_quantiles for i in range(num_quantiles)
    )
    label = col("label")
    positives = col("positives")
    negatives = col("negatives")
    quantile_counts_df = (
        predictions.filter(is_finite("score") & label.isin(0, 1))
        .groupBy(*by, label)
        .agg(
            percentile_approx("score", quantile_levels, 4 * num_quantiles).alias(
                "scores"
            )
        )
        .select(*by, label, explode("scores").alias("score"))
        .repartition(*by)
        .groupBy(*by, "score")
        .agg(
            count_if(label == 1).alias("positives"),
            count_if(label == 0).alias("negatives"),
        )
    )

    group_window = Window.partitionBy(*by)
    score_desc_window = group_window.orderBy(desc("score"))
    left, bottom = col("left"), col("bottom")
    segments_df = (
        quantile_counts_df.withColumn(
            "left", F.sum(negatives).over(score_desc_window) - negatives
        )
        .withColumn("bottom", F.sum(positives).over(score_desc_window) - positives)
        .withColumn(
            "roc_auc",
            F.sum(negatives * (bottom + positives / 2)).over(group_window)
            / num_quantiles**2,
        )
        .withColumn("has_positives", F.max(positives).over(group_window) > 0)
        .filter(col("has_positives") & (negatives > 0))
    )

    # Each segment interpolates the points in [left, right). Only the last segment includes its right endpoint.
    point_no = col("point_no")
    right = left + negatives
    first_point = ceil(left / _QUANTILES_PER_STEP)
    last_point = when(right == num_quantiles, steps).otherwise(
        ceil(right / _QUANTILES_PER_STEP) - 1
    )
    interpolated_tp = (
        bottom + positives * (point_no * _QUANTILES_PER_STEP - left) / negatives
    )
    tpr = when(point_no == steps, 1.0).otherwise(interpolated_tp / num_quantiles)
    return (
        segments_df.filter(first_point <= last_point)
        .withColumn(
            "point_no", explode(sequence(first_point, last_point).cast("array<int>"))
        )
        .select(
            *by, point_no, (point_no / steps).alias("fpr"), tpr.alias("tpr"), "roc_auc"
        )
    )
