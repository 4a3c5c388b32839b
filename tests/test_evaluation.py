"""Test evaluation metrics and ROC curves against hand-computed cases and MLlib's evaluator."""

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, exp

from classwright.operators import binary, multiclass
from classwright.plans import credit_evaluation, credit_evaluation_sql
from classwright.session import create_local_df
from tests.helpers import pairwise_roc_auc, run_sql, to_pandas


@pytest.fixture(scope="module")
def six_scores(spark):
    rows = zip([1, 1, 0, 1, 0, 0], [0.9, 0.8, 0.8, 0.4, 0.3, 0.1], strict=True)
    return binary.count_by_score(
        create_local_df(spark, rows, "label int, score double")
    )


@pytest.fixture(scope="module")
def six_counts(spark):
    rows = zip([0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 1, 1], strict=True)
    return multiclass.confusion_counts(
        create_local_df(spark, rows, "label int, prediction int")
    )


def test_binary_metrics_and_roc_auc(six_scores):
    assert binary.evaluate_scores(six_scores).select(
        *binary.METRICS
    ).first() == pytest.approx([2 / 3] * 4 + [5 / 6])


def test_roc_curve_drops_collinear_points(six_scores):
    points = (
        binary.roc_curve(six_scores)
        .select("false_positives", "true_positives", "threshold")
        .collect()
    )
    assert sorted(points) == [
        (0, 0, None),
        (0, 1, 0.9),
        (1, 2, 0.8),
        (1, 3, 0.4),
        (3, 3, 0.1),
    ]


def test_roc_auc_matches_pairwise_and_mllib_under_monotonic_transform(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 2000)
    scores = np.round(labels + rng.normal(size=2000), 2)
    scores_df = create_local_df(
        spark, zip(labels, scores, strict=True), "label int, score double"
    )
    expected = pytest.approx(pairwise_roc_auc(labels, scores), abs=1e-12)
    assert (
        BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
            scores_df
        )
        == expected
    )
    for score_expr in (col("score"), exp(col("score") * 50)):
        assert (
            binary.evaluate_scores(
                binary.count_by_score(scores_df.withColumn("score", score_expr))
            )
            .first()
            .roc_auc
            == expected
        )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_approximate_roc_curves_are_close_to_exact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    approx_curves = to_pandas(
        credit_evaluation.roc_curve_approx(spark, data_dir), "model_id", "point_no"
    )
    exact_curves = (
        run_sql(data_dir, credit_evaluation_sql.ROC_CURVES)
        .to_pandas()
        .sort_values(["fpr", "tpr"])
    )
    exact_aucs = (
        run_sql(data_dir, credit_evaluation_sql.ROC_AUC)
        .to_pandas()
        .set_index("model_id")
        .roc_auc.dropna()
    )
    assert set(approx_curves.model_id) == set(exact_aucs.index)
    for model_id, approx_curve in approx_curves.groupby("model_id"):
        assert approx_curve.fpr.tolist() == [point / 100 for point in range(101)]
        assert (
            approx_curve.tpr.is_monotonic_increasing
            and approx_curve.tpr.min() >= 0
            and approx_curve.tpr.iloc[-1] == 1
        )
        assert (approx_curve.roc_auc - exact_aucs[model_id]).abs().max() < 0.002
        # A ROC curve intersects each line fpr + tpr = c exactly once, so compare each point with that intersection.
        exact_curve = exact_curves[exact_curves.model_id == model_id]
        expected_tpr = np.interp(
            approx_curve.fpr + approx_curve.tpr,
            exact_curve.fpr + exact_curve.tpr,
            exact_curve.tpr,
        )
        assert (approx_curve.tpr - expected_tpr).abs().max() < 0.001


def test_confusion_matrix_includes_zero_counts(six_counts):
    matrix = to_pandas(multiclass.confusion_matrix(six_counts), "label", "prediction")
    assert matrix.n.tolist() == [2, 1, 0, 0, 2, 0, 0, 1, 0]


def test_classification_report_and_averages(six_counts):
    report = {
        row.label: row for row in multiclass.classification_report(six_counts).collect()
    }
    assert report["2"][1:] == (0, 0, 0, 1)
    assert report["accuracy"][1:] == pytest.approx((2 / 3, 2 / 3, 2 / 3, 6))
    assert (report["macro avg"].f1, report["weighted avg"].f1) == pytest.approx(
        (0.488889, 0.622222)
    )
    assert multiclass.overall_metrics(six_counts).first() == pytest.approx(
        (6, 2 / 3, 0.622222)
    )
    assert to_pandas(
        multiclass.per_class_accuracy(six_counts), "label"
    ).class_accuracy.tolist() == [2 / 3, 1, 0]


def test_loss_is_finite_when_true_class_has_zero_probability(spark):
    predictions_df = create_local_df(
        spark,
        [(0, [0.5, 0.5]), (0, [0.0, 1.0])],
        "label int, probabilities array<double>",
    )
    assert multiclass.loss_and_accuracy(predictions_df).first() == pytest.approx(
        (2, -math.log(0.5 * 1e-7) / 2, 0.5)
    )
