"""Test linear and tree models against reference solutions, on held-out data, and after saving and loading."""

import math
import pickle
import time
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark import RDD

from classwright.datasets import applicants
from classwright.datasets.saved_models import AVERAGED_MODELS, TREE_NODES
from classwright.models.partial_sums import (
    CHUNK_SCHEMA,
    MemoryBudget,
    sum_histograms,
    sum_vectors,
    split_into_chunks,
)
from classwright.models.trees import BroadcastTrees, score_with_trees, split_gains
from classwright.plans import credit_training
from classwright.plans.common_sql import APPLICATIONS
from classwright.session import run_concurrently, create_local_df
from tests.helpers import pairwise_roc_auc, assert_same_rows, run_sql, to_pandas

FEATURE_NAMES = ("strong", "coarse", "noise", "constant")
RNG = np.random.default_rng(8)
FEATURE_MATRIX = np.column_stack(
    [RNG.normal(size=600), RNG.integers(0, 3, 600), RNG.random(600), np.ones(600)]
)
FEATURE_MATRIX[:200] = FEATURE_MATRIX[0]
LABELS = (
    FEATURE_MATRIX[:, 0] + 0.5 * (FEATURE_MATRIX[:, 1] == 1) + RNG.normal(0, 0.3, 600)
    > 0
).astype(int)


@pytest.fixture(scope="module")
def frame(spark):
    rows = zip(range(600), LABELS, FEATURE_MATRIX, strict=True)
    return create_local_df(spark, rows, "id long, label int, features array<double>")


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def predict_leaf_nodes(tree):
    """Return the leaf node for each row of FEATURE_MATRIX, given a tree as a table indexed by node number."""

    def find_leaf(row, node=1):
        feature = tree.feature[node]
        return (
            node
            if feature is None
            else find_leaf(
                row,
                2 * node + (row[FEATURE_NAMES.index(feature)] > tree.threshold[node]),
            )
        )

    return np.array([find_leaf(row) for row in FEATURE_MATRIX])


def fit_reference_logistic_regression(data_dir):
    """Fit L2-regularised logistic regression by Newton's method; return weights and unlabelled applications' scores."""
    applications = run_sql(
        data_dir,
        f"SELECT * FROM {APPLICATIONS} WHERE is_complete ORDER BY application_id",
    ).to_pandas()
    features = np.stack(applications.features)
    is_labelled = applications.is_labelled.to_numpy()
    design_matrix = np.column_stack(
        [
            (features - features[is_labelled].mean(axis=0))
            / features[is_labelled].std(axis=0),
            np.ones(len(features)),
        ]
    )
    weights = np.zeros(22)
    penalty = np.diag([1.0] * 21 + [0.0])
    x = design_matrix[is_labelled]
    for _ in range(30):
        p = sigmoid(x @ weights)
        gradient = (
            x.T @ (p - applications.creditworthy[is_labelled].to_numpy())
            + penalty @ weights
        )
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, gradient)
    return dict(
        zip([*applicants.FEATURES, "intercept"], weights, strict=True)
    ), sigmoid(design_matrix[~is_labelled] @ weights)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_logistic_coefficients_match_reference_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    coefficients = to_pandas(
        credit_training.logistic_coefficients(spark, data_dir)
    ).set_index("term")
    assert coefficients.weight.to_dict() == pytest.approx(
        fit_reference_logistic_regression(data_dir)[0], abs=0.002
    )
    np.testing.assert_allclose(coefficients.odds_ratio, np.exp(coefficients.weight))


def test_reloaded_model_scores_unlabelled_applications(spark, small_dir):
    scored = to_pandas(
        credit_training.model_save_and_score(spark, small_dir), "application_id"
    )
    assert scored.score.equals(scored.score_before_save)
    np.testing.assert_allclose(
        scored.score, fit_reference_logistic_regression(small_dir)[1], atol=0.002
    )


@pytest.mark.parametrize("max_bytes", [2**30, 1])
def test_sum_vectors_aggregates_on_driver_or_executors(spark, max_bytes):
    def generate_vector_chunks(batches):
        for batch in batches:
            yield from (
                split_into_chunks(source_id, np.arange(70_000) * source_id)
                for source_id in batch["id"].to_pylist()
            )

    total = sum_vectors(
        spark.range(70).mapInArrow(generate_vector_chunks, CHUNK_SCHEMA),
        70,
        70_000,
        np.int64,
        max_bytes,
    )
    np.testing.assert_array_equal(total, np.arange(70_000) * sum(range(70)))


@pytest.mark.parametrize("max_bytes", [2**30, 240])
def test_sum_histograms_aggregates_on_driver_or_executors(spark, max_bytes):
    blocks_rdd = spark.sparkContext.parallelize(range(30), 12)
    total = sum_histograms(
        blocks_rdd, lambda partition: [np.arange(10) * sum(partition)], 80, max_bytes
    )
    np.testing.assert_array_equal(total, np.arange(10) * sum(range(30)))


def test_trees_exceeding_broadcast_limit_are_applied_in_batches(spark, awkward_dir):
    applications_df = applicants.load_training_applications(
        spark, awkward_dir
    ).withColumnRenamed("creditworthy", "label")
    nodes_df = TREE_NODES.read(spark, awkward_dir)
    feature_names = applicants.FEATURES
    compute_scores = partial(
        score_with_trees,
        applications_df,
        ["application_id"],
        nodes_df,
        feature_names,
        AVERAGED_MODELS,
    )
    for apply_trees in (
        compute_scores,
        partial(split_gains, applications_df, nodes_df, feature_names),
    ):
        assert_same_rows(
            apply_trees(max_nodes=30_000).toArrow(), apply_trees().toArrow()
        )


def test_rejects_malformed_trees(spark, tiny_dir):
    nodes_df = TREE_NODES.read(spark, tiny_dir)
    with pytest.raises(ValueError, match="lacks a child"):
        BroadcastTrees.from_frame(nodes_df.where("node_no <> 3"), applicants.FEATURES)
    with pytest.raises(ValueError, match="unknown feature"):
        BroadcastTrees.from_frame(nodes_df, FEATURE_NAMES)


@pytest.mark.slow
@pytest.mark.parametrize(
    ("query", "floor"),
    [
        (credit_training.logistic_regression, 0.89),
        (credit_training.decision_tree, 0.78),
        (credit_training.random_forest, 0.91),
        (credit_training.newton_boosting, 0.91),
        (credit_training.gradient_boosting, 0.91),
    ],
)
def test_credit_models_meet_minimum_auc_on_test_split(spark, small_dir, query, floor):
    scored = to_pandas(query(spark, small_dir))
    test_split = scored[scored.split == "test"]
    assert (
        len(scored)
        == run_sql(
            small_dir, f"SELECT 1 FROM {APPLICATIONS} WHERE is_complete AND is_labelled"
        ).num_rows
    )
    assert len(test_split) == math.ceil(len(scored) / 5)
    assert (
        scored.score.between(0, 1).all()
        and (scored.prediction == (scored.score > 0.5)).all()
    )
    assert pairwise_roc_auc(test_split.creditworthy, test_split.score) >= floor


def test_credit_score_and_debt_to_income_are_among_top_features(spark, small_dir):
    top_features = to_pandas(
        credit_training.trained_top_features(spark, small_dir), "place"
    )
    assert (
        top_features.place.tolist() == list(range(1, 16))
        and top_features.importance.is_monotonic_decreasing
    )
    assert {"credit_score", "debt_to_income"} <= set(top_features.feature[:4])


@pytest.mark.slow
def test_credit_score_has_highest_gain_in_boosting(spark, tiny_dir):
    top_features = to_pandas(
        credit_training.boosted_top_features(spark, tiny_dir), "place"
    )
    assert (
        top_features.feature.nunique() == 15
        and top_features.importance.is_monotonic_decreasing
        and top_features.importance.sum() <= 1
    )
    assert top_features.feature[0] == "credit_score"


def test_memory_budget_limits_concurrent_reservations_and_runs_oversized_ones_exclusively(
    spark,
):
    budget = MemoryBudget(100)
    active_reservations = []
    snapshots = []

    def simulate_collect(size):
        with budget.reserve(size):
            active_reservations.append(size)
            time.sleep(0.02)
            snapshots.append(sorted(active_reservations))
            active_reservations.remove(size)

    run_concurrently(
        spark, [partial(simulate_collect, size) for size in [40] * 8 + [500]]
    )
    assert (
        [40, 40] in snapshots
        and [500] in snapshots
        and all(sum(sizes) <= 100 or sizes == [500] for sizes in snapshots)
    )


@pytest.fixture
def collected_bytes(monkeypatch):
    """Record the pickled size in bytes of each RDD.collect result."""
    original_collect, sizes = RDD.collect, []

    def collect_and_record_size(rdd):
        results = original_collect(rdd)
        sizes.append(len(pickle.dumps(results)))
        return results

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


@pytest.mark.parametrize(("tasks", "arrays"), [(3, 1), (12, 1), (70, 2)])
def test_histograms_are_merged_and_compressed_before_collect(
    spark, collected_bytes, tasks, arrays
):
    histogram = np.random.default_rng(1).integers(-(2**20), 2**20, (2, 21, 8, 64))
    blocks_rdd = spark.sparkContext.parallelize(range(tasks), tasks)
    total = sum_histograms(
        blocks_rdd, lambda partition: [histogram + sum(partition)], histogram.nbytes
    )
    np.testing.assert_array_equal(total, tasks * histogram + sum(range(tasks)))
    assert sum(collected_bytes) < arrays * 0.7 * histogram.nbytes
