"""Test that physical query plans scale to large tables."""

import re

import pytest
from pyspark.sql.functions import col, lit, rand, when

from classwright.datasets import logs
from classwright.operators import groups
from classwright.plans import (
    credit_evaluation,
    credit_features,
    network_scoring,
    sampling,
    scorecard,
    tensor_preparation,
    training_logs,
)
from tests.helpers import assert_same_rows, copy_tables, get_executed_plan

SMALL_DATA_SKEW_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.mark.parametrize(
    "query",
    [
        credit_features.max_normalize,
        scorecard.credit_scorecard,
        scorecard.bernoulli_label,
        scorecard.scorecard_separation,
        tensor_preparation.image_normalize,
        sampling.grouped_split,
        credit_evaluation.roc_curve,
        credit_evaluation.roc_curve_approx,
        credit_evaluation.lender_roc_auc,
        training_logs.early_stopping,
        training_logs.reduce_lr_on_plateau,
        training_logs.best_val_accuracy,
    ],
)
def test_no_cross_join_global_window_forced_broadcast_or_python_udf(
    spark, settings, monkeypatch, tiny_dir, query
):
    """Disable both broadcast thresholds to check the plans that would be used for the largest tables."""
    monkeypatch.setattr(groups, "BROADCAST_ROWS", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(query(spark, tiny_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|BroadcastHashJoin|Python|InArrow", plan
    )
    assert not re.search(
        r"Window .*\n(.*(Sort|QueryStage|AQEShuffleRead).*\n)*.*SinglePartition", plan
    )


def test_deduplication_applies_window_group_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        get_executed_plan(logs.load_training_epochs(spark, tiny_dir)),
    )


def test_prediction_audit_scores_only_sampled_images(spark, tiny_dir):
    assert "FileScan" not in get_executed_plan(
        network_scoring.prediction_audit(spark, tiny_dir)
    )


def test_hot_application_id_triggers_aqe_skew_join(
    spark, settings, tmp_path, awkward_dir
):
    copy_tables(awkward_dir, tmp_path, "applicants")
    spark.range(0, 60_000, 1, 8).select(
        col("id").alias("prediction_id"),
        lit(101).cast("long").alias("model_id"),
        when(col("id") % 3 == 0, 1).otherwise(col("id") % 359).alias("application_id"),
        rand(1).alias("score"),
    ).write.parquet(str(tmp_path / "credit_predictions.parquet"))
    settings(SMALL_DATA_SKEW_CONF)
    assert "skew=true" in get_executed_plan(
        credit_evaluation.binary_metrics(spark, str(tmp_path))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 100, 7)) AS key", "1 AS _salt"
    )
    right_df = spark.range(60).selectExpr("id % 50 AS key", "id AS value")
    salted_df = groups.salted_join(left_df, right_df, ["key"], "id", how)
    assert_same_rows(salted_df.toArrow(), left_df.join(right_df, "key", how).toArrow())
