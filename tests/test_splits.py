"""Test that dataset splits have exact sizes, keep groups together and are independent of partitioning."""

import math

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, when

from classwright.operators.ranks import MAX_CLASSES
from classwright.operators.splits import (
    allocate_split_sizes,
    grouped_split,
    stratified_folds,
    stratified_split,
)
from classwright.plans import sampling
from classwright.plans.common_sql import APPLICATIONS, IMAGES
from tests.helpers import get_executed_plan, run_sql, to_pandas

HOLDOUT_FRACTIONS = {"test": 0.15, "val": 0.12}


def count_labels_by_split(pdf, label_col):
    return {
        split: split_pdf[label_col].value_counts().to_dict()
        for split, split_pdf in pdf.groupby("split")
    }


def test_allocation_uses_largest_remainder_and_breaks_ties_by_lowest_label():
    assert allocate_split_sizes({0: 7, 1: 3}, {"test": 0.2}) == {
        "test": {0: 1, 1: 1},
        "train": {0: 6, 1: 2},
    }
    assert allocate_split_sizes({1: 2, 0: 2}, {"test": 0.2}) == {
        "test": {0: 0, 1: 1},
        "train": {0: 2, 1: 1},
    }


@pytest.mark.parametrize(
    ("rows", "holdouts", "sizes"),
    [
        (7188, HOLDOUT_FRACTIONS, [1079, 734, 5375]),
        (960, {"test": 0.2, "val": 0.15}, [192, 116, 652]),
        (100, {"test": 0.07}, [7, 93]),
    ],
)
def test_holdout_sizes_round_up_without_floating_point_error(rows, holdouts, sizes):
    assert [
        class_sizes[0]
        for class_sizes in allocate_split_sizes({0: rows}, holdouts).values()
    ] == sizes


@hypothesis_settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 10**13), min_size=1, max_size=12), st.integers(0, 100))
def test_class_allocation_is_proportional_within_one_row(counts, percent):
    total = sum(counts)
    sizes = allocate_split_sizes(dict(enumerate(counts)), {"test": percent / 100})
    holdout_size = sum(sizes["test"].values())
    assert holdout_size == -(-total * percent // 100)
    for label, count in enumerate(counts):
        assert sizes["test"][label] + sizes["train"][label] == count
        assert abs(sizes["test"][label] * total - count * holdout_size) < max(total, 1)


def test_stratified_split_of_large_class_is_exact_without_shuffle(spark):
    df = spark.range(1_000_000).withColumn(
        "label", when(col("id") < 3, "rare").otherwise("common")
    )
    result = stratified_split(df, ["id"], "label", HOLDOUT_FRACTIONS)
    assert result.sizes == allocate_split_sizes(
        {"common": 999_997, "rare": 3}, HOLDOUT_FRACTIONS
    )
    for split, label, count in result.rows.groupBy("split", "label").count().collect():
        assert count == result.sizes[split][label]
    assert "Exchange" not in get_executed_plan(result.rows.where("id < 10"))


def test_grouped_split_keeps_skewed_group_in_one_split(spark):
    df = spark.range(30_000).withColumn(
        "g", when(col("id") < 10_000, -1).otherwise(col("id") % 40)
    )
    for holdouts in (HOLDOUT_FRACTIONS, {"test": 0.3, "val": 0.45}):
        pdf = to_pandas(grouped_split(df, ["g"], holdouts))
        assert pdf.groupby("g").split.nunique().max() == 1
        assert abs((pdf.split == "test").sum() - holdouts["test"] * 30_000) <= 10_000


@pytest.mark.parametrize("label", ["nullif(id % 2, 0)", "id"])
def test_rejects_null_labels_and_too_many_classes(spark, label):
    df = spark.range(MAX_CLASSES + 1).withColumn("label", expr(label))
    with pytest.raises(ValueError, match="non-null labels"):
        stratified_split(df, ["id"], "label", HOLDOUT_FRACTIONS)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_application_split_is_stratified_80_20(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = to_pandas(sampling.stratified_split(spark, data_dir), "application_id")
    labelled = run_sql(
        data_dir,
        f"SELECT application_id FROM {APPLICATIONS} WHERE is_labelled ORDER BY 1",
    )
    assert pdf.application_id.tolist() == labelled[0].to_pylist()
    sizes = allocate_split_sizes(
        pdf.creditworthy.value_counts().to_dict(), {"test": 0.2}
    )
    assert count_labels_by_split(pdf, "creditworthy") == sizes
    assert pdf.class_train_rows.equals(pdf.creditworthy.map(sizes["train"]))
    assert abs(pdf.application_id.corr(pdf.split == "test")) < 5 / math.sqrt(len(pdf))


def test_image_train_val_test_split_is_stratified(spark, small_dir):
    pdf = to_pandas(sampling.train_val_test_split(spark, small_dir))
    sizes = allocate_split_sizes(pdf.digit.value_counts().to_dict(), HOLDOUT_FRACTIONS)
    assert count_labels_by_split(pdf, "digit") == sizes
    for split, class_sizes in sizes.items():
        assert pdf[f"class_{split}_rows"].equals(pdf.digit.map(class_sizes))


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_grouped_split_assigns_each_writer_to_one_split(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = to_pandas(sampling.grouped_split(spark, data_dir))
    assert (
        len(pdf)
        == run_sql(data_dir, f"SELECT 1 FROM {IMAGES} WHERE label IS NOT NULL").num_rows
    )
    assert pdf.groupby("writer_id").split.nunique().max() == 1
    for split, fraction in (("test", 0.15), ("val", 0.12 * 0.85)):
        assert (
            abs((pdf.split == split).sum() - fraction * len(pdf))
            <= pdf.writer_id.value_counts().max()
        )


@pytest.mark.parametrize("sizes", [(13, 4, 103), (2, 1, 0)])
def test_fold_sizes_differ_by_at_most_one_overall_and_per_class(spark, sizes):
    df = spark.range(sum(sizes)).selectExpr(
        "id", f"int(id >= {sizes[0]}) + int(id >= {sum(sizes[:2])}) AS label"
    )
    assignments = sorted(stratified_folds(df, ["id"], "label", 5).collect())
    for labels in ({0}, {1}, {2}, {0, 1, 2}):
        counts = [
            sum(row.fold == fold and row.label in labels for row in assignments)
            for fold in range(1, 6)
        ]
        assert max(counts) - min(counts) <= 1 and sum(counts) == sum(
            sizes[label] for label in labels
        )
    assert (
        sorted(stratified_folds(df.repartition(3), ["id"], "label", 5).collect())
        == assignments
    )
