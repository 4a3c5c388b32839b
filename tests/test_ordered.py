"""Test running totals, quantiles, row numbering and per-group selection against brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import bround, col, lit, nullif, xxhash64

from classwright.operators import groups
from classwright.operators.groups import join_group_summary, broadcast_if_small
from classwright.operators.ordered import (
    RANGE_COLUMN,
    ValueCounts,
    exact_median,
    add_row_index,
    exact_quantiles,
)
from classwright.operators.selection import (
    top_n_per_group,
    get_latest_records,
    flag_best_per_group,
    sample_exact,
    add_rank,
)
from classwright.session import create_local_df
from tests.helpers import get_executed_plan, to_pandas


@pytest.fixture(scope="module")
def values():
    """Return values for a hot key with many ties and a dense cluster, a null key, and a single-row group."""
    rng = np.random.default_rng(1)
    hot_values = np.concatenate(
        [np.full(300, 2.0), 1 + rng.random(400) * 1e-9, rng.normal(size=301)]
    )
    return {
        "hot": hot_values,
        None: rng.integers(-5, 5, 50).astype(float),
        "single": np.array([7.0]),
    }


@pytest.fixture(scope="module")
def tally(spark, values):
    rows = [
        (group, value)
        for group, group_values in values.items()
        for value in group_values
    ]
    rows += [("hot", invalid_value) for invalid_value in (None, math.nan, math.inf)] + [
        ("unusable", None)
    ]
    return ValueCounts.of(
        create_local_df(spark, rows, "g string, x double"), ["g"], "x"
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals(tally, values, descending):
    rows = tally.running_totals(descending).collect()
    for group, group_values in values.items():
        counts = (
            pd.Series(group_values).value_counts().sort_index(ascending=not descending)
        )
        actual = sorted(
            (row for row in rows if row.g == group),
            key=lambda row: row.x,
            reverse=descending,
        )
        assert [row.n_running for row in actual] == counts.cumsum().tolist()
        assert [row.n_next for row in actual] == [*counts.tolist()[1:], None]
        assert {row.n_total for row in actual} == {len(group_values)}


def test_hot_key_is_split_into_small_ranges(tally):
    sizes = to_pandas(tally.rows.groupBy("g", RANGE_COLUMN).count())["count"]
    assert sizes.max() < sizes.sum() / 8


@pytest.mark.parametrize("few_values", [0, 10_000])
def test_quantiles(tally, values, few_values):
    levels = {"least": 0.0, "low": 0.1, "middle": 0.5, "high": 0.937, "most": 1.0}
    actual = {
        row.g: row for row in exact_quantiles(tally, levels, few_values).collect()
    }
    assert actual.keys() == values.keys()
    for group, data in values.items():
        assert actual[group].n == len(data)
        assert [actual[group][name] for name in levels] == pytest.approx(
            np.quantile(data, [*levels.values()]), rel=1e-14
        )


@pytest.mark.parametrize(
    ("numbers", "median"),
    [([1, 9, 2, 4, None], 3), ([5, 1, 5], 5), ([None], None), ([], None)],
)
def test_median(spark, numbers, median):
    assert exact_median(create_local_df(spark, zip(numbers), "x long"), "x") == median


def test_row_index_is_contiguous_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    indexed_pdf = to_pandas(
        add_row_index(
            spark.range(500).select(xxhash64("id").alias("x")), ["x"], "number"
        ),
        "x",
    )
    assert indexed_pdf.number.tolist() == list(range(500))


def test_latest_records_and_top_n_per_group(spark):
    df = create_local_df(
        spark, [(1, 5), (1, None), (1, 7), (None, 2)], "k int, version int"
    )
    assert set(get_latest_records(df, ["k"], ["version"]).collect()) == {
        (1, 7),
        (None, 2),
    }
    assert set(top_n_per_group(df, ["k"], ["version"], 2).collect()) == {
        (1, None, 1),
        (1, 5, 2),
        (None, 2, 1),
    }


def test_flag_best_breaks_ties_by_model_order_and_ignores_null_and_nan(spark):
    rows = [
        ("a", 1, 0.97996),
        ("a", 2, 0.98004),
        ("a", 0, math.nan),
        ("b", 3, None),
        (None, 4, 0.1),
    ]
    metrics_df = create_local_df(
        spark, rows, "g string, no int, auc double"
    ).withColumn("auc", bround("auc", 4))
    flags = {
        row.no: row.is_best
        for row in flag_best_per_group(metrics_df, ["g"], "auc", ["no"]).collect()
    }
    assert flags == {0: False, 1: True, 2: False, 3: False, 4: True}
    assert [
        row.no
        for row in flag_best_per_group(metrics_df, [], "auc", ["no"])
        .where("is_best")
        .collect()
    ] == [1]


def test_rank_ignores_floating_point_error(spark):
    df = create_local_df(
        spark,
        [(1, 0.9), (1, 0.9 + 1e-14), (1, 0.9 - 1e-10), (2, 0.1)],
        "g int, value double",
    )
    assert to_pandas(add_rank(df, ["g"], "value"), "value").place.tolist() == [
        1,
        3,
        1,
        1,
    ]


def test_sample_has_exact_size_and_is_deterministic_per_seed(spark):
    def sample_ids(n_rows, n_partitions, seed):
        return {
            row.id
            for row in sample_exact(
                spark.range(0, n_rows, 1, n_partitions), ["id"], 16, seed
            ).collect()
        }

    assert len(sample_ids(1000, 1, 1)) == 16
    assert sample_ids(1000, 1, 1) == sample_ids(1000, 5, 1) != sample_ids(1000, 5, 2)
    assert sample_ids(3, 2, 1) == {0, 1, 2}


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(5, True), (4, False)])
def test_summary_is_broadcast_only_within_row_limit(
    spark, settings, monkeypatch, max_rows, is_broadcast
):
    monkeypatch.setattr(groups, "BROADCAST_ROWS", max_rows)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100).withColumn("g", nullif(col("id") % 5, lit(0)))
    joined_df = join_group_summary(
        df, broadcast_if_small(df.groupBy("g").count()), ["g"]
    )
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
    assert to_pandas(joined_df)["count"].tolist() == [20] * 100
