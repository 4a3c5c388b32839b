"""Test source mixing: hand-computed targets, optimal sampling rates and dependent rounding."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from classwright.llm import mixing, queries
from classwright.llm.mixing import MixConfig, allocate_capped_shares, dependent_round
from classwright.session import create_local_df
from tests.helpers import to_pandas
from tests.llm.corpus import (
    bag,
    documents,
    make_edge_case_rows,
    stored,
    with_colliding_columns,
    words,
)

SIZES = np.random.default_rng(12).lognormal(3, 1.2, 900).astype(int)
ROWS = [
    (key, "w " * size, ["hot", "hot", "down", "up", "full", None][key % 6])
    for key, size in enumerate(SIZES)
]
WEIGHTS = {"hot": 1.0, "down": 1.0, "up": 6.0, "full": 50.0}


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    assert allocate_capped_shares(
        100, np.array([1.0, 2, 3, 4]), np.array([99.0, 99, 35, 5])
    ).tolist() == [20, 40, 35, 5]
    assert allocate_capped_shares(
        100, np.array([1.0, 0, 1]), np.array([10.0, 99, 0])
    ).tolist() == [10, 0, 0]
    with pytest.raises(ValueError, match="not negative"):
        allocate_capped_shares(1, np.array([-1.0]), np.array([1.0]))


def test_weights_rotate_in_code_point_order_with_null_last():
    weights = queries.rotating_weights([None, "😀", "b", "\uffff", "B"])
    assert weights == {"B": 1, "b": 2, "\uffff": 3, "😀": 1, None: 2}


def test_query_meets_every_source_target(spark, small_dir):
    mix = to_pandas(queries.source_mix(spark, small_dir), "doc_id")
    rows = sorted(stored(small_dir, "documents", "doc_id", "text"))
    assert mix["size"].tolist() == [len(words(text)) for _, text in rows]
    source_stats = mix.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    weights = np.resize([1, 2, 3], len(source_stats))
    np.testing.assert_allclose(
        source_stats.target, weights / weights.sum() * mix["size"].sum()
    )
    np.testing.assert_allclose(source_stats.taken, source_stats.target, rtol=0.01)
    assert (
        source_stats["size"].equals(source_stats.source_size)
        and (mix.taken <= 3 * mix["size"]).all()
    )


@pytest.mark.parametrize("power", [1.0, 0.0])
def test_rates_are_capped_exponential_tilts_that_meet_targets(
    spark, monkeypatch, power
):
    monkeypatch.setattr(mixing, "_ROUNDING_BLOCK_ROWS", 100)
    plan = to_pandas(
        MixConfig(WEIGHTS, size_power=power)
        .plan(documents(spark, ROWS))
        .where("size > 0")
        .fillna("none")
    )
    assert set(plan[plan.source == "full"].copies) == {3} and set(
        plan[plan.source == "none"].copies
    ) == {0}
    assert plan.copies.between(np.floor(plan.rate), np.ceil(plan.rate)).all()
    for source in ("hot", "down", "up"):
        source_plan = plan[plan.source == source]
        tilt = (
            np.log(source_plan.rate[source_plan["size"].idxmin()])
            / source_plan["size"].min() ** power
        )
        np.testing.assert_allclose(
            source_plan.rate,
            np.minimum(np.exp(tilt * source_plan["size"] ** power), 3),
            rtol=1e-9,
        )
        assert source_plan.rate @ source_plan["size"] == pytest.approx(
            source_plan.target.max(), rel=1e-5
        )
        assert source_plan.copies @ source_plan["size"] == pytest.approx(
            source_plan.target.max(), abs=6
        )


def test_rates_match_per_source_bisection(spark):
    plan = to_pandas(MixConfig(WEIGHTS).plan(documents(spark, ROWS)), "doc_id")
    for source in ("hot", "down", "up"):
        sizes = SIZES[[name == source for *_, name in ROWS]]
        source_plan = plan[plan.source == source]
        low, high = -1.0, 1.0
        for _ in range(80):
            rates = np.exp(np.minimum((mid := (low + high) / 2) * sizes, np.log(3)))
            low, high = (
                (mid, high) if rates @ sizes < source_plan.target.max() else (low, mid)
            )
        np.testing.assert_allclose(source_plan.rate, rates, rtol=1e-4, atol=1e-9)


def test_rounding_preserves_total_and_matches_rates_on_average():
    rng = np.random.default_rng(13)
    sizes = np.sort(SIZES[:200])[::-1]
    rates = rng.uniform(0, 3, 200)
    draws = np.array(
        [dependent_round(rates, sizes, rng.random(200)) for _ in range(400)]
    )
    assert np.abs((draws - rates) @ sizes).max() <= 2
    assert np.abs(draws.mean(axis=0) - rates)[:120].max() < 0.1


def test_plan_is_independent_of_row_order_and_partitioning(spark):
    shuffled_df = documents(spark, ROWS[::-1]).repartition(7)
    assert bag(MixConfig(WEIGHTS).plan(documents(spark, ROWS))) == bag(
        MixConfig(WEIGHTS).plan(shuffled_df)
    )


def test_edge_case_rows_are_replicated_as_planned(spark):
    rows = (
        make_edge_case_rows()
        + [(20, "a row that is repeated", "c")] * 40
        + [(21, "", "only empty")]
    )
    docs = with_colliding_columns(documents(spark, rows))
    config = MixConfig(queries.rotating_weights, share=0.01)
    plan = to_pandas(config.plan(docs).fillna("none"))
    mixed_df = config.apply(docs)
    assert len(plan) == len(rows) and set(plan[plan["size"] == 0].copies) == {1}
    duplicates = plan[plan.source == "c"]
    assert (
        abs(5 * duplicates.copies.sum() - duplicates.target.max()) < 5
        and np.ptp(duplicates.copies) <= 1
    )

    assert mixed_df.columns == docs.columns
    sampled_counts = Counter(
        (row.source or "none", len(words(row.text))) for row in mixed_df.collect()
    )
    assert sampled_counts == +Counter(
        plan.groupby(["source", "size"]).copies.sum().to_dict()
    )


def test_handles_empty_input_and_rejects_too_many_sources(spark, monkeypatch):
    assert (
        MixConfig(WEIGHTS).plan(documents(spark, [])).count()
        == MixConfig(WEIGHTS).apply(documents(spark, [])).count()
        == 0
    )
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="2 sources at most"):
        MixConfig(WEIGHTS).plan(documents(spark, ROWS))


def test_distinguishes_null_source_from_null_text(spark):
    rows = [(7, "web", None), (7, None, "web")]
    assert bag(
        MixConfig({None: 1.0}).apply(documents(spark, rows)), "doc_id", "text", "source"
    ) == Counter(rows)


def test_heavily_duplicated_row_is_spread_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    duplicates_df = spark.range(30_000).selectExpr(
        "cast(NULL AS long) AS doc_id", "'the same row' AS text", "'hot' AS source"
    )
    docs = duplicates_df.union(
        spark.range(2000).selectExpr("id", "repeat('w ', 30)", "'up'")
    )
    mixed = to_pandas(
        MixConfig({"hot": 2.0, "up": 1.0})
        .apply(docs)
        .withColumn("task", spark_partition_id())
    )
    assert mixed.source.value_counts().to_dict() == {"hot": 33_333, "up": 1667}
    assert mixed.task.value_counts().max() < 33_333 / 3


def test_rows_differing_only_in_extra_columns_keep_their_values(spark):
    extra_values = [
        (None, ["a, b"]),
        ("null", ["a, b"]),
        (None, ["a", "b"]),
        (None, [None]),
        (None, ["null"]),
        (None, None),
    ]
    schema = "doc_id long, text string, source string, note string, tags array<string>"
    docs = create_local_df(
        spark, [(1, "one text", "web", *values) for values in extra_values * 2], schema
    )
    mixed = (
        MixConfig({"web": 1.0}, share=3.0).apply(docs).select("note", "tags").collect()
    )
    assert Counter(str(tuple(row)) for row in mixed) == Counter(
        map(str, extra_values * 6)
    )
