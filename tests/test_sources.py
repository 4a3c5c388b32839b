"""Tests for CSV I/O, run directories, keyed table upserts and the shared checkpoint directory."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from classwright.session import create_local_df, get_checkpoint_dir, spread
from classwright.sources.bucketed import get_or_create_bucketed_copy
from classwright.sources.csv import read_csv, write_csv
from classwright.sources.folders import VersionedDirectory, scratch_folder
from classwright.sources.keyed_table import KeyedTable
from classwright.sources.runs import get_latest_run, new_run
from classwright.sources.tables import SchemaMismatchError, Table
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.helpers import get_executed_plan

ROWS = "k long, version long, payload string"


def make_keyed_table(spark, path):
    return KeyedTable(spark, str(path), ROWS, ["k"], ["version"], max_parts=3)


def test_csv_round_trip(spark, tmp_path):
    numbers = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 5e-324]
    texts = [*EDGE_CASE_STRINGS, "\n", "\r\n", "﻿mark", "nul\0", " ", "x" * 100_000]
    rows = [
        (row_id, numbers[row_id % 6], text, text) for row_id, text in enumerate(texts)
    ]
    schema = "id long, x double, first string, last string"
    write_csv(create_local_df(spark, rows, schema), str(tmp_path / "export"))
    expected = [
        (row_id, x, first or None, last or None) for row_id, x, first, last in rows
    ]
    actual = sorted(
        map(tuple, read_csv(spark, str(tmp_path / "export"), schema).collect())
    )
    assert list(map(repr, actual)) == list(map(repr, expected))


def test_check_schema_reports_type_mismatches_and_missing_columns(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "t.parquet"))
    Table("t", "id bigint").check_schema(spark, str(tmp_path))
    with pytest.raises(
        SchemaMismatchError,
        match="id should be int but is bigint; age should be int but is missing",
    ):
        Table("t", "id int, age int").check_schema(spark, str(tmp_path))


def test_failed_run_does_not_replace_last_successful_run(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_latest_run(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("kept")
    for n_rows in (1, 2):
        with new_run(spark, "job", str(tmp_path)) as run:
            run.write(numbers=spark.range(n_rows))
    with pytest.raises(KeyboardInterrupt), new_run(spark, "job", str(tmp_path)) as run:
        run.write(numbers=spark.range(3))
        raise KeyboardInterrupt
    assert get_latest_run(spark, str(tmp_path)).read("numbers").count() == 2
    assert len(list(tmp_path.iterdir())) == 4


def test_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    assert make_keyed_table(spark, tmp_path).read().count() == 0
    batches = [
        [(1, None, "stored"), (2, 5, "new")],
        [(2, 4, "late")],
        [(1, 1, None), (3, 1, "c"), (3, 1, "c")],
        [],
    ]
    for rows in batches + batches[:2]:
        make_keyed_table(spark, tmp_path).upsert(create_local_df(spark, rows, ROWS))
    table = make_keyed_table(spark, tmp_path)
    assert sorted(table.read().collect()) == [(1, 1, None), (2, 5, "new"), (3, 1, "c")]
    assert table.read(matching=create_local_df(spark, [(2,)], "k long")).collect() == [
        (2, 5, "new")
    ]
    assert (
        len(table.read(matching=create_local_df(spark, [(2,)], "k long")).inputFiles())
        <= 3
    )


def test_small_upserts_do_not_scan_or_rewrite_unaffected_files(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.upsert(
        spark.range(40_000).selectExpr(
            "id AS k", "0 AS version", "md5(string(id)) AS payload"
        )
    )
    original_files = set(table.read().inputFiles())
    for version in range(1, 8):
        table.upsert(create_local_df(spark, [(5, version, "changed")], ROWS))
    added_files = set(table.read().inputFiles()) - original_files
    assert original_files <= set(table.read().inputFiles()) and len(added_files) <= 2
    assert (
        len(
            {
                file.parent.name
                for file in tmp_path.glob("0000000[2-8]-upsert/*/*/*.parquet")
            }
        )
        == 1
    )

    pruned_df = table.read(matching=create_local_df(spark, [(5,)], "k long"))
    assert pruned_df.collect() == [(5, 7, "changed")] and table.read().count() == 40_000
    assert len(set(pruned_df.inputFiles()) & original_files) == 1 < len(original_files)
    assert table.read(matching=create_local_df(spark, [], "k long")).count() == 0


def test_bucketed_copy_is_reused_and_not_shuffled_in_joins(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    path = str(tmp_path / "it's here")
    tables_before = spark.catalog.listTables()
    for n_rows, fingerprint, expected_count in [
        (1000, "first", 1000),
        (0, "first", 1000),
        (500, "second", 500),
    ]:
        bucketed_df = get_or_create_bucketed_copy(
            spark.range(n_rows), "id", path, fingerprint
        )
        plan = get_executed_plan(spark.range(0, 10, 1, 2).join(bucketed_df, "id"))
        assert (
            bucketed_df.count() == expected_count
            and plan.count("Exchange") == 1
            and "Bucketed: true" in plan
        )
    assert spark.catalog.listTables() == tables_before


def test_failed_upsert_is_not_visible_to_readers(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.upsert(create_local_df(spark, [(1, 1, "a")], ROWS))
    payload = when(col("id") == 7, raise_error("lost")).otherwise("b")
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(
            spark.range(8).withColumns(
                {"k": col("id"), "version": lit(2), "payload": payload}
            )
        )
    assert table.read().collect() == [(1, 1, "a")]
    table.upsert(create_local_df(spark, [(1, 3, "c")], ROWS))
    assert table.read().collect() == [(1, 3, "c")]


def test_cleanup_only_removes_directories_created_by_same_writer(spark, tmp_path):
    first_writer = VersionedDirectory(spark, str(tmp_path))
    second_writer = VersionedDirectory(spark, str(tmp_path))
    for writer in (first_writer, second_writer, second_writer):
        with writer.new("epoch"):
            pass
    second_writer.discard_own_superseded()
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "00000001-epoch",
        "00000003-epoch",
    ]

    with scratch_folder(spark) as scratch_dir:
        spark.range(1).write.parquet(scratch_dir)
    assert not Path(scratch_dir).exists() and Path(scratch_dir).parent == Path(
        get_checkpoint_dir(spark)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)


def test_spread_repartitions_only_small_inputs(spark):
    small_df = spark.range(0, 100, 1, 1)
    large_df = spark.range(10**12)
    assert (
        spread(small_df, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert spread(large_df, "id") is large_df
