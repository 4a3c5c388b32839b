"""Test that streaming results are independent of arrival order, micro-batch boundaries and crashes."""

from functools import partial

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from classwright.plans.ingest_sql import TYPED_LINES
from classwright.sources.keyed_table import KeyedTable
from classwright.streaming import (
    credit_streams,
    credit_streams_sql,
    network_streams,
    network_streams_sql,
)
from tests.awkward_tables import MODEL_TABLES
from tests.helpers import (
    assert_same_rows,
    copy_tables,
    append_table_file,
    run_sql,
    shuffle_and_split_table,
)

UPSERT_STREAMS = {
    credit_streams.stream_applicant_ingest: (
        "applicant_lines",
        credit_streams_sql.CURRENT_FORMS,
    ),
    credit_streams.stream_class_balance: (
        "applicants",
        credit_streams_sql.DAILY_CLASS_DISTRIBUTION,
    ),
    credit_streams.stream_binary_metrics: (
        "credit_predictions",
        credit_streams_sql.DAILY_BINARY_METRICS,
    ),
    network_streams.stream_early_stopping: (
        "training_epochs",
        network_streams_sql.CURRENT_STOPPING_DECISIONS,
    ),
}


@pytest.fixture
def inbox(tmp_path, awkward_dir):
    copy_tables(awkward_dir, tmp_path / "inbox", *MODEL_TABLES)
    return tmp_path / "inbox"


@pytest.mark.parametrize("stream", UPSERT_STREAMS, ids=lambda stream: stream.__name__)
def test_upsert_stream_recovers_from_crash_before_commit(
    spark, monkeypatch, tmp_path, inbox, awkward_dir, stream
):
    (table, sql), output_dir, original_upsert = (
        UPSERT_STREAMS[stream],
        str(tmp_path / "output"),
        KeyedTable.upsert,
    )
    if table == "credit_predictions":
        copy_tables(awkward_dir, inbox, "applicants")

    def upsert_then_crash(self, rows):
        original_upsert(self, rows)
        raise OSError("lost before the batch was committed")

    for batch_id, rows in enumerate(shuffle_and_split_table(awkward_dir, table, 3)):
        append_table_file(inbox, table, batch_id, rows)
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="lost before"
            ):
                patch.setattr(KeyedTable, "upsert", upsert_then_crash)
                stream(spark, str(inbox), output_dir)
        else:
            assert_same_rows(
                stream(spark, str(inbox), output_dir).toArrow(), run_sql(inbox, sql)
            )


def test_later_prediction_batches_do_not_rescan_applications(
    spark, monkeypatch, tmp_path, inbox, awkward_dir
):
    copy_tables(awkward_dir, inbox, "applicants")
    failing_df = credit_streams.credit_outcomes(spark, awkward_dir).filter(
        "assert_true(application_id IS NULL) IS NULL"
    )
    for batch_id, rows in enumerate(
        shuffle_and_split_table(awkward_dir, "credit_predictions", 2)
    ):
        append_table_file(inbox, "credit_predictions", batch_id, rows)
        metrics_df = credit_streams.stream_binary_metrics(
            spark, str(inbox), str(tmp_path / "output")
        )
        monkeypatch.setattr(credit_streams, "credit_outcomes", lambda *_: failing_df)
    assert_same_rows(
        metrics_df.toArrow(), run_sql(inbox, credit_streams_sql.DAILY_BINARY_METRICS)
    )


def test_credit_scoring_supports_model_split_across_broadcasts(
    spark, monkeypatch, awkward_dir
):
    monkeypatch.setattr(
        credit_streams,
        "in_portions",
        partial(credit_streams.in_portions, max_nodes=5000),
    )
    decisions_df = credit_streams.stream_credit_scoring(spark, awkward_dir)
    assert_same_rows(
        decisions_df.toArrow(),
        run_sql(awkward_dir, credit_streams_sql.CREDIT_DECISIONS),
    )


def test_credit_decisions_are_written_exactly_once_on_batch_replay(
    spark, tmp_path, inbox, awkward_dir
):
    output_dir = tmp_path / "output"
    for batch_id, rows in enumerate(
        shuffle_and_split_table(awkward_dir, "applicants", 3)
    ):
        append_table_file(inbox, "applicants", batch_id, rows)
        decisions_df = credit_streams.stream_credit_scoring(
            spark, str(inbox), str(output_dir)
        )
        if batch_id == 1:
            # Delete the commit log entry to simulate a crash just after the batch was written.
            for commit_file in ("1", ".1.crc"):
                (
                    output_dir / "checkpoints" / "decisions" / "commits" / commit_file
                ).unlink()
    assert_same_rows(
        decisions_df.toArrow(),
        run_sql(awkward_dir, credit_streams_sql.CREDIT_DECISIONS),
    )


def test_each_invalid_line_is_quarantined_once(spark, tmp_path, inbox, awkward_dir):
    for batch_id, rows in enumerate(
        shuffle_and_split_table(awkward_dir, "applicant_lines", 2)
    ):
        append_table_file(inbox, "applicant_lines", batch_id, rows)
        credit_streams.stream_applicant_ingest(
            spark, str(inbox), str(tmp_path / "output")
        )
    lines_sql = f"applicant_lines JOIN ({TYPED_LINES}) USING (line_id)"
    invalid_sql = (
        f"SELECT DISTINCT line_id, csv_text FROM {lines_sql} WHERE status <> 'loaded'"
    )
    quarantine_df = credit_streams.open_quarantine_table(
        spark, str(tmp_path / "output")
    ).read()
    assert_same_rows(
        quarantine_df.select("line_id", "csv_text").toArrow(),
        run_sql(awkward_dir, invalid_sql),
    )


def test_normalization_scale_is_unchanged_by_brighter_image_after_restart(
    spark, tmp_path, inbox, tiny_dir
):
    (images,) = shuffle_and_split_table(tiny_dir, "digit_images", 1)
    append_table_file(inbox, "digit_images", 0, images)
    before = network_streams.stream_digit_recognition(
        spark, str(inbox), str(tmp_path / "output")
    ).collect()

    (scored_image,) = (
        row for row in images.to_pylist() if row["image_id"] == before[0].image_id
    )
    new_images = [
        scored_image | {"image_id": -1},
        scored_image | {"image_id": -2, "pixels": [200.0] * 64},
    ]
    append_table_file(
        inbox, "digit_images", 1, pa.Table.from_pylist(new_images, images.schema)
    )
    restarted_df = network_streams.stream_digit_recognition(
        spark, str(inbox), str(tmp_path / "output")
    )
    _, duplicate, *after = sorted(restarted_df.collect())
    assert after == sorted(before)
    assert duplicate[1:] == pytest.approx(before[0][1:], rel=1e-12)
