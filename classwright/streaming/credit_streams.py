"""Streaming jobs for credit applications, their corrections and their scores."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from classwright.datasets import applicants
from classwright.datasets.applicants import (
    APPLICANT_LINES,
    APPLICANTS,
    CLASS_NAMES,
    FEATURES,
    FORM_COLUMN_TYPES,
    ID,
    LABEL,
    LINE_RECENCY_COLUMNS,
)
from classwright.datasets.logs import CREDIT_PREDICTIONS, credit_outcomes
from classwright.datasets.saved_models import TREE_NODES
from classwright.functions.scalars import (
    decode_category,
    is_finite,
    predicted_class,
    sigmoid,
    to_utc_date,
)
from classwright.models.trees import in_portions, sum_leaf_values
from classwright.operators import binary
from classwright.session import run_concurrently, materialize
from classwright.sources.bucketed import get_or_create_bucketed_copy
from classwright.sources.folders import get_path_fingerprint
from classwright.sources.keyed_table import KeyedTable
from classwright.sources.runs import resolve_output_dir
from classwright.streaming.runner import (
    append_to_table,
    deduplicate_by_key,
    for_each_batch,
    update_running_totals,
)


def stream_applicant_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid CSV line of each application into the ``applicants`` table.

    A late-arriving older line never overwrites a newer one. Invalid lines go to ``quarantine`` with their raw text.
    """
    folder = resolve_output_dir(spark, "stream_applicant_ingest", output_dir)
    lines = APPLICANT_LINES.stream(spark, data_dir).withColumn(
        "is_valid", applicants.is_valid_line()
    )
    schema = (
        applicants.parse_lines(lines)
        .select(ID, *LINE_RECENCY_COLUMNS, *FORM_COLUMN_TYPES)
        .schema
    )
    table = KeyedTable(
        spark, f"{folder}/applicants", schema, [ID], LINE_RECENCY_COLUMNS
    )
    quarantine = open_quarantine_table(spark, folder)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        parsed_df = applicants.parse_latest_lines(batch_df.filter("is_valid"))
        invalid_df = batch_df.filter("NOT is_valid")
        run_concurrently(
            spark,
            [partial(table.upsert, parsed_df), partial(quarantine.upsert, invalid_df)],
        )

    for_each_batch(lines, upsert_batch, folder, "applicants")
    return table.read().drop("sent_at")


def open_quarantine_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of streamed lines that failed validation."""
    return KeyedTable(
        spark, f"{folder}/quarantine", APPLICANT_LINES.schema, ["line_id"]
    )


def stream_credit_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each new application with the saved Newton boosting model and append the result to ``decisions``."""
    nodes = TREE_NODES.read(spark, data_dir).filter(
        col("model_name") == "newton_boosting"
    )
    score = when(
        col("is_complete"), sigmoid(sum_leaf_values(in_portions(nodes, FEATURES)))
    )
    encoded_df = applicants.encode_applications(
        APPLICANTS.stream(spark, data_dir),
        applicants.is_complete().alias("is_complete"),
    )
    scored_df = applicants.with_features(deduplicate_by_key(encoded_df, ID)).select(
        ID, score.alias("score")
    )
    decision = coalesce(
        decode_category(predicted_class("score"), CLASS_NAMES), lit("incomplete")
    )
    folder = resolve_output_dir(spark, "stream_credit_scoring", output_dir)
    return append_to_table(
        scored_df.withColumn("decision", decision), folder, "decisions"
    )


def stream_class_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain total and per-class application counts for each UTC day in the ``daily_balance`` table."""

    def count_classes(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("day").agg(
            count("*").alias("n"),
            count_if(col(LABEL) == 1).alias("n_creditworthy"),
            count_if(col(LABEL) == 0).alias("n_not_creditworthy"),
            count_if(~applicants.is_labelled()).alias("n_unlabelled"),
        )

    def with_creditworthy_share(totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn(
            "creditworthy_share",
            try_divide("n_creditworthy", col("n") - col("n_unlabelled")),
        )

    stream = APPLICANTS.stream(spark, data_dir).select(
        ID, LABEL, to_utc_date("submitted_at").alias("day")
    )
    folder = resolve_output_dir(spark, "stream_class_balance", output_dir)
    return update_running_totals(
        deduplicate_by_key(stream, ID),
        ["day"],
        count_classes,
        with_creditworthy_share,
        folder,
        "daily_balance",
    )


def stream_binary_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain confusion matrix counts and rates per credit model and UTC day in the ``daily_metrics`` table.

    The ``outcomes`` table is written once, bucketed and sorted by application id. Each micro-batch therefore shuffles
    only its own rows, and reads only the outcomes between its minimum and maximum application id.
    """
    key_columns = ["model_id", "day"]
    folder = resolve_output_dir(spark, "stream_binary_metrics", output_dir)
    fingerprint = get_path_fingerprint(spark, APPLICANTS.path(data_dir))
    outcomes = get_or_create_bucketed_copy(
        credit_outcomes(spark, data_dir), ID, f"{folder}/outcomes", fingerprint
    )

    def count_batch_outcomes(batch_df: DataFrame) -> DataFrame:
        # Spark doesn't split skewed joins in streaming queries, so pre-aggregate each application's predictions.
        prediction_counts = batch_df.groupBy(ID, *key_columns, "prediction").agg(
            count("*").alias("n")
        )
        outcomes_in_range = outcomes
        if not prediction_counts.isStreaming:
            prediction_counts = materialize(prediction_counts)
            outcomes_in_range = outcomes.filter(
                col(ID).between(*prediction_counts.agg(F.min(ID), F.max(ID)).first())
            )
        # A micro-batch is bounded in size. Using it as the build side of a hash join avoids sorting the outcomes.
        return binary.count_outcomes(
            prediction_counts.hint("shuffle_hash").join(outcomes_in_range, ID),
            key_columns,
            weight=col("n"),
        )

    scores = CREDIT_PREDICTIONS.stream(spark, data_dir).filter(is_finite("score"))
    prediction = predicted_class("score").alias("prediction")
    day = to_utc_date("scored_at").alias("day")
    stream = deduplicate_by_key(
        scores.select("prediction_id", "model_id", ID, prediction, day), "prediction_id"
    )
    return update_running_totals(
        stream,
        key_columns,
        count_batch_outcomes,
        binary.with_rates,
        folder,
        "daily_metrics",
    )
