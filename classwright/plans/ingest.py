"""Ingestion and export jobs: CSV parsing, upserts, CSV export, and pre-training validation."""

from __future__ import annotations

import operator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from classwright.datasets import applicants
from classwright.datasets.applicants import (
    APPLICANT_LINES,
    APPLICANTS,
    FORM_COLUMN_TYPES,
    ID,
    LINE_RECENCY_COLUMNS,
)
from classwright.datasets.samples import CLIPS, IMAGES, SampleSet
from classwright.operators.groups import named
from classwright.session import run_concurrently
from classwright.sources.csv import read_csv
from classwright.sources.keyed_table import KeyedTable
from classwright.sources.runs import Run, new_run, resolve_output_dir


def applicant_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw CSV records into typed columns and return each distinct line with its status.

    Writes ``lines`` partitioned by status: 'loaded' holds the typed records, and 'rejected' holds the quarantined
    lines with their raw text.
    """
    lines_df = applicants.parse_lines(APPLICANT_LINES.read(spark, data_dir).distinct())
    lines_df = lines_df.withColumn(
        "csv_text", when(col("status") != "loaded", col("csv_text"))
    )
    with new_run(spark, "applicant_csv_ingest", output_dir) as run:
        return run.store("lines", lines_df, ["status"]).select(
            "line_id", ID, "status", *FORM_COLUMN_TYPES
        )


def applicant_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the applications, then upsert the latest valid line for each application ID as a full row.

    The ``applicants`` table records whether each row was kept, updated or inserted. The job is idempotent: a rerun
    on the same ``output_dir`` changes no stored values and writes only what is missing from the table.
    """
    null_line_columns = {
        "sent_at": lit(None).cast("timestamp"),
        "line_id": lit(None).cast("long"),
    }
    base_df = APPLICANTS.read(spark, data_dir).select(
        ID, lit("kept").alias("action"), *named(null_line_columns), *FORM_COLUMN_TYPES
    )
    output_path = resolve_output_dir(spark, "applicant_upsert", output_dir)
    table = KeyedTable(
        spark, f"{output_path}/applicants", base_df.schema, [ID], LINE_RECENCY_COLUMNS
    )
    target_df = table.read()
    table.upsert(base_df.join(target_df, ID, "anti"))

    valid_lines_df = APPLICANT_LINES.read(spark, data_dir).filter(
        applicants.is_valid_line()
    )
    existing_ids_df = applicants.load_applications(spark, data_dir).withColumn(
        "action", lit("updated")
    )
    pending_df = applicants.parse_latest_lines(valid_lines_df).join(
        target_df, [ID, "line_id"], "anti"
    )
    table.upsert(
        pending_df.join(existing_ids_df, ID, "left").fillna("inserted", "action")
    )
    return table.read().drop("sent_at")


def applicant_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the applications as ``applicants_csv`` and return the data read back from those files.

    A previous export in ``output_dir`` is replaced only after the new one is complete.
    """
    applications_df = applicants.load_applications(spark, data_dir, *FORM_COLUMN_TYPES)
    with new_run(spark, "applicant_csv_export", output_dir) as run:
        run.write(applicants_csv=applications_df)
    return read_csv(spark, run.path("applicants_csv"), applications_df.schema)


def applicant_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the stored schema, then count the null, invalid and valid values in each column.

    Writes applications with any null or invalid value to ``quarantine``, along with their ``failing_columns``.
    """
    APPLICANTS.check_schema(spark, data_dir)
    invalid_checks = applicants.build_invalid_value_checks()
    failure_checks = {
        name: (
            isnull(name) | invalid_checks[name]
            if name in invalid_checks
            else isnull(name)
        )
        for name in FORM_COLUMN_TYPES
    }
    failing_df = (
        APPLICANTS.read(spark, data_dir)
        .filter(reduce(operator.or_, failure_checks.values()))
        .distinct()
    )
    failing_columns = array_compact(
        array(*[when(failure_checks[name], name) for name in FORM_COLUMN_TYPES])
    )
    with new_run(spark, "applicant_validation", output_dir) as run:
        quarantine_df = run.store(
            "quarantine", failing_df.withColumn("failing_columns", failing_columns)
        )

    # All failures can be counted from the quarantined rows, so only the IDs of the full table are shuffled.
    failure_counts = [
        struct(lit(name), count_if(isnull(name)), count_if(check))
        for name, check in failure_checks.items()
    ]
    column_counts = inline("faults").alias("column_name", "n_null", "n_failing")
    n_rows = applicants.load_applications(spark, data_dir).agg(count("*")).scalar()
    counts_df = quarantine_df.agg(array(*failure_counts).alias("faults")).select(
        column_counts, n_rows.alias("n_rows")
    )
    return counts_df.select(
        "column_name",
        "n_rows",
        "n_null",
        (col("n_failing") - col("n_null")).alias("n_invalid"),
        (col("n_rows") - col("n_failing")).alias("n_valid"),
    )


def tensor_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the shape, length, values and label of every clip and image, and return each sample's status.

    Writes valid samples to the tensor tables ``emotion`` and ``digit``, and the rest to ``<name>_quarantine``.
    """
    with new_run(spark, "tensor_ingest", output_dir) as run:
        clips_df, images_df = run_concurrently(
            spark,
            [
                partial(_ingest_tensors, run, data_dir, samples)
                for samples in (CLIPS, IMAGES)
            ],
        )
    return clips_df.unionByName(images_df)


def _ingest_tensors(run: Run, data_dir: str, samples: SampleSet) -> DataFrame:
    checked_df = samples.read(run.spark, data_dir).select(
        col(samples.key).alias("id"),
        col(samples.label).alias("label"),
        "shape",
        col(samples.values).alias("values"),
        array_size(samples.values).alias("n_values"),
        samples.status().alias("status"),
    )
    is_valid = col("status") == "ok"
    outputs = {
        samples.name: checked_df.filter(is_valid),
        f"{samples.name}_quarantine": checked_df.filter(~is_valid),
    }
    valid_df, quarantine_df = run_concurrently(
        run.spark, [partial(run.store, name, df) for name, df in outputs.items()]
    )
    dataset = lit(samples.name).alias("dataset")
    return valid_df.union(quarantine_df).select(
        dataset, col("id").alias("sample_id"), "n_values", "status"
    )
