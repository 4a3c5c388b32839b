"""Loan applications: the source table, its CSV correction records, the model features and the scorecard.

Both tables can contain exact duplicate rows. Readers deduplicate after projecting and filtering, so that only the
required columns are shuffled.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, try_divide, when

from classwright.functions.scalars import (
    ColumnOrName,
    as_double,
    clip,
    encode_category,
    finite_or_null,
    is_finite,
)
from classwright.operators.features import max_normalize
from classwright.operators.groups import named
from classwright.operators.selection import get_latest_records
from classwright.sources.csv import matches_schema, with_typed_fields
from classwright.sources.tables import Table

ID = "application_id"
LABEL = "creditworthy"
CLASS_NAMES = ("not_creditworthy", "creditworthy")

NUMERIC_COLUMNS = (
    "age",
    "income",
    "employment_years",
    "num_credit_lines",
    "credit_utilisation",
    "num_late_payments",
    "num_defaults",
    "total_debt",
    "monthly_expenses",
    "savings",
    "loan_amount",
    "loan_duration_months",
    "credit_score",
)

# Allowed values of each categorical column, in ordinal encoding order.
CATEGORIES = {
    "education": ("None", "High School", "Bachelor's", "Master's", "PhD"),
    "employment_status": ("Unemployed", "Retired", "Employed", "Self-Employed"),
    "marital_status": ("Single", "Divorced", "Widowed", "Married"),
}
ENCODED_COLUMNS = ("education_num", "employment_num", "marital_num")
RATIO_COLUMNS = (
    "debt_to_income",
    "expense_to_income",
    "savings_to_debt",
    "loan_to_income",
    "monthly_loan_payment",
)

FEATURES = (*NUMERIC_COLUMNS, *RATIO_COLUMNS, *ENCODED_COLUMNS)
INTEGER_FEATURE_INDICES = tuple(
    index
    for index, name in enumerate(FEATURES)
    if name not in ("credit_utilisation", *RATIO_COLUMNS)
)

# Application form columns and their data types, in CSV field order.
FORM_COLUMN_TYPES = {
    **{
        name: "double" if name == "credit_utilisation" else "bigint"
        for name in NUMERIC_COLUMNS
    },
    **dict.fromkeys(CATEGORIES, "string"),
    LABEL: "bigint",
}

APPLICANTS = Table(
    "applicants",
    f"{ID} bigint, lender_id bigint, submitted_at timestamp, "
    + ", ".join(f"{name} {dtype}" for name, dtype in FORM_COLUMN_TYPES.items()),
)
APPLICANT_LINES = Table(
    "applicant_lines",
    f"line_id bigint, {ID} bigint, sent_at timestamp, csv_text string",
)

# Sort columns for selecting the latest line per application; the highest values take precedence.
LINE_RECENCY_COLUMNS = ("sent_at", "line_id")

SCORE_RANGE = (300, 850)

# Maps each scorecard attribute to (scale, weight). A scale of None normalizes by the column's global maximum.
SCORECARD = {
    "income": (None, 300),
    "employment_years": (45, 100),
    "savings": (None, 150),
    "total_debt": (None, -200),
    "num_late_payments": (1, -25),
    "num_defaults": (1, -80),
    "credit_utilisation": (1, -120),
    "num_credit_lines": (14, 50),
}


def load_applications(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Load deduplicated applications, selecting the ID and the given columns or expressions."""
    return APPLICANTS.read(spark, data_dir).select(ID, *columns).distinct()


def is_labelled() -> Column:
    """Check whether an application has a valid label (0 or 1). Never returns null."""
    return col(LABEL).isNotNull() & col(LABEL).isin(0, 1)


def build_ratio_columns() -> dict[str, Column]:
    """Return affordability ratio expressions by column name. A null input or a zero divisor yields null."""
    income = as_double("income")
    debt = as_double("total_debt")
    loan = as_double("loan_amount")
    fractions = [
        (debt, income + 1),
        (as_double("monthly_expenses"), income / 12 + 1),
        (as_double("savings"), debt + 1),
        (loan, income + 1),
        (loan, as_double("loan_duration_months")),
    ]
    return {
        name: try_divide(*fraction)
        for name, fraction in zip(RATIO_COLUMNS, fractions, strict=True)
    }


def encode_categoricals() -> dict[str, Column]:
    """Return ordinal encoding expressions by output column name. Unknown categories yield null."""
    return {
        name: encode_category(*spec)
        for name, spec in zip(ENCODED_COLUMNS, CATEGORIES.items(), strict=True)
    }


def build_invalid_value_checks() -> dict[str, Column]:
    """Return predicates, by column name, that flag non-null values which make a row invalid for modelling."""
    return {
        "income": col("income").isin(-1, -12),
        "credit_utilisation": ~is_finite("credit_utilisation"),
        "total_debt": col("total_debt") == -1,
        "loan_duration_months": col("loan_duration_months") == 0,
        **{
            name: ~col(name).isin(*allowed_values)
            for name, allowed_values in CATEGORIES.items()
        },
        LABEL: ~is_labelled(),
    }


def is_complete() -> Column:
    """Check whether all features derived from a raw row will be finite. Never returns null."""
    invalid_checks = build_invalid_value_checks()
    input_cols = [name for name in FORM_COLUMN_TYPES if name != LABEL]
    all_not_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in input_cols))
    return reduce(
        operator.and_,
        [~invalid_checks[name] for name in input_cols if name in invalid_checks],
        all_not_null,
    )


def encode_applications(raw_df: DataFrame, *columns: Column) -> DataFrame:
    """Select the ID, numeric columns, encoded categoricals, label and extra ``columns``. Does not deduplicate."""
    return raw_df.select(
        ID, *NUMERIC_COLUMNS, *named(encode_categoricals()), LABEL, *columns
    )


def with_features(df: DataFrame) -> DataFrame:
    """Add the ratio columns and the ``features`` vector to the output of :func:`encode_applications`."""
    return df.withColumns(build_ratio_columns()).withColumn(
        "features", array(*FEATURES).cast("array<double>")
    )


def load_complete_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated, complete applications with the columns added by :func:`with_features`."""
    return with_features(
        encode_applications(
            APPLICANTS.read(spark, data_dir).filter(is_complete())
        ).distinct()
    )


def load_training_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ID, label and ``features`` of the complete, labelled applications."""
    return (
        load_complete_applications(spark, data_dir)
        .filter(is_labelled())
        .select(ID, LABEL, "features")
    )


def with_base_score(df: DataFrame) -> DataFrame:
    """Add the scorecard's unclipped ``base_score``. The score is null if any input is missing or invalid."""
    cols_to_normalize = [
        name for name, (scale, _) in SCORECARD.items() if scale is None
    ]
    points = sum(
        (col(f"{name}_norm") if scale is None else as_double(name) / scale) * weight
        for name, (scale, weight) in SCORECARD.items()
    )
    return max_normalize(df, cols_to_normalize).select(
        *df.columns, finite_or_null(points * 2 + 500).alias("base_score")
    )


def as_credit_score(points: ColumnOrName) -> Column:
    """Clip points to the credit score range and truncate to an integer."""
    return clip(points, *SCORE_RANGE).cast("long")


def is_valid_line() -> Column:
    """Check whether a line has an application ID and a CSV record matching the form schema. Never returns null."""
    return col(ID).isNotNull() & matches_schema(col("csv_text"), FORM_COLUMN_TYPES)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``status`` ('loaded', 'header' or 'rejected') and parse loaded lines into typed columns."""
    text = col("csv_text")
    status = (
        when(text == ",".join(FORM_COLUMN_TYPES), "header")
        .when(is_valid_line(), "loaded")
        .otherwise("rejected")
    )
    return with_typed_fields(
        lines_df.withColumn("status", status),
        when(col("status") == "loaded", text),
        FORM_COLUMN_TYPES,
    )


def parse_latest_lines(valid_lines_df: DataFrame) -> DataFrame:
    """Keep the latest valid line for each application and parse it into typed columns."""
    return with_typed_fields(
        get_latest_records(valid_lines_df, [ID], LINE_RECENCY_COLUMNS),
        col("csv_text"),
        FORM_COLUMN_TYPES,
    )
