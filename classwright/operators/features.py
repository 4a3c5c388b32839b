"""Feature transformations that need whole-table statistics: max normalization, median centering and label encoding."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide
from pyspark.sql.types import NumericType

from classwright.functions.scalars import as_double, finite_or_null, sigmoid
from classwright.operators.groups import join_group_summary, broadcast_if_small, named
from classwright.operators.ordered import exact_median, add_row_index


def get_numeric_columns(frame: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, skipping any in ``exclude``, such as IDs."""
    return [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def max_normalize(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_norm``: each column divided by its maximum finite value, or null if that is zero or missing."""
    max_df = frame.agg(
        *named({f"_max_{name}": F.max(finite_or_null(name)) for name in columns})
    )
    normalized_cols = {
        f"{name}_norm": try_divide(as_double(name), f"_max_{name}") for name in columns
    }
    return join_group_summary(frame, max_df, []).select(
        *frame.columns, *named(normalized_cols)
    )


def add_median_centered_probability(
    frame: DataFrame, score_col: str, scale: float = 40.0
) -> DataFrame:
    """Add ``median_score`` and a logistic ``probability`` that equals 0.5 at the median.

    Increasing the score by ``scale`` multiplies the odds by e.
    """
    median = lit(exact_median(frame, score_col)).cast("double")
    return frame.withColumns(
        {
            "median_score": median,
            "probability": sigmoid((as_double(score_col) - median) / scale),
        }
    )


def fit_label_encoding(frame: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values as (``name``, ``code``) rows, indexed from 0 in Unicode code point order."""
    labels_df = frame.select(col(column).alias("name")).dropna().distinct()
    return add_row_index(labels_df, ["name"], "code").withColumn(
        "code", col("code").cast("int")
    )


def encode_labels(
    frame: DataFrame, column: str, classes: DataFrame, output_col: str = "code"
) -> DataFrame:
    """Add each label's code from the ``classes`` lookup table. Unknown labels map to null."""
    return join_group_summary(
        frame,
        broadcast_if_small(classes.select("name", "code").toDF(column, output_col)),
        [column],
        "left",
    )


def decode_labels(
    frame: DataFrame, column: str, classes: DataFrame, output_col: str = "name"
) -> DataFrame:
    """Add each code's label name from the ``classes`` lookup table."""
    return join_group_summary(
        frame,
        broadcast_if_small(classes.select("code", "name").toDF(column, output_col)),
        [column],
        "left",
    )
