"""Scalar expressions that propagate nulls and never raise, even in ANSI mode."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    date_from_unix_date,
    exp,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    nullif,
    try_divide,
    unix_seconds,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def as_double(column: ColumnOrName) -> Column:
    return as_column(column).cast("double")


def number_literal(number: float | None) -> str:
    """Format a finite number as a lossless SQL literal: bigint for an int, double for a float."""
    if number is None:
        return "NULL"
    return f"{number}L" if isinstance(number, int) else f"{float(number)!r}D"


def array_literal(numbers: Iterable[float]) -> Column:
    """Build an array literal from one SQL expression. ``lit`` would make several JVM calls per element."""
    return expr(f"array({', '.join(map(number_literal, numbers))})")


def is_finite(column: ColumnOrName) -> Column:
    """Check that a number is not null, NaN or infinite. Never returns null."""
    return (F.abs(as_double(column)) < math.inf).eqNullSafe(True)


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(column), as_column(column))


def clip(
    column: ColumnOrName, low: float = -math.inf, high: float = math.inf
) -> Column:
    """Clip a number to optional lower and upper bounds. Null and NaN yield null."""
    value = as_double(column)
    return when(value <= math.inf, least(greatest(value, lit(low)), lit(high)))


def truncate(column: ColumnOrName) -> Column:
    """Truncate a number toward zero, returning a double."""
    value = as_double(column)
    return value - value % 1


def sigmoid(margin: ColumnOrName) -> Column:
    """Convert log odds to a probability. Extreme margins saturate to exactly 0 or 1."""
    return 1 / (1 + exp(-as_double(margin)))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning 0 for a zero denominator as is conventional for classification metrics."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def predicted_class(score: ColumnOrName, threshold: float = 0.5) -> Column:
    """Return class 1 if the score exceeds the threshold, and class 0 otherwise."""
    return (as_column(score) > threshold).cast("int")


def encode_category(column: ColumnOrName, categories: Sequence) -> Column:
    """Return a value's zero-based index in ``categories``, or null if there is no exact match."""
    position = array_position(lit(list(categories)), as_column(column))
    return (nullif(position, lit(0)) - 1).cast("int")


def decode_category(index: ColumnOrName, categories: Sequence) -> Column:
    """Return the category at a zero-based index. This is the inverse of :func:`encode_category`."""
    return get(lit(list(categories)), as_column(index).cast("int"))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return a timestamp's date in UTC, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
