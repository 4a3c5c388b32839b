"""Column expressions for tensors stored as a flat row-major array plus a shape array.

With this layout, reshaping only updates the shape and leaves the values unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_max,
    array_position,
    array_remove,
    array_size,
    coalesce,
    concat,
    get,
    lit,
    transform,
    when,
)

from classwright.functions.scalars import ColumnOrName, as_column


def all_finite(values: ColumnOrName) -> Column:
    """Check whether an array is non-empty and has no null, NaN or infinite elements. Never returns null."""
    # Use two codegen-backed functions instead of an interpreted lambda. array_max catches NaN, which Spark sorts
    # above all other values. array_contains catches nulls: it returns null if it finds a null but no match.
    bounded_above = array_max(values) < math.inf
    bounded_below = ~array_contains(values, lit(-math.inf).cast("float"))
    return coalesce(bounded_above & bounded_below, lit(False))


def has_length(values: ColumnOrName, length: int | Column) -> Column:
    """Check whether an array has exactly ``length`` elements. Never returns null."""
    return coalesce(array_size(values) == length, lit(False))


def has_shape(shape: ColumnOrName, expected_shape: Sequence[int]) -> Column:
    """Check whether a shape equals ``expected_shape``. Never returns null."""
    return as_column(shape).eqNullSafe(lit(list(expected_shape)))


def is_matrix(shape: ColumnOrName, values: ColumnOrName) -> Column:
    """Check whether a tensor has two positive dimensions, a matching number of values, and only finite values."""
    num_rows = get(shape, 0)
    num_cols = get(shape, 1)
    matches_shape = has_length(shape, 2) & has_length(
        values, num_rows.cast("long") * num_cols
    )
    return matches_shape & (num_rows > 0) & (num_cols > 0) & all_finite(values)


def add_channel_axis(shape: ColumnOrName) -> Column:
    """Append an axis of size 1 to a shape."""
    return array_append(shape, 1)


def squeeze(shape: ColumnOrName) -> Column:
    """Drop the axes of size 1 from a shape."""
    return array_remove(shape, 1)


def divide(values: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide an array element-wise, returning floats. A zero divisor leaves the elements unchanged."""
    safe_divisor = when(as_column(divisor) == 0, 1.0).otherwise(as_column(divisor))
    return transform(values, lambda value: (value / safe_divisor).cast("float"))


def scale_bands(
    values: ColumnOrName, width: int, bands: Sequence[tuple[int, int, ColumnOrName]]
) -> Column:
    """Scale bands of rows in a float matrix with ``width`` columns, leaving the other rows unchanged.

    Each band is (start row, exclusive end row, gain). Bands must be sorted and must not overlap.
    """

    def slice_rows(start: int, end: int) -> Column:
        return F.slice(values, start * width + 1, (end - start) * width)

    def apply_gain(band: Column, gain: ColumnOrName) -> Column:
        return transform(band, lambda value: (value * as_column(gain)).cast("float"))

    segments, prev_end = [], 0
    for start, end, gain in bands:
        if not prev_end <= start <= end:
            raise ValueError("bands must be in order and must not overlap")
        segments += [
            slice_rows(prev_end, start),
            apply_gain(slice_rows(start, end), gain),
        ]
        prev_end = end
    return concat(*segments, F.slice(values, prev_end * width + 1, array_size(values)))


def argmax(values: ColumnOrName) -> Column:
    """Return the zero-based index of the largest element. Ties resolve to the first occurrence."""
    return (array_position(values, array_max(values)) - 1).cast("int")
