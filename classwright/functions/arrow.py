"""Conversions between Arrow list columns and NumPy matrices, for use on executors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """View an Arrow list array with ``width`` values per row as a read-only NumPy matrix."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    if list_array.null_count or (np.diff(list_array.offsets.to_numpy()) != width).any():
        raise ValueError(f"every row must hold exactly {width} values")
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_list_array(rows: np.ndarray) -> pa.ListArray:
    """Convert a NumPy array to an Arrow list array, flattening each entry along the first axis into one list."""
    offsets = np.arange(len(rows) + 1) * math.prod(rows.shape[1:])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows.reshape(-1))
