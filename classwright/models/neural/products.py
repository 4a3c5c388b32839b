"""Multiplication of tall-and-skinny matrices, in blocks small enough for BLAS to process without copying.

For larger products, OpenBLAS first packs both operands and zeroes the output. When one dimension is as small as a
mini-batch or a tile, that overhead exceeds the cost of the multiplications.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np

_MAX_MULTIPLICATIONS = 10**6
_MAX_TERMS = 448
_SIMD_LANES = 16


def skinny_matmul(
    left: np.ndarray, right: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Return ``left @ right``, writing the result to ``out`` if given."""
    (rows, inner_dim), columns = left.shape, right.shape[1]
    if rows * inner_dim * columns <= _MAX_MULTIPLICATIONS:
        return np.matmul(left, right, out=out)
    if out is None:
        out = np.empty((rows, columns), np.result_type(left, right))
    if inner_dim > _MAX_TERMS:
        first_block, *remaining_blocks = _split_reduction_blocks(inner_dim)
        skinny_matmul(left[:, first_block], right[first_block], out)
        for block in remaining_blocks:
            out += skinny_matmul(left[:, block], right[block])
        return out
    block_size = _SIMD_LANES * max(
        _MAX_MULTIPLICATIONS // (_SIMD_LANES * inner_dim * min(rows, columns)), 1
    )
    for start in range(0, max(rows, columns), block_size):
        block = slice(start, start + block_size)
        if rows > columns:
            np.matmul(left[block], right, out=out[block])
        else:
            np.matmul(left, right[:, block], out=out[:, block])
    return out


def _split_reduction_blocks(inner_dim: int) -> list[slice]:
    """Split the inner dimension as OpenBLAS does on AVX-512, to match its rounding. The last two blocks are balanced."""
    boundaries = [*range(0, inner_dim, _MAX_TERMS), inner_dim]
    boundaries[-2] = boundaries[-3] + _SIMD_LANES * math.ceil(
        (inner_dim - boundaries[-3]) // 2 / _SIMD_LANES
    )
    return [slice(*bounds) for bounds in pairwise(boundaries)]
