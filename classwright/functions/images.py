"""Arrow UDFs for resampling, transposing and adding noise, since Spark interprets array lambdas per element."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from classwright.functions.arrow import to_list_array, to_matrix
from classwright.functions.scalars import ColumnOrName

Size = tuple[int, int]

# Upper bound on the floating-point error where the spline should be exactly zero.
_ROUNDOFF_TOLERANCE = 1e-7


def resize(
    pixels: ColumnOrName,
    source: Size,
    target: Size,
    divisor: float = 1.0,
    element_type: str = "float",
) -> Column:
    """Resize images using cubic B-spline interpolation with mirrored boundaries, then divide by ``divisor``.

    Interpolation preserves the corner pixels. The output is not clipped, so it can overshoot the input range.
    ``element_type`` is the data type of the returned values, ``float`` or ``double``.
    """
    resample = _make_resampler(source, target)
    dtype = {"float": np.float32, "double": np.float64}[element_type]

    @arrow_udf(f"array<{element_type}>")
    def resize_udf(images: pa.Array) -> pa.Array:
        values = resample(images)
        values[np.abs(values) < _ROUNDOFF_TOLERANCE] = 0.0
        values /= divisor
        return to_list_array(values.astype(dtype, copy=False))

    return resize_udf(pixels)


def max_resized_pixel(pixels: ColumnOrName, source: Size, target: Size) -> Column:
    """Return the maximum pixel value after :func:`resize`, without transferring the image back to the JVM."""
    resample = _make_resampler(source, target)

    @arrow_udf("double")
    def max_pixel_udf(images: pa.Array) -> pa.Array:
        return pa.array(resample(images).max(axis=(1, 2)))

    return max_pixel_udf(pixels)


def transpose_values(shape: ColumnOrName, values: ColumnOrName) -> Column:
    """Transpose flattened float matrices of any shape, returning their values in column-major order."""

    @arrow_udf("array<float>")
    def transpose_udf(shapes: pa.Array, matrices: pa.Array) -> pa.Array:
        sizes = to_matrix(shapes, 2)
        flat_values = matrices.flatten().to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], sizes.prod(axis=1).cumsum()])
        transposed = np.empty_like(flat_values)
        for size, (start, end) in zip(sizes, pairwise(offsets), strict=True):
            transposed[start:end] = flat_values[start:end].reshape(size).T.ravel()
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), transposed)

    return transpose_udf(shape, values)


def add_noise(
    pixels: ColumnOrName, length: int, sigma: ColumnOrName, seed: ColumnOrName
) -> Column:
    """Add independent Gaussian noise to each of ``length`` pixels and clip the result to [0, 1].

    The noise depends only on the row's 64-bit ``seed``. Rows with ``sigma`` 0 are neither changed nor clipped.
    """

    @arrow_udf("array<float>")
    def add_noise_udf(images: pa.Array, sigmas: pa.Array, seeds: pa.Array) -> pa.Array:
        values = to_matrix(images, length).astype(np.float32)
        stddevs = sigmas.to_numpy().astype(np.float32)
        row_seeds = seeds.to_numpy()
        noisy_rows = np.flatnonzero(stddevs)
        for rows in np.array_split(noisy_rows, 1 + len(noisy_rows) * length // 2**15):
            values[rows] = np.clip(
                values[rows]
                + stddevs[rows, None]
                * _sample_standard_normals(row_seeds[rows], length),
                0,
                1,
            )
        return to_list_array(values)

    return add_noise_udf(pixels, sigma, seed)


def _make_resampler(source: Size, target: Size) -> Callable[[pa.Array], np.ndarray]:
    """Build a batch resampler. The spline is linear and separable, so each axis needs one matrix product."""
    row_weights = _spline_weights(source[0], target[0])
    col_weights = _spline_weights(source[1], target[1])
    return (
        lambda images: row_weights
        @ to_matrix(images, source[0] * source[1]).reshape(-1, *source)
        @ col_weights.T
    )


def _spline_weights(source: int, target: int) -> np.ndarray:
    """Return the spline interpolation matrix that maps ``source`` samples to ``target`` evenly spaced points."""
    if source == 1:
        return np.ones((target, 1))
    knots = np.arange(-1, source + 1)
    mirror = np.eye(source)[source - 1 - np.abs(source - 1 - np.abs(knots))]

    def evaluate_basis(positions: np.ndarray) -> np.ndarray:
        distance = np.abs(positions[:, None] - knots)
        return (
            (np.maximum(2 - distance, 0) ** 3 - 4 * np.maximum(1 - distance, 0) ** 3)
            / 6
            @ mirror
        )

    return evaluate_basis(np.linspace(0, source - 1, target)) @ np.linalg.inv(
        evaluate_basis(np.arange(source))
    )


def _sample_standard_normals(seeds: np.ndarray, length: int) -> np.ndarray:
    """Sample ``length`` standard normal values per seed using SplitMix64 and the Box-Muller transform."""
    bits = (
        seeds.view(np.uint64)[:, None]
        + np.arange(1, length + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    uniforms = ((bits ^ (bits >> 31)).view(np.uint32).astype(np.float32) + 0.5) / 2**32
    return np.sqrt(-2 * np.log(uniforms[:, 0::2])) * np.cos(
        2 * np.pi * uniforms[:, 1::2]
    )
