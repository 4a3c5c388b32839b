"""Winograd 3x3 convolution and its gradients, using about a fifth of the multiplications (Lavin and Gray, 2016).

A tile of up to 7x7 outputs needs one channels-by-filters product per input position, instead of nine per output
position. The transforms lose one to two decimal digits of precision.

Arrays use the HWNC layout (height, width, sample, channel), so every transform is a matrix product over long rows
that are read in place, and input tiles never need to be copied out.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from classwright.models.neural.products import skinny_matmul

# Tiles are evaluated as polynomials at these points and at infinity. The values at 0 and at infinity are the first and
# last coefficients, which are all that a tile needs from its neighbours. The value at 1 is the sum of the coefficients,
# so the bias is added at that point.
_INTERPOLATION_POINTS = {
    size: (0, 1, -1, 2, -1 / 2, 1 / 2, -2)[: size + 1] for size in range(1, 7)
}
_INTERPOLATION_POINTS[7] = (0, 1, 7 / 4, 4 / 7, -3 / 4, -4 / 3, -8 / 3, -3 / 8)
_POINT_ONE_INDEX = 1


class _AxisTiling(NamedTuple):
    """The tiling of one image axis: ``tiles`` tiles of ``size`` outputs, each with ``points`` interpolation points.

    ``of_input``, ``of_kernel`` and ``of_output`` are the Winograd transform matrices.
    """

    tiles: int
    size: int
    points: int
    of_input: np.ndarray
    of_kernel: np.ndarray
    of_output: np.ndarray


@cache
def _choose_axis_tiling(length: int, dtype: np.dtype) -> _AxisTiling:
    """Choose the tile size that needs the fewest multiplications, preferring the smaller size on a tie."""
    size = min(
        _INTERPOLATION_POINTS, key=lambda size: math.ceil(length / size) * (size + 2)
    )

    def vandermonde(num_terms: int) -> np.ndarray:
        return np.vstack(
            [
                np.vander(_INTERPOLATION_POINTS[size], num_terms, increasing=True),
                np.eye(num_terms)[-1],
            ]
        )

    transforms = (
        np.linalg.inv(vandermonde(size + 2)).T,
        vandermonde(3),
        vandermonde(size).T,
    )
    return _AxisTiling(
        math.ceil(length / size),
        size,
        size + 2,
        *(np.ascontiguousarray(matrix, dtype) for matrix in transforms),
    )


class WinogradConvolution:
    """Convolution with a snapshot of ``kernel`` for one image size. ``get_buffer`` must zero-fill new buffers."""

    def __init__(
        self,
        kernel: np.ndarray,
        height: int,
        width: int,
        get_buffer: Callable[[str, tuple[int, ...]], np.ndarray],
    ):
        self._down, self._across = h_axis, w_axis = _choose_axis_tiling(
            height, kernel.dtype
        ), _choose_axis_tiling(width, kernel.dtype)
        self._buffer = get_buffer
        self._of_kernel = np.kron(h_axis.of_kernel, w_axis.of_kernel)
        self._kernel = kernel.copy()

    def forward(
        self, x: np.ndarray, bias: np.ndarray, y: np.ndarray, keeps_tiles: bool
    ) -> None:
        """Write the convolution of ``x`` plus ``bias`` to ``y``.

        ``keeps_tiles`` saves the transformed input tiles for :meth:`backward`, which overwrites them.
        """
        (height, width, batch_size, channels), filters, h_axis, w_axis = (
            x.shape,
            len(bias),
            self._down,
            self._across,
        )
        saved_rows = h_axis.tiles if keeps_tiles else 1
        self._tiles = self._buffer(
            "tiles",
            (
                saved_rows,
                h_axis.points,
                w_axis.points,
                w_axis.tiles * batch_size,
                channels,
            ),
        )
        inputs = self._buffer(
            "inputs",
            (h_axis.points, w_axis.tiles * w_axis.size + 2, batch_size * channels),
        )
        inputs[:, 0] = inputs[:, width + 1 :] = 0
        windows = sliding_window_view(inputs, w_axis.points, axis=1)[
            :, :: w_axis.size
        ].swapaxes(2, 3)
        products = self._buffer(
            "products", (w_axis.points, w_axis.tiles * batch_size, filters)
        )
        outputs = self._buffer(
            "outputs", (h_axis.points, w_axis.tiles, w_axis.size, batch_size * filters)
        )
        x = _flatten_to_2d(x)
        y = _flatten_to_2d(y)
        products_by_tile = self._by_tile(products)
        kernel = self._at_points(self._kernel)
        for tile_row, top in enumerate(range(0, height, h_axis.size)):
            start = max(top - 1, 0)
            end = min(top + h_axis.size + 1, height)
            clipped_transform = h_axis.of_input[:, start - top + 1 : end - top + 1]
            skinny_matmul(
                clipped_transform,
                x[start:end],
                out=_flatten_to_2d(inputs[:, 1 : width + 1]),
            )
            tiles = self._tiles[tile_row % saved_rows]
            for point, tile_view in enumerate(self._by_tile(tiles)):
                np.matmul(w_axis.of_input, windows[point], out=tile_view)
                np.matmul(tiles[point], kernel[point], out=products)
                if point == _POINT_ONE_INDEX:
                    products[_POINT_ONE_INDEX] += bias
                np.matmul(w_axis.of_output, products_by_tile, out=outputs[point])
            skinny_matmul(
                h_axis.of_output[: height - top],
                _flatten_to_2d(outputs)[:, : y.shape[1]],
                out=y[top : top + h_axis.size],
            )

    def backward(self, dy: np.ndarray, dx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fill ``dx`` and return the kernel and bias gradients by applying the transposed steps of :meth:`forward`."""
        (height, width, batch_size, channels), filters, h_axis, w_axis = (
            dx.shape,
            dy.shape[3],
            self._down,
            self._across,
        )
        d_outputs = self._buffer(
            "outputs", (h_axis.points, w_axis.tiles, w_axis.size, batch_size * filters)
        )
        d_products = self._buffer(
            "products", (w_axis.points, w_axis.tiles * batch_size, filters)
        )
        d_inputs = self._buffer(
            "inputs", (h_axis.points, w_axis.tiles, w_axis.size, batch_size * channels)
        )
        kernel_t = self._at_points(self._kernel.mT)
        d_kernel = self._buffer("kernel gradient", kernel_t.mT.shape)
        d_bias = np.zeros(filters, dy.dtype)
        dx = _flatten_to_2d(dx)
        dy = _flatten_to_2d(dy)
        d_products_by_tile = self._by_tile(d_products)
        d_input_rows = _flatten_to_2d(d_inputs)[:, : dx.shape[1]]
        overlap_row = self._buffer("from above", dx.shape[1:])
        partial_d_kernel = self._buffer("share", d_kernel.shape[1:])
        input_transform_t = w_axis.of_input.T[1:-1]
        _flatten_to_2d(d_outputs)[:, dy.shape[1] :] = 0
        for tile_row, top in enumerate(range(0, height, h_axis.size)):
            row_slice = slice(top, top + h_axis.size)
            tile_view = self._by_tile(self._tiles[tile_row])
            skinny_matmul(
                h_axis.of_output[: height - top].T,
                dy[row_slice],
                out=_flatten_to_2d(d_outputs)[:, : dy.shape[1]],
            )
            for point, tiles in enumerate(self._tiles[tile_row]):
                np.matmul(w_axis.of_output.T, d_outputs[point], out=d_products_by_tile)
                if point == _POINT_ONE_INDEX:
                    d_bias += d_products[_POINT_ONE_INDEX].sum(axis=0)
                np.matmul(
                    tiles.mT,
                    d_products,
                    out=partial_d_kernel if tile_row else d_kernel[point],
                )
                if tile_row:
                    d_kernel[point] += partial_d_kernel
                # The tiles are no longer needed and are still in the CPU cache, so overwrite them with their gradient.
                np.matmul(d_products, kernel_t[point], out=tiles)
                np.matmul(input_transform_t, tile_view[point], out=d_inputs[point])
            d_inputs[:, 1:, 0] += tile_view[:, :-1, -1]
            d_inputs[:, :-1, -1] += tile_view[:, 1:, 0]
            skinny_matmul(
                h_axis.of_input.T[1:-1][: height - top], d_input_rows, out=dx[row_slice]
            )
            if tile_row:
                dx[top] += overlap_row
                dx[top - 1] += d_input_rows[0]
            overlap_row[:] = d_input_rows[-1]
        d_kernel = skinny_matmul(
            self._of_kernel.T, d_kernel.reshape(-1, channels * filters)
        )
        return d_kernel.reshape(self._kernel.shape), d_bias

    def _at_points(self, kernel: np.ndarray) -> np.ndarray:
        transformed = self._buffer(
            "kernel", (self._down.points, self._across.points, *kernel.shape[2:])
        )
        skinny_matmul(
            self._of_kernel,
            kernel.reshape(9, -1),
            out=transformed.reshape(len(self._of_kernel), -1),
        )
        return transformed

    def _by_tile(self, by_point: np.ndarray) -> np.ndarray:
        return by_point.reshape(*by_point.shape[:-2], self._across.tiles, -1).swapaxes(
            -3, -2
        )


def _flatten_to_2d(x: np.ndarray) -> np.ndarray:
    return x.reshape(len(x), -1, copy=False)
