"""Forward and backward passes that a task runs on one mini-batch. Arrays are batch first and channels last.

``forward`` runs in training mode when it is given a random generator. ``backward`` takes the output gradient, which
it may overwrite, fills ``weight_gradient`` and ``bias_gradient``, and returns the input gradient.

In memory, images use the HWNC layout (height, width, sample, channel); see :func:`_to_hwnc`.
This gives NumPy long contiguous inner loops, whichever rows and columns an operation selects.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from numpy.random import Generator

from classwright.models.neural import winograd
from classwright.models.neural.products import skinny_matmul

NORM_EPSILON = 0.001
CACHE_LINE_BYTES = 64

# With fewer channels, the Winograd transforms cost more than they save.
_MIN_TILED_CHANNELS = 16
# Number of values per row band, chosen to fit in a per-core cache.
_BAND_VALUES = 2**17
# Number of LSTM timesteps whose derivatives fit in a per-core cache.
_TIMESTEP_CHUNK_SIZE = 10


class Layer:
    """Base class for layers, which operate on views of the network's parameters and gradients.

    ``rate`` is the dropout rate. The first layer of a network does not return an input gradient.
    """

    def __init__(
        self,
        weights: np.ndarray,
        bias: np.ndarray,
        rate: float = 0.0,
        is_first: bool = False,
    ):
        self.weights = weights
        self.bias = bias
        self.rate = rate
        self.is_first = is_first
        self.weight_gradient = self.bias_gradient = None
        self._buffers: dict[str, np.ndarray] = {}

    def forward(self, x: np.ndarray, rng: Generator | None) -> np.ndarray:
        raise NotImplementedError

    def backward(self, dy: np.ndarray) -> np.ndarray | None:
        raise NotImplementedError

    def _buffer(self, name: str, shape: tuple[int, ...]) -> np.ndarray:
        """Return a buffer that is reused across batches; mapping new pages costs more than most of the arithmetic."""
        size = math.prod(shape)
        if name not in self._buffers or self._buffers[name].size < size:
            self._buffers[name] = aligned_zeros(size, self.weights.dtype)
        return self._buffers[name][:size].reshape(shape)

    def _zero_row(self, like: np.ndarray) -> np.ndarray:
        """Return a row of zeros; ``np.maximum`` is much faster against a row than against a scalar."""
        return self._buffer("zeros", like.shape[1:])


class Conv(Layer):
    """A zero-padded 3x3 convolution followed by a ReLU."""

    def forward(self, x, rng):
        y, bands = self.in_bands(_to_hwnc(x), is_training=rng is not None)
        for band in bands:
            np.maximum(y[band], self._zero_row(y), out=y[band])
        return _to_nhwc(y)

    def in_bands(
        self, x: np.ndarray, is_training: bool
    ) -> tuple[np.ndarray, Iterable[slice]]:
        """Return the HWNC pre-activation output and its row bands. Each band is filled by the time it is yielded."""
        self._x, self._y = x, self._buffer("y", (*x.shape[:3], len(self.bias)))
        if x.shape[3] < _MIN_TILED_CHANNELS:
            self._tiled = None
            return self._y, self._multiply_patches()
        self._tiled = winograd.WinogradConvolution(
            self.weights, *x.shape[:2], self._buffer
        )
        self._tiled.forward(x, self.bias, self._y, keeps_tiles=is_training)
        return self._y, _split_row_bands(self._y)

    def backward(self, dy):
        dy = _to_hwnc(dy)
        for band in _split_row_bands(dy):
            dy[band] *= _mask_to_bytes(self._y[band] > 0)
        return self.backward_from_products(dy, _split_row_bands(dy))

    def backward_from_products(
        self, dy: np.ndarray, bands: Iterable[slice]
    ) -> np.ndarray | None:
        """Backpropagate an HWNC gradient. Each of its ``bands`` must have the ReLU mask applied when it is yielded."""
        if self._tiled:
            for _ in bands:
                pass
            dx = self._buffer("dx", self._x.shape)
            self.weight_gradient[:], self.bias_gradient[:] = self._tiled.backward(
                dy, dx
            )
            return None if self.is_first else _to_nhwc(dx)
        unfolded = zip(bands, self._unfold(self._x, "x"), strict=True)
        d_params = sum(
            skinny_matmul(patches, dy[band].reshape(-1, len(self.bias)))
            for band, patches in unfolded
        )
        self.weight_gradient[:], self.bias_gradient[:] = (
            d_params[:-1].reshape(self.weights.shape),
            d_params[-1],
        )
        if self.is_first:
            return None
        dx = self._buffer("dx", self._x.shape)
        channels = self._x.shape[3]
        flipped_kernel = self.weights[::-1, ::-1].swapaxes(2, 3).reshape(-1, channels)
        for band, patches in zip(
            _split_row_bands(dy), self._unfold(dy, "dy"), strict=True
        ):
            np.matmul(
                patches[:-1].T, flipped_kernel, out=dx[band].reshape(-1, channels)
            )
        return _to_nhwc(dx)

    def _multiply_patches(self) -> Iterator[slice]:
        kernel = np.vstack([self.weights.reshape(-1, len(self.bias)), self.bias])
        for band, patches in zip(
            _split_row_bands(self._y), self._unfold(self._x, "x"), strict=True
        ):
            skinny_matmul(
                patches.T, kernel, out=self._y[band].reshape(-1, len(self.bias))
            )
            yield band

    def _unfold(self, x: np.ndarray, name: str) -> Iterator[np.ndarray]:
        """Yield the im2col matrix of each output band. Each column holds a 3x3 patch and a 1 for the bias."""
        height, width, batch_size, channels = x.shape
        padded = self._buffer(
            f"padded {name}", (channels, height + 2, width + 2, batch_size)
        )
        padded[:, :: height + 1] = padded[:, :, :: width + 1] = 0
        padded[:, 1:-1, 1:-1] = x.transpose(3, 0, 1, 2)
        windows = sliding_window_view(padded, (3, 3), axis=(1, 2)).transpose(
            4, 5, 0, 1, 2, 3
        )
        for band in _split_row_bands(self._y):
            band_windows = windows[:, :, :, band]
            patches = self._buffer(
                "patches", (9 * channels + 1, math.prod(band_windows.shape[3:]))
            )
            patches[:-1].reshape(band_windows.shape)[:], patches[-1] = band_windows, 1
            yield patches


class BatchNorm(Layer):
    """Batch normalisation. The rows of the weights are gamma, beta, running mean and running variance.

    Training normalises with the batch statistics and updates their moving average in the last two rows.
    """

    momentum = 0.99

    def forward(self, x, rng):
        self._x = x = _to_hwnc(x)
        sums = (
            None if rng is None else _accumulate_moments(x, _zero_sums(x)).sum(axis=1)
        )
        return _to_nhwc(
            _apply_affine(
                x,
                *self.forward_terms(sums, x.size // x.shape[3]),
                self._buffer("y", x.shape),
            )
        )

    def backward(self, dy):
        dy = _to_hwnc(dy)
        sums = _gradient_sums(dy, self._x, is_pooled=False)
        slope, offset, scale = self.backward_terms(sums, dy.size // dy.shape[3])
        dx = _apply_affine(self._x, slope, offset, self._buffer("y", dy.shape))
        dx += _apply_affine(dy, scale, None, dy)
        return _to_nhwc(dx)

    def forward_terms(
        self, sums: Sequence[np.ndarray] | None, positions: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the coefficients of y = x * scale + shift. Training passes per-channel ``sums`` of x and x * x."""
        gamma, beta, mean, variance = self.weights
        if sums is not None:
            mean = sums[0] / positions
            variance = np.maximum(sums[1] / positions - mean**2, 0)
            self.weights[2:] += (1 - self.momentum) * (
                np.stack([mean, variance]) - self.weights[2:]
            )
        self._mean, self._precision = mean, 1 / np.sqrt(variance + NORM_EPSILON)
        scale = gamma * self._precision
        return scale, beta - mean * scale

    def backward_terms(
        self, sums: Sequence[np.ndarray], positions: int
    ) -> tuple[np.ndarray, ...]:
        """Fill the weight gradient from the per-channel ``sums`` of dy and dy * x.

        Return the coefficients of dx = x * slope + offset + dy * scale.
        """
        d_beta = sums[0]
        scale = self.weights[0] * self._precision
        d_gamma = (sums[1] - self._mean * d_beta) * self._precision
        self.weight_gradient[:2] = d_gamma, d_beta
        slope = -scale * self._precision * d_gamma / positions
        return slope, -slope * self._mean - scale * d_beta / positions, scale


class MaxPool(Layer):
    """2x2 max pooling, applied vertically and then horizontally. An odd last row or column is dropped."""

    def forward(self, x, rng):
        x = _to_hwnc(x)
        self._shape, y = x.shape, self._buffer("y", _pooled_shape(x))
        self._choices = self.choose(x, y, is_training=rng is not None)
        return _to_nhwc(y)

    def backward(self, dy):
        dx = self._buffer("dx", self._shape)
        dx[:] = 0
        self.add_to_chosen(_to_hwnc(dy), self._choices, dx)
        return _to_nhwc(dx)

    def choose(
        self, x: np.ndarray, out: np.ndarray, is_training: bool
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Pool image rows into ``out``. In training, return the argmax masks for the lower row and right column."""
        upper, lower = x[:-1:2], x[1::2]
        vertical_max = np.maximum(upper, lower, out=self._buffer("higher", upper.shape))
        left = vertical_max[:, :-1:2]
        right = vertical_max[:, 1::2]
        np.maximum(left, right, out=out)
        return (
            (_mask_to_bytes(lower > upper), _mask_to_bytes(right > left))
            if is_training
            else None
        )

    def add_to_chosen(
        self,
        dy: np.ndarray,
        argmax_masks: tuple[np.ndarray, np.ndarray],
        dx: np.ndarray,
    ) -> None:
        """Scatter-add ``dy`` into ``dx`` at the argmax positions recorded by :meth:`choose`."""
        lower_mask, right_mask = argmax_masks
        d_vertical_max = self._buffer("higher", lower_mask.shape)
        d_vertical_max[:, 2 * dy.shape[1] :] = 0
        np.subtract(
            dy,
            np.multiply(dy, right_mask, out=d_vertical_max[:, 1::2]),
            out=d_vertical_max[:, :-1:2],
        )
        d_lower = np.multiply(
            d_vertical_max, lower_mask, out=self._buffer("lower", d_vertical_max.shape)
        )
        dx[1::2] += d_lower
        dx[:-1:2] += np.subtract(d_vertical_max, d_lower, out=d_vertical_max)


class FusedConv(Layer):
    """A convolution fused with the following ``norm`` and optional ``pool``, equivalent to running them in sequence.

    A batch is far larger than the CPU cache, so separate layers would each read it from memory several times. Here
    each row band goes through all operations up to the next reduction over the batch. Batch norm is monotonic per
    channel (decreasing where gamma is negative), so pooling can run first, leaving a quarter of the values to
    normalise.
    """

    def __init__(self, conv: Conv, norm: BatchNorm, pool: MaxPool | None = None):
        super().__init__(conv.weights, conv.bias)
        self._conv = conv
        self._norm = norm
        self._pool = pool

    def forward(self, x, rng):
        is_training = rng is not None
        x, bands = self._conv.in_bands(_to_hwnc(x), is_training)
        self._x, self._choices = x, []
        self._chosen = self._buffer("chosen", _pooled_shape(x)) if self._pool else x
        sums, zeros = _zero_sums(x), self._zero_row(x)
        for band in bands:
            activations = np.maximum(x[band], zeros, out=x[band])
            if is_training:
                _accumulate_moments(activations, sums)
            if self._pool:
                self._choices.append(
                    self._choose(
                        activations, self._chosen[_pooled_band(band)], is_training
                    )
                )
        scale, shift = self._norm.forward_terms(
            sums.sum(axis=1) if is_training else None, x.size // x.shape[3]
        )
        return _to_nhwc(
            _apply_affine(
                self._chosen, scale, shift, self._buffer("y", self._chosen.shape)
            )
        )

    def backward(self, dy):
        dy = _to_hwnc(dy)
        sums = _gradient_sums(dy, self._chosen, is_pooled=self._pool is not None)
        coefficients = self._norm.backward_terms(sums, self._x.size // dy.shape[3])
        return self._conv.backward_from_products(
            self._x, self._turn_into_gradient(dy, *coefficients)
        )

    def _choose(
        self, x: np.ndarray, out: np.ndarray, is_training: bool
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Select the value in each window that is largest after batch norm, or the first value where gamma is 0."""
        signs = np.sign(self._norm.weights[0])
        if signs.min() > 0:
            return self._pool.choose(x, out, is_training)
        masks = self._pool.choose(
            _apply_affine(x, signs, None, self._buffer("signed", x.shape)),
            out,
            is_training,
        )
        _apply_affine(out, signs, None, out)[..., signs == 0] = x[
            :-1:2, :-1:2, :, signs == 0
        ]
        return masks

    def _turn_into_gradient(
        self, dy: np.ndarray, slope: np.ndarray, offset: np.ndarray, scale: np.ndarray
    ) -> Iterator[slice]:
        """Overwrite the convolution output with its pre-activation gradient, yielding each completed band."""
        slope = _tile_to_row(slope, self._x)
        offset = _tile_to_row(offset, self._x)
        scale = _tile_to_row(scale, dy)
        for band_index, band in enumerate(_split_row_bands(self._x)):
            x = self._x[band]
            dy_band = dy[_pooled_band(band) if self._pool else band]
            relu_mask = _mask_to_bytes(x > 0)
            x *= slope
            x += offset
            dy_band *= scale
            if self._pool:
                self._pool.add_to_chosen(dy_band, self._choices[band_index], x)
            else:
                x += dy_band
            x *= relu_mask
            yield band


class FrozenConv(Conv):
    """An inference-only, double-precision convolution, fused with the following ``norm`` and ``pool`` if given.

    ReLU followed by batch norm is monotonic per channel (decreasing where gamma is negative). Negating the decreasing
    channels lets pooling run first, so ReLU and batch norm process only a quarter of the values.
    """

    def __init__(
        self, conv: Conv, norm: BatchNorm | None = None, pool: MaxPool | None = None
    ):
        self._norm, self._pool = norm, pool
        self._signs = (
            np.where(norm.weights[0] < 0, -1.0, 1.0)
            if norm
            else np.ones_like(conv.bias)
        )
        super().__init__(conv.weights * self._signs, conv.bias * self._signs)

    def forward(self, x, rng):
        conv_output, bands = self.in_bands(_to_hwnc(x), is_training=False)
        y = (
            self._buffer("pooled", _pooled_shape(conv_output))
            if self._pool
            else conv_output
        )
        signs = _tile_to_row(self._signs, y)
        zeros = self._zero_row(y)
        for band in bands:
            y_band = y[_pooled_band(band) if self._pool else band]
            if self._pool:
                self._pool.choose(conv_output[band], y_band, is_training=False)
            np.maximum(np.multiply(y_band, signs, out=y_band), zeros, out=y_band)
        return self._norm.forward(_to_nhwc(y), None) if self._norm else _to_nhwc(y)


class GlobalAveragePool(Layer):
    """Average each channel over height and width."""

    def forward(self, x, rng):
        x = _to_hwnc(x)
        self._shape = x.shape
        return x.mean(axis=0).mean(axis=0)

    def backward(self, dy):
        dx = self._buffer("dx", self._shape)
        dx[:] = dy / (self._shape[0] * self._shape[1])
        return _to_nhwc(dx)


class Flatten(Layer):
    """Flatten each sample in row-major order."""

    def forward(self, x, rng):
        self._shape = x.shape
        return x.reshape(len(x), -1)

    def backward(self, dy):
        return dy.reshape(self._shape)


class Dropout(Layer):
    """Inverted dropout: in training, zero a random fraction of the values and scale up the rest."""

    def forward(self, x, rng):
        if rng is None:
            return x
        draws = (
            rng.bit_generator.random_raw(x.size // 4 + 1)
            .view(np.uint16)[: x.size]
            .reshape(x.shape)
        )
        keep_mask, self._boost = draws >= round(self.rate * 2**16), x.dtype.type(
            1 / (1 - self.rate)
        )
        self._kept = _mask_to_bytes(_to_hwnc(keep_mask) if x.ndim == 4 else keep_mask)
        return self._thin_out(x, "y")

    def backward(self, dy):
        return self._thin_out(dy, "dx")

    def _thin_out(self, x: np.ndarray, name: str) -> np.ndarray:
        x = _to_hwnc(x) if x.ndim == 4 else x
        y = self._buffer(name, self._kept.shape)
        for band in _split_row_bands(y):
            np.multiply(x[band], self._kept[band], out=y[band])
            y[band] *= self._boost
        return _to_nhwc(y) if y.ndim == 4 else y


class Logits(Layer):
    """A dense layer without activation. The network applies softmax to its outputs."""

    def forward(self, x, rng):
        self._x = x
        return skinny_matmul(x, self.weights) + self.bias

    def backward(self, dy):
        skinny_matmul(self._x.T, dy, out=self.weight_gradient)
        self.bias_gradient[:] = dy.sum(axis=0)
        return (self.weights @ dy.T).T


class Dense(Logits):
    """A dense layer followed by a ReLU."""

    def forward(self, x, rng):
        self._y = np.maximum(super().forward(x, rng), 0)
        return self._y

    def backward(self, dy):
        return super().backward(dy * (self._y > 0))


class BiLstm(Layer):
    """A bidirectional LSTM that returns both hidden states at every timestep.

    Both directions are computed together, the second on the reversed sequence. The gate order is input, forget,
    candidate, output. Arrays multiplied by the weights have the leading axes (direction, timestep, sample). The cell
    state and each gate are time-major, so that the many small operations of a timestep use contiguous memory.
    """

    def forward(self, x, rng):
        hidden = self._run(x)
        return np.concatenate([hidden[0], hidden[1, ::-1]], axis=2).swapaxes(0, 1)

    def backward(self, dy):
        dy_forward, dy_backward = np.split(dy.swapaxes(0, 1), 2, axis=2)
        return self._run_back(np.stack([dy_forward, dy_backward[::-1]]))

    def _run(self, x: np.ndarray) -> np.ndarray:
        batch_size, steps, input_size = x.shape
        units = self.weights.shape[2] // 4
        inputs = self._buffer("x", (2, steps, batch_size, input_size))
        inputs[0] = x.swapaxes(0, 1)
        inputs[1] = inputs[0, ::-1]
        self._x = inputs.reshape(2, -1, input_size)
        # sigmoid(z) = tanh(z / 2) / 2 + 1 / 2, so a single tanh call computes all four gates.
        scale = np.tile(
            np.repeat([0.5, 0.5, 1, 0.5], units).astype(inputs.dtype),
            (2, batch_size, 1),
        )
        weights = self.weights * scale[:, :1]
        bias = self.bias.reshape(2, 1, -1) * scale
        offset = 1 - scale
        input_proj = self._buffer("sums", (2, steps, batch_size, 4 * units))
        recurrent = weights[:, input_size:]
        np.matmul(
            self._x, weights[:, :input_size], out=input_proj.reshape(2, -1, 4 * units)
        )

        self._gates = gates = self._buffer("gates", (4, steps, 2, batch_size, units))
        self._cell = cell = self._buffer("cell", (steps + 1, 2, batch_size, units))
        self._hidden = hidden = self._buffer(
            "hidden", (2, steps + 1, batch_size, units)
        )
        cell[0] = hidden[:, 0] = 0
        z = self._buffer("step", scale.shape)
        (input_gate, forget_gate, candidate, output_gate), z_by_gate = (
            gates,
            _split_gates(z),
        )
        for step in range(steps):
            np.add(input_proj[:, step], bias, out=z)
            z += hidden[:, step] @ recurrent
            np.tanh(z, out=z)
            z *= scale
            z += offset
            gates[:, step] = z_by_gate
            new_cell = np.add(
                forget_gate[step] * cell[step],
                input_gate[step] * candidate[step],
                out=cell[step + 1],
            )
            hidden[:, step + 1] = output_gate[step] * np.tanh(new_cell)
        return hidden[:, 1:]

    def _slopes(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield dh/dc and the local derivatives of the four gates for each timestep, in reverse order."""
        for start in reversed(range(0, len(self._cell) - 1, _TIMESTEP_CHUNK_SIZE)):
            chunk = slice(start, start + _TIMESTEP_CHUNK_SIZE)
            (input_gate, forget_gate, candidate, output_gate), tanh_cell = self._gates[
                :, chunk
            ], np.tanh(self._cell[1:][chunk])
            derivatives = [
                output_gate * (1 - tanh_cell**2),
                candidate * input_gate * (1 - input_gate),
                self._cell[:-1][chunk] * forget_gate * (1 - forget_gate),
                input_gate * (1 - candidate**2),
                tanh_cell * output_gate * (1 - output_gate),
            ]
            yield from zip(
                *(derivative[::-1] for derivative in derivatives), strict=True
            )

    def _run_back(self, d_hidden: np.ndarray) -> np.ndarray | None:
        _, steps, batch_size, units = d_hidden.shape
        input_size = self._x.shape[2]
        forget_gate = self._gates[1]
        d_gates = self._buffer("sums", (2, steps, batch_size, 4 * units))
        dz = self._buffer("step", (4, 2, batch_size, units))
        (dz_input, dz_forget, dz_candidate, dz_output), d_by_gate = dz, _split_gates(
            d_gates
        )
        recurrent = np.ascontiguousarray(self.weights[:, input_size:].swapaxes(1, 2))
        dh, dc = np.zeros((2, 2, batch_size, units), d_gates.dtype)
        for step, derivatives in zip(
            reversed(range(steps)), self._slopes(), strict=True
        ):
            dh_dc, dc_dz_input, dc_dz_forget, dc_dz_candidate, dh_dz_output = (
                derivatives
            )
            dh += d_hidden[:, step]
            dc += dh * dh_dc
            np.multiply(dc_dz_input, dc, out=dz_input)
            np.multiply(dc_dz_forget, dc, out=dz_forget)
            np.multiply(dc_dz_candidate, dc, out=dz_candidate)
            np.multiply(dh_dz_output, dh, out=dz_output)
            d_by_gate[:, :, step] = dz
            np.matmul(d_gates[:, step], recurrent, out=dh)
            dc *= forget_gate[step]

        d_gates = d_gates.reshape(2, steps * batch_size, -1)
        self.weight_gradient[:, :input_size] = self._x.swapaxes(1, 2) @ d_gates
        self.weight_gradient[:, input_size:] = (
            self._hidden[:, :-1].reshape(2, -1, units).swapaxes(1, 2) @ d_gates
        )
        self.bias_gradient[:] = d_gates.sum(axis=1).ravel()
        if self.is_first:
            return None
        dx = (d_gates @ self.weights[:, :input_size].swapaxes(1, 2)).reshape(
            2, steps, batch_size, input_size
        )
        return (dx[0] + dx[1, ::-1]).swapaxes(0, 1)


class BiLstmLast(BiLstm):
    """A bidirectional LSTM that returns the final hidden state of each direction."""

    def forward(self, x, rng):
        return np.concatenate(self._run(x)[:, -1], axis=1)

    def backward(self, dy):
        d_hidden = np.zeros_like(self._hidden[:, 1:])
        d_hidden[:, -1] = np.split(dy, 2, axis=1)
        return self._run_back(d_hidden)


def fused(layers: Sequence[Layer]) -> list[Layer]:
    """Return equivalent, faster fused layers for training and inference. They share weights with ``layers``."""
    result, remaining = [], list(layers)
    while remaining:
        layer_types = [type(layer) for layer in remaining[:3]]
        group_size = (
            3
            if layer_types == [Conv, BatchNorm, MaxPool]
            else 2 if layer_types[:2] == [Conv, BatchNorm] else 1
        )
        result.append(
            FusedConv(*remaining[:group_size]) if group_size > 1 else remaining[0]
        )
        del remaining[:group_size]
    return result


def freeze_layers(layers: Sequence[Layer]) -> list[Layer]:
    """Return equivalent, faster layers for double-precision inference. They don't track later weight updates."""
    result, remaining = [], list(layers)
    while remaining:
        group_size = (
            3
            if [type(layer) for layer in remaining[:3]] == [Conv, BatchNorm, MaxPool]
            else 1
        )
        result.append(
            FrozenConv(*remaining[:group_size])
            if isinstance(remaining[0], Conv)
            else remaining[0]
        )
        del remaining[:group_size]
    return result


def aligned_zeros(size: int, dtype: np.dtype) -> np.ndarray:
    """Return a cache-line-aligned vector of zeros. Writes that cross cache lines take up to twice as long."""
    buffer = np.zeros(size + CACHE_LINE_BYTES, dtype)
    return buffer[-buffer.ctypes.data % CACHE_LINE_BYTES // buffer.itemsize :][:size]


def _to_hwnc(x: np.ndarray) -> np.ndarray:
    """Convert NHWC images to a contiguous HWNC array. Images produced by a layer need no copy."""
    return np.ascontiguousarray(x.transpose(1, 2, 0, 3))


def _to_nhwc(x: np.ndarray) -> np.ndarray:
    return x.transpose(2, 0, 1, 3)


def _split_gates(z: np.ndarray) -> np.ndarray:
    """Return a view with the four gates split out of the last axis into a new leading axis."""
    return np.moveaxis(z.reshape(*z.shape[:-1], 4, -1), -2, 0)


def _mask_to_bytes(mask: np.ndarray) -> np.ndarray:
    """View a boolean mask as uint8, which NumPy casts to float faster."""
    return mask.view(np.uint8)


def _split_row_bands(x: np.ndarray) -> list[slice]:
    """Split image rows into cache-sized bands, each spanning an even number of rows."""
    band_height = 2 * max(_BAND_VALUES // (2 * math.prod(x.shape[1:])), 1)
    return [
        slice(start, start + band_height) for start in range(0, len(x), band_height)
    ]


def _pooled_band(band: slice) -> slice:
    return slice(band.start // 2, band.stop // 2)


def _pooled_shape(x: np.ndarray) -> tuple[int, ...]:
    return (x.shape[0] // 2, x.shape[1] // 2, *x.shape[2:])


def _accumulate_moments(x: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Add x and x * x to ``sums`` per sample and channel, row by row so that rounding is independent of band size."""
    sum_x, sum_squares = sums.reshape(2, -1)
    rows = x.reshape(*x.shape[:2], -1)
    for row in np.ones(x.shape[1], x.dtype) @ rows:
        sum_x += row
    for row in np.einsum("rij,rij->rj", rows, rows):
        sum_squares += row
    return sums


def _gradient_sums(dy: np.ndarray, x: np.ndarray, is_pooled: bool) -> np.ndarray:
    """Sum dy and dy * x per channel. Unpooled rows are first added in pairs to match the rounding of pooled rows."""

    def sum_rows(values: np.ndarray) -> np.ndarray:
        if is_pooled:
            return values.sum(axis=1)
        odd_row = values[len(values) // 2 * 2 :]
        return np.concatenate(
            [(values[:-1:2] + values[1::2]).sum(axis=1), odd_row.sum(axis=1)]
        )

    sums = [
        (sum_rows(dy[band]), sum_rows(dy[band] * x[band]))
        for band in _split_row_bands(x)
    ]
    return np.concatenate(sums, axis=1).sum(axis=1).sum(axis=1)


def _zero_sums(x: np.ndarray) -> np.ndarray:
    return np.zeros((2, *x.shape[2:]), x.dtype)


def _tile_to_row(per_channel: np.ndarray, like: np.ndarray) -> np.ndarray:
    return (
        per_channel[None, None]
        .repeat(like.shape[2], axis=1)
        .repeat(like.shape[1], axis=0)
    )


def _apply_affine(
    x: np.ndarray, scale: np.ndarray, shift: np.ndarray | None, out: np.ndarray
) -> np.ndarray:
    """Apply a per-channel scale and optional shift, vectorised over whole image rows."""
    scale = _tile_to_row(scale, x)
    shift = None if shift is None else _tile_to_row(shift, x)
    for band in _split_row_bands(x):
        np.multiply(x[band], scale, out=out[band])
        if shift is not None:
            out[band] += shift
    return out
