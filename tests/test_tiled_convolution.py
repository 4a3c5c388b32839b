"""Test that tiled convolution matches direct convolution while using far fewer multiplications."""

from itertools import product

import numpy as np
import pytest

from classwright.models.neural import layers

# (height, width, channels, filters) of the wide convolution layers in the digit and emotion networks.
WIDE_CONV_SHAPES = [
    (28, 28, 32, 32),
    (14, 14, 32, 64),
    (14, 14, 64, 64),
    (7, 7, 64, 128),
    (66, 50, 32, 64),
    (33, 25, 64, 128),
]


def make_linear_conv(channels, filters, dtype):
    """Return a convolution layer with a bias large enough that the ReLU acts as the identity."""
    kernel = np.random.default_rng(6).normal(
        0, (9 * channels) ** -0.5, (3, 3, channels, filters)
    )
    conv = layers.Conv(kernel.astype(dtype), np.full(filters, 10, dtype))
    conv.weight_gradient, conv.bias_gradient = np.zeros_like(
        conv.weights
    ), np.zeros_like(conv.bias)
    return conv


def compute_normalized_errors(conv, batch_size, height, width):
    """Return absolute errors of the output, input gradient and weight gradient, in reference standard deviations."""
    rng = np.random.default_rng(7)
    kernel = conv.weights.astype(float)
    x, dy = (
        rng.normal(size=(batch_size, height, width, depth)).astype(conv.weights.dtype)
        for depth in kernel.shape[2:]
    )
    padded = np.pad(x.astype(float), [(0, 0), (1, 1), (1, 1), (0, 0)])
    y = np.zeros(dy.shape) + conv.bias
    dx = np.zeros_like(padded)
    d_kernel = np.zeros_like(kernel)
    for i, j in product(range(3), repeat=2):
        window = np.s_[:, i : i + height, j : j + width]
        y += padded[window] @ kernel[i, j]
        dx[window] += dy @ kernel[i, j].T
        d_kernel[i, j] = np.tensordot(padded[window], dy, ([0, 1, 2], [0, 1, 2]))
    pairs = [
        (conv.forward(x, rng), y),
        (conv.backward(dy), dx[:, 1:-1, 1:-1]),
        (conv.weight_gradient, d_kernel),
    ]
    return [np.abs(actual - expected) / expected.std() for actual, expected in pairs]


@pytest.mark.parametrize(("height", "width", "channels", "filters"), WIDE_CONV_SHAPES)
def test_training_step_uses_under_a_third_of_direct_multiplications(
    monkeypatch, height, width, channels, filters
):
    conv = make_linear_conv(channels, filters, np.float32)
    original_matmul = np.matmul
    multiplication_counts = []

    def counting_matmul(left, right, out=None):
        out = original_matmul(left, right, out=out)
        multiplication_counts.append(out.size * left.shape[-1])
        return out

    monkeypatch.setattr(np, "matmul", counting_matmul)
    y = conv.forward(
        np.ones((16, height, width, channels), np.float32), np.random.default_rng(0)
    )
    conv.backward(np.ones_like(y))
    direct_multiplications = 3 * y.size * 9 * channels
    assert (
        direct_multiplications / 9
        < sum(multiplication_counts)
        < direct_multiplications / 3
    )


@pytest.mark.parametrize(("height", "width", "channels", "filters"), WIDE_CONV_SHAPES)
def test_float32_is_accurate_to_about_five_digits(height, width, channels, filters):
    for error in compute_normalized_errors(
        make_linear_conv(channels, filters, np.float32), 2, height, width
    ):
        assert error.mean() < 2e-5 and error.max() < 5e-4


def test_reused_layer_matches_direct_convolution_across_input_shapes():
    conv = make_linear_conv(16, 5, np.float64)
    rng = np.random.default_rng(8)
    for height, width in rng.permutation(
        list(product(range(1, 18), repeat=2))
    ).tolist():
        assert (
            max(
                error.max()
                for error in compute_normalized_errors(
                    conv, int(rng.integers(1, 4)), height, width
                )
            )
            < 1e-11
        )
