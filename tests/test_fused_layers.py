"""Test that the optimised convolution training paths match the unfused layers and the definition of convolution."""

import tracemalloc
from itertools import product

import numpy as np
import pytest

from classwright.models.neural import layers
from classwright.models.neural.network import Network, LayerStack

CONV_POOL_BLOCK = (("conv", 16), "norm", "pool")
ARCHITECTURE = (
    *CONV_POOL_BLOCK,
    ("dropout", 0.2),
    ("conv", 20),
    "norm",
    *CONV_POOL_BLOCK,
    ("conv", 3),
    "flatten",
    ("softmax", 3),
)


def run_training_step(stack, batch):
    probabilities = stack.forward(batch, np.random.default_rng(0))
    stack.backward(probabilities, np.arange(len(batch)) % 3)
    return probabilities, stack.gradient, stack.parameters, stack.predict(batch)


@pytest.mark.parametrize("band_values", [1, 2_000, 2**16])
@pytest.mark.parametrize("shape", [(4, 4), (12, 20), (14, 12), (12, 9)])
def test_fused_layers_match_unfused_in_training_and_inference(
    monkeypatch, shape, band_values
):
    monkeypatch.setattr(layers, "_BAND_VALUES", band_values)
    rng = np.random.default_rng(4)
    network = Network.fresh(ARCHITECTURE, shape)
    fused_stack = LayerStack(
        network.specs,
        network.parameters
        + rng.normal(0, 0.05, network.parameters.size).astype(np.float32),
    )
    for batch_norm in (
        layer for layer in fused_stack.layers if isinstance(layer, layers.BatchNorm)
    ):
        batch_norm.weights[0] *= np.resize([1, -1, 0], batch_norm.weights.shape[1])
    monkeypatch.setattr(layers, "fused", list)
    unfused_stack = LayerStack(network.specs, fused_stack.parameters.copy())
    for batch_size in (3, 7, 1):
        batch = rng.normal(size=(batch_size, *shape))
        for actual, expected in zip(
            run_training_step(fused_stack, batch),
            run_training_step(unfused_stack, batch),
            strict=True,
        ):
            np.testing.assert_array_equal(actual, expected)


def test_fused_conv_pool_allocates_only_output_and_one_gradient_at_full_size():
    network = Network.fresh((*CONV_POOL_BLOCK, "average", ("softmax", 3)), (64, 64))
    batch = np.ones((64, 64, 64), np.float32)
    tracemalloc.start()
    try:
        run_training_step(LayerStack(network.specs, network.parameters), batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * 16 * batch.nbytes


@pytest.mark.parametrize(
    ("count", "height", "width", "channels", "filters"),
    [(1, 1, 1, 16, 5), (11, 7, 7, 64, 128), (3, 14, 14, 32, 64), (2, 41, 25, 20, 110)],
)
def test_wide_convolution_matches_reference_without_unfolding(
    monkeypatch, count, height, width, channels, filters
):
    rng = np.random.default_rng(5)
    x, dy = (
        rng.normal(size=(count, height, width, depth)) for depth in (channels, filters)
    )
    conv = layers.Conv(
        rng.normal(size=(3, 3, channels, filters)), rng.normal(size=filters)
    )
    conv.weight_gradient, conv.bias_gradient = np.zeros_like(conv.weights), np.zeros(
        filters
    )
    padded = np.pad(x, [(0, 0), (1, 1), (1, 1), (0, 0)])
    shifts = {
        (a, b): np.s_[:, a : a + height, b : b + width]
        for a, b in product(range(3), repeat=2)
    }
    y = np.maximum(
        sum(padded[shift] @ conv.weights[offset] for offset, shift in shifts.items())
        + conv.bias,
        0,
    )
    masked_dy = dy * (y > 0)
    expected_dx = np.zeros_like(padded)

    monkeypatch.delattr(layers.Conv, "_unfold")
    np.testing.assert_allclose(conv.forward(x, rng), y, atol=1e-10)
    dx = conv.backward(dy)
    for offset, shift in shifts.items():
        expected_dx[shift] += masked_dy @ conv.weights[offset].T
        expected_dw = padded[shift].reshape(-1, channels).T @ masked_dy.reshape(
            -1, filters
        )
        np.testing.assert_allclose(
            conv.weight_gradient[offset], expected_dw, atol=1e-10
        )
    np.testing.assert_allclose(dx, expected_dx[shifts[1, 1]], atol=1e-10)
    np.testing.assert_allclose(
        conv.bias_gradient, masked_dy.sum(axis=(0, 1, 2)), atol=1e-10
    )
