"""Test that the optimised double-precision inference path matches the unoptimised layers."""

import numpy as np
import pytest

from classwright.models.neural import layers
from classwright.models.neural.network import Network, LayerStack

CONV_POOL_BLOCK = (("conv", 16), "norm", "pool")
ARCHITECTURE = (
    *CONV_POOL_BLOCK,
    ("conv", 20),
    "norm",
    *CONV_POOL_BLOCK,
    ("conv", 3),
    ("conv", 2),
    "flatten",
    ("softmax", 3),
)


@pytest.mark.parametrize("shape", [(4, 4), (16, 32), (37, 27)])
def test_predict_matches_forward_pass_without_unfolding_wide_layers(monkeypatch, shape):
    rng = np.random.default_rng(3)
    network = Network.fresh(ARCHITECTURE, shape)
    stack = LayerStack(
        network.specs, network.parameters + rng.normal(0, 0.05, network.parameters.size)
    )
    for batch_norm in (
        layer for layer in stack.layers if isinstance(layer, layers.BatchNorm)
    ):
        batch_norm.weights[0] *= np.resize([1, -1, 0], batch_norm.weights.shape[1])
    tensors = rng.normal(size=(21, *shape))
    expected = stack.forward(tensors, None)
    original_unfold = layers.Conv._unfold
    unfolded_channels = set()
    monkeypatch.setattr(
        layers.Conv,
        "_unfold",
        lambda conv, x, name: unfolded_channels.add(x.shape[3])
        or original_unfold(conv, x, name),
    )
    np.testing.assert_allclose(stack.predict(tensors), expected, rtol=1e-11)
    assert unfolded_channels == {1, 3}
