"""Test that a training step's matrix products, split into small blocks to avoid copies, match reference results."""

import math

import numpy as np
import pytest

from classwright.models.neural import layers


@pytest.mark.parametrize(
    ("count", "inputs", "units"),
    [
        (1, 1, 1),
        (31, 3136, 256),
        (7, 449, 333),
        (10, 3473, 32),
        (3585, 10, 32),
        (7, 9, 28_673),
        (301, 897, 299),
    ],
)
def test_blocked_matmul_matches_full_matmul(count, inputs, units):
    """Use small integer values so that float32 sums have no rounding error and can be compared exactly."""
    rng = np.random.default_rng(12)
    shapes = [(count, inputs), (inputs, units), units, (count, units)]
    x, weights, bias, dy = (
        rng.integers(-9, 10, shape).astype(np.float32) for shape in shapes
    )
    dense = layers.Logits(weights, bias)
    dense.weight_gradient, dense.bias_gradient = np.full_like(
        weights, np.nan
    ), np.full_like(bias, np.nan)
    np.testing.assert_array_equal(dense.forward(x, rng), x @ weights + bias)
    np.testing.assert_array_equal(dense.backward(dy), dy @ weights.T)
    np.testing.assert_array_equal(dense.weight_gradient, x.T @ dy)
