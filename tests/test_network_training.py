"""Tests for network training: finite-difference gradient checks and the parameter count limit."""

import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from classwright.functions.tensors import argmax
from classwright.models.neural import network
from classwright.models.neural.network import Network, LayerStack
from classwright.session import create_local_df
from tests.helpers import to_pandas

INPUT_SHAPE = (7, 6)
CONV_ARCHITECTURE = (
    ("conv", 4),
    "norm",
    "pool",
    ("dropout", 0.2),
    ("conv", 5),
    "flatten",
    ("dense", 12),
    ("softmax", 3),
)
AVERAGE_POOL_ARCHITECTURE = (
    ("conv", 3),
    ("conv", 2),
    "norm",
    "average",
    ("softmax", 3),
)
RECURRENT_ARCHITECTURE = (
    ("bilstm_all", 5),
    ("dropout", 0.2),
    ("bilstm_last", 4),
    ("softmax", 3),
)


@pytest.fixture(scope="module")
def samples(spark):
    """Return noisy images sorted by label, each with one bright pixel row that identifies its class."""
    labels = np.arange(360) // 120
    tensors = (
        np.random.default_rng(9).normal(0, 0.4, (360, *INPUT_SHAPE)).astype(np.float32)
    )
    tensors[np.arange(360), 2 * labels] += 1
    splits = ["train", "train", "train", "train", "val", "test"] * 60
    rows = zip(range(360), labels, splits, tensors.reshape(360, -1), strict=True)
    return create_local_df(
        spark, rows, "id long, label int, split string, cells array<float>"
    )


def fit(settings, samples_df, **options):
    return settings.fit(samples_df, ["id"], "label", "cells", **options)


@pytest.mark.parametrize(
    "architecture",
    [CONV_ARCHITECTURE, AVERAGE_POOL_ARCHITECTURE, RECURRENT_ARCHITECTURE],
)
def test_gradients_match_finite_differences(architecture):
    rng = np.random.default_rng(10)
    model = Network.fresh(architecture, INPUT_SHAPE)
    batch = rng.normal(size=(4, *INPUT_SHAPE))
    labels = np.array([0, 1, 2, 1])
    parameters = model.parameters + rng.normal(0, 0.05, model.parameters.size)

    def loss(weights):
        probabilities = LayerStack(model.specs, weights).forward(
            batch, np.random.default_rng(0)
        )
        return -np.log(probabilities[np.arange(4), labels]).mean()

    stack = LayerStack(model.specs, parameters.copy())
    stack.backward(stack.forward(batch, np.random.default_rng(0)), labels)
    numeric_grad = [
        (loss(parameters + eps) - loss(parameters - eps)) / 2e-6
        for eps in np.eye(len(parameters)) * 1e-6
    ]
    np.testing.assert_allclose(stack.gradient, numeric_grad, atol=1e-7)


def test_rejects_network_exceeding_max_parameters(spark, tmp_path, monkeypatch):
    Network.fresh(AVERAGE_POOL_ARCHITECTURE, INPUT_SHAPE).save(
        spark, str(tmp_path / "network"), "small"
    )
    monkeypatch.setattr(network, "MAX_PARAMETERS", 10)
    with pytest.raises(ValueError, match="1 to 10 parameters"):
        Network.load(spark, str(tmp_path / "network"))
    with pytest.raises(ValueError, match="1 to 10 parameters"):
        Network.fresh(AVERAGE_POOL_ARCHITECTURE, INPUT_SHAPE)
