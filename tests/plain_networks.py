"""Reference NumPy forward pass for the saved networks, computed one sample at a time from each layer's definition."""

import numpy as np
import pyarrow.parquet as pq

from classwright.plans.common_sql import CLIPS
from classwright.plans.tensor_preparation_sql import UPSCALED_IMAGES
from tests.helpers import run_sql


def expected_probabilities(data_dir, model_name):
    """Return a saved network's output for every well-formed sample, keyed by sample ID."""
    layers = pq.read_table(f"{data_dir}/network_layers.parquet").to_pandas()
    layers = layers[layers.model_name == model_name].sort_values("layer_no")
    if model_name.startswith("emotion"):
        ids, values = run_sql(
            data_dir, f"SELECT clip_id, cells FROM {CLIPS} WHERE is_well_formed"
        ).columns
        tensors = np.stack(values.to_numpy()).reshape(-1, 132, 100)
    else:
        ids, _, values = run_sql(data_dir, UPSCALED_IMAGES).columns
        tensors = np.stack(values.to_numpy()).reshape(-1, 28, 28)
        tensors = tensors / tensors.max()
    inputs = (
        tensors.swapaxes(1, 2) if model_name.endswith("bilstm") else tensors[..., None]
    )
    return {
        sample_id: _forward_network(layers, x.astype(float))
        for sample_id, x in zip(ids.to_pylist(), inputs, strict=True)
    }


def _forward_network(layers, x):
    for kind, shape, weights, bias in layers[
        ["kind", "shape", "weights", "bias"]
    ].values:
        x = _forward_layer(
            kind,
            x,
            weights.astype(float).reshape(shape) if len(shape) else None,
            bias.astype(float),
        )
    return x


def _forward_layer(kind, x, weights, bias):
    if kind == "conv":
        padded, (height, width, _) = np.pad(x, [(1, 1), (1, 1), (0, 0)]), x.shape
        shifted = (
            padded[a : a + height, b : b + width] @ weights[a, b]
            for a in range(3)
            for b in range(3)
        )
        return np.maximum(sum(shifted) + bias, 0)
    if kind == "norm":
        gamma, beta, mean, variance = weights
        return gamma * (x - mean) / np.sqrt(variance + 0.001) + beta
    if kind == "pool":
        height, width = x.shape[0] // 2, x.shape[1] // 2
        return (
            x[: 2 * height, : 2 * width]
            .reshape(height, 2, width, 2, -1)
            .max(axis=(1, 3))
        )
    if kind == "average":
        return x.mean(axis=(0, 1))
    if kind == "flatten":
        return x.ravel()
    if kind == "dense":
        return np.maximum(x @ weights + bias, 0)
    if kind == "softmax":
        exp_logits = np.exp(x @ weights + bias)
        return exp_logits / exp_logits.sum()
    forward_bias, backward_bias = bias.reshape(2, -1)
    forward_states = _forward_lstm(x, weights[0], forward_bias)
    backward_states = _forward_lstm(x[::-1], weights[1], backward_bias)
    return np.hstack(
        [forward_states, backward_states[::-1]]
        if kind == "bilstm_all"
        else [forward_states[-1], backward_states[-1]]
    )


def _forward_lstm(sequence, weights, bias):
    def sigmoid(z):
        return 1 / (1 + np.exp(-z))

    h = c = np.zeros(len(bias) // 4)
    hidden_states = []
    for x in sequence:
        i, f, g, o = (np.concatenate([x, h]) @ weights + bias).reshape(4, -1)
        c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
        h = sigmoid(o) * np.tanh(c)
        hidden_states.append(h)
    return np.array(hidden_states)
