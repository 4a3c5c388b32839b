"""Build, save, load and run neural networks, represented as layer specs and one flat parameter vector."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.random import Generator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf

from classwright.functions.arrow import to_list_array, to_matrix
from classwright.functions.draws import DEFAULT_SEED
from classwright.functions.scalars import ColumnOrName
from classwright.models.neural import layers
from classwright.session import create_local_df

LAYER_SCHEMA = "model_name string, layer_no int, kind string, shape array<int>, weights array<float>, bias array<float>"

# Every task holds the whole network in memory, so cap what is collected or broadcast at 256 MB.
MAX_PARAMETERS = 2**26

_LAYER_TYPES = {
    "conv": layers.Conv,
    "norm": layers.BatchNorm,
    "pool": layers.MaxPool,
    "average": layers.GlobalAveragePool,
    "flatten": layers.Flatten,
    "dropout": layers.Dropout,
    "dense": layers.Dense,
    "softmax": layers.Logits,
    "bilstm_all": layers.BiLstm,
    "bilstm_last": layers.BiLstmLast,
}

# Inference is fastest on large batches, but a convolution's output is many times the size of its input.
_INFERENCE_BATCH_SIZE = 64
_CONV_BATCH_BYTES = 400 << 10

# Each entry is a layer kind, paired where applicable with its number of filters or units, or its dropout rate.
Architecture = Sequence[str | tuple[str, float]]


@dataclass(frozen=True)
class LayerSpec:
    """A layer's configuration, without its parameter values."""

    kind: str
    shape: tuple[int, ...] = ()
    biases: int = 0
    rate: float = 0.0

    @property
    def weights(self) -> int:
        return math.prod(self.shape) if self.shape else 0


@dataclass(frozen=True, eq=False)
class Network:
    """A tensor classifier. If the first layer is recurrent, the columns of each input matrix are its timesteps."""

    specs: tuple[LayerSpec, ...]
    parameters: np.ndarray

    def __post_init__(self) -> None:
        if len(self.parameters) > MAX_PARAMETERS:
            raise ValueError(
                f"a network must have 1 to {MAX_PARAMETERS} parameters, not {len(self.parameters)}"
            )

    @classmethod
    def fresh(
        cls,
        architecture: Architecture,
        input_shape: Sequence[int],
        seed: int = DEFAULT_SEED,
    ) -> Network:
        """Create a randomly initialised network for tensors of ``input_shape``."""
        rng = np.random.default_rng(seed)
        specs = []
        parameter_arrays = []
        layer_configs = [
            (entry, 0) if isinstance(entry, str) else entry for entry in architecture
        ]
        dummy_batch = _reshape_input(layer_configs[0][0], np.zeros((1, *input_shape)))
        for kind, size in layer_configs:
            weights, bias = _init_weights(kind, dummy_batch.shape[-1], size, rng)
            dummy_batch = _LAYER_TYPES[kind](weights, bias).forward(dummy_batch, None)
            shape = weights.shape if weights.size else ()
            rate = size if kind == "dropout" else 0.0
            specs.append(LayerSpec(kind, shape, bias.size, rate))
            parameter_arrays += [weights.ravel(), bias]
        return cls(tuple(specs), np.concatenate(parameter_arrays, dtype=np.float32))

    @classmethod
    def from_frame(cls, rows: DataFrame) -> Network:
        """Build a network from a DataFrame of its layers, checking the parameter limit before collecting it."""
        size = rows.agg(F.sum(array_size("weights") + array_size("bias"))).first()[0]
        if not size or size > MAX_PARAMETERS:
            raise ValueError(
                f"a saved network must have 1 to {MAX_PARAMETERS} parameters, not {size or 0}"
            )
        table = rows.toArrow().sort_by("layer_no")
        specs, parameter_arrays = [], []
        for kind, shape, weights, bias in zip(
            *table.select(["kind", "shape", "weights", "bias"]).columns, strict=True
        ):
            spec = LayerSpec(kind.as_py(), tuple(shape.as_py()), len(bias))
            if spec.kind not in _LAYER_TYPES or spec.weights != len(weights):
                raise ValueError(
                    f"a saved layer is unknown or doesn't fit its shape: {spec}"
                )
            specs.append(spec)
            parameter_arrays += [weights.values.to_numpy(), bias.values.to_numpy()]
        return cls(tuple(specs), np.concatenate(parameter_arrays))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Network:
        """Load a network written by :meth:`save`."""
        return cls.from_frame(spark.read.schema(LAYER_SCHEMA).parquet(path))

    def save(self, spark: SparkSession, path: str, name: str) -> None:
        """Write one row per layer to Parquet. Dropout layers have no effect on inference and are omitted."""
        inference_layers = [
            layer
            for layer in _iter_parameter_views(self.specs, self.parameters)
            if layer[0].kind != "dropout"
        ]
        rows = [
            (name, layer_no, spec.kind, spec.shape, weights.ravel(), bias)
            for layer_no, (spec, weights, bias) in enumerate(inference_layers, start=1)
        ]
        create_local_df(spark, rows, LAYER_SCHEMA).write.parquet(path)

    def probabilities(
        self,
        spark: SparkSession,
        values: ColumnOrName,
        input_shape: Sequence[int],
        precision: type = np.float64,
    ) -> Column:
        """Return class probabilities for the flattened tensors in ``values``. ``np.float32`` is about twice as fast."""
        specs = self.specs
        broadcast_parameters = spark.sparkContext.broadcast(self.parameters)

        @arrow_udf("array<double>")
        def predict(tensors: pa.Array) -> pa.Array:
            stack = LayerStack(specs, broadcast_parameters.value.astype(precision))
            return to_list_array(
                stack.predict(
                    to_matrix(tensors, math.prod(input_shape)).reshape(-1, *input_shape)
                )
            )

        return predict(values)


class LayerStack:
    """A network's layers, instantiated inside a task. They hold views of ``parameters`` and see in-place updates."""

    def __init__(self, specs: Sequence[LayerSpec], parameters: np.ndarray):
        self.parameters = parameters
        self.gradient = layers.aligned_zeros(len(parameters), parameters.dtype)
        self._first_kind = specs[0].kind
        self._classes = specs[-1].biases
        self.layers = []
        for (spec, *layer_params), (_, *gradients) in zip(
            _iter_parameter_views(specs, parameters),
            _iter_parameter_views(specs, self.gradient),
            strict=True,
        ):
            layer = _LAYER_TYPES[spec.kind](
                *layer_params, spec.rate, is_first=not self.layers
            )
            layer.weight_gradient, layer.bias_gradient = gradients
            self.layers.append(layer)
        self._fused = layers.fused(self.layers)

    def predict(self, tensors: np.ndarray) -> np.ndarray:
        """Return class probabilities for any number of tensors, processing them in batches."""
        batch_size = _INFERENCE_BATCH_SIZE
        if not isinstance(self.layers[0], layers.BiLstm):
            sample_bytes = math.prod(tensors.shape[1:]) * self.parameters.itemsize
            batch_size = min(batch_size, math.ceil(_CONV_BATCH_BYTES / sample_bytes))
        probabilities = np.empty((len(tensors), self._classes))
        active_layers = (
            layers.freeze_layers(self.layers)
            if self.parameters.dtype == np.float64
            else self._fused
        )
        for start in range(0, len(tensors), batch_size):
            probabilities[start : start + batch_size] = self._through(
                active_layers, tensors[start : start + batch_size], None
            )
        return probabilities

    def forward(self, batch: np.ndarray, rng: Generator | None) -> np.ndarray:
        """Return class probabilities for one batch, in training mode if ``rng`` is given."""
        return self._through(self._fused, batch, rng)

    def _through(
        self,
        active_layers: Sequence[layers.Layer],
        batch: np.ndarray,
        rng: Generator | None,
    ) -> np.ndarray:
        x = _reshape_input(
            self._first_kind, batch.astype(self.parameters.dtype, copy=False)
        )
        for layer in active_layers:
            x = layer.forward(x, rng)
        exp_logits = np.exp(x - x.max(axis=1, keepdims=True), dtype=np.float64)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def backward(self, probabilities: np.ndarray, labels: np.ndarray) -> None:
        """Backpropagate the last batch's mean cross-entropy loss into ``gradient``."""
        dy = ((probabilities - np.eye(self._classes)[labels]) / len(labels)).astype(
            self.parameters.dtype
        )
        # Flush tiny gradients to zero; they would underflow to subnormal floats, which are many times slower.
        dy[np.abs(dy) < 1e-15] = 0
        for layer in reversed(self._fused):
            dy = layer.backward(dy)


def _reshape_input(first_kind: str, batch: np.ndarray) -> np.ndarray:
    if first_kind.startswith("bilstm"):
        return batch.reshape(batch.shape[:3]).swapaxes(1, 2)
    return batch.reshape(*batch.shape[:3], -1) if first_kind == "conv" else batch


def _iter_parameter_views(
    specs: Sequence[LayerSpec], vector: np.ndarray
) -> Iterator[tuple[LayerSpec, np.ndarray, np.ndarray]]:
    start = 0
    for spec in specs:
        bias_start = start + spec.weights
        end = start + spec.weights + spec.biases
        yield spec, vector[start:bias_start].reshape(spec.shape or 0), vector[
            bias_start:end
        ]
        start = end


def _init_weights(
    kind: str, input_size: int, size: int, rng: Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return Glorot-uniform kernels and zero biases. Recurrent weights are orthogonal and forget-gate biases are 1."""

    def glorot(*shape: int) -> np.ndarray:
        limit = math.sqrt(6 / (math.prod(shape[:-2]) * (shape[-2] + shape[-1])))
        return rng.uniform(-limit, limit, shape)

    def orthogonal(rows: int, columns: int) -> np.ndarray:
        q, r = np.linalg.qr(rng.standard_normal((columns, rows)))
        return (q * np.sign(r.diagonal())).T

    if kind == "conv":
        return glorot(3, 3, input_size, size), np.zeros(size)
    if kind in ("dense", "softmax"):
        return glorot(input_size, size), np.zeros(size)
    if kind == "norm":
        return np.outer([1.0, 0.0, 0.0, 1.0], np.ones(input_size)), np.zeros(0)
    if kind.startswith("bilstm"):
        direction_weights = [
            np.vstack([glorot(input_size, 4 * size), orthogonal(size, 4 * size)])
            for _ in range(2)
        ]
        return np.stack(direction_weights), np.tile(
            np.repeat([0.0, 1.0, 0.0, 0.0], size), 2
        )
    return np.zeros(0), np.zeros(0)
