"""Tree aggregation of per-task, model-sized vectors, so the data collected doesn't grow with the number of tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from threading import Condition
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

CHUNK_SCHEMA = "origin long, piece long, numbers binary"

MAX_COLLECTED_BYTES = 128 << 20

# Tree training takes thousands of passes, so only very small histograms are collected without merging on executors.
MAX_UNMERGED_BYTES = 256 << 10

_CHUNK_BYTES = 512 << 10
_FAN_IN = 64


class MemoryBudget:
    """A byte budget shared across threads.

    A reservation blocks until enough bytes are free. One that exceeds the entire budget runs exclusively.
    """

    def __init__(self, size: int):
        self._size = size
        self._reserved = 0
        self._changed = Condition()

    @contextmanager
    def reserve(self, num_bytes: int) -> Iterator[None]:
        with self._changed:
            self._changed.wait_for(
                lambda: not self._reserved or self._reserved + num_bytes <= self._size
            )
            self._reserved += num_bytes
        try:
            yield
        finally:
            with self._changed:
                self._reserved -= num_bytes
                self._changed.notify_all()


# Limits the total bytes being collected to the driver across all concurrent fits.
_COLLECT_BUDGET = MemoryBudget(2 * MAX_COLLECTED_BYTES)


def split_into_chunks(task_id: int, vector: np.ndarray) -> pa.RecordBatch:
    """Split a task's vector into rows of :data:`CHUNK_SCHEMA`. Task IDs are zero-based."""
    raw = vector.tobytes()
    chunks = [
        raw[start : start + _CHUNK_BYTES] for start in range(0, len(raw), _CHUNK_BYTES)
    ]
    return pa.record_batch(
        {
            "origin": [task_id] * len(chunks),
            "piece": range(len(chunks)),
            "numbers": chunks,
        }
    )


def sum_vectors(
    chunks_df: DataFrame,
    num_vectors: int,
    length: int,
    dtype: DTypeLike,
    max_bytes: int = MAX_COLLECTED_BYTES,
) -> np.ndarray:
    """Sum the vectors from all tasks in a deterministic order.

    While their total size exceeds ``max_bytes``, the executors pre-aggregate them chunk by chunk in groups of 64.
    """

    def sum_chunks(table: pa.Table) -> np.ndarray:
        sorted_indices = np.argsort(table["origin"].to_numpy())
        return sum(
            np.frombuffer(table["numbers"][row].as_buffer(), dtype)
            for row in sorted_indices
        )

    def merge_group(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "origin": table["team"][:1],
                "piece": table["piece"][:1],
                "numbers": [sum_chunks(table).tobytes()],
            }
        )

    while (
        num_vectors > 1 and num_vectors * length * np.dtype(dtype).itemsize > max_bytes
    ):
        keyed_df = chunks_df.withColumn("team", floor(col("origin") / _FAN_IN))
        chunks_df = keyed_df.groupBy("team", "piece").applyInArrow(
            merge_group, CHUNK_SCHEMA
        )
        num_vectors = math.ceil(num_vectors / _FAN_IN)

    result = np.zeros(length, dtype)
    with _COLLECT_BUDGET.reserve(num_vectors * result.nbytes):
        collected = chunks_df.toArrow()
        for row in np.argsort(collected["origin"].to_numpy()):
            chunk = np.frombuffer(collected["numbers"][row].as_buffer(), dtype)
            start = collected["piece"][row].as_py() * _CHUNK_BYTES // result.itemsize
            result[start : start + len(chunk)] += chunk
    return result


def sum_histograms(
    blocks: RDD,
    build_histogram: Callable[[Iterable], Iterator[np.ndarray]],
    size: int,
    max_bytes: int = MAX_UNMERGED_BYTES,
) -> np.ndarray:
    """Sum the integer arrays that ``build_histogram`` yields, one of ``size`` bytes per partition.

    Integer sums don't depend on the order of addition. The executors merge the arrays in groups of 64 until at most
    two arrays or ``max_bytes`` remain to be collected.
    """
    histograms, num_partitions = (
        blocks.mapPartitions(build_histogram).map(_CompressedArray.of),
        blocks.getNumPartitions(),
    )
    while num_partitions > 2 and num_partitions * size > max_bytes:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        histograms = (
            histograms.mapPartitionsWithIndex(_key_by_merge_group)
            .partitionBy(num_partitions, int)
            .mapPartitions(_merge_histograms)
        )
    with _COLLECT_BUDGET.reserve(num_partitions * size):
        return sum(histogram.restored() for histogram in histograms.collect())


class _CompressedArray(NamedTuple):
    """An integer array compressed for transfer. Bytes are grouped by significance, since high bytes rarely differ."""

    content: bytes
    shape: tuple[int, ...]
    dtype: np.dtype

    @classmethod
    def of(cls, array: np.ndarray) -> _CompressedArray:
        byte_planes = array.ravel().view(np.uint8).reshape(-1, array.itemsize).T.copy()
        return cls(
            pa.compress(byte_planes, "zstd", asbytes=True), array.shape, array.dtype
        )

    def restored(self) -> np.ndarray:
        raw = pa.decompress(
            self.content, math.prod(self.shape) * self.dtype.itemsize, "zstd"
        )
        byte_planes = np.frombuffer(raw, np.uint8).reshape(self.dtype.itemsize, -1)
        return np.stack(byte_planes, axis=1).view(self.dtype).reshape(self.shape)


def _key_by_merge_group(
    task: int, histograms: Iterable[_CompressedArray]
) -> Iterator[tuple[int, _CompressedArray]]:
    return ((task // _FAN_IN, histogram) for histogram in histograms)


def _merge_histograms(
    team: Iterable[tuple[int, _CompressedArray]],
) -> Iterator[_CompressedArray]:
    yield _CompressedArray.of(sum(histogram.restored() for _, histogram in team))
