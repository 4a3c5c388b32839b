"""Look up 64-bit keys in a map that is partitioned into segments because it grows with the corpus.

A map that is small enough is broadcast. Otherwise, each document shard sends its distinct keys to their segments and
receives the values. Keys are shuffled as Arrow lists sliced from a single array, so no Python object is created per
segment, however many there are. A task holds one segment in memory at a time and streams lookup requests against it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from classwright.llm.arrays import find_run_starts
from classwright.llm.log_bloom import KEY_BATCH_SIZE
from classwright.llm.rows import shard_count

# Returns the keys' values. Called with (payload, keys) or (concatenated payloads, keys, byte span per key).
PayloadReader = Callable[..., np.ndarray]

_EMPTY_PAYLOAD = bytes(8)
_COLLECT_BATCH_BYTES = 16 << 20
_ANSWERED_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class SegmentedMap:
    """A map from keys to small integers, materialized as rows of ``segment`` and a ``payload`` that ``read`` decodes.

    Segment ids are less than ``count``. A segment with no row maps all of its keys to 0.
    """

    rows: DataFrame
    count: int
    read: PayloadReader

    def broadcast(self, max_bytes: int) -> Broadcast | None:
        """Broadcast the concatenated payloads and their spans. Return None if the payloads exceed ``max_bytes``."""
        total_bytes = self.rows.agg(F.sum(octet_length("payload"))).first()[0] or 0
        if total_bytes > max_bytes:
            return None
        offset = len(_EMPTY_PAYLOAD)
        payloads = np.zeros(offset + total_bytes, np.uint8)
        spans = np.tile([[0], [offset]], self.count)
        for segment, payload in self.rows.coalesce(
            shard_count(total_bytes, _COLLECT_BATCH_BYTES)
        ).toLocalIterator():
            spans[:, segment] = start, offset = offset, offset + len(payload)
            payloads[start:offset] = np.frombuffer(payload, np.uint8)
        return self.rows.sparkSession.sparkContext.broadcast((payloads, spans))

    def answers(
        self, shards: GroupedData, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Look up each ``shard`` group's sorted distinct keys. Read its results with :func:`unpack_lookup_results`."""

        def build_requests(shard: pa.Table) -> pa.Table:
            requests = pa.table(group_by_segment(extract_keys(shard), n_segments))
            return requests.append_column(
                "shard", pa.repeat(shard["shard"][0], len(requests))
            )

        n_segments = self.count
        requests_df = shards.applyInArrow(
            build_requests, "segment long, keys array<long>, shard long"
        )
        combined_df = self.rows.unionByName(
            requests_df, allowMissingColumns=True
        ).repartition("segment")
        sorted_df = combined_df.sortWithinPartitions(
            "segment", col("shard").isNotNull()
        )
        return sorted_df.mapInArrow(
            partial(_answer, self.read),
            "shard long, segment long, numbers array<short>",
        )


def group_by_segment(
    keys: np.ndarray, n_segments: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Group sorted ``keys`` into one row per non-empty ``segment``, with lists of the keys and their column values."""
    segment_ids = _get_segment_ids(keys, n_segments)
    starts = find_run_starts(segment_ids)
    to_list_array = partial(
        pa.ListArray.from_arrays, np.append(starts, len(keys)).astype(np.int32)
    )
    list_columns = {
        name: to_list_array(values)
        for name, values in {"keys": keys.view(np.int64), **columns}.items()
    }
    return pa.record_batch({"segment": segment_ids[starts], **list_columns})


def read_locally(
    payloads: np.ndarray, spans: np.ndarray, read: PayloadReader, keys: np.ndarray
) -> np.ndarray:
    """Look up keys in a broadcast map."""
    values = []
    for key_batch in np.split(keys, range(KEY_BATCH_SIZE, len(keys), KEY_BATCH_SIZE)):
        values.append(
            read(
                payloads,
                key_batch,
                spans.take(_get_segment_ids(key_batch, spans.shape[1]), axis=1),
            )
        )
    return np.concatenate(values)


def unpack_lookup_results(results: pa.Table) -> np.ndarray:
    """Flatten one shard's lookup results into an array of values in key order."""
    return results.sort_by("segment")["numbers"].combine_chunks().flatten().to_numpy()


def _get_segment_ids(keys: np.ndarray, n_segments: int) -> np.ndarray:
    return (((keys >> 32) * n_segments) >> 32).view(np.int64)


def _answer(
    read: PayloadReader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Process lookup requests in chunks of bounded size. Each segment's payload row must precede its requests."""
    payload_cache = {}
    for batch in batches:
        segments = batch["segment"].to_numpy()
        chunk_ids = batch["keys"].offsets.to_numpy()[:-1] // _ANSWERED_AT_ONCE
        is_request = batch["shard"].is_valid().to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [*find_run_starts(segments, is_request, chunk_ids), len(batch)]
        ):
            segment = segments[start]
            rows = batch.slice(start, end - start)
            if not is_request[start]:
                payload_cache = {segment: rows["payload"][0].as_py()}
                continue
            keys = rows["keys"].flatten().to_numpy().view(np.uint64)
            offsets = rows["keys"].offsets.to_numpy()
            values = read(payload_cache.get(segment, _EMPTY_PAYLOAD), keys)
            value_lists = pa.ListArray.from_arrays(
                offsets - offsets[0], values.astype(np.int16)
            )
            yield rows.select(["shard", "segment"]).append_column(
                "numbers", value_lists
            )
