"""Pack document pieces into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then replaced by the
best-fitting pair of unpacked pieces if that leaves less unused capacity. Pieces are distributed pseudo-randomly across
shards of bounded size, which are packed independently. Each shard gets a representative length distribution and
wastes about one sequence.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, crc32, expr, sort_array, struct

from classwright.llm.arrays import lengths_to_offsets
from classwright.llm.rows import explode_by_count, shard_count, assign_shard
from classwright.session import materialize

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_SEQUENCES_PER_SHARD = 1 << 32


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, shard_pieces: int = 32_768
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece from :func:`~classwright.llm.tokens.tokenize_into_pieces`.

    Pieces are contiguous within a sequence, starting at offset 0. Only metadata is shuffled: token ids are replaced by
    their checksum ``ids_crc32`` and can be restored with :func:`attach_token_ids`. Ties on length are broken by the
    remaining piece columns, so the result is deterministic. Duplicate pieces are packed separately, null document ids
    are allowed, and extra columns are ignored. A null, non-positive or over-``capacity`` length raises an error.
    """
    metadata = pieces.withColumn("ids_crc32", crc32("ids")).groupBy(*_PIECE_COLUMNS)
    metadata = materialize(metadata.agg(count("*").alias("rows")))
    num_shards = shard_count(metadata.agg(F.sum("rows")).first()[0] or 0, shard_pieces)
    exploded = explode_by_count(metadata, "rows")
    sharded = exploded.select(
        *_PIECE_COLUMNS,
        assign_shard(num_shards, *_PIECE_COLUMNS, "number").alias("shard"),
    )
    schema = (
        sharded.drop("shard").schema.add("sequence_id", "long").add("offset", "long")
    )

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity)

    return sharded.groupBy("shard").applyInArrow(pack, schema)


def attach_token_ids(packed: DataFrame, pieces: DataFrame) -> DataFrame:
    """Join the token ``ids`` back onto packed pieces. Shuffles the ids of each distinct piece once."""
    key = struct(*_PIECE_COLUMNS)
    token_ids = (
        pieces.withColumn("ids_crc32", crc32("ids"))
        .select(key.alias("key"), "ids")
        .dropDuplicates(["key"])
    )
    return packed.withColumn("key", key).join(token_ids, "key").drop("key")


def assemble_sequences(packed: DataFrame, pieces: DataFrame | None = None) -> DataFrame:
    """Return the total ``length``, concatenated ``ids`` and piece ``offsets`` for each ``sequence_id``.

    ``pieces`` is only required if ``packed`` does not already contain the token ids.
    """
    packed_with_ids = packed if pieces is None else attach_token_ids(packed, pieces)
    return packed_with_ids.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list("offset")).alias("offsets"),
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths assigned to each sequence."""
    unpacked = _LengthHistogram(lengths)
    while unpacked.lengths:
        selected, remaining = [], capacity
        while length := unpacked.longest_within(remaining):
            unpacked.take(length)
            selected.append(length)
            remaining -= length
        if (
            remaining
            and sum(pair := unpacked.best_pair_within(remaining + selected[-1]))
            > selected[-1]
        ):
            for length in pair:
                unpacked.take(length)
            unpacked.put_back(selected.pop())
            selected += pair
        yield selected


class _LengthHistogram:
    """A multiset of unpacked piece lengths, stored as sorted distinct lengths and their counts."""

    def __init__(self, lengths: Sequence[int]):
        self._counts = Counter(lengths)
        self.lengths = sorted(self._counts)

    def longest_within(self, limit: int) -> int:
        index = bisect_right(self.lengths, limit)
        return self.lengths[index - 1] if index else 0

    def best_pair_within(self, limit: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum up to ``limit``. On ties, leave the shortest pieces unpacked."""
        lengths, best, best_sum = self.lengths, (), 0
        for index in reversed(range(bisect_right(lengths, limit // 2))):
            shorter = lengths[index]
            longer = self.longest_within(limit - lengths[index])
            if shorter + longer > best_sum and (
                longer > shorter or self._counts[shorter] > 1
            ):
                best = (longer, shorter)
                best_sum = shorter + longer
                if best_sum == limit or longer == lengths[-1]:
                    break
        return best

    def take(self, length: int) -> None:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            self.lengths.insert(bisect_left(self.lengths, length), length)
        self._counts[length] += 1


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    pieces = shard.sort_by(
        [(name, "ascending") for name in ("length", *_PIECE_COLUMNS)]
    )
    lengths = pieces["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    sequences = list(best_two_fit(lengths.tolist(), capacity))
    sizes = np.array([len(sequence) for sequence in sequences])
    slot_lengths = np.concatenate(sequences)
    sequence_index = np.repeat(np.arange(len(sizes)), sizes)
    shard_offsets = lengths_to_offsets(slot_lengths)[:-1]
    offsets = shard_offsets - shard_offsets[lengths_to_offsets(sizes)[sequence_index]]
    # The pieces are sorted by length, so sorting the slots by length aligns the two.
    order = np.argsort(slot_lengths, kind="stable")
    ids = shard["shard"][0].as_py() * _SEQUENCES_PER_SHARD + sequence_index[order]
    return (
        pieces.drop("shard")
        .append_column("sequence_id", pa.array(ids))
        .append_column("offset", [offsets[order]])
    )
