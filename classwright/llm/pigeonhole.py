"""Partition-based candidate generation for a Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

Sets are grouped into bands by size. Each band hash-partitions the shingle universe into more segments than the maximum
symmetric difference of a matching pair. A set is indexed by its subset in each segment and by the one-deletion
neighbours of those subsets. When probing, it allocates 0, 1 or 2 steps to each segment: step 1 finds sets with an
identical subset, and step 2 finds sets whose subset differs by one element. If the total number of steps exceeds the
maximum symmetric difference, the pigeonhole principle guarantees that no match is missed. Steps are allocated to the
shortest posting lists, which avoids segments that contain only boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    inline,
    lit,
    sequence,
    when,
    xxhash64,
)

from classwright.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from classwright.llm.shingle_sets import ShingleSets
from classwright.llm.words import chunks
from classwright.operators.groups import salted_join
from classwright.sources.folders import scratch_folder, store

BANDS_TYPE = "array<struct<band: int, needed: int, subsets: array<long>>>"

_ENTRY_SCHEMA = "node long, band int, spare int, is_indexed boolean, segment int, is_deletion boolean, key long"
# Trade-off: narrower bands make more sets probe two bands, while wider bands give small sets unnecessary segments.
_BAND_GROWTH = Fraction(3, 2)


@dataclass(frozen=True)
class PartitionScheme:
    """Size bands and segments for matching sets of ``width``-word shingles at or above a Jaccard ``threshold``.

    A pair is found in the band of its smaller set. Bands are wide enough that the larger set is in the same band or
    the next one.
    """

    width: int
    threshold: Fraction

    def band_starts(self) -> np.ndarray:
        """Return the minimum set size of each band."""
        starts = [1]
        while starts[-1] < 2**31:
            starts.append(
                math.floor(starts[-1] * max(_BAND_GROWTH, 1 / self.threshold)) + 1
            )
        return np.array(starts)

    def most_differences(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two matching sets whose sizes sum to ``total_size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with its signature: ``n_shingles`` and the subset hashes for each of its ``bands``.

        A set shares at least ``needed`` of those subsets with any set that it matches in the band.
        """
        starts, (numerator, denominator) = (
            self.band_starts(),
            self.threshold.as_integer_ratio(),
        )
        for chunk in chunks(batches):
            sets = ShingleSets.hashed(chunk["text"], self.width)
            min_band, max_band = (
                np.searchsorted(
                    starts,
                    [-(-sets.sizes * numerator // denominator), sets.sizes],
                    "right",
                )
                - 1
            )
            counts = np.where(sets.sizes > 0, max_band - min_band + 1, 0)
            band_sets = sets.take(np.repeat(np.arange(len(chunk)), counts))
            bands = concat_ranges(min_band, counts)
            num_segments = self._reach(starts[bands + 1] - 1) + 1
            fields = {
                "band": bands.astype(np.int32),
                "needed": np.maximum(
                    num_segments - self._reach(band_sets.sizes), 1
                ).astype(np.int32),
                "subsets": _build_list_array(
                    num_segments, _hash_subsets(band_sets, bands, num_segments)[0]
                ),
            }
            signatures = chunk.drop_columns("text").append_column(
                "n_shingles", pa.array(sets.sizes)
            )
            yield signatures.append_column(
                "bands",
                _build_list_array(counts, pa.record_batch(fields).to_struct_array()),
            )

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield an entry with the ``key`` of each subset and one-deletion neighbour of a ``node`` in its ``bands``.

        ``spare`` is the number of probe steps the node can skip in the band, out of the two available per segment.
        """
        starts = self.band_starts()
        for chunk in chunks(batches):
            rows = chunk["bands"].value_parent_indices().to_numpy()
            bands = chunk["bands"].flatten().to_numpy()
            band_sets = ShingleSets.hashed(chunk["text"], self.width).take(rows)
            max_sizes = starts[bands + 1] - 1
            num_segments = self._reach(max_sizes) + 1
            num_steps = (
                self.most_differences(
                    band_sets.sizes + np.minimum(band_sets.sizes, max_sizes)
                )
                + 1
            )
            subset_keys, subset_indices = _hash_subsets(band_sets, bands, num_segments)
            columns = (
                chunk["node"].take(rows),
                bands,
                (2 * num_segments - num_steps).astype(np.int32),
                band_sets.sizes <= max_sizes,
            )
            metadata = pa.record_batch(
                list(columns), ["node", "band", "spare", "is_indexed"]
            )
            metadata = metadata.take(np.repeat(np.arange(len(rows)), num_segments))
            metadata = metadata.append_column(
                "segment", pa.array(concat_ranges(0, num_segments), pa.int32())
            )
            deletion_keys = subset_keys.take(subset_indices) - mix64(
                band_sets.members
            ).view(np.int64)
            for is_deletion, entries, keys in [
                (False, metadata, subset_keys),
                (True, metadata.take(subset_indices), deletion_keys),
            ]:
                entries = entries.append_column(
                    "is_deletion", pa.repeat(is_deletion, len(keys))
                )
                yield entries.append_column("key", pa.array(keys))

    def _reach(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each given size and a match of any size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator


def find_candidate_bands(sets: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``bands`` in which it shares enough subsets to possibly have a match.

    The remaining nodes, which make up most of a corpus, could allocate all their steps to posting lists that contain
    only themselves. Pruning them avoids generating their one-deletion neighbours, one per shingle.
    """
    subsets = sets.select("node", inline("bands")).select(
        "node", "band", "needed", explode("subsets").alias("key")
    )
    shared_keys = subsets.groupBy("key").count().filter("count > 1")
    counts = (
        salted_join(subsets, shared_keys, ["key"], "node", "left_semi")
        .groupBy("node", "band", "needed")
        .count()
    )
    return (
        counts.filter("count >= needed")
        .groupBy("node")
        .agg(collect_list("band").alias("bands"))
    )


def assign_list_roles(
    texts: DataFrame, partitioning: PartitionScheme, path: str
) -> DataFrame:
    """Store a row for each posting ``list`` that a ``node`` probes (``is_probe``) or is indexed in.

    ``texts`` must have ``node``, ``bands`` and ``text`` columns.
    """
    is_deletion = col("is_deletion")
    is_indexed = col("is_indexed")
    with scratch_folder(texts.sparkSession) as folder:
        entries = store(
            texts.mapInArrow(partitioning.entries, _ENTRY_SCHEMA), f"{folder}/entries"
        )
        subsets = entries.filter(~is_deletion)
        # A one-deletion neighbour is only needed if it equals a complete subset of another set.
        matched = salted_join(
            entries.filter(is_deletion),
            subsets.select("key").distinct(),
            ["key"],
            "node",
            "left_semi",
        )
        candidates = subsets.unionByName(store(matched, f"{folder}/met"))
        list_sizes = candidates.groupBy("key").agg(
            count_if(is_indexed & ~is_deletion).alias("subsets"),
            count_if(is_indexed & is_deletion).alias("deletions"),
            count("*").alias("entries"),
        )
        entry_costs = salted_join(
            candidates,
            list_sizes.filter("entries > 1").drop("entries"),
            ["key"],
            "node",
        )
        entry_costs = store(entry_costs, f"{folder}/priced")
        postings = entry_costs.filter(is_indexed).select(
            "node", _posting_list_key(is_deletion), lit(False).alias("is_probe")
        )
        return store(
            postings.union(
                allocate_probes(entry_costs).select("node", "list", lit(True))
            ),
            path,
        )


def allocate_probes(entry_costs: DataFrame) -> DataFrame:
    """Return the probes that remain after dropping the ``spare`` most expensive steps for each node and band.

    ``entry_costs`` holds entries with the sizes of their key's two posting lists, ``subsets`` and ``deletions``. A step
    with no entries has zero cost. Step 2 requires step 1, so if step 2 is cheaper, both are assigned their mean cost.
    """
    is_deletion = col("is_deletion")
    step = col("step")
    steps = entry_costs.withColumn(
        "step", explode(sequence(is_deletion.cast("int") + 1, lit(2)))
    )
    probes_deletions = (step == 2) & ~is_deletion
    other_subsets = col("subsets") - (col("is_indexed") & ~is_deletion).cast("int")
    cost = (
        when(probes_deletions, col("deletions")).otherwise(other_subsets).alias("cost")
    )
    probes = steps.select(
        "node",
        "band",
        "spare",
        "segment",
        "step",
        _posting_list_key(probes_deletions),
        cost,
    )

    segment_window = Window.partitionBy("node", "band", "segment")
    cost1, cost2 = (
        F.sum(when(step == n, col("cost")).otherwise(0)).over(segment_window)
        for n in (1, 2)
    )
    adjusted_cost = when(cost2 < cost1, cost1 + cost2).otherwise(
        2 * when(step == 1, cost1).otherwise(cost2)
    )
    rank_window = Window.partitionBy("node", "band").orderBy(
        desc("price"), "segment", desc("step")
    )
    scored = probes.repartition("node").withColumn("price", adjusted_cost)
    return scored.withColumn("place", dense_rank().over(rank_window)).filter(
        "place > spare AND cost > 0"
    )


def _posting_list_key(is_deletion_list: Column) -> Column:
    return xxhash64("key", is_deletion_list).alias("list")


def _hash_subsets(
    sets: ShingleSets, bands: np.ndarray, num_segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subset's hash and each element's subset index. Hashes are additive, so deletion is a subtraction."""
    keys = mix64(
        (
            np.repeat(bands.astype(np.int64) << 32, num_segments)
            + concat_ranges(1, num_segments)
        ).view(np.uint64)
    )
    subset_indices = (
        (sets.members >> 33).view(np.int64) * np.repeat(num_segments, sets.sizes)
    ) >> 31
    subset_indices += np.repeat(lengths_to_offsets(num_segments)[:-1], sets.sizes)
    np.add.at(keys, subset_indices, mix64(sets.members))
    return keys.view(np.int64), subset_indices


def _build_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
