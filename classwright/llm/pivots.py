"""Link 64-bit fingerprints within a small Hamming distance, using a pivot distance table to prune candidates.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference between their
distances to any pivot. A pair is therefore pruned once any column of the table differs by more than the limit, and
only the remaining candidates are compared bit by bit. The table is sorted, so whole runs of rows are pruned against
each other and the pruned pairs are never enumerated.

Fingerprints are partitioned into cells only as far as needed to bound task size. To split an oversized cell, a few of
the bits that vary within it are distributed over ``max_distance + 1`` masks. By the pigeonhole principle, close
fingerprints agree under at least one mask and so share the cell for that masked value. No link is lost, and cells
still hold thousands of fingerprints for the pivots to filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    ceil,
    col,
    explode,
    lit,
    log2,
    sequence,
    shiftleft,
    transform,
    xxhash64,
)

from classwright.functions.draws import DEFAULT_SEED
from classwright.llm.arrays import concat_ranges, find_run_starts
from classwright.llm.components import EDGE_SCHEMA, union_sets, build_star_edges
from classwright.operators.groups import join_lookup_table
from classwright.session import materialize

FINGERPRINT_BITS = 64

# A run's sort key is parent_run_index * _KEY_SPAN + distance_to_pivot.
_KEY_SPAN = 4 * FINGERPRINT_BITS
_PAIRS_AT_ONCE = 20_000
# Safety margin, because cell sizes are slightly skewed.
_HEADROOM = 1.25


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    pivots: int = 32,
    cell_size: int = 16_384,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return edges with the same connected components as all ``fingerprint`` pairs within ``max_distance`` bits."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must lie between 0 and {FINGERPRINT_BITS - 1}")
    pivot_values = np.random.default_rng(seed).integers(
        2**FINGERPRINT_BITS, size=pivots, dtype=np.uint64
    )
    cells_df = _assign_cells(
        materialize(fingerprints.select("fingerprint").distinct()),
        max_distance,
        cell_size,
    )
    link_partition = partial(_link_cells, pivot_values, max_distance)
    return (
        cells_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(link_partition, EDGE_SCHEMA)
    )


def compute_pivot_distances(fingerprints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from every fingerprint (rows) to every pivot (columns)."""
    return np.bitwise_count(fingerprints[:, None] ^ pivots)


def iter_candidate_pairs(
    cells: np.ndarray, table: np.ndarray, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of same-cell row pairs whose pivot distances all differ by at most ``limit``."""
    order = np.lexsort([*table.T[::-1], cells])
    starts, levels = find_run_starts(cells[order]), []
    cell_runs = np.arange(len(starts))
    # Each pivot subdivides the runs of the previous pivots. The final level splits them into single rows.
    for distances in table[order].T:
        child_starts = np.union1d(starts, find_run_starts(distances))
        levels.append(
            (np.searchsorted(starts, child_starts, "right") - 1) * _KEY_SPAN
            + distances[child_starts]
        )
        starts = child_starts
    levels.append(
        (np.searchsorted(starts, np.arange(len(order)), "right") - 1) * _KEY_SPAN
    )

    stack = [(0, cell_runs, cell_runs)]
    while stack:
        depth, left, right = stack.pop()
        if depth == len(levels):
            yield order[left[left < right]], order[right[left < right]]
            continue
        left, right = _refine_by_pivot(levels[depth], left, right, limit)
        for start in range(0, len(left), _PAIRS_AT_ONCE):
            stack.append(
                (
                    depth + 1,
                    left[start : start + _PAIRS_AT_ONCE],
                    right[start : start + _PAIRS_AT_ONCE],
                )
            )


def _refine_by_pivot(
    keys: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand pairs of runs into the pairs of their child runs that the next pivot cannot prune."""
    start, end = np.searchsorted(keys, [left * _KEY_SPAN, (left + 1) * _KEY_SPAN])
    left_children = concat_ranges(start, end - start)
    probe_keys = (
        np.repeat(right, end - start) * _KEY_SPAN + keys[left_children] % _KEY_SPAN
    )
    start, end = np.searchsorted(keys, [probe_keys - limit, probe_keys + limit + 1])
    start = np.maximum(start, left_children)
    return np.repeat(left_children, end - start), concat_ranges(start, end - start)


def _link_cells(
    pivots: np.ndarray, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells, signed_fingerprints in _iter_multi_row_cells(batches):
        fingerprints = signed_fingerprints.view(np.uint64)
        nodes, node_indices = np.unique(signed_fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in iter_candidate_pairs(
            cells, compute_pivot_distances(fingerprints, pivots), limit
        ):
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= limit
            )
            union_sets(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        yield build_star_edges(nodes, roots)


def _iter_multi_row_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted rows into complete cells, skipping cells that contain a single fingerprint."""

    def drop_singletons(rows: np.ndarray) -> Iterator[np.ndarray]:
        sizes = np.diff(find_run_starts(rows[0]), append=rows.shape[1])
        if (sizes > 1).any():
            yield np.ascontiguousarray(rows[:, np.repeat(sizes > 1, sizes)])

    buffered_rows = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered_rows, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete_cells, buffered_rows = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        yield from drop_singletons(complete_cells)
    yield from drop_singletons(buffered_rows)


def _assign_cells(fingerprints: DataFrame, limit: int, cell_size: int) -> DataFrame:
    """Assign distinct fingerprints to cells of bounded size, so that every close pair shares at least one cell."""
    pending_df = fingerprints.withColumn("cell", lit(0).cast("long"))
    finished_dfs = []
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    while True:
        sizes_df = pending_df.groupBy("cell").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized_df = sizes_df.filter(
            (col("size") > cell_size) & (bit_count("varying") > limit)
        )
        # A cell that stays oversized holds near duplicates, which a few bits barely split, so later levels use more.
        n_bits = ceil(log2(_HEADROOM * col("size") / cell_size)) * 4 ** min(
            len(finished_dfs), 3
        )
        oversized_df = materialize(
            oversized_df.select(
                "cell", _parts(col("varying"), limit + 1, n_bits).alias("masks")
            )
        )
        if oversized_df.count() == 0:
            return reduce(DataFrame.unionByName, finished_dfs, pending_df)
        joined_df = materialize(
            join_lookup_table(pending_df, oversized_df, ["cell"], "fingerprint", "left")
        )
        finished_dfs.append(joined_df.filter(col("masks").isNull()).drop("masks"))
        pending_df = joined_df.select(
            "cell", "fingerprint", explode("masks").alias("mask")
        )
        child_cell = xxhash64(
            "cell", "mask", col("fingerprint").bitwiseAND(col("mask"))
        )
        pending_df = pending_df.select(child_cell.alias("cell"), "fingerprint")


def _parts(bits: Column, count: int, bits_per_mask: Column) -> Column:
    """Distribute the set bits of ``bits`` round-robin over ``count`` masks, with up to ``bits_per_mask`` each."""
    one = lit(1).cast("long")
    zero = lit(0).cast("long")
    single_bits = array(
        *[shiftleft(one, position) for position in range(FINGERPRINT_BITS)]
    )
    set_bits = F.filter(single_bits, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(
            set_bits,
            lambda _, i: (i % count == mask_index) & (i < count * bits_per_mask),
        )
        return aggregate(mask_bits, zero, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(count - 1)), build_mask)
