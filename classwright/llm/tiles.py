"""Verify the candidates of a Jaccard similarity join in bounded-size tiles, without materializing candidate pairs.

Posting lists with the same smallest node form a candidate group (the ``party`` column), so a text is shuffled once for
all the lists it shares with its near-duplicates. Within a tile, a node is compared only with members of its lists that
are not yet in its connected component, and the tile emits at most one edge per node.

A group too large for one tile is split into blocks, and matches are first found within each block. This usually yields
one large component, whose members need no further comparison with each other. Only the outliers, the nodes outside
that component, are then compared against all blocks, so no connection is missed.

When the matching pairs themselves are needed, connected nodes are not skipped and all blocks of a group are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from classwright.functions.draws import uniform
from classwright.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from classwright.llm.pigeonhole import PartitionScheme
from classwright.llm.rows import assign_shard, iter_complete_groups
from classwright.llm.shingle_sets import ShingleSets
from classwright.operators.groups import join_lookup_table, salted_join
from classwright.session import materialize, get_shuffle_partitions
from classwright.sources.folders import scratch_folder, store

# Approximate number of group members replicated to every block to connect the blocks.
_BRIDGES = 8
_ROW_OVERHEAD_BYTES = 256
_INITIAL_BATCH_SIZE = 4
_PAIRS_AT_ONCE = 1 << 16
_PAIR_COLUMNS = ("node", "other", "n_shared", "n_union")


def find_component_roots(
    roles: DataFrame, texts: DataFrame, partitioning: PartitionScheme, block_bytes: int
) -> DataFrame:
    """Return the ``root`` of every ``node`` connected to a smaller one by verified matches. A tile holds two blocks."""
    with _stage_group_members(roles, texts, block_bytes) as (
        members,
        oversized_groups,
        scratch_dir,
    ):
        roots = connected_components(
            _link(
                _tile_within_blocks(members.withColumn("root", col("node"))),
                partitioning,
            )
        )
        if oversized_groups.count() == 0:
            return roots
        oversized_members = (
            members.filter("blocks > 1")
            .join(roots, "node", "left")
            .drop("size", "blocks")
        )
        oversized_members = store(
            oversized_members.withColumn("root", coalesce("root", "node")),
            f"{scratch_dir}/crowded",
        )
        return connected_components(
            roots.union(
                _link(_tile_across_blocks(oversized_members, block_bytes), partitioning)
            )
        )


def find_verified_pairs(
    roles: DataFrame, texts: DataFrame, partitioning: PartitionScheme, block_bytes: int
) -> DataFrame:
    """Return each verified pair once, as ``node`` and ``other`` with shingle counts ``n_shared`` and ``n_union``."""
    with _stage_group_members(roles, texts, block_bytes) as (
        members,
        oversized_groups,
        _,
    ):
        members = members.withColumn("root", col("node"))
        tiled = _tile_within_blocks(members.filter("blocks IS NULL"))
        if oversized_groups.count():
            oversized_members = members.filter("blocks > 1").drop("size", "blocks")
            tiled = tiled.unionByName(
                _tile_across_blocks(oversized_members, block_bytes),
                allowMissingColumns=True,
            )
        schema = ", ".join(f"{name} long" for name in _PAIR_COLUMNS)
        return materialize(
            _repartition_by_tile(tiled)
            .mapInArrow(partial(_pair_tiles, partitioning), schema)
            .distinct()
        )


@contextmanager
def _stage_group_members(
    roles: DataFrame, texts: DataFrame, block_bytes: int
) -> Iterator[tuple[DataFrame, DataFrame, str]]:
    """Yield the group members with their texts, the groups that span multiple ``blocks``, and a scratch directory."""
    aggregates = count("*").alias("size"), _count_blocks(block_bytes).alias("blocks")
    with scratch_folder(roles.sparkSession) as scratch_dir:
        members = store(
            _build_candidate_groups(roles).join(texts.select("node", "text"), "node"),
            f"{scratch_dir}/members",
        )
        oversized_groups = materialize(
            members.groupBy("party").agg(*aggregates)
        ).filter("blocks > 1")
        yield join_lookup_table(
            members, oversized_groups, ["party"], "node", "left"
        ), oversized_groups, scratch_dir


def _build_candidate_groups(roles: DataFrame) -> DataFrame:
    """For each ``party`` and ``node``, collect the posting lists it ``probes`` and those that index it (``filed``).

    Lists that no node probes are dropped.
    """
    list_stats = roles.groupBy("list").agg(
        F.min("node").alias("party"), bool_or("is_probe").alias("is_probed")
    )
    grouped = salted_join(
        roles, list_stats.filter("is_probed"), ["list"], "node"
    ).groupBy("party", "node")
    probe_lists, index_lists = (
        collect_list(when(col("is_probe") == side, col("list")))
        for side in (True, False)
    )
    return grouped.agg(probe_lists.alias("probes"), index_lists.alias("filed"))


def _count_blocks(block_bytes: int, condition: Column | None = None) -> Column:
    """Count the blocks needed for a group's rows, capped at one per row since a long text is never split."""
    row_bytes = when(
        lit(True) if condition is None else condition,
        octet_length("text") + _ROW_OVERHEAD_BYTES,
    )
    return least(ceil(F.sum(row_bytes) / block_bytes), count(row_bytes))


def _block_indices(blocks: Column) -> Column:
    return sequence(lit(0).cast("long"), blocks - 1)


def _tile_within_blocks(members: DataFrame) -> DataFrame:
    blocks = coalesce("blocks", lit(1))
    is_bridge = uniform("bridge", "node") * col("size") < least(
        lit(_BRIDGES), col("size") / blocks
    )
    assigned_blocks = when(is_bridge, _block_indices(blocks)).otherwise(
        F.array(assign_shard(blocks, "node"))
    )
    return members.withColumn("block", explode(assigned_blocks)).withColumn(
        "tile", xxhash64("party", "block")
    )


def _tile_across_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build two tile grids per group: outliers probe all members, and the largest component probes the outliers."""
    component_sizes = members.groupBy("party", "root").count()
    largest_components = component_sizes.groupBy("party").agg(
        F.max(struct("count", "root"))["root"].alias("core")
    )
    is_outlier = col("root") != col("core")
    is_probe = col("is_probe")
    is_outlier_pass = col("strays_probe")
    join_sides = join_lookup_table(
        members, materialize(largest_components), ["party"], "node"
    )
    for name in ("strays_probe", "is_probe"):
        join_sides = join_sides.withColumn(name, explode(lit([False, True])))
    empty_array = F.array().cast("array<long>")
    join_sides = join_sides.withColumns(
        {
            "probes": when(
                is_probe & (is_outlier == is_outlier_pass), col("probes")
            ).otherwise(empty_array),
            "filed": when(
                ~is_probe & (is_outlier | is_outlier_pass), col("filed")
            ).otherwise(empty_array),
        }
    ).filter(size("probes") + size("filed") > 0)

    grid_keys = ["party", "strays_probe"]
    grid_shape = _count_blocks(block_bytes, is_probe).alias("rows"), _count_blocks(
        block_bytes, ~is_probe
    ).alias("columns")
    grids = materialize(
        join_sides.groupBy(*grid_keys)
        .agg(*grid_shape)
        .filter("rows > 0 AND columns > 0")
    )
    tiled = join_lookup_table(join_sides, grids, grid_keys, "node")
    for name, is_sharded_axis in [("rows", is_probe), ("columns", ~is_probe)]:
        assigned_block = F.array(assign_shard(col(name), "node"))
        tiled = tiled.withColumn(
            name,
            explode(
                when(is_sharded_axis, assigned_block).otherwise(
                    _block_indices(col(name))
                )
            ),
        )
    return tiled.withColumn("tile", xxhash64(*grid_keys, "rows", "columns"))


def _repartition_by_tile(tiled: DataFrame) -> DataFrame:
    df = tiled.select("tile", "node", "root", "probes", "filed", "text")
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), "tile"
    ).sortWithinPartitions("tile")


def _link(tiled: DataFrame, partitioning: PartitionScheme) -> DataFrame:
    # Edges are much smaller than the texts, so rebalance to avoid writing thousands of small files.
    return (
        _repartition_by_tile(tiled)
        .mapInArrow(partial(_link_tiles, partitioning), EDGE_SCHEMA)
        .hint("rebalance", "node")
    )


class _TileShingleSets:
    """The shingle sets of a tile's rows. Each row is compared only with earlier rows, ordered by set size then node."""

    def __init__(self, partitioning: PartitionScheme, tile: pa.RecordBatch) -> None:
        self._partitioning = partitioning
        self._sets = ShingleSets.numbered(tile["text"], partitioning.width)
        self.sizes, self._sketches = self._sets.sizes, self._sets.sketches()
        self._turn = np.argsort(np.lexsort([tile["node"].to_numpy(), self.sizes]))
        self._is_own = np.zeros(len(self._sets.members), bool)

    def plausible(self, row: int, is_candidate: np.ndarray) -> np.ndarray:
        """Return the earlier candidates whose sketches do not rule out a match."""
        candidates = np.flatnonzero(is_candidate & (self._turn < self._turn[row]))
        differing_bits = (
            self._sketches.take(candidates, axis=1) ^ self._sketches[:, row, None]
        )
        return candidates[
            self._may_differ(
                row,
                candidates,
                np.bitwise_count(differing_bits).sum(axis=0, dtype=np.int64),
            )
        ]

    def verify(self, row: int, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that match ``row`` and their shared shingle counts. Requires at least one candidate."""
        row_shingles = self._sets.members[
            self._sets.bounds[row] : self._sets.bounds[row + 1]
        ]
        candidate_sets = self._sets.take(candidates)
        self._is_own[row_shingles] = True
        n_shared = np.add.reduceat(
            self._is_own.take(candidate_sets.members),
            candidate_sets.bounds[:-1],
            dtype=np.int64,
        )
        self._is_own[row_shingles] = False
        is_match = self._may_differ(
            row, candidates, self.sizes[candidates] + self.sizes[row] - 2 * n_shared
        )
        return candidates[is_match], n_shared[is_match]

    def _may_differ(
        self, row: int, candidates: np.ndarray, differences: np.ndarray
    ) -> np.ndarray:
        return differences <= self._partitioning.most_differences(
            self.sizes[candidates] + self.sizes[row]
        )


def _link_tiles(
    partitioning: PartitionScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in iter_complete_groups(batches, "tile"):
        yield pa.concat_batches([_link_tile(partitioning, tile) for tile in tiles])


def _link_tile(partitioning: PartitionScheme, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Compare each node with the candidates that precede it by set size, and merge the components of matching nodes."""
    shingle_sets = _TileShingleSets(partitioning, tile)
    roots, component = np.unique(tile["root"].to_numpy(), return_inverse=True)
    parent = np.arange(len(roots))

    for row, is_candidate in _iter_candidates(tile):
        candidates = shingle_sets.plausible(
            row, is_candidate & (component != component[row])
        )
        batch_size = _INITIAL_BATCH_SIZE
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            to_merge = component[np.append(shingle_sets.verify(row, batch)[0], row)]
            if len(to_merge) > 1:
                parent[to_merge] = to_merge.min()
                parent, component = parent[parent], parent[component]
                candidates = candidates[component[candidates] != component[row]]
    return build_star_edges(roots, parent)


def _pair_tiles(
    partitioning: PartitionScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the verified pairs of every tile in bounded-size batches."""
    pending, num_compared = [], 0
    for tile in chain.from_iterable(iter_complete_groups(batches, "tile")):
        shingle_sets = _TileShingleSets(partitioning, tile)
        nodes = tile["node"].to_numpy()
        for row, is_candidate in _iter_candidates(tile):
            if len(
                candidates := shingle_sets.plausible(
                    row, is_candidate & (nodes != nodes[row])
                )
            ):
                matches, n_shared = shingle_sets.verify(row, candidates)
                n_union = (
                    shingle_sets.sizes[matches] + shingle_sets.sizes[row] - n_shared
                )
                pending.append(
                    np.stack(
                        [
                            np.full_like(n_shared, nodes[row]),
                            nodes[matches],
                            n_shared,
                            n_union,
                        ]
                    )
                )
                num_compared += len(candidates)
            if num_compared >= _PAIRS_AT_ONCE:
                yield pa.record_batch(list(np.hstack(pending)), _PAIR_COLUMNS)
                pending, num_compared = [], 0
    if pending:
        yield pa.record_batch(list(np.hstack(pending)), _PAIR_COLUMNS)


def _iter_candidates(tile: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row that has candidates, with a mask of the rows indexed in the posting lists it probes."""
    inverted_index, probes = defaultdict(list), tile["probes"]
    for key, row in zip(
        *(
            _as_list(array)
            for array in (tile["filed"].flatten(), _parent_indices(tile["filed"]))
        ),
        strict=True,
    ):
        inverted_index[key].append(row)
    inverted_index = {key: np.array(rows) for key, rows in inverted_index.items()}
    probe_keys = _as_list(probes.flatten())
    offsets = probes.offsets.to_numpy()
    for row, (start, end) in enumerate(pairwise((offsets - offsets[0]).tolist())):
        if posting_lists := [
            inverted_index[key]
            for key in probe_keys[start:end]
            if key in inverted_index
        ]:
            is_candidate = np.zeros(len(tile), bool)
            is_candidate[np.concatenate(posting_lists)] = True
            yield row, is_candidate


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets))


def _as_list(values: pa.Array | np.ndarray) -> list[int]:
    return np.asarray(values).tolist()
