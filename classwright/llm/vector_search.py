"""Approximate nearest neighbour search by cosine similarity, using one pruned graph per shard.

Vectors are partitioned into shards of bounded size. A task loads a shard's graph once and searches it with every
block of queries. The resulting candidates are scored exactly, and the top results are merged per query.

A row is skipped if its id or vector is null, or the vector is empty, all zeros, or has a null or non-finite value.
Only vectors of the same dimension are compared. Rows are deduplicated, and rows that share an id are treated as one
item, scored by its nearest vector. Other columns are ignored, and empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    row_number,
    sequence,
    size,
    struct,
)

from classwright.functions.arrow import to_list_array, to_matrix
from classwright.functions.scalars import is_finite
from classwright.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
)
from classwright.llm.pruned_graph import NO_NODE, GraphBuilder, beam_search
from classwright.llm.rows import quoted_col, shard_count, assign_shard
from classwright.session import materialize, get_shuffle_partitions

_NODE_SCHEMA = "shard long, dimensions int, node int, vector array<double>, vec_ids array<long>, edges array<int>"
_SCORING_BATCH_SIZE = 128
_ROUNDING_TOLERANCE = 1e-12

# This beam width reaches 0.95 recall on a shard of this many unstructured vectors. Larger shards use a wider beam.
_BEAM_WIDTH, _SMALL_SHARD = 96, 8192
_SHARD_BYTES = 64 << 20

# Takes a shard, unit-norm queries and the minimum number of candidates per query, and returns the nodes to score.
CandidateGenerator = Callable[["_Shard", np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class VectorIndex:
    """A sharded graph index with one row per ``shard`` and ``node``, holding its ``vector``, ``vec_ids`` and ``edges``.

    To reuse an index, write ``nodes`` to Parquet and pass it back in with the same number of ``shards``.
    """

    nodes: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        id_column: str = "vec_id",
        vector: str = "embedding",
        graph: GraphBuilder | None = None,
        shard_rows: int = 32_768,
    ) -> VectorIndex:
        """Index all valid rows. Duplicate vectors are distributed across shards and share one node within each.

        A shard holds up to ``shard_rows`` vectors and 64 MB. Small inputs use smaller shards to build in parallel.
        """

        def index_shard(shard: pa.Table) -> pa.Table:
            return _build_shard_index(graph or GraphBuilder(), shard)

        valid_df = _filter_valid_vectors(rows, id_column, vector)
        num_rows, num_values = valid_df.agg(count("*"), F.sum("dimensions")).first()
        parallelism = min(
            shard_count(num_rows, _SMALL_SHARD),
            get_shuffle_partitions(rows.sparkSession),
        )
        num_shards = max(
            shard_count(num_rows, shard_rows),
            shard_count(8 * (num_values or 0), _SHARD_BYTES),
            parallelism,
        )
        grouped = valid_df.withColumn(
            "shard", assign_shard(num_shards, "vec_id", "vector")
        ).groupBy("shard", "dimensions")
        return cls(
            materialize(grouped.applyInArrow(index_shard, _NODE_SCHEMA)), num_shards
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        id_column: str = "vec_id",
        vector: str = "embedding",
        beam_width: int | None = None,
        block_rows: int = 1024,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query, excluding the query's own id.

        The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. The score is the cosine similarity
        of the original vectors in double precision. Ties go to the smaller id. By default, ``beam_width`` scales with
        the square root of the shard size.
        """

        def generate_candidates(
            shard: _Shard, unit_queries: np.ndarray, min_candidates: int
        ) -> np.ndarray:
            width = beam_width or round(
                _BEAM_WIDTH * max(len(shard.edges) / _SMALL_SHARD, 1) ** 0.5
            )
            return beam_search(
                shard.units,
                shard.edges,
                unit_queries.astype(np.float32),
                max(width, min_candidates),
            )

        return self._nearest(
            _filter_valid_vectors(queries, id_column, vector),
            generate_candidates,
            k,
            block_rows,
        )

    def search_exactly(
        self,
        queries: DataFrame,
        k: int = 5,
        id_column: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Run a brute-force version of :meth:`search` that scores every node, as ground truth for :func:`recall`."""

        def generate_candidates(
            shard: _Shard, unit_queries: np.ndarray, min_candidates: int
        ) -> np.ndarray:
            cosines = unit_queries @ shard.vectors.T / shard.norms
            cutoff = (
                np.partition(cosines, -min_candidates, axis=1)[:, [-min_candidates]]
                - _ROUNDING_TOLERANCE
            )
            return np.where(
                cosines >= cutoff, np.arange(len(shard.edges), dtype=np.int32), NO_NODE
            )

        return self._nearest(
            _filter_valid_vectors(queries, id_column, vector),
            generate_candidates,
            k,
            block_rows=128,
        )

    def _nearest(
        self, queries: DataFrame, propose: CandidateGenerator, k: int, block_rows: int
    ) -> DataFrame:
        block = assign_shard(
            shard_count(queries.count(), block_rows), "vec_id", "vector"
        ).alias("block")
        query_list = collect_list(struct("vec_id", "vector")).alias("queries")
        shard = explode(sequence(lit(0).cast("long"), lit(self.shards - 1)))
        blocks_df = (
            queries.groupBy("dimensions", block)
            .agg(query_list)
            .withColumn("shard", shard)
        )
        num_partitions = min(self.shards, get_shuffle_partitions(queries.sparkSession))
        combined_df = self.nodes.unionByName(blocks_df, allowMissingColumns=True)
        partitioned_df = combined_df.repartitionById(
            num_partitions, (col("shard") % num_partitions).cast("int")
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "shard", "dimensions", asc_nulls_last("node")
        )
        hits_df = sorted_df.mapInArrow(
            partial(_search, propose, k), "query_id long, vec_id long, score double"
        )
        deduped_df = (
            hits_df.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return deduped_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float | None:
    """Return the fraction of exact neighbours that the approximate search found, or ``None`` if there are none."""
    hits_df = approx_df.select("query_id", "vec_id", lit(1).alias("hit"))
    return (
        exact_df.join(hits_df, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0))))
        .first()[0]
    )


def _filter_valid_vectors(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    vectors_df = rows.select(
        quoted_col(id_column).cast("long").alias("vec_id"),
        quoted_col(vector).alias("vector"),
    )
    is_valid = forall("vector", lambda value: is_finite(value)) & exists(
        "vector", lambda value: value != 0
    )
    valid_df = vectors_df.filter(col("vec_id").isNotNull() & is_valid).distinct()
    return materialize(valid_df.withColumn("dimensions", size("vector")))


def _to_scaled_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the vectors as float64, each scaled by a power of two to avoid overflow without changing any cosine."""
    vectors = to_matrix(list_array, len(list_array[0])).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _build_shard_index(builder: GraphBuilder, shard: pa.Table) -> pa.Table:
    ids = shard["vec_id"].to_numpy()
    vectors, inverse = np.unique(
        _to_scaled_vectors(shard["vector"]), axis=0, return_inverse=True
    )
    order = np.argsort(mix64(np.arange(1, len(vectors) + 1, dtype=np.uint64)))
    vectors = vectors[order]
    node = np.argsort(order)[inverse.ravel()]
    ids_by_node = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(node)).astype(np.int32),
        ids[np.lexsort([ids, node])],
    )
    return pa.table(
        {
            "shard": shard["shard"][: len(vectors)],
            "dimensions": shard["dimensions"][: len(vectors)],
            "node": np.arange(len(vectors), dtype=np.int32),
            "vector": to_list_array(vectors),
            "vec_ids": ids_by_node,
            "edges": to_list_array(
                builder.build(
                    (vectors / _l2_norms(vectors)[:, None]).astype(np.float32)
                )
            ),
        }
    )


def _search(
    propose: CandidateGenerator, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load each graph from its node rows, then search it with the query blocks that follow them in the partition."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = [
                np.asarray(values)
                for values in (
                    batch["shard"],
                    batch["dimensions"],
                    batch["node"].is_null(),
                )
            ]
            for start, end in pairwise([*find_run_starts(*keys), len(batch)]):
                yield tuple(values[start] for values in keys), batch.slice(
                    start, end - start
                )

    loaded_key = None
    for (*graph_key, is_query), group in groupby(iter_keyed_slices(), itemgetter(0)):
        if not is_query:
            loaded_key = graph_key
            shard = _Shard(
                pa.Table.from_batches(batch_slice for _, batch_slice in group), k
            )
        elif graph_key == loaded_key:
            for block in (
                block for _, batch_slice in group for block in batch_slice["queries"]
            ):
                yield from shard.search(propose, *block.values.flatten())


class _Shard:
    """An in-memory shard graph that returns the top ``k`` ids for each query."""

    def __init__(self, nodes: pa.Table, k: int):
        self.vectors = _to_scaled_vectors(nodes["vector"])
        self.edges = to_matrix(nodes["edges"], len(nodes["edges"][0]))
        self.norms = _l2_norms(self.vectors)
        self.units = (self.vectors / self.norms[:, None]).astype(np.float32)
        # Among duplicate vectors, only the smallest ids can rank in the top k. Keep one extra in case it is the query's.
        ids_by_node = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1)
        self._offsets = ids_by_node.offsets.to_numpy()
        self._ids = ids_by_node.flatten().to_numpy()
        self._k = k
        self._needed = min(
            (k + 1) * np.unique_counts(self._ids).counts.max(), len(nodes)
        )

    def search(
        self, propose: CandidateGenerator, query_ids: pa.Array, vectors: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        queries = _to_scaled_vectors(vectors)
        query_ids = query_ids.to_numpy()
        norms = _l2_norms(queries)
        candidates = propose(self, queries / norms[:, None], self._needed)
        for start in range(0, len(queries), _SCORING_BATCH_SIZE):
            query_idx, slot = np.nonzero(
                candidates[start : start + _SCORING_BATCH_SIZE] != NO_NODE
            )
            node = candidates[query_idx := query_idx + start, slot]
            score = (queries[query_idx] * self.vectors[node]).sum(axis=1) / (
                norms[query_idx] * self.norms[node]
            )
            id_counts = self._offsets[node + 1] - self._offsets[node]
            vec_ids = self._ids[concat_ranges(self._offsets[node], id_counts)]
            yield _best(
                query_ids[np.repeat(query_idx, id_counts)],
                vec_ids,
                np.repeat(score, id_counts),
                self._k,
            )


def _best(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` distinct ids for each query, excluding self-matches."""
    order = np.lexsort([-scores, vec_ids, query_ids])
    order = order[find_run_starts(query_ids[order], vec_ids[order])]
    order = order[query_ids[order] != vec_ids[order]]
    order = order[np.lexsort([-scores[order], query_ids[order]])]
    order = order[
        concat_ranges(0, np.diff(find_run_starts(query_ids[order]), append=len(order)))
        < k
    ]
    return pa.record_batch(
        {"query_id": query_ids[order], "vec_id": vec_ids[order], "score": scores[order]}
    )
