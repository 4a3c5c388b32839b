"""Test the pruned graph index and sharded vector search against brute-force search."""

import math

import numpy as np
import pytest

from classwright.llm import pruned_graph, queries, vector_search
from classwright.llm.pruned_graph import NO_NODE, GraphBuilder, beam_search
from classwright.llm.tables import EMBEDDINGS
from classwright.llm.vector_search import VectorIndex, recall
from classwright.session import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import bag, stored, with_colliding_columns

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_search(spark, rows, query_stride):
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = units(np.array([vector for _, vector in rows], float))
    results = []
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = (matrix * matrix[query]).sum(axis=1)
        nearest = [row for row in np.lexsort([ids, -scores])[:6] if row != query][:5]
        results += [
            (ids[query], rank, ids[row], scores[row])
            for rank, row in enumerate(nearest, start=1)
        ]
    return create_local_df(spark, results, RESULT_SCHEMA)


@pytest.mark.parametrize(("relaxation", "kept"), [(1.0, [1, 3]), (1.2, [1, 3, 4])])
def test_pruning_drops_redundant_edges_and_relaxation_keeps_long_edges(
    relaxation, kept
):
    angles = np.array([0, 0.1, 0.15, -0.2, 1.0])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    edges = GraphBuilder(4, relaxation=relaxation).prune(
        vectors, np.array([0]), np.array([[4, NO_NODE, 2, 1, 3]])
    )
    assert edges[edges != NO_NODE].tolist() == kept


def test_full_shard_of_unclustered_vectors_meets_recall_target():
    vectors, query_vectors = np.split(
        units(np.random.default_rng(15).normal(size=(8392, 64))).astype(np.float32),
        [8192],
    )
    edges = GraphBuilder().build(vectors)
    assert edges.shape[1] <= 49 and not (edges == np.arange(8192)[:, None]).any()
    pairs = zip(
        np.argsort(-query_vectors @ vectors.T)[:, :5],
        beam_search(vectors, edges, query_vectors, 96),
        strict=True,
    )
    assert (
        np.mean([np.isin(exact, approximate) for exact, approximate in pairs]) >= 0.95
    )


@pytest.mark.slow
def test_largest_shard_of_unclustered_vectors_meets_recall_target(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    rows = list(
        enumerate(
            np.random.default_rng(20).normal(size=(32_768, 64)).astype(np.float32)
        )
    )
    embeddings_df = create_local_df(spark, rows, EMBEDDINGS.schema)
    index = VectorIndex.build(embeddings_df)
    actual_df = index.search(embeddings_df.filter("vec_id % 100 = 0"))
    assert (
        index.shards == 1
        and recall(actual_df, brute_force_search(spark, rows, 100)) >= 0.95
    )


def test_each_node_is_shuffled_once_across_query_blocks(spark, monkeypatch):
    node_count = spark.sparkContext.accumulator(0)
    original_search = vector_search._search

    def search_and_count_nodes(find_candidates, k, batches):
        return original_search(
            find_candidates,
            k,
            (
                node_count.add(len(batch["node"].drop_null())) or batch
                for batch in batches
            ),
        )

    monkeypatch.setattr(vector_search, "_search", search_and_count_nodes)
    monkeypatch.setattr(pruned_graph, "_MEMORY_BITS", 8)
    rows = list(
        enumerate(np.random.default_rng(21).normal(size=(900, 8)).astype(np.float32))
    )
    embeddings_df = create_local_df(spark, rows, EMBEDDINGS.schema)
    actual = (
        VectorIndex.build(embeddings_df, shard_rows=300)
        .search(embeddings_df, block_rows=20)
        .toArrow()
    )
    assert_same_rows(actual, brute_force_search(spark, rows, 1).toArrow())
    assert node_count.value == 900


def test_query_meets_recall_target_with_exact_scores(spark, large_dir):
    actual_df = queries.nearest_embeddings(spark, large_dir)
    exact_df = brute_force_search(
        spark, stored(large_dir, "embeddings", "vec_id", "embedding"), 50
    )
    assert (
        actual_df.dtypes == exact_df.dtypes
        and actual_df.count() == exact_df.count()
        and recall(actual_df, exact_df) >= 0.98
    )
    scores = np.array(
        actual_df.join(exact_df, ["query_id", "vec_id"])
        .select(actual_df.score, exact_df.score)
        .collect()
    )
    np.testing.assert_allclose(*scores.T, rtol=1e-14)


def test_saved_sharded_index_handles_duplicates_and_dense_cluster(spark, tmp_path):
    rng = np.random.default_rng(16)
    matrix = rng.normal(size=(3000, 16)).astype(np.float32)
    matrix[::3], matrix[1::3] = matrix[0], matrix[1] + rng.normal(0, 0.01, (1000, 16))
    embeddings_df = create_local_df(spark, list(enumerate(matrix)), EMBEDDINGS.schema)
    built_index = VectorIndex.build(embeddings_df, shard_rows=750)
    built_index.nodes.write.parquet(str(tmp_path / "index"))
    index = VectorIndex(spark.read.parquet(str(tmp_path / "index")), built_index.shards)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")

    exact_df = brute_force_search(spark, list(enumerate(matrix)), 10)
    actual_df = index.search(queries_df, block_rows=100)
    assert_same_rows(index.search_exactly(queries_df).toArrow(), exact_df.toArrow())
    assert recall(actual_df, exact_df) >= 0.95
    assert bag(actual_df.filter("query_id % 3 = 0").drop("score")) == bag(
        exact_df.filter("query_id % 3 = 0").drop("score")
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (1, [3e300, 4e300]),
        (2, [-1e-300, 0.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (3, [1.0] * 5000),
        (4, [2.0] * 5000),
        (5, [1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    embeddings_df = with_colliding_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )
    expected = [
        (0, 1, 1, 0.6),
        (0, 2, 2, -1.0),
        (1, 1, 0, 0.6),
        (1, 2, 2, 0.0),
        (2, 1, 1, 0.0),
        (2, 2, 0, -1.0),
    ]
    expected = create_local_df(
        spark, [*expected, (3, 1, 4, 1.0), (4, 1, 3, 1.0)], RESULT_SCHEMA
    )
    assert_same_rows(
        VectorIndex.build(embeddings_df, shard_rows=3).search(embeddings_df).toArrow(),
        expected.toArrow(),
    )


def test_empty_inputs(spark):
    single_row_df = create_local_df(spark, [(0, [1.0])], EMBEDDINGS.schema)
    empty_result_df = VectorIndex.build(single_row_df.limit(0)).search(single_row_df)
    assert (
        empty_result_df.count()
        == VectorIndex.build(single_row_df).search(single_row_df.limit(0)).count()
        == 0
    )
    assert recall(empty_result_df, empty_result_df) is None
