"""Test SimHash grouping, the pivot filter and connected components against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from classwright.llm import pivots, queries, simhash
from classwright.llm.components import EDGE_SCHEMA, connected_components
from classwright.llm.simhash import drop_near_duplicates, find_near_duplicates
from classwright.operators import groups
from classwright.session import create_local_df
from tests.helpers import fail_first_attempt, get_executed_plan
from tests.llm.corpus import (
    bag,
    documents,
    make_edge_case_rows,
    prose,
    stored,
    with_colliding_columns,
    words,
)


def reference_fingerprint(text):
    tokens = words(text, lower=True)
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int(((hashes >> bit) & 1).sum()) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Map each fingerprint to the label of its connected component."""
    values = np.array(sorted(set(fingerprints)), np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = new_labels
    return dict(zip(values.tolist(), labels.tolist(), strict=True))


def reference_duplicate_groups(rows, limit=2):
    fingerprints = [reference_fingerprint(text) for _, text, *_ in rows]
    labels = reference_connected_components(fingerprints, limit)
    ids_by_label = {}
    for (doc_id, *_), fingerprint in zip(rows, fingerprints, strict=True):
        ids_by_label.setdefault(labels[fingerprint], set()).add(doc_id)
    min_ids = {
        label: min(doc_ids - {None}, default=None)
        for label, doc_ids in ids_by_label.items()
    }
    return Counter(
        (row[0], fingerprint, min_ids[labels[fingerprint]])
        for row, fingerprint in zip(rows, fingerprints, strict=True)
    )


def collect_unsigned_rows(df):
    return Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in df.collect()
    )


def make_clustered_fingerprints(seed, num_clusters, cluster_size, max_flips):
    """Generate fingerprints a few random bit flips from random cluster centres, with flips limited to 16 bit positions."""
    rng = np.random.default_rng(seed)
    values = np.repeat(
        rng.integers(2**64, size=num_clusters, dtype=np.uint64), cluster_size
    )
    for _ in range(max_flips):
        values ^= rng.integers(2, size=len(values), dtype="u8") << 4 * rng.integers(
            16, size=len(values), dtype="u8"
        )
    return np.unique(values)


def test_query_groups_match_brute_force(spark, small_dir):
    expected = reference_duplicate_groups(
        stored(small_dir, "documents", "doc_id", "text")
    )
    assert bag(queries.near_duplicate_groups(spark, small_dir)) == {
        (k, f"{f:016x}", c): 1 for k, f, c in expected
    }
    assert sum(doc_id != component_id for doc_id, _, component_id in expected) > 50


def test_handles_edge_case_rows_and_task_retry(spark, monkeypatch):
    monkeypatch.setattr(
        simhash, "_fingerprint", fail_first_attempt(simhash._fingerprint)
    )
    docs = with_colliding_columns(documents(spark, make_edge_case_rows()))
    assert collect_unsigned_rows(
        find_near_duplicates(docs)
    ) == reference_duplicate_groups(make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert bag(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in [1, 4, 5, 6, 7, 7, 8, 9, None, -(2**63)]
    )


def test_duplicate_rows_are_partially_deduplicated_before_shuffle(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(None, "the same row")] * 600 + [(1, prose(1, 9))])
    )
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_executed_plan(deduplicated_df).splitlines()
    )
    assert bag(deduplicated_df, "doc_id") == {(None,): 1, (1,): 1}


def test_handles_empty_input(spark):
    assert (
        find_near_duplicates(documents(spark, [])).count()
        == drop_near_duplicates(documents(spark, [])).count()
        == 0
    )


def test_skewed_exact_and_near_duplicates_match_reference_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(groups, "BROADCAST_ROWS", 0)
    texts = [prose("copy", 30), None, None] * 150
    texts[1::3] = [f"{prose('near', 200)} {prose(seed, 2)}" for seed in range(150)]
    texts[2::3] = [prose(seed, 20) for seed in range(150)]
    rows = list(enumerate(texts))
    assert collect_unsigned_rows(
        find_near_duplicates(documents(spark, rows))
    ) == reference_duplicate_groups(rows)


@pytest.mark.parametrize(("count", "limit"), [(1, 2), (4, 0), (8, 3), (32, 2)])
def test_pivot_filter_keeps_exactly_the_pairs_within_coordinate_limit(
    monkeypatch, count, limit
):
    monkeypatch.setattr(pivots, "_PAIRS_AT_ONCE", 50)
    values = make_clustered_fingerprints(1, 6, 40, 5)
    distances = pivots.compute_pivot_distances(
        values, make_clustered_fingerprints(2, count, 1, 0)
    )
    cells = np.arange(len(values)) % 2
    actual = [
        tuple(sorted(pair))
        for batch in pivots.iter_candidate_pairs(cells, distances, limit)
        for pair in np.transpose(batch)
    ]
    within_limit = (
        np.abs(distances[:, None].astype(int) - distances).max(axis=2) <= limit
    )
    assert sorted(actual) == [
        (a, b)
        for a, b in combinations(range(len(values)), 2)
        if within_limit[a, b] and a % 2 == b % 2
    ]


def test_pivot_filter_prunes_all_unrelated_pairs():
    distances = pivots.compute_pivot_distances(
        make_clustered_fingerprints(3, 4096, 1, 0),
        make_clustered_fingerprints(4, 32, 1, 0),
    )
    assert (
        sum(
            len(left)
            for left, _ in pivots.iter_candidate_pairs(np.zeros(4096), distances, 2)
        )
        == 0
    )


@pytest.mark.parametrize(("size", "cells"), [(1000, 1), (3000, 12)])
def test_fingerprints_are_partitioned_only_until_cells_fit_a_task(spark, size, cells):
    df = create_local_df(
        spark,
        [
            (value,)
            for value in make_clustered_fingerprints(7, size, 1, 0).view(np.int64)
        ],
        "fingerprint long",
    )
    cell_sizes = bag(pivots._assign_cells(df, 2, 1000), "cell").values()
    assert len(cell_sizes) == cells and 600 < min(cell_sizes) <= max(cell_sizes) <= 1000


@pytest.mark.parametrize(
    "text", [prose(1, 300), f"two{' ' * 99}WORDS{' ' * 99}", " " * 99], ids=len
)
def test_chunking_does_not_change_fingerprint(monkeypatch, text):
    monkeypatch.setattr("classwright.llm.words.CHUNK_BYTES", 40)
    assert simhash.compute_fingerprints(pa.array([text]), 3).tolist() == [
        reference_fingerprint(text)
    ]


@pytest.mark.parametrize("limit", [1, 2])
def test_splitting_oversized_cells_preserves_components(spark, settings, limit):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    values = make_clustered_fingerprints(5, 2, 400, 12)
    df = create_local_df(
        spark, [(value,) for value in values.view(np.int64)], "fingerprint long"
    )
    assert (
        pivots._assign_cells(df, limit, 12)
        .groupBy("cell")
        .count()
        .agg({"count": "max"})
        .first()[0]
        <= 12
    )
    roots = dict(
        connected_components(
            pivots.link_fingerprints(df, limit, cell_size=12)
        ).collect()
    )
    expected_labels = reference_connected_components(values.tolist(), limit)
    root_label_pairs = {
        (roots.get(value, value), expected_labels[value % 2**64])
        for value in values.view(np.int64).tolist()
    }
    assert (
        len(root_label_pairs)
        == len(set(expected_labels.values()))
        == len({root for root, _ in root_label_pairs})
        > 2
    )


def test_connected_components_of_long_chain_and_star_across_many_tasks(spark):
    chain = np.random.default_rng(6).permutation(300).tolist()
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:], strict=False)]
    edges += [(node, 1000) for node in range(1001, 1150)] + [(1000, 999)] * 2
    roots = connected_components(
        create_local_df(spark, edges, EDGE_SCHEMA), task_edges=100
    ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 300)] + [
        (node, 999) for node in range(1000, 1150)
    ]
