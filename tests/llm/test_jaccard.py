"""Test the Jaccard join against a brute-force all-pairs shingle comparison, using synthetic near-duplicates."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from classwright.llm import queries, queries_sql, tiles
from classwright.llm.jaccard import group_by_jaccard, jaccard_join
from classwright.llm.pigeonhole import (
    BANDS_TYPE,
    PartitionScheme,
    allocate_probes,
    assign_list_roles,
)
from classwright.session import create_local_df
from tests.helpers import assert_same_rows, fail_first_attempt, run_sql
from tests.llm.corpus import (
    bag,
    documents,
    make_edge_case_rows,
    prose,
    stored,
    with_colliding_columns,
    words,
)


def shingles(text, width):
    tokens = words(text, lower=True)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    }


def reference_similar_pairs(shingle_sets, percent):
    return [
        (left, right)
        for (left, left_set), (right, right_set) in combinations(
            enumerate(shingle_sets), 2
        )
        if 0
        < percent * max(len(left_set), len(right_set))
        <= 100 * min(len(left_set), len(right_set))
        and 100 * (n_shared := len(left_set & right_set))
        >= percent * (len(left_set) + len(right_set) - n_shared)
    ]


def reference_duplicate_groups(rows, width, percent):
    shingle_sets = [shingles(text, width) for _, text, *_ in rows]
    groups = [{index} for index in range(len(rows))]
    for left, right in reference_similar_pairs(shingle_sets, percent):
        if groups[left] is not groups[right]:
            groups[left] |= groups[right]
            for index in groups[right]:
                groups[index] = groups[left]
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return Counter(
        (row[0], len(shingle_set), min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids, strict=True)
    )


def reference_similarity_join(rows, width, percent):
    shingle_sets = [shingles(text, width) for _, text, *_ in rows]
    degrees = Counter()
    pairs = {}
    min_id_by_text = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        min_id_by_text.setdefault(text, doc_id)
    for left, right in reference_similar_pairs(shingle_sets, percent):
        degrees.update([left, right])
        if len(texts := frozenset([rows[left][1], rows[right][1]])) == 2:
            ids = sorted(
                (min_id_by_text[text] for text in texts),
                key=lambda doc_id: (doc_id is not None, doc_id or 0),
            )
            n_shared = len(shingle_sets[left] & shingle_sets[right])
            n_union = len(shingle_sets[left] | shingle_sets[right])
            pairs[texts] = (*ids, n_shared, n_union, n_shared / n_union)
    members = (
        (
            doc_id,
            len(shingle_sets[index]),
            min_id_by_text[text] if shingle_sets[index] else doc_id,
            degrees[index],
        )
        for index, (doc_id, text, *_) in enumerate(rows)
    )
    return Counter(pairs.values()), Counter(members)


def make_near_duplicates(seed, length, count, max_edits):
    """Return copies of a text with random words replaced, deleted or inserted. New words come from a small vocabulary."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        tokens = prose(seed, length).split()
        for _ in range(rng.randint(0, max_edits)):
            position = rng.randrange(len(tokens) + 1)
            tokens[position : position + rng.randint(0, 1)] = [
                f"w{rng.randrange(12)}"
            ] * rng.randint(0, 1)
        texts.append(" ".join(tokens))
    return texts


def numbered(texts):
    return list(
        zip(random.Random(0).sample(range(len(texts)), len(texts)), texts, strict=True)
    )


def test_query_groups_match_brute_force_and_sql(spark, small_dir):
    expected = reference_duplicate_groups(
        stored(small_dir, "documents", "doc_id", "text"), 3, 90
    )
    actual = queries.similar_document_groups(spark, small_dir)
    assert bag(actual) == expected
    assert_same_rows(
        actual.toArrow(), run_sql(small_dir, queries_sql.SIMILAR_DOCUMENT_GROUPS)
    )


@pytest.mark.parametrize("percent", [90, 55])
def test_every_similar_pair_shares_an_inverted_list(spark, tmp_path, percent):
    edits_by_length = {
        length: 1 + length * (100 - percent) // 90 for length in range(1, 130, 3)
    }
    texts = [
        text
        for length, max_edits in edits_by_length.items()
        for text in make_near_duplicates(length, length, 14, max_edits)
    ]
    scheme = PartitionScheme(1, Fraction(percent, 100))
    texts_df = create_local_df(spark, enumerate(texts), "node long, text string")
    signatures_df = texts_df.mapInArrow(
        scheme.sign, f"node long, n_shingles long, bands {BANDS_TYPE}"
    )
    banded_df = texts_df.join(
        signatures_df.select("node", col("bands.band").alias("bands")), "node"
    )
    list_keys = [{True: set(), False: set()} for _ in texts]
    for node, key, is_probe in assign_list_roles(
        banded_df, scheme, str(tmp_path / "roles")
    ).collect():
        list_keys[node][is_probe].add(key)

    shingle_sets = [shingles(text, 1) for text in texts]
    pairs = [
        pair[::step]
        for pair in reference_similar_pairs(shingle_sets, percent)
        for step in (1, -1)
    ]
    pairs = [
        (larger, smaller)
        for larger, smaller in pairs
        if len(shingle_sets[larger]) >= len(shingle_sets[smaller])
    ]
    assert len(pairs) > 1500 and all(
        list_keys[larger][True] & list_keys[smaller][False] for larger, smaller in pairs
    )


def test_probes_are_allocated_to_shortest_lists(spark):
    list_lengths = [(5000, 0), (2, 3), (3, 400), (4, 900)]
    rows = [
        (1, 0, 4, True, segment, False, segment, *lengths)
        for segment, lengths in enumerate(list_lengths)
    ]
    schema = "node long, band int, spare int, is_indexed boolean, segment int, is_deletion boolean, key long"
    probes_df = allocate_probes(
        create_local_df(spark, rows, f"{schema}, subsets long, deletions long")
    )
    assert set(bag(probes_df, "segment", "step", "cost")) == {
        (1, 1, 1),
        (1, 2, 3),
        (2, 1, 2),
        (3, 1, 3),
    }


def test_clusters_near_threshold_match_reference_with_small_tiles_and_task_retries(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    monkeypatch.setattr(tiles, "_link_tiles", fail_first_attempt(tiles._link_tiles))
    tokens = prose("chain", 300).split()
    chain = [" ".join(tokens[start : start + 59]) for start in range(0, 200, 3)]
    rows = numbered(
        [
            *make_near_duplicates("crowd", 70, 300, 3),
            *make_near_duplicates("long", 400, 40, 14),
            *chain,
        ]
    )
    expected = reference_duplicate_groups(rows, 3, 90)
    assert 50 < len({component_id for *_, component_id in expected}) < 300
    assert (
        bag(
            group_by_jaccard(
                documents(spark, rows), shingle=3, threshold=0.9, block_bytes=20_000
            )
        )
        == expected
    )


def test_large_connected_cluster_has_bounded_shuffle_replication(spark, monkeypatch):
    tile_sizes, original_link = [], tiles._link

    def link_spy(tiled_df, scheme):
        tile_sizes.extend(bag(tiled_df, "tile").values())
        return original_link(tiled_df, scheme)

    monkeypatch.setattr(tiles, "_link", link_spy)
    template = prose("template", 40)
    docs = documents(
        spark, [(doc_id, f"{template} {min(doc_id, 6000)}") for doc_id in range(9000)]
    )
    assert bag(group_by_jaccard(docs, block_bytes=100_000), "component_id") == {
        (0,): 9000
    }
    assert max(tile_sizes) < 300 and sum(tile_sizes) < 3 * 6000


def test_grouping_handles_edge_cases_threshold_ties_and_empty_input(spark):
    tokens = prose("tie", 12).split()
    rows = [
        *make_edge_case_rows(),
        (20, " ".join(tokens), "a"),
        (21, " ".join(tokens[:-1]), "a"),
        (22, " ".join(tokens[2:]), "a"),
    ]
    rows += [
        (23, " oNE\n", "a"),
        (24, "one one", "a"),
        (25, "one one one one", "a"),
        (26, "one one one", "a"),
    ]
    rows += [(27, f"{prose('long', 60_000)} and more", "a")]
    actual = bag(
        group_by_jaccard(
            with_colliding_columns(documents(spark, rows)), shingle=3, threshold=0.9
        )
    )
    assert actual == reference_duplicate_groups(rows, 3, 90) and {
        (21, 9, 20),
        (22, 8, 22),
        (2, 0, 2),
        (23, 1, 4),
    } <= set(actual)
    assert group_by_jaccard(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        group_by_jaccard(documents(spark, []), threshold=0)


def test_join_emits_each_pair_once_with_small_tiles_and_task_retries(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "_pair_tiles", fail_first_attempt(tiles._pair_tiles))
    monkeypatch.setattr(tiles, "_PAIRS_AT_ONCE", 50)
    small_clusters = [
        text for seed in range(20) for text in make_near_duplicates(seed, 90, 4, 2)
    ]
    rows = numbered(
        [
            *make_near_duplicates("crowd", 70, 300, 3),
            *make_near_duplicates("long", 400, 40, 14),
            *small_clusters,
        ]
    )
    expected_pairs, expected_members = reference_similarity_join(rows, 3, 85)
    actual = jaccard_join(
        documents(spark, rows), shingle=3, threshold=0.85, block_bytes=20_000
    )
    assert (
        len(expected_pairs) > 500
        and bag(actual.pairs) == expected_pairs
        and bag(actual.members) == expected_members
    )


def test_join_counts_exact_duplicates_without_pairing_them(spark):
    template = prose("template", 40)
    docs = documents(
        spark, [(doc_id, f"{template} {doc_id // 6000}") for doc_id in range(9000)]
    )
    actual = jaccard_join(docs)
    assert bag(actual.pairs, "left_id", "right_id", "n_shared", "n_union") == {
        (0, 6000, 36, 38): 1
    }
    assert bag(actual.members, "representative_id", "n_links") == {
        (0, 8999): 6000,
        (6000, 8999): 3000,
    }


def test_join_handles_edge_cases_threshold_ties_and_empty_input(spark):
    tokens = prose("tie", 12).split()
    rows = [
        *make_edge_case_rows(),
        (20, " ".join(tokens), "a"),
        (None, " ".join(tokens[:-1]), "a"),
        (23, " oNE\n", "a"),
    ]
    rows += [(27, f"{prose('long', 60_000)} and more", "a")]
    actual = jaccard_join(
        with_colliding_columns(documents(spark, rows)), shingle=3, threshold=0.9
    )
    assert tuple(map(bag, actual)) == reference_similarity_join(rows, 3, 90) and (
        None,
        20,
        9,
        10,
        0.9,
    ) in bag(actual.pairs)
    assert [df.count() for df in jaccard_join(documents(spark, []))] == [0, 0]
