"""Test spelling variant grouping against an all-pairs reference. The misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if, lit

from classwright.llm import pivotal_grams
from classwright.llm.pivotal_grams import select_disjoint_bigrams, find_one_edit_pairs
from classwright.llm.spellings import group_spellings, extract_letter_runs
from classwright.session import create_local_df
from tests.llm.corpus import (
    bag,
    documents,
    is_one_edit_apart,
    make_edge_case_rows,
    reference_spelling_variants,
    with_colliding_columns,
    words,
)


def counted(spark, spellings):
    return create_local_df(
        spark, [(word, 1) for word in spellings], "word string, n long"
    )


@given(
    st.lists(st.integers(0, 14), min_size=5, max_size=5, unique=True),
    st.integers(1, 3),
    st.randoms(),
)
def test_selects_lowest_cost_disjoint_bigrams(positions, count, rng):
    positions, costs = np.sort(positions), np.array(
        [rng.randrange(9) for _ in positions]
    )
    (selected,) = select_disjoint_bigrams(positions[None], costs[None], count)
    choices = [
        list(choice)
        for choice in combinations(range(5), count)
        if (np.diff(positions[list(choice)]) > 1).all()
    ]
    assert selected.tolist() in choices and costs[selected].sum() == min(
        costs[choice].sum() for choice in choices
    )


@pytest.mark.parametrize("list_pairs", [1 << 30, 30])
def test_finds_all_one_edit_pairs_with_repeated_bigrams(spark, list_pairs):
    spellings = {
        "".join(letters)
        for length in range(9)
        for letters in product("aé", repeat=length)
    }
    spellings |= {
        "".join(letters)
        for length in range(5)
        for letters in product("ab\0😀", repeat=length)
    }
    expected = [
        pair for pair in combinations(sorted(spellings), 2) if is_one_edit_apart(*pair)
    ]
    assert bag(
        find_one_edit_pairs(counted(spark, spellings), list_pairs), "word", "other"
    ) == Counter(expected)


def test_pivots_prune_most_pairs_and_large_posting_lists_are_split(spark, tmp_path):
    rng = random.Random(2)
    word_counts_df = counted(
        spark, {"".join(rng.choices("abcdefgh", k=8)) for _ in range(6000)}
    )
    frequencies = pivotal_grams._count_bigrams(word_counts_df)
    signatures_df = word_counts_df.mapInArrow(
        lambda batches: pivotal_grams._add_signatures(frequencies, batches),
        pivotal_grams._SIGNATURE_SCHEMA,
    )
    entries_df = pivotal_grams._build_index_entries(signatures_df)
    pair_count = count_if("is_probe") * count_if(~col("is_probe"))

    def count_pairs_per_list(df):
        return [count for _, count in df.groupBy("list").agg(pair_count).collect()]

    assert (
        sum(count_pairs_per_list(entries_df)) < 0.1 * 6000**2 / 2
        and max(count_pairs_per_list(entries_df)) > 2000
    )
    assert all(
        max(count_pairs_per_list(split_df)) <= 2000
        for split_df in pivotal_grams._split_posting_lists(
            entries_df, 2000, str(tmp_path)
        )
    )


def test_grouping_handles_chains_ties_and_rare_words(spark):
    counts = {"abcdefghijkl"[:length]: 3 << length for length in range(3, 11)}
    counts |= {
        "colour": 3,
        "color": 6,
        "colouR": 6,
        "dolour": 5,
        "colours": 2,
        "alone": 3,
        None: 9,
        "": 9,
    }
    counts |= {"x" * 3000 + "é": 3, "x" * 3001: 7}
    tokens_df = create_local_df(
        spark, [(word,) for word in Counter(counts).elements()], "token string"
    )
    tokens_df = with_colliding_columns(tokens_df).withColumns(
        {name: lit(0) for name in ("word", "n", "form")}
    )
    actual = bag(group_spellings(tokens_df, "token"))
    assert actual == reference_spelling_variants(Counter(counts))
    assert {
        ("abcde", "abcdef", "abcdefghij", 96, 1, 192),
        ("colour", "color", "color", 3, 3, 6),
    } <= set(actual)


def test_letter_runs_with_edge_case_rows_and_empty_input(spark):
    rows = [
        *make_edge_case_rows(),
        (30, "ÉCOLE École×Straße don't stop4words ĀbcdeĀ", "a"),
    ]
    lowercased = [
        (doc_id, " ".join(words(text, lower=True))) for doc_id, text, _ in rows
    ]
    expected = [
        (doc_id, run)
        for doc_id, text in lowercased
        for run in re.findall("[a-zÀ-ÿ]+", text)
        if len(run) >= 5
    ]
    assert bag(
        extract_letter_runs(with_colliding_columns(documents(spark, rows)))
    ) == Counter(expected)
    assert group_spellings(extract_letter_runs(documents(spark, []))).count() == 0
    with pytest.raises(ValueError, match="dominance"):
        group_spellings(extract_letter_runs(documents(spark, [])), dominance=1)
