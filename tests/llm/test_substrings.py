"""Test substring deduplication against a reference that indexes every word window in a dictionary."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from classwright.llm import passages, queries, queries_sql, substrings
from classwright.llm.substrings import remove_repeated_passages
from classwright.session import create_local_df
from tests.helpers import assert_same_rows, fail_first_attempt, run_sql
from tests.llm.corpus import (
    bag,
    documents,
    make_edge_case_rows,
    prose,
    with_colliding_columns,
    words,
)


def reference_substring_dedup(rows, window):
    def iter_windows(text):
        tokens = words(text)
        return (
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        )

    first_doc_ids, results = {}, Counter()
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in iter_windows(text):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text, *_ in rows:
        starts = [
            start
            for start, ngram in enumerate(iter_windows(text))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        deduped_text = " ".join(
            word for position, word in enumerate(words(text)) if position not in removed
        )
        results[
            doc_id,
            None if text is None else deduped_text,
            len(words(text)),
            len(removed),
        ] += 1
    return results


def run_substring_dedup(docs_df, **options):
    deduped_df = remove_repeated_passages(docs_df, keep_layout=False, **options)
    return bag(deduped_df, "document.doc_id", "document.text", "n_words", "n_removed")


def test_query_matches_reference_sql(spark, small_dir):
    actual = queries.repeated_passage_removal(spark, small_dir).toArrow()
    assert_same_rows(actual, run_sql(small_dir, queries_sql.KEPT_WORD_DIGESTS))
    assert sum(0 < row["n_removed"] < row["n_words"] for row in actual.to_pylist()) > 10


def test_edge_case_rows_with_task_retry(spark, monkeypatch):
    monkeypatch.setattr(passages, "_stretches", fail_first_attempt(passages._stretches))
    large_text = f"{'x' * 1_000_000} {prose('giant', 49)}"
    rows = [
        *make_edge_case_rows(),
        (10, prose("long", 59_000)),
        (11, prose("orphan", 60)),
        (12, large_text),
        (13, large_text),
    ]
    rows += [
        (14, prose("other edition", 49)),
        (15, prose("other edition", 50)),
        (15, prose("other edition", 50)),
    ]
    assert run_substring_dedup(
        with_colliding_columns(documents(spark, rows))
    ) == reference_substring_dedup(rows, 50)


@pytest.mark.parametrize(
    ("window", "alphabet"), [(1, "abcdefghijklmnopqrstuvwxyz"), (7, "abc"), (12, "ab")]
)
def test_repetitive_texts_across_many_shards_and_automata(
    spark, monkeypatch, window, alphabet
):
    monkeypatch.setattr(substrings, "_AUTOMATON_WORDS", 40)
    monkeypatch.setattr(substrings, "_PART_WINDOWS", 3)
    monkeypatch.setattr("classwright.llm.words.CHUNK_BYTES", 50)
    rng = random.Random(window)
    texts = [" ".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(60)]
    texts += ["a " * 90, "a b " * 40, "b a " * 41, "a " * 30, *rng.choices(texts, k=10)]
    rows = [(rng.randrange(60), text) for text in texts]
    assert run_substring_dedup(
        documents(spark, rows), window=window, shard_bytes=500
    ) == reference_substring_dedup(rows, window)


def test_skew_from_common_passage_and_duplicate_documents(spark):
    texts = [prose("copy", 80), None, None] * 100
    texts[1::3] = [
        f"{prose(i, i % 9)} {prose('notice', 55)} {prose(-i, 4)}" for i in range(100)
    ]
    texts[2::3] = [f"{prose(i, 30)} {prose('notice', 49)} end{i}" for i in range(100)]
    rows = list(enumerate(texts))
    assert run_substring_dedup(
        documents(spark, rows), shard_bytes=5000
    ) == reference_substring_dedup(rows, 50)


def test_skew_from_documents_quoting_different_spans_of_one_source(spark, monkeypatch):
    original_cut = passages._cut
    source_row_count = spark.sparkContext.accumulator(0)

    def cut_with_size_checks(window, batches):
        batches = list(batches)
        source_row_count.add(
            sum(batch["doc_id"].to_pylist().count(0) for batch in batches)
        )
        assert all(len(spans) < 50 for batch in batches for spans in batch["spans"])
        for batch in original_cut(window, batches):
            assert batch["passage"].nbytes < 5000 + 1500
            yield batch

    for name, value in {
        "_cut": cut_with_size_checks,
        "_WORDS_PER_PART": 1,
        "_CUT_BYTES": 5000,
    }.items():
        monkeypatch.setattr(passages, name, value)
    source_words = prose("source", 3000).split()
    rows = [
        (
            doc_id,
            (
                prose(doc_id, 20)
                if doc_id % 3
                else " ".join(source_words[3 * doc_id : 3 * doc_id + 200])
            ),
        )
        for doc_id in range(1, 900)
    ]
    rows.append((0, " ".join(source_words)))
    assert (
        run_substring_dedup(documents(spark, rows), shard_bytes=50_000)
        == reference_substring_dedup(rows, 50)
        and source_row_count.value > 15
    )


def test_skew_from_duplicate_rows_and_hot_doc_id(spark):
    rows = [(5, f"{prose(1, 60)} again")] * 80 + [(2, prose(i, 60)) for i in range(80)]
    rows += [(10 + i, prose(i, 55) + " again" * (i % 2)) for i in range(80)]
    assert run_substring_dedup(
        with_colliding_columns(documents(spark, rows)), shard_bytes=5000
    ) == reference_substring_dedup(rows, 50)


def test_preserves_layout_and_other_columns(spark):
    rows = [(1, " a b\tc \n"), (2, "x\n\ny a b c\nz  w a b c\n")]
    docs_df = with_colliding_columns(documents(spark, rows))
    deduped_df = remove_repeated_passages(docs_df, window=3)
    first, second = deduped_df.orderBy("document.doc_id").collect()
    assert first.document == docs_df.first() and first.removed == []
    assert (second.document.text, second.removed) == ("x\n\ny z  w", [(2, 5), (7, 10)])


def test_removes_only_words_matched_by_automaton(spark, monkeypatch):
    """Simulate a hash collision that routes a passage to a shard without it, and a passage that spans two rows."""
    passage_rows = [(0, 1, "a b x"), (0, 1, "b c d"), (0, 1, "d e f")]
    passages_df = create_local_df(
        spark, passage_rows, "shard long, first_doc_id long, passage string"
    )
    monkeypatch.setattr(substrings, "recurring_passages", lambda *_: passages_df)
    docs_df = documents(spark, [(2, "a b c"), (3, "d e f g")]).orderBy(col("doc_id"))
    assert run_substring_dedup(docs_df, window=3) == {
        (2, "a b c", 3, 0): 1,
        (3, "g", 4, 3): 1,
    }


def test_empty_input(spark):
    assert not run_substring_dedup(documents(spark, []))
