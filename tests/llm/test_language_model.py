"""Test the log-frequency Bloom filter's one-sided error, and n-gram scores against a dict-based reference model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from classwright.llm import language_model, ngrams, queries, queries_sql, segments
from classwright.llm.language_model import NgramTrainer, NgramModel
from classwright.llm.log_bloom import LogBloomFilter
from classwright.session import create_local_df
from tests.helpers import assert_same_rows, copy_tables, fail_first_attempt, run_sql
from tests.llm.corpus import (
    bag,
    documents,
    make_edge_case_rows,
    prose,
    stored,
    with_colliding_columns,
    words,
)


def reference_scores(training_texts, rows, trainer):
    def tokenize(text):
        return (None, *words(text, lower=True), None)

    counts = Counter(
        tokens[start:end]
        for tokens in map(tokenize, training_texts)
        for end in range(2, len(tokens) + 1)
        for start in range(max(end - trainer.order, 0), end)
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )
    rounded_counts = trainer.layout.counts(
        trainer.layout.levels(np.array(list(counts.values())))
    )
    quantised = Counter(dict(zip(counts, rounded_counts.tolist(), strict=True)))

    def probability(ngram):
        if len(ngram) == 1:
            return (quantised[ngram] + 1) / smoothed_total
        prior = (
            trainer.prior_weight * max(quantised[ngram[:-1]], 1) ** trainer.prior_growth
        )
        return (quantised[ngram] + prior * probability(ngram[1:])) / (
            quantised[ngram[:-1]] + prior
        )

    for doc_id, text, *_ in rows:
        tokens = tokenize(text)
        unigram_counts = [counts[(token,)] for token in tokens[1:]]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in unigram_counts
        )
        score = sum(
            math.log10(probability(tokens[max(end - trainer.order, 0) : end]))
            for end in range(2, len(tokens) + 1)
        )
        yield doc_id, len(unigram_counts), np.count_nonzero(
            unigram_counts
        ), base_score, score


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(14)
    bloom_filter = LogBloomFilter()
    keys = rng.integers(2**64, size=100_000, dtype=np.uint64)
    counts = rng.zipf(2.0, 100_000) * (np.arange(100_000) % 2)
    counts[1] = 10**13
    bits = bloom_filter.build(keys, counts)
    errors = bloom_filter.read(bits, keys) - bloom_filter.levels(counts)
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.015
        and (errors > 1).mean() < 0.0005
    )
    assert len(bits) < 4 * 50_000
    np.testing.assert_allclose(
        bloom_filter.counts(bloom_filter.levels(counts)), counts, rtol=0.23
    )


def test_query_baseline_matches_sql_and_model_beats_it_on_held_out_texts(
    spark, tmp_path, small_dir
):
    copy_tables(small_dir, tmp_path, "documents")
    folds = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for (doc_id,) in stored(small_dir, "documents", "doc_id")
    ]
    create_local_df(spark, folds, "doc_id long, held_out boolean").write.parquet(
        str(tmp_path / "folds.parquet")
    )
    scores = queries.language_model_scores(spark, small_dir).toArrow()
    assert_same_rows(
        scores.drop("score"), run_sql(tmp_path, queries_sql.UNIGRAM_SCORES)
    )
    held_out = scores.to_pandas().query("held_out")
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.1 and held_out.score.max() < 0


@pytest.mark.parametrize("order", [1, 2, 3])
def test_edge_case_scores_match_reference_after_task_retry(spark, monkeypatch, order):
    monkeypatch.setattr(
        language_model, "_count", fail_first_attempt(language_model._count)
    )
    monkeypatch.setattr(ngrams, "_KEYS_BEFORE_MERGING", 100)
    monkeypatch.setattr("classwright.llm.words.CHUNK_BYTES", 30_000)
    trainer = NgramTrainer(
        order, layout=LogBloomFilter(bits_per_entry=2000), segment_bytes=100_000
    )
    rows = [
        *make_edge_case_rows(),
        (20, "one unseen ONE one"),
        (21, prose("long", 40) + " unseen"),
    ]
    model = trainer.fit(with_colliding_columns(documents(spark, make_edge_case_rows())))
    actual = model.score(
        with_colliding_columns(documents(spark, rows)), common_keys=500
    )
    expected = create_local_df(
        spark,
        reference_scores([row[1] for row in make_edge_case_rows()], rows, trainer),
        actual.schema.toDDL(),
    )
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_scores_match_without_broadcast_and_depend_on_word_order(spark, tmp_path):
    sentence = words(prose("sentence", 30))
    rows = [
        (0, " ".join(sentence)),
        (1, " ".join(random.Random(1).sample(sentence, 30))),
        (2, prose("junk", 30)),
    ]
    training_rows = [
        (doc_id, f"{prose(doc_id, 20)} {rows[0][1]}") for doc_id in range(200)
    ]
    model = NgramTrainer(3, segment_bytes=2000).fit(documents(spark, training_rows))
    docs = documents(spark, rows)
    scores = model.score(docs)
    model.save(spark, str(tmp_path / "model"))
    loaded_model = NgramModel.load(spark, str(tmp_path / "model"))
    assert bag(scores) == bag(
        loaded_model.score(docs, max_broadcast_bytes=0, shard_bytes=100)
    )
    assert [row.doc_id for row in scores.orderBy("score").collect()] == [2, 1, 0]


def test_most_frequent_ngrams_skip_segment_lookup_on_skewed_input(spark, monkeypatch):
    lookup_count = spark.sparkContext.accumulator(0)
    original_answer = segments._answer

    def count_lookups(read, batches):
        return original_answer(
            lambda bits, keys: lookup_count.add(len(keys)) or read(bits, keys), batches
        )

    monkeypatch.setattr(segments, "_answer", count_lookups)
    boilerplate = prose("notice", 20)
    docs = documents(
        spark,
        [(doc_id, f"{boilerplate} word{doc_id}") for doc_id in range(200)]
        + [(None, boilerplate)] * 100,
    )
    model = NgramTrainer().fit(docs)
    assert bag(model.score(docs, max_broadcast_bytes=0, shard_bytes=2000)) == bag(
        model.score(docs)
    )
    assert 2 * 200 <= lookup_count.value < 2 * 200 + 30


@pytest.mark.parametrize("count", [7, 10**6])
def test_row_count_is_bounded_by_segments_and_keys_and_lookups_are_batched(
    monkeypatch, count
):
    monkeypatch.setattr(segments, "_ANSWERED_AT_ONCE", 2000)
    keys = np.sort(
        np.random.default_rng(19).integers(2**64, size=5000, dtype=np.uint64)
    )
    rows = segments.group_by_segment(keys, count)
    assert len(rows) <= min(count, len(keys)) and np.shares_memory(
        rows["keys"].flatten().to_numpy(), keys
    )

    request_row = rows.slice(0, 1).to_pylist()[0] | {"payload": None}
    batch_sizes = []
    payload_row = request_row | {"keys": None, "shard": None, "payload": b""}
    batches = pa.Table.from_pylist(
        [payload_row, *(request_row | {"shard": shard} for shard in range(3000))]
    ).to_batches(1000)
    results = segments._answer(
        lambda _, lookup_keys: batch_sizes.append(len(lookup_keys))
        or np.ones(len(lookup_keys)),
        batches,
    )
    assert segments.unpack_lookup_results(
        pa.Table.from_batches(results)
    ).sum() == 3000 * len(request_row["keys"])
    assert max(batch_sizes) <= 2000 + len(request_row["keys"])


def test_handles_empty_input(spark):
    model = NgramTrainer().fit(documents(spark, []))
    assert model.score(documents(spark, [])).count() == 0
    assert model.score(documents(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
