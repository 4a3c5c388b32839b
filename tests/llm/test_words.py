"""Test the array helpers used in Spark tasks against pure Python references."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from classwright.llm.arrays import rolling_hash, rolling_min
from classwright.llm.words import TokenizedTexts, chunks, iter_sections, word_count
from tests.llm.corpus import documents, make_edge_case_rows, words

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x00\xa0aBÉ😀", max_size=12), max_size=6
)


@given(TEXTS, st.booleans())
@settings(deadline=None)
def test_tokenizes_on_ascii_whitespace_only(texts, lower):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:], lower)
    joined_bytes, space_offsets = tokenized.spaced()
    for text, start, end in zip(
        texts, tokenized.bounds[:-1], tokenized.bounds[1:], strict=True
    ):
        assert tokenized.flat[start:end].to_pylist() == words(text, lower)
        assert joined_bytes[
            space_offsets[start] + 1 : space_offsets[end]
        ].decode() == " ".join(words(text, lower))


@given(TEXTS, st.integers(1, 20))
@settings(deadline=None)
def test_chunking_never_splits_a_text(texts, size):
    batches = list(
        chunks([pa.record_batch({"text": pa.array(texts, pa.string())})], size=size)
    )
    assert (
        all(map(len, batches))
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )


@given(st.text(" \n\x1caÉ", max_size=60), st.integers(0, 4), st.integers(1, 12))
@settings(deadline=None, max_examples=300)
def test_each_window_is_in_exactly_one_section(text, overlap, size):
    with patch("classwright.llm.words.CHUNK_BYTES", size):
        sections = list(iter_sections(pa.array([text]), overlap))
    assert [section.is_last for section in sections] == [False] * (
        len(sections) - 1
    ) + [True]
    assert all(
        tokens.flat.to_pylist() == words(text)[offset : offset + len(tokens.flat)]
        for tokens, offset, _ in sections
    )
    starts = [
        offset + i
        for tokens, offset, _ in sections
        for i in range(len(tokens.flat) - overlap)
    ]
    assert starts == list(range(len(words(text)) - overlap))
    assert len(sections) == 1 or all(
        len(section.words.flat) > overlap for section in sections
    )


@given(
    st.lists(st.sampled_from([3, 2**63 + 11, 2**64 - 5]), max_size=30),
    st.integers(1, 7),
)
@settings(deadline=None)
def test_rolling_hash_and_min_match_window_contents(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = rolling_hash(np.array(values, np.uint64), width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )
    assert rolling_min(np.array(values, np.uint64), width).tolist() == list(
        map(min, windows)
    )


def test_word_counts(spark):
    rows = (
        documents(spark, make_edge_case_rows())
        .select("text", word_count("text"))
        .collect()
    )
    assert [count for _, count in rows] == [len(words(text)) for text, _ in rows]
