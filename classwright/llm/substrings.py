"""Exact substring deduplication: remove passages that occur in an earlier document, using Aho-Corasick automata.

Documents are partitioned into shards. The verified duplicate passages for a shard are compiled into bounded-size
automata, and all of the shard's documents are streamed through them. No task needs the passages of the whole corpus,
so the work scales linearly with corpus size. Hashes only select the patterns to search for: the automata match the
actual words, so a hash collision never causes a removal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from classwright.llm.arrays import lengths_to_offsets
from classwright.llm.passages import recurring_passages
from classwright.llm.rows import (
    quoted_col,
    document_key,
    process_in_shards,
    assign_shard,
)
from classwright.llm.words import TokenizedTexts, chunks, iter_sections

_RESULT_TYPE = "struct<text: string, n_words: long, n_removed: long, removed: array<struct<start: long, end: long>>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# An automaton uses about 200 bytes per word. Long passages are split into overlapping parts to keep the trie shallow.
_AUTOMATON_WORDS = 400_000
_PART_WINDOWS = 1000
_MATCH_BATCH_SIZE = 100_000
_SYMBOL_BITS = 6


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    window: int = 50,
    keep_layout: bool = True,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Each output row has ``document`` (a struct of all input columns, with the text deduplicated), ``n_words``,
    ``n_removed``, and ``removed`` (half-open spans of word indices). Windows are matched against the original input,
    before any removal. With ``keep_layout``, each remaining word keeps its trailing whitespace; otherwise words are
    joined by single spaces.

    A null text has no words and stays null. Nothing is removed from texts shorter than the window. Long texts are
    searched in full, in overlapping sections; editing one uses a few times its size in memory. Repeats within a
    document, or among rows with the same id, are kept. Duplicate rows are edited identically. A row with a null id
    has no words removed and causes no removals from other rows. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    passthrough_aliases = {
        name: f"other_{index}"
        for index, name in enumerate(docs.columns)
        if name != text
    }
    key = document_key(quoted_col(id_column).cast("long"), quoted_col(text)).alias(
        "key"
    )
    texts = docs.select(
        key,
        quoted_col(text).alias("text"),
        *[quoted_col(name).alias(alias) for name, alias in passthrough_aliases.items()],
    )

    def deduplicate(df: DataFrame, num_shards: int) -> DataFrame:
        keyed_texts = df.select(
            col("key.id").alias("doc_id"), col("key.digest").alias("edition"), "text"
        )
        passages = recurring_passages(
            keyed_texts.dropna(), window, assign_shard(num_shards, "doc_id", "edition")
        )
        sharded = df.withColumn(
            "shard", assign_shard(num_shards, "key.id", "key.digest")
        ).groupBy("shard")
        schema = (
            df.withColumn("result", lit(None).cast(_RESULT_TYPE)).drop("text").schema
        )
        return sharded.cogroup(passages.groupBy("shard")).applyInArrow(
            partial(_deduplicate_shard, window, keep_layout), schema
        )

    document = struct(
        *[
            col(passthrough_aliases.get(name, "result.text")).alias(name)
            for name in docs.columns
        ]
    )
    deduplicated = process_in_shards(texts, shard_bytes, deduplicate)
    return deduplicated.select(
        document.alias("document"),
        "result.n_words",
        "result.n_removed",
        "result.removed",
    )


def _deduplicate_shard(
    window: int, keep_layout: bool, docs: pa.Table, passages: pa.Table
) -> pa.Table:
    doc_chunks = list(chunks(docs.to_batches()))
    patterns = [chunk["passage"] for chunk in chunks(passages.to_batches(), "passage")]
    symbols, width, offsets = _encode_as_symbols(
        [*(chunk["text"] for chunk in doc_chunks), *patterns]
    )
    ids = (
        pc.struct_field(docs["key"], "id").fill_null(np.iinfo(np.int64).min).to_numpy()
    )
    is_removed = _mark_duplicate_words(
        symbols, width, offsets, ids, passages["first_doc_id"].to_numpy(), window
    )
    offsets = offsets[: len(docs) + 1]
    removed_counts = np.diff(
        np.cumulative_sum(is_removed, dtype=np.int32, include_initial=True)[offsets]
    ).astype(np.int64)

    if keep_layout:
        output_texts = docs["text"].cast(pa.binary()).to_pylist()
    else:
        output_texts = [
            text
            for chunk in doc_chunks
            for text in _normalize_whitespace(chunk["text"])
        ]
    spans = [[] for _ in output_texts]
    for row in np.flatnonzero(removed_counts):
        edges = np.flatnonzero(
            np.diff(
                is_removed[offsets[row] : offsets[row + 1]], prepend=False, append=False
            )
        )
        spans[row] = list(batched(edges.tolist(), 2))
        output_texts[row] = _remove_spans(output_texts[row], edges)

    columns = {
        "text": pa.array(
            output_texts, pa.binary(), mask=docs["text"].is_null().to_numpy()
        ).view(pa.string()),
        "n_words": np.diff(offsets),
        "n_removed": removed_counts,
        "removed": pa.array(spans, _SPANS_TYPE),
    }
    return docs.drop(["text", "shard"]).append_column(
        "result", pa.table(columns).to_struct_array()
    )


def _normalize_whitespace(texts: pa.Array) -> Iterator[bytes]:
    def join_words(words: TokenizedTexts) -> list[bytes]:
        buffer, space_offsets = words.spaced()
        return [
            buffer[left + 1 : right]
            for left, right in pairwise(space_offsets[words.bounds])
        ]

    return map(
        b" ".join,
        zip(
            *[join_words(section.words) for section in iter_sections(texts)],
            strict=True,
        ),
    )


def _remove_spans(text: bytes, edges: np.ndarray) -> bytes:
    """Remove word spans and their trailing whitespace. ``edges`` alternates start and exclusive end word indices."""
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.flatnonzero(np.append(is_space[:-1] > is_space[1:], True))
    return b"".join(
        text[left:right]
        for left, right in batched([word_starts[0], *word_starts[edges], len(text)], 2)
    ).rstrip()


def _mark_duplicate_words(
    symbols: str,
    width: int,
    offsets: np.ndarray,
    ids: np.ndarray,
    first_doc_ids: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return a mask of the words covered by a passage from an earlier document.

    ``symbols`` encodes the documents followed by the passages.
    """
    doc_offsets = offsets[: len(ids) + 1]
    coverage = np.zeros(doc_offsets[-1] + 1, np.int32)
    for automaton in _build_automata(
        symbols, width, offsets[len(ids) :], first_doc_ids, window
    ):
        for matches in batched(
            automaton.iter(symbols[: doc_offsets[-1] * width]), _MATCH_BATCH_SIZE
        ):
            ends = (np.array([end_index for end_index, _ in matches]) + 1) // width
            source_ids, lengths = np.array([payload for _, payload in matches]).T
            rows = np.searchsorted(doc_offsets, ends) - 1
            is_duplicate = (ends - lengths >= doc_offsets[rows]) & (
                source_ids < ids[rows]
            )
            np.add.at(coverage, (ends - lengths)[is_duplicate], 1)
            np.add.at(coverage, ends[is_duplicate], -1)
    return np.cumsum(coverage, out=coverage)[:-1] > 0


def _encode_as_symbols(text_chunks: list[pa.Array]) -> tuple[str, int, np.ndarray]:
    """Encode each word as a fixed-width code. Return the symbol string, the code width and the texts' word offsets.

    The first symbol of each code comes from a reserved range, so matches always align with word boundaries.
    """
    encoded, word_counts = [], []
    for texts in text_chunks:
        word_counts.append(0)
        for words, _, _ in iter_sections(texts):
            encoded.append(words.flat.dictionary_encode())
            word_counts[-1] += words.counts
    encoded = pa.chunked_array(encoded).unify_dictionaries().chunks
    symbol_strings = []
    width = len(encoded[0].dictionary).bit_length() // _SYMBOL_BITS + 1
    for section in encoded:
        codes = section.indices.to_numpy()
        symbols = np.empty((len(section), width), np.uint8)
        for digit in range(width):
            symbols[:, digit] = (codes >> (_SYMBOL_BITS * digit)) & (
                (1 << _SYMBOL_BITS) - 1
            )
        symbols[:, 0] += 1 << _SYMBOL_BITS
        symbol_strings.append((symbols + 1).tobytes().decode("latin-1"))
    return (
        "".join(symbol_strings),
        width,
        lengths_to_offsets(np.concatenate(word_counts)),
    )


def _build_automata(
    symbols: str,
    width: int,
    offsets: np.ndarray,
    first_doc_ids: np.ndarray,
    window: int,
) -> Iterator[ahocorasick.Automaton]:
    """Compile the passages into automata. Each match reports the smallest known document id and its length in words."""
    automaton, num_words = ahocorasick.Automaton(), 0
    for start, end, first_doc_id in zip(
        offsets[:-1].tolist(), offsets[1:].tolist(), first_doc_ids.tolist(), strict=True
    ):
        for part_start in range(start, end - window + 1, _PART_WINDOWS):
            length = min(_PART_WINDOWS + window - 1, end - part_start)
            pattern = symbols[part_start * width : (part_start + length) * width]
            payload = (first_doc_id, length)
            num_words += length * automaton.add_word(
                pattern, min(payload, automaton.get(pattern, payload))
            )
            if num_words >= _AUTOMATON_WORDS:
                automaton.make_automaton()
                yield automaton
                automaton, num_words = ahocorasick.Automaton(), 0
    if num_words:
        automaton.make_automaton()
        yield automaton
