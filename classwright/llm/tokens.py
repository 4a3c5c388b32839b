"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from classwright.llm.arrays import lengths_to_offsets, concat_ranges
from classwright.llm.rows import quoted_col
from classwright.llm.words import TokenizedTexts, chunks

ID_TYPE = np.dtype("<u4")
MAX_TOKENIZER_BYTES = 64 << 20

# Lowercasing word-level tokenizers with this configuration encode each word independently of its context.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORDWISE_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# For a word made of these letters, preprocessing only lowercases it and splits off these trailing punctuation marks.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = ".,!?;:"

# Larger chunks have a lower share of distinct words to encode.
_CHUNK_BYTES = 16 << 20
_WORD_BATCH_SIZE = 20_000


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Each output row has the ``doc_id``, the zero-based ``piece`` index, the ``start`` token offset within the document,
    the ``length``, and the token ``ids`` packed as little-endian uint32. ``tokenizer_file`` is a JSON file for the
    ``tokenizers`` library and only needs to exist on the driver.

    Null and empty texts produce one piece containing only the end id. Null ids and duplicate rows are encoded like any
    others. Other columns are ignored, and empty input returns an empty result. No shuffle is required.
    """
    if capacity < 1:
        raise ValueError("a piece needs room for at least one token")
    if Path(tokenizer_file).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to be a tokenizer")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = docs.select(
        quoted_col(id_column).cast("long").alias("doc_id"),
        quoted_col(text).alias("text"),
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts.mapInArrow(
        partial(_tokenize_batches, definition, capacity, end_id), schema
    )


class Encoder:
    """Produces the same ids as the wrapped tokenizer, encoding each distinct word once if context does not matter."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self.is_wordwise = (
            (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORDWISE_PRE_TOKENIZERS
            and not config["model"].get("dropout")
            and all(
                re.fullmatch(r"<\S+>", token["content"])
                for token in config["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each text, without adding special tokens."""
        if not self.is_wordwise:
            return self._encode_each(texts.fill_null(""))
        words = TokenizedTexts.of(texts)
        vocab, word_indices = words.distinct()
        is_plain = pc.match_substring_regex(
            vocab, f"^[{_LETTERS}]+[{_MARKS}]*$"
        ).to_numpy(zero_copy_only=False)
        encoded = [
            self._encode_plain(vocab.filter(is_plain)),
            self._encode_each(vocab.filter(~is_plain)),
        ]
        ids_by_word = pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.bounds.astype(np.int32), ids_by_word.take(word_indices)
            ),
            b"",
        )

    def _encode_each(self, texts: pa.Array) -> pa.BinaryArray:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return pa.array(
            [np.array(encode(text.as_py()).ids, ID_TYPE).tobytes() for text in texts],
            pa.binary(),
        )

    def _encode_plain(self, words: pa.Array) -> pa.BinaryArray:
        """Pass letters and trailing punctuation directly to the tokenizer's model, which cuts runtime by two thirds."""
        letters = "".join(re.findall(f"[{_LETTERS}]", "".join(map(chr, range(256)))))
        byte_level_map = {
            ord(letter): self._tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in letters
        }
        tokenize = self._tokenizer.model.tokenize
        encoded_parts = []
        for parts in (
            pc.utf8_lower(pc.ascii_rtrim(words, _MARKS)),
            pc.utf8_ltrim(words, letters),
        ):
            parts = parts.dictionary_encode()
            encoded = [_pack_token_ids([])]
            for start in range(0, len(parts.dictionary), _WORD_BATCH_SIZE):
                pretokens = parts.dictionary.slice(start, _WORD_BATCH_SIZE).to_numpy(
                    zero_copy_only=False
                )
                pretokens = " ".join(pretokens).translate(byte_level_map).split(" ")
                encoded.append(
                    _pack_token_ids(
                        [token.id for token in tokenize(pretoken)]
                        for pretoken in pretokens
                    )
                )
            encoded_parts.append(pa.concat_arrays(encoded).take(parts.indices))
        return pc.binary_join_element_wise(*encoded_parts, b"")


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.BinaryArray:
    id_lists = list(id_lists)
    ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
    return _slice_token_buffer(
        pa.py_buffer(ids), np.fromiter(map(len, id_lists), np.int64)
    )


def _slice_token_buffer(ids: pa.Buffer, lengths: np.ndarray) -> pa.BinaryArray:
    offsets = pa.array(lengths_to_offsets(lengths) * ID_TYPE.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], ids]
    )


def _tokenize_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for chunk in chunks(batches, size=_CHUNK_BYTES):
        encoder = encoder or Encoder(definition.value)
        ids = pc.binary_join_element_wise(
            encoder.encode(chunk["text"]), np.array(end_id, ID_TYPE).tobytes(), b""
        )
        token_counts = pc.binary_length(ids).to_numpy() // ID_TYPE.itemsize
        piece_counts = -(-token_counts // capacity)
        row_indices = np.repeat(np.arange(len(chunk)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            token_counts[row_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": _slice_token_buffer(ids.buffers()[2], lengths),
            }
        )
