"""The words of many texts at once, as arrays, for use inside tasks.

A word is a run of characters other than the space and the controls 9 to 13. A null text has no words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from classwright.functions.scalars import ColumnOrName
from classwright.llm.arrays import lengths_to_offsets, find_run_starts

# Working arrays take some 20 bytes per byte of text, so a task works through its texts in chunks of this size.
CHUNK_BYTES = 2 << 20

_WORD_START = re.compile(rb"\s\S")


@dataclass(frozen=True)
class TokenizedTexts:
    """All words of some texts in order. Those of text ``i`` lie from ``bounds[i]`` up to ``bounds[i + 1]``."""

    flat: pa.StringArray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> TokenizedTexts:
        """Split the texts. ``lower`` turns A to Z, and no other letters, into lower case first."""
        texts = texts.cast(pa.string()).fill_null("")
        pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        flat = pieces.flatten()
        bounds = pieces.offsets.to_numpy().astype(np.int64)
        is_word = pc.binary_length(flat).to_numpy() > 0
        return cls(
            flat.filter(is_word),
            bounds - np.searchsorted(np.flatnonzero(~is_word), bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Give the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def distinct(self) -> tuple[pa.StringArray, np.ndarray]:
        """Give the distinct words, and the place of each word among them."""
        encoded = self.flat.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Give each word's unsigned 64-bit hash."""
        distinct, places = self.distinct()
        spellings = distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(distinct)
        ).take(places)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Give all words in UTF-8 with one space around each, and the offsets of those spaces.

        Words ``a`` up to ``b`` lie strictly between the spaces ``a`` and ``b``.
        """
        spaces = lengths_to_offsets(pc.binary_length(self.flat).to_numpy() + 1)
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(self.flat)], self.flat), " "
        )[0]
        return b" " + joined.as_buffer().to_pybytes() + b" ", spaces


class WordSection(NamedTuple):
    """Some ``words``, the number in its text of the ``first``, and whether the texts end here."""

    words: TokenizedTexts
    first: int
    is_last: bool


def chunks(
    batches: Iterable[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``size`` bytes of text. No text is ever cut, and no slice is empty.

    A text of more than :data:`CHUNK_BYTES` is a slice by itself, which :func:`sections` can then divide.
    """
    for batch in batches:
        lengths = pc.binary_length(batch[text]).fill_null(0).to_numpy()
        long_texts = np.where(lengths > CHUNK_BYTES, np.arange(len(lengths)), -1)
        for first, end in pairwise(
            [
                *find_run_starts(lengths_to_offsets(lengths)[:-1] // size, long_texts),
                len(batch),
            ]
        ):
            yield batch.slice(first, end - first)


def iter_sections(
    texts: pa.Array, overlap: int = 0, lower: bool = False
) -> Iterator[WordSection]:
    """Yield the words of a chunk at once, or, if it is one long text, in sections of about :data:`CHUNK_BYTES`.

    A section starts with the last ``overlap`` words of the one before and has at least one more. So every run of
    ``overlap + 1`` words lies in exactly one section.
    """
    if len(texts) != 1 or not texts[0].is_valid:
        yield WordSection(TokenizedTexts.of(texts, lower), 0, True)
        return
    raw = texts[0].as_buffer()
    start = 0
    first = 0
    flat = pa.array([], pa.string())
    while True:
        cut = _WORD_START.search(raw, start + CHUNK_BYTES)
        end = cut.start() if cut else raw.size
        piece = pa.array([raw[start:end].to_pybytes()], pa.binary()).view(pa.string())
        flat = pa.concat_arrays([flat, TokenizedTexts.of(piece, lower).flat])
        start = end
        if len(flat) > overlap or not cut:
            yield WordSection(
                TokenizedTexts(flat, np.array([0, len(flat)])), first, not cut
            )
            if not cut:
                return
            first = first + len(flat) - overlap
            flat = flat[len(flat) - overlap :]


def word_count(text: ColumnOrName) -> Column:
    """Count the words of a text, several times faster than a regular expression does."""

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        pieces = chunks([pa.record_batch({"text": texts})])
        counts = [
            sum(section.words.counts for section in iter_sections(chunk["text"]))
            for chunk in pieces
        ]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    return count_words(text)
