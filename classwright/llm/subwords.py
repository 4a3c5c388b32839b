"""Represent texts as bags of hashed character n-grams, for use inside tasks and on bounded samples."""

from __future__ import annotations

import string
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from classwright.llm.arrays import GOLDEN_GAMMA, mix64
from classwright.llm.words import TokenizedTexts

SHORTEST, LONGEST = 3, 6

# Small enough for the working arrays to fit in the CPU cache.
_VOCAB_BATCH_SIZE = 1 << 11


class _NgramBatch(NamedTuple):
    """Hashed n-grams for a vocabulary batch of ``spellings`` words.

    ``buckets`` holds each n-gram's hash bucket, and ``spelling_of`` the index of its word within the batch.
    """

    buckets: np.ndarray
    spelling_of: np.ndarray
    spellings: int


@dataclass(frozen=True)
class SubwordBags:
    """The character n-grams of a batch of texts. N-grams are extracted only once per distinct word.

    Text ``text_numbers[i]`` contains ``uses[i]`` occurrences of the word at vocabulary index ``places[i]``. ``sizes``
    holds the total n-gram count of each text.
    """

    portions: list[_NgramBatch]
    places: np.ndarray
    text_numbers: np.ndarray
    uses: np.ndarray | int
    sizes: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, bucket_bits: int) -> SubwordBags:
        """Hash each word's n-grams, plus the whole word, into ``2 ** bucket_bits`` buckets.

        Words are lowercased, stripped of surrounding punctuation, and padded with a boundary marker at each end.
        """
        vocab, word_indices = words.distinct()
        batches = [
            _hash_char_ngrams(vocab.slice(start, _VOCAB_BATCH_SIZE), bucket_bits)
            for start in range(0, max(len(vocab), 1), _VOCAB_BATCH_SIZE)
        ]
        ngram_counts = np.concatenate(
            [
                np.bincount(batch.spelling_of, minlength=batch.spellings)
                for batch in batches
            ]
        )
        text_indices = words.text_numbers()
        return cls(
            batches,
            word_indices,
            text_indices,
            1,
            np.bincount(
                text_indices, ngram_counts.take(word_indices), len(words.counts)
            ),
        )

    def merged(self) -> SubwordBags:
        """Aggregate repeated words into per-text counts. This is worthwhile when the bags are reused many times."""
        pairs, counts = np.unique_counts(self.text_numbers << 32 | self.places)
        text_indices, word_indices, counts = (
            values.astype(np.int32) for values in (pairs >> 32, pairs % 2**32, counts)
        )
        return replace(
            self, text_numbers=text_indices, places=word_indices, uses=counts
        )

    def renumber(self, num_buckets: int) -> np.ndarray:
        """Remap the used buckets to contiguous indices in place, and return their original ids."""
        is_used = self.credit(np.ones(len(self.sizes)), num_buckets) > 0
        dense_indices = np.cumsum(is_used, dtype=np.int32) - 1
        for batch in self.portions:
            batch.buckets[:] = dense_indices.take(batch.buckets)
        return np.flatnonzero(is_used)

    def sums(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum the per-bucket values over each text's n-grams."""
        word_sums = [
            np.bincount(
                batch.spelling_of, bucket_values.take(batch.buckets), batch.spellings
            )
            for batch in self.portions
        ]
        weighted_sums = np.concatenate(word_sums).take(self.places) * self.uses
        return np.bincount(self.text_numbers, weighted_sums, len(self.sizes))

    def credit(
        self, text_values: np.ndarray, num_buckets: int, power: int = 1
    ) -> np.ndarray:
        """Scatter-add each text's value to its n-gram buckets, weighted by the term frequency raised to ``power``."""
        weighted_values = text_values.take(self.text_numbers)
        for _ in range(power):
            weighted_values *= self.uses
        word_totals = np.bincount(self.places, weighted_values)
        totals_by_batch = np.split(
            word_totals, range(_VOCAB_BATCH_SIZE, len(word_totals), _VOCAB_BATCH_SIZE)
        )
        bucket_totals = np.zeros(num_buckets)
        for batch, batch_totals in zip(self.portions, totals_by_batch, strict=True):
            np.add.at(
                bucket_totals, batch.buckets, batch_totals.take(batch.spelling_of)
            )
        return bucket_totals


def _hash_char_ngrams(vocab: pa.Array, bucket_bits: int) -> _NgramBatch:
    buffer, _ = TokenizedTexts(
        pc.ascii_trim(vocab, string.punctuation), np.array([0, len(vocab)])
    ).spaced()
    code_points = np.frombuffer(
        buffer.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
    )
    is_boundary = code_points == ord(" ")
    word_indices = np.cumsum(is_boundary[:-1], dtype=np.int32) - 1
    chars_left = (
        np.flatnonzero(is_boundary)[1:].take(word_indices)
        - np.arange(len(word_indices))
        + 1
    )

    word_starts = np.flatnonzero(is_boundary[:-1])
    word_hashes = np.add.reduceat(
        mix64((chars_left << 32 | code_points[:-1]).view(np.uint64)), word_starts
    )
    long_words = np.flatnonzero(chars_left[word_starts] > LONGEST)
    hashes = np.zeros(len(word_indices), np.uint64)
    ngram_hashes = [word_hashes[long_words]]
    ngram_word_indices = [word_indices[word_starts[long_words]]]
    code_points = np.pad(code_points, (0, LONGEST))
    for length in range(1, LONGEST + 1):
        hashes = (hashes + code_points[length - 1 :][: len(hashes)]) * GOLDEN_GAMMA
        if length >= SHORTEST:
            valid_starts = np.flatnonzero(chars_left >= length)
            ngram_hashes.append(hashes.take(valid_starts))
            ngram_word_indices.append(word_indices.take(valid_starts))
    buckets = (np.concatenate(ngram_hashes) >> (64 - bucket_bits)).astype(np.int32)
    return _NgramBatch(
        buckets, np.concatenate(ngram_word_indices).astype(np.int16), len(vocab)
    )
