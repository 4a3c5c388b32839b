"""Hashing and counting the n-grams of texts, for use inside tasks.

Tokens are the words of a text, lower-cased from A to Z, and one end token, which also stands before the first word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from classwright.llm.arrays import (
    GOLDEN_GAMMA,
    concat_ranges,
    find_run_starts,
    rolling_hash,
)
from classwright.llm.words import iter_sections

_END_TOKEN_HASH = GOLDEN_GAMMA
_KEYS_BEFORE_MERGING = 2_000_000


class Ngrams(NamedTuple):
    """The ``hashes`` of the n-grams of each length (rows) that end at each token, and the token's ``position``.

    Position 0 is the end token before a text, and an n-gram that would start before that has the hash 0. Tokens that
    only give others their history are not ``counted``.
    """

    hashes: np.ndarray
    position: np.ndarray
    counted: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum a value over the counted tokens of each text."""
        return np.add.reduceat(
            np.where(self.counted, values, 0), np.flatnonzero(self.position == 0)
        )


def iter_ngrams(texts: pa.Array, order: int) -> Iterator[Ngrams]:
    """Yield the n-grams of a chunk at once, or those of one long text section by section."""
    for words, first, is_last in iter_sections(texts, order - 1, lower=True):
        position = concat_ranges(0, words.counts + 2)
        tokens = np.full(order - 1 + len(position), _END_TOKEN_HASH, np.uint64)
        tokens[order + np.arange(len(words.flat)) + 2 * words.text_numbers()] = (
            words.hashes()
        )
        hashes = np.stack(
            [
                rolling_hash(tokens[order - length :], length)
                for length in range(1, order + 1)
            ]
        )
        hashes[position < np.arange(order)[:, None]] = 0
        counted = position >= (order if first else 1)
        counted[-1] = is_last
        yield Ngrams(hashes, position, counted)


class SortedMap(NamedTuple):
    """Positive whole numbers by ascending unsigned 64-bit keys."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Give the value of each key, or 0. Sorted keys are found fastest."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        places = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys.take(places) == keys, self.values.take(places), 0)


class KeyCounter:
    """Counts by key. Repeats are merged on the way, so memory follows the distinct keys."""

    def __init__(self) -> None:
        self._parts = [SortedMap(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        self._waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._parts.append(SortedMap(keys, counts))
        self._waiting += len(keys)
        if self._waiting > _KEYS_BEFORE_MERGING:
            self.merged()

    def merged(self) -> SortedMap:
        keys, counts = map(np.concatenate, zip(*self._parts, strict=True))
        order = np.argsort(keys)
        first = find_run_starts(keys := keys.take(order))
        self._parts, self._waiting = [
            SortedMap(keys.take(first), np.add.reduceat(counts.take(order), first))
        ], 0
        return self._parts[0]
