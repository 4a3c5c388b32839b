"""Vectorised word shingle sets for a batch of texts, for use inside tasks.

Only ASCII letters are lower-cased. A text with fewer words than the shingle width yields a single shingle, and a text
with no words yields an empty set.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from classwright.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
    rolling_hash,
)
from classwright.llm.words import TokenizedTexts

_MIN_SKETCH_WORDS = 4


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets stored in one flat array. Set ``i`` is ``members[bounds[i]:bounds[i + 1]]``, sorted ascending."""

    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def hashed(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build sets that identify each shingle by a 64-bit hash, which is consistent across tasks."""
        words = TokenizedTexts.of(texts, lower=True)
        tokens, starts, counts = _pad_for_shingles(words, words.hashes(), width)
        return cls._distinct(rolling_hash(tokens, width).take(starts), counts)

    @classmethod
    def numbered(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build sets that dictionary-encode the shingles of these texts as collision-free ids starting at 0."""
        words = TokenizedTexts.of(texts, lower=True)
        tokens, starts, counts = _pad_for_shingles(
            words, words.distinct()[1] + 1, width
        )
        shingle_ids = np.zeros(len(starts), np.int32)
        for position in range(width):
            prefix_keys = shingle_ids.astype(np.int64) << 32 | tokens.take(
                starts + position
            )
            shingle_ids = pa.array(prefix_keys).dictionary_encode().indices.to_numpy()
        return cls._distinct(shingle_ids.copy(), counts)

    @classmethod
    def _distinct(cls, shingles: np.ndarray, counts: np.ndarray) -> ShingleSets:
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        unique_indices = find_run_starts(
            np.repeat(np.arange(len(counts), dtype=np.int32), counts), shingles
        )
        return cls(
            shingles.take(unique_indices), np.searchsorted(unique_indices, offsets)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of members in each set."""
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> ShingleSets:
        """Return the sets at ``indices``, in that order."""
        sizes = self.bounds.take(indices + 1) - self.bounds.take(indices)
        return ShingleSets(
            self.members.take(concat_ranges(self.bounds.take(indices), sizes)),
            lengths_to_offsets(sizes),
        )

    def sketches(self) -> np.ndarray:
        """Return one XOR bitmap column per set. Hamming distance is a lower bound on the symmetric difference size."""
        n_words = max(
            len(self.members) // (32 * max(len(self.sizes), 1)), _MIN_SKETCH_WORDS
        )
        word, bit = np.divmod(
            mix64(self.members.astype(np.uint64) + 1) % (64 * n_words), 64
        )
        sketches = np.zeros((n_words, len(self.sizes)), np.uint64)
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        np.bitwise_xor.at(
            sketches.ravel(),
            word.view(np.int64) * len(self.sizes) + set_ids,
            np.uint64(1) << bit,
        )
        return sketches


def _pad_for_shingles(
    words: TokenizedTexts, values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad each text's values to complete short shingles. Return the tokens, shingle starts and counts per text."""
    offsets = lengths_to_offsets(words.counts + width - 1)
    tokens = np.zeros(offsets[-1], values.dtype)
    tokens[concat_ranges(offsets[:-1], words.counts)] = values
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return tokens, concat_ranges(offsets[:-1], counts), counts
