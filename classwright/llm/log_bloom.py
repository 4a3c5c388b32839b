"""A log-frequency Bloom filter (Talbot and Osborne, 2007) that stores approximate counts in a few bits per key.

Each count is quantized to a logarithmic level, and its key is inserted once for every level up to that one. A lookup
probes successive levels until the first miss. False positives can overestimate a level, with a probability that decays
geometrically with the error, but never underestimate it. All bits of one probe are in the same 64-bit word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from classwright.llm.arrays import GOLDEN_GAMMA, mix64

# Probing allocates about a dozen temporary arrays; this batch size keeps them in the CPU cache.
KEY_BATCH_SIZE = 1 << 15

_BITS_PER_PROBE = 5


@dataclass(frozen=True)
class LogBloomFilter:
    """Filter parameters. Each level covers counts up to ``base`` times those of the previous level.

    With ``bits_per_entry=12``, the false positive rate is about 1% per probe.
    """

    base: float = 1.5
    bits_per_entry: int = 12

    def __post_init__(self) -> None:
        if self.base <= 1 or self.bits_per_entry < 1:
            raise ValueError("base must exceed 1, and an entry needs at least one bit")

    def thresholds(self) -> np.ndarray:
        """Return the minimum count of each level, starting at level 1."""
        return np.unique(
            np.ceil(self.base ** np.arange(math.ceil(math.log(2**63, self.base)) + 1))
        )

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantize counts to levels. Only a count of 0 maps to level 0."""
        return np.searchsorted(self.thresholds(), counts, "right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Dequantize levels to counts, using the geometric mean of each level's bounds."""
        lower_bounds = self.thresholds()
        return np.concatenate(
            [[0.0], np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1))]
        ).take(levels, mode="clip")

    def build(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Build a serialized filter from distinct 64-bit keys and their counts, sized to fit them."""
        levels = self.levels(counts)
        words = np.zeros(int(levels.sum()) * self.bits_per_entry // 64 + 1, np.uint64)
        for start in range(0, len(keys), KEY_BATCH_SIZE):
            batch_keys = keys[start : start + KEY_BATCH_SIZE]
            batch_levels = levels[start : start + KEY_BATCH_SIZE]
            for level in range(1, batch_levels.max() + 1):
                batch_keys = batch_keys[batch_levels >= level]
                batch_levels = batch_levels[batch_levels >= level]
                np.bitwise_or.at(words, *_probe_masks(batch_keys, level, len(words)))
        return words.tobytes()

    def read(
        self,
        bits: bytes | np.ndarray,
        keys: np.ndarray,
        spans: np.ndarray | None = None,
    ) -> np.ndarray:
        """Look up each key's level. If ``bits`` holds several filters, ``spans`` has each key's filter byte range."""
        words = np.frombuffer(bits, np.uint64)
        levels = np.zeros(len(keys), np.int64)
        active = np.arange(len(keys))
        start, end = np.broadcast_to(
            [[0], [len(words)]] if spans is None else spans // 8, (2, len(keys))
        )
        sizes = (end - start).view(np.uint64)
        for level in range(1, math.ceil(math.log(2**63, self.base))):
            word_idx, mask = _probe_masks(keys.take(active), level, sizes.take(active))
            word_idx += start[active]
            active = active[words.take(word_idx) & mask == mask]
            if not len(active):
                break
            levels[active] = level
        return levels


def _probe_masks(
    keys: np.ndarray, level: int, num_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each key at the given level."""
    hashes = mix64(keys + level * GOLDEN_GAMMA % 2**64)
    mask = np.zeros_like(hashes)
    for bit in range(_BITS_PER_PROBE):
        mask |= np.uint64(1) << ((hashes >> (6 * bit)) & 63)
    return (((hashes >> 32) * num_words) >> 32).view(np.int64), mask
