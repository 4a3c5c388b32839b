"""Self-join words at edit distance 1 using pivotal prefix filtering on bigrams (Deng, Li and Feng, 2014).

A word's *prefix* is its three rarest bigrams, and its *pivots* are the two disjoint prefix bigrams with the lowest
total frequency. A single edit leaves at least one of two disjoint bigrams intact. For any matching pair, the word whose
prefix ends earlier in frequency order therefore has a pivot in the other word's prefix, either at the same position or
shifted by the length difference.

Pivots are indexed in posting lists keyed by bigram, position and length. Prefixes probe those lists, and the resulting
candidate pairs are verified. The number of distinct bigrams is limited, so posting lists grow with the vocabulary.
Oversized lists are split recursively on the half of the word that the edit left unchanged, which loses no matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_if,
    explode,
    inline,
    left,
    length,
    levenshtein,
    lit,
    right,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from classwright.llm.arrays import lengths_to_offsets, concat_ranges
from classwright.llm.words import chunks
from classwright.operators.groups import join_lookup_table
from classwright.session import materialize
from classwright.sources.folders import scratch_folder, store

PIVOTS, PREFIX = 2, 3

# Padding both ends guarantees three bigrams, even for the empty string, and does not affect edit distance.
_BOUNDARY_MARKER = "\0\0"
# Bigrams are counted in a fixed number of buckets regardless of alphabet size. Any bigram order gives the same pairs.
_NUM_HASH_BUCKETS = 65_521
_CODE_POINT_BITS = 21
_CHUNK_BYTES = 512 << 10
# Allowed (length difference, position shift) combinations for an unchanged bigram in a matching word.
_POSITION_LIMITS = ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))

_GRAMS_TYPE = "array<struct<gram: long, position: long>>"
_SIGNATURE_SCHEMA = f"word string, n long, letters long, last long, pivots {_GRAMS_TYPE}, prefix {_GRAMS_TYPE}"


def find_one_edit_pairs(words: DataFrame, max_list_pairs: int = 1 << 16) -> DataFrame:
    """Return the distinct pairs (``word``, ``n``, ``other``, ``other_n``) that differ by a single code point edit.

    ``words`` must be a materialized table of distinct, non-null ``word`` values, each with an arbitrary number ``n``.
    Posting lists that would produce more than ``max_list_pairs`` candidate pairs are split.
    """
    with scratch_folder(words.sparkSession) as folder:
        add_signatures = partial(_add_signatures, _count_bigrams(words))
        signatures = store(
            words.select("word", "n").mapInArrow(add_signatures, _SIGNATURE_SCHEMA),
            f"{folder}/signed",
        )
        entries = reduce(
            DataFrame.unionByName,
            _split_posting_lists(
                _build_index_entries(signatures), max_list_pairs, folder
            ),
        )
        index, probes = (
            entries.filter(col("is_probe") == side).select("list", "entry")
            for side in (False, True)
        )
        entry, probe = col("entry"), col("probe")
        # One edit removes at most one character from a word's character set and adds at most one.
        is_candidate = (entry["last"] <= probe["last"]) & (
            bit_count(entry["letters"].bitwiseXOR(probe["letters"])) <= 2
        )
        is_match = when(is_candidate, levenshtein(entry["word"], probe["word"], 1) == 1)
        pairs = index.join(probes.withColumnRenamed("entry", "probe"), "list").filter(
            is_match
        )
        sorted_pair = sort_array(
            array(*[side.dropFields("letters", "last") for side in (entry, probe)])
        )
        ordered = pairs.select(
            sorted_pair[0]["word"],
            sorted_pair[0]["n"],
            sorted_pair[1]["word"],
            sorted_pair[1]["n"],
        )
        return materialize(ordered.toDF("word", "n", "other", "other_n").distinct())


def select_disjoint_bigrams(
    positions: np.ndarray, costs: np.ndarray, count: int
) -> np.ndarray:
    """Select the ``count`` non-overlapping bigrams with minimum total cost in each row, using dynamic programming.

    ``positions`` must be ascending within each row. Returns the column indices of the selected bigrams.
    """
    can_follow = positions[:, None, :] + 2 <= positions[:, :, None]
    totals, predecessors = costs.astype(float), []
    for _ in range(count - 1):
        previous_totals = np.where(can_follow, totals[:, None, :], np.inf)
        predecessors.append(previous_totals.argmin(axis=2))
        totals = costs + previous_totals.min(axis=2)
    selected = [totals.argmin(axis=1)]
    for predecessor in reversed(predecessors):
        selected.append(predecessor[np.arange(len(totals)), selected[-1]])
    return np.column_stack(selected[::-1])


def _extract_bigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigrams of all padded words as a flat array, and the bigram count of each word."""
    padded = [
        f"{_BOUNDARY_MARKER}{word}{_BOUNDARY_MARKER}" for word in words.to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], lengths - 1)
    return (
        code_points[starts] << _CODE_POINT_BITS | code_points[starts + 1],
        lengths - 1,
    )


def _count_bigrams(words: DataFrame) -> np.ndarray:
    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "word", _CHUNK_BYTES):
            yield pa.record_batch(
                list(
                    np.unique_counts(
                        _extract_bigrams(chunk["word"])[0] % _NUM_HASH_BUCKETS
                    )
                ),
                ["slot", "uses"],
            )

    counts = (
        words.select("word")
        .mapInArrow(count_buckets, "slot long, uses long")
        .groupBy("slot")
        .sum("uses")
        .toArrow()
    )
    frequencies = np.zeros(_NUM_HASH_BUCKETS, np.int64)
    frequencies[counts[0].to_numpy()] = counts[1].to_numpy()
    return frequencies


def _add_signatures(
    frequencies: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each word's ``letters`` bitmask, ``pivots``, ``prefix``, and the sort key of its ``last`` prefix bigram."""
    ranks = np.argsort(np.argsort(frequencies, kind="stable"))
    for chunk in chunks(batches, "word", _CHUNK_BYTES):
        grams, counts = _extract_bigrams(chunk["word"])
        rows = np.repeat(np.arange(len(chunk)), counts)
        positions = concat_ranges(0, counts)
        offsets = lengths_to_offsets(counts)[:-1]
        sort_keys = ranks[grams % _NUM_HASH_BUCKETS] << 32 | positions
        rarest = np.lexsort([sort_keys, rows])[offsets[:, None] + np.arange(PREFIX)]
        last_key = sort_keys[rarest[:, -1]]
        by_position = np.sort(rarest, axis=1)
        selected = select_disjoint_bigrams(
            positions[by_position],
            frequencies[grams[by_position] % _NUM_HASH_BUCKETS],
            PIVOTS,
        )
        # Identical bigrams are ordered by position, so an insertion can shift an unchanged one just past the prefix.
        gram_indices = {
            "pivots": np.take_along_axis(by_position, selected, axis=1).ravel(),
            "prefix": np.flatnonzero(sort_keys <= last_key[rows] + 1),
        }
        columns = {
            "letters": np.bitwise_or.reduceat(
                1 << grams % 2**_CODE_POINT_BITS % 63, offsets
            ),
            "last": last_key,
        }
        for name, indices in gram_indices.items():
            fields = pa.StructArray.from_arrays(
                [grams[indices], positions[indices]], ["gram", "position"]
            )
            columns[name] = pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(rows[indices])).astype(np.int32), fields
            )
        yield pa.record_batch({"word": chunk["word"], "n": chunk["n"], **columns})


def _build_index_entries(signatures: DataFrame) -> DataFrame:
    """Assign pivots and prefixes to posting lists. Positions and ``length`` refer to the probing word."""

    def build_entries(
        grams_column: str, limits: tuple[tuple[int, int], ...], is_probe: bool
    ) -> DataFrame:
        shifts = array(
            *[
                struct(lit(delta).alias("more"), lit(shift).alias("shift"))
                for delta, shift in limits
            ]
        )
        rows = signatures.select(
            struct("word", "n", "letters", "last").alias("entry"), inline(grams_column)
        )
        rows = rows.select("*", inline(shifts)).withColumn(
            "length", length("entry.word") + col("more")
        )
        key = xxhash64("gram", col("position") + col("shift"), "length")
        return rows.select(
            key.alias("list"), "entry", "length", lit(is_probe).alias("is_probe")
        )

    entries = build_entries("pivots", _POSITION_LIMITS, False).union(
        build_entries("prefix", _POSITION_LIMITS[:1], True)
    )
    return entries.withColumns({"head": lit(0), "tail": lit(0)})


def _split_posting_lists(
    entries: DataFrame, max_list_pairs: int, folder: str
) -> Iterator[DataFrame]:
    """Repeatedly split oversized posting lists, yielding the entries of lists that need no further splitting.

    Words in a list share their first ``head`` and last ``tail`` characters. Splitting stops when a single character
    remains between the two, since the list size is then bounded by the alphabet size.
    """
    head = col("head")
    tail = col("tail")
    word = col("entry.word")
    middle_length = col("length") - head - tail
    half = shiftright(middle_length, 1)
    affix_lengths = array(
        array(head + half, tail), array(head, tail + middle_length - half)
    )
    num_pairs = (count_if("is_probe") + 1.0) * (count_if(~col("is_probe")) + 1.0)
    level = 0
    while True:
        size_flags = (
            entries.filter(middle_length > 1)
            .groupBy("list")
            .agg((num_pairs > max_list_pairs).alias("is_crowded"))
        )
        oversized = materialize(size_flags.filter("is_crowded"))
        if oversized.count() == 0:
            yield entries
            return
        level += 1
        flagged = store(
            join_lookup_table(entries, oversized, ["list"], word, "left"),
            f"{folder}/level-{level}",
        )
        yield flagged.filter(col("is_crowded").isNull()).drop("is_crowded")
        split_entries = flagged.filter("is_crowded").withColumn(
            "spared", explode(affix_lengths)
        )
        split_entries = split_entries.withColumns(
            {"head": col("spared")[0], "tail": col("spared")[1]}
        )
        key = xxhash64("list", head, left(word, head), tail, right(word, tail))
        entries = split_entries.withColumn("list", key).drop("spared", "is_crowded")
