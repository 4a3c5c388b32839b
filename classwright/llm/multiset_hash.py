"""Homomorphic multiset hashing of documents by paragraph, using only built-in DataFrame functions.

Each paragraph is hashed to a high-dimensional vector, and a fingerprint is the lane-wise sum of those vectors modulo
2**32 (based on Bellare and Micciancio, 1997). Fingerprints are independent of paragraph order and can be updated
incrementally when a paragraph is inserted or deleted. They detect accidental changes but are not cryptographically
secure.

Vector entries are signed 16-bit integers, so sums rarely overflow. Vectors of different paragraphs are nearly
orthogonal, so the inner product of two fingerprints estimates the number of paragraphs the texts share.

A paragraph is a non-empty line, without any normalization. A fingerprint is an array of signed 32-bit lanes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sha2,
    shiftleft,
    shiftright,
    split,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from classwright.functions.scalars import ColumnOrName
from classwright.llm.rows import quoted_col

LANES = 256

_LANE_BITS = 32
_ENTRY_BITS = 16


def fingerprint_documents(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", lanes: int = LANES
) -> DataFrame:
    """Return the ``doc_id`` and the :func:`fingerprint` of the full text for each row.

    Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.
    Does not shuffle.
    """
    return docs.select(
        quoted_col(id_column).alias("doc_id"),
        fingerprint(quoted_col(text), lanes).alias("fingerprint"),
    )


def fingerprint(text: ColumnOrName, lanes: int = LANES) -> Column:
    """Sum the hash vectors of all paragraphs, including duplicates. Null or empty text returns the zero vector."""
    lines = split(coalesce(text, lit("")), r"[\r\n]")
    seeds = transform(
        array_remove(lines, ""), lambda paragraph: unhex(sha2(paragraph, 256))
    )

    def add_vector(acc: Column, seed: Column) -> Column:
        return transform(
            acc,
            lambda lane, index: lane
            + shiftright(xxhash64(index, seed), 64 - _ENTRY_BITS),
        )

    zero = array_repeat(lit(0).cast("long"), lanes)
    return aggregate(
        seeds, zero, add_vector, lambda acc: transform(acc, _wrap_to_int32)
    )


def add(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fingerprint of the two paragraph multisets combined, or null if either input is null."""
    return zip_with(left, right, lambda x, y: _wrap_to_int32(x.cast("long") + y))


def subtract(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fingerprint of ``left`` with the paragraphs of ``right`` removed, or null if either input is null."""
    return zip_with(left, right, lambda x, y: _wrap_to_int32(x.cast("long") - y))


def estimate_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Dice coefficient of the paragraphs, from 0 to 1, with an error of about ``1 / sqrt(lanes)``.

    Identical fingerprints, including those of two empty texts, return exactly 1.
    """

    def array_sum(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    squared_distance = array_sum(
        zip_with(left, right, lambda x, y: F.pow(x.cast("double") - y, 2))
    )
    squared_norms = array_sum(
        zip_with(left, right, lambda x, y: F.pow(x, 2) + F.pow(y, 2))
    )
    return greatest(1 - squared_distance / greatest(squared_norms, lit(1.0)), lit(0.0))


def as_hex(lanes: ColumnOrName) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    digits = transform(
        lanes,
        lambda lane: lpad(
            F.hex(pmod(lane, lit(1 << _LANE_BITS))), _LANE_BITS // 4, "0"
        ),
    )
    return lower(array_join(digits, ""))


def _wrap_to_int32(lane: Column) -> Column:
    return shiftright(shiftleft(lane, 64 - _LANE_BITS), 64 - _LANE_BITS).cast("int")
