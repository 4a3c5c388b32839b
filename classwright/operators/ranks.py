"""Radix selection: find the values at given ranks among uniformly distributed 64-bit integers without sorting.

A histogram of the most significant byte identifies the prefix that contains each target rank. Only values with
those prefixes are counted again by their next byte, until few enough remain to collect. A trillion values take
five passes, and all but the first process only a small fraction of the data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, shiftright

from classwright.session import create_local_df, materialize

MAX_CLASSES = 1_000

_RADIX_BITS = 8
_FIRST_SHIFT = 64 - _RADIX_BITS

# Once every target bin holds at most this many values, the remaining bits are resolved in one final pass.
_MAX_FINAL_PASS_VALUES = 2_048


class _Bin(NamedTuple):
    """Histogram bin for one class and ``prefix``, with a row count ``rows`` and at most ``values`` distinct values."""

    prefix: int
    rows: int
    values: int


class _SearchState(NamedTuple):
    """The bin ``found`` that contains a target value, and the value's ``rank`` within that bin."""

    label: Hashable
    found: _Bin
    rank: int


class RankSelector:
    """Selects values by their rank within a class. ``sizes`` holds the row count of each class."""

    def __init__(self, frame: DataFrame, label: Column, value: Column):
        values_df = materialize(
            frame.select(label.alias("label"), value.alias("value"))
        )
        self._values = values_df.withColumn("rows", lit(1))
        self._bins = _collect_bins(
            _count(self._values, _FIRST_SHIFT).limit((MAX_CLASSES << _RADIX_BITS) + 1)
        )
        if len(self._bins) > MAX_CLASSES or None in self._bins:
            raise ValueError(
                f"the rows must have non-null labels of at most {MAX_CLASSES} classes"
            )
        self.sizes = {
            label: sum(bin_.rows for bin_ in bins) for label, bins in self._bins.items()
        }

    def values_at(
        self, ranks: Iterable[tuple[Hashable, int]]
    ) -> dict[tuple[Hashable, int], int]:
        """Return the value for each (class, rank) pair. Ranks are 1-based."""
        searches = {
            (label, rank): _locate_rank(label, rank, self._bins[label])
            for label, rank in ranks
        }
        candidates_df, shift = self._values, _FIRST_SHIFT
        while searches and shift:
            candidates_df, step_bits = (
                _within(candidates_df, shift, searches.values()),
                shift,
            )
            if (
                max(search.found.values for search in searches.values())
                > _MAX_FINAL_PASS_VALUES
            ):
                candidates_df = materialize(
                    candidates_df.groupBy("label", "value").agg(
                        F.sum("rows").alias("rows")
                    )
                )
                step_bits = _RADIX_BITS
            shift -= step_bits
            refined_bins = _collect_bins(_count(candidates_df, shift))
            for target, (label, parent_bin, rank) in searches.items():
                child_bins = [
                    bin_
                    for bin_ in refined_bins[label]
                    if bin_.prefix >> step_bits == parent_bin.prefix
                ]
                searches[target] = _locate_rank(label, rank, child_bins)
        return {target: search.found.prefix for target, search in searches.items()}


def _count(values_df: DataFrame, shift: int) -> DataFrame:
    return values_df.groupBy("label", shiftright("value", shift)).agg(
        F.sum("rows"), count("*")
    )


def _collect_bins(counts_df: DataFrame) -> dict[Hashable, list[_Bin]]:
    bins = defaultdict(list)
    for label, *bin_fields in counts_df.collect():
        bins[label].append(_Bin(*bin_fields))
    return bins


def _locate_rank(label: Hashable, rank: int, bins: Iterable[_Bin]) -> _SearchState:
    for bin_ in sorted(bins):
        if rank <= bin_.rows:
            return _SearchState(label, bin_, rank)
        rank -= bin_.rows
    raise ValueError(f"class {label} has too few rows for the wanted rank")


def _within(
    values_df: DataFrame, shift: int, searches: Iterable[_SearchState]
) -> DataFrame:
    """Filter to the values in the bins being searched. There are only a few such bins per class."""
    schema = f"label {dict(values_df.dtypes)['label']}, prefix long"
    prefixes_df = create_local_df(
        values_df.sparkSession,
        {(search.label, search.found.prefix) for search in searches},
        schema,
    )
    return values_df.withColumn("prefix", shiftright("value", shift)).join(
        prefixes_df, ["label", "prefix"], "semi"
    )
