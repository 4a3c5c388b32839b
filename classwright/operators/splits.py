"""Exact-size random splits that neither sort nor shuffle the rows.

Each key is hashed to a pseudorandom 64-bit value, and each split covers a range of hashes. Once the thresholds that
give each split its target size are known, assigning a row only requires comparing its hash with a few constants,
regardless of row width or class size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from classwright.functions.draws import DEFAULT_SEED, random_bits
from classwright.functions.scalars import ColumnOrName, array_literal
from classwright.operators.ranks import RankSelector

TRAIN, VALIDATION, TEST = "train", "val", "test"
# Split name shown in reports for rows that are not assigned to any split.
UNLABELLED = "unlabelled"

# Row counts by split name and class label.
SplitSizes = dict[str, dict[Hashable, int]]


@dataclass(frozen=True)
class Split:
    """The input rows with a ``split`` column, and the row counts per split and class."""

    rows: DataFrame
    label: str
    sizes: SplitSizes

    def total(self, split_name: str) -> int:
        """Return the number of rows in the given split."""
        return sum(self.sizes[split_name].values())

    def class_size(self, split_name: str) -> Column:
        """Return a column with the size of each row's class in the given split."""
        return _map_lookup(self.sizes[split_name], col(self.label))

    def multiplied(self, df: DataFrame, copies: int) -> Split:
        """Return a ``Split`` with scaled sizes for ``df``, which must contain each original row ``copies`` times."""
        sizes = {
            split_name: {label: size * copies for label, size in class_sizes.items()}
            for split_name, class_sizes in self.sizes.items()
        }
        return Split(df, self.label, sizes)


def allocate_split_sizes(
    class_sizes: Mapping[Hashable, int], holdouts: Mapping[str, float]
) -> SplitSizes:
    """Compute row counts per split and class. Each holdout takes its fraction of the remaining rows, rounded up.

    The rows retained after each holdout are apportioned by the largest remainder method: each class gets its quota
    rounded down, and leftover rows go to the largest remainders, with ties going to the lower class label.
    """
    sizes, remaining = {}, dict(class_sizes)
    for split_name, fraction in holdouts.items():
        total = sum(remaining.values())
        num_retained = total - math.ceil(_to_exact_fraction(fraction) * total)
        quotas = {
            label: Fraction(size * num_retained, total or 1)
            for label, size in remaining.items()
        }
        retained = {label: math.floor(quota) for label, quota in quotas.items()}
        by_remainder = sorted(
            quotas, key=lambda label: (retained[label] - quotas[label], label)
        )
        for label in by_remainder[: num_retained - sum(retained.values())]:
            retained[label] += 1
        sizes[split_name] = {
            label: remaining[label] - retained[label] for label in remaining
        }
        remaining = retained
    return {**sizes, TRAIN: remaining}


def stratified_split(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    holdouts: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> Split:
    """Split rows with unique ``key_cols`` into ``holdouts`` and ``train``, sized by :func:`allocate_split_sizes`."""
    row_hash = random_bits("split", *key_cols, seed=seed)
    selector = RankSelector(df, col(label_col), row_hash)
    sizes = allocate_split_sizes(selector.sizes, holdouts)
    end_ranks = dict(
        zip(
            holdouts,
            accumulate(Counter(sizes[split_name]) for split_name in holdouts),
            strict=True,
        )
    )
    return Split(
        df.withColumn(
            "split", _assign_split(col(label_col), row_hash, selector, end_ranks)
        ),
        label_col,
        sizes,
    )


def stratified_folds(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    num_folds: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a 1-based ``fold`` to rows with unique ``key_cols``. Sizes differ by at most one, overall and per class."""
    row_hash = random_bits("fold", *key_cols, seed=seed)
    selector = RankSelector(df, col(label_col), row_hash)
    end_ranks, offset = {fold: {} for fold in range(1, num_folds)}, 0
    for label, class_size in sorted(selector.sizes.items()):
        # Allocate rows round-robin, with each class continuing from the fold where the previous class stopped.
        fold_sizes = [
            len(range((fold - offset) % num_folds, class_size, num_folds))
            for fold in range(num_folds - 1)
        ]
        for fold, end_rank in enumerate(accumulate(fold_sizes), start=1):
            end_ranks[fold][label] = end_rank
        offset += class_size
    return df.withColumn(
        "fold",
        _assign_split(col(label_col), row_hash, selector, end_ranks, last=num_folds),
    )


def grouped_split(
    df: DataFrame,
    group_cols: Sequence[ColumnOrName],
    holdouts: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column, keeping all rows of a group in the same split.

    Groups are assigned in random order, so a split misses its target size by at most the size of the largest group.
    """
    dummy_label = lit(0)
    group_hash = random_bits("grouped split", *group_cols, seed=seed)
    selector = RankSelector(df, dummy_label, group_hash)
    total = sum(selector.sizes.values())
    remaining_fraction = Fraction(1)
    end_ranks = {}
    for split_name, fraction in holdouts.items():
        remaining_fraction *= 1 - _to_exact_fraction(fraction)
        end_ranks[split_name] = {0: math.ceil(total * (1 - remaining_fraction))}
    return df.withColumn(
        "split", _assign_split(dummy_label, group_hash, selector, end_ranks)
    )


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert a float via its decimal representation; in floating point, 0.07 * 100 would round up to 8."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a part of a split cannot take {fraction} of the rows")
    return Fraction(str(fraction))


def _assign_split(
    label_col: Column,
    row_hash: Column,
    selector: RankSelector,
    end_ranks: Mapping,
    last: Hashable = TRAIN,
) -> Column:
    """Return the first split whose threshold (the hash at its end rank) is at least the row's hash, else ``last``."""
    hash_by_rank = selector.values_at(
        (label, rank)
        for ranks in end_ranks.values()
        for label, rank in ranks.items()
        if rank
    )
    cases = []
    for split_name, ranks in end_ranks.items():
        thresholds = {
            label: hash_by_rank[label, rank] for label, rank in ranks.items() if rank
        }
        cases.append(when(row_hash <= _map_lookup(thresholds, label_col), split_name))
    return coalesce(*cases, lit(last))


def _map_lookup(mapping: Mapping[Hashable, int], key: Column) -> Column:
    if not mapping:
        return lit(None).cast("long")
    return try_element_at(
        map_from_arrays(lit(list(mapping)), array_literal(mapping.values())), key
    )
