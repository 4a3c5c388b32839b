"""Deterministic random values derived from a seed, a salt and the row key.

``rand()`` depends on partitioning, so a rerun or a task retry can produce different values. These functions use
hashing instead. Different salts produce independent values for the same key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from classwright.functions.scalars import ColumnOrName, finite_or_null

DEFAULT_SEED = 42


def random_bits(salt: str, *key_cols: ColumnOrName, seed: int = DEFAULT_SEED) -> Column:
    """Sample a signed 64-bit integer."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def random_index(
    size: int, salt: str, *key_cols: ColumnOrName, seed: int = DEFAULT_SEED
) -> Column:
    """Sample an integer from 0 to ``size - 1``, inclusive."""
    return pmod(random_bits(salt, *key_cols, seed=seed), lit(size))


def uniform(salt: str, *key_cols: ColumnOrName, seed: int = DEFAULT_SEED) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (
        shiftrightunsigned(random_bits(salt, *key_cols, seed=seed), 12) + 0.5
    ) / 2.0**52


def normal(salt: str, *key_cols: ColumnOrName, seed: int = DEFAULT_SEED) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(f"{salt} radius", *key_cols, seed=seed)))
    return radius * cos(math.tau * uniform(f"{salt} angle", *key_cols, seed=seed))


def bernoulli(
    probability: ColumnOrName,
    salt: str,
    *key_cols: ColumnOrName,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return 1 with the given probability and 0 otherwise. A non-finite probability yields null."""
    return (uniform(salt, *key_cols, seed=seed) < finite_or_null(probability)).cast(
        "int"
    )
