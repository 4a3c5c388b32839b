"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints at a low Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from pyspark.sql.types import StructType

from classwright.llm.arrays import concat_ranges
from classwright.llm.components import connected_components
from classwright.llm.pivots import link_fingerprints
from classwright.llm.rows import quoted_col, document_key, row_number_within_key
from classwright.llm.words import TokenizedTexts, chunks, iter_sections
from classwright.operators.groups import join_lookup_table, unique_column_name
from classwright.session import materialize

_HASH_SEED = 42


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts are lowercased (ASCII only) and split into overlapping shingles of ``shingle`` words; a shorter text is a
    single shingle. A fingerprint bit is 1 if it is set in more than half of the shingles' XXH64 hashes, so ties give 0.
    Two fingerprints are connected if their Hamming distance is at most ``max_distance``.

    Null and empty texts have fingerprint zero, which is matched like any other. Long texts are processed in
    bounded-size sections, without truncation. Duplicate rows are preserved, and sharing an id does not connect rows.
    A ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty input
    returns an empty result.
    """
    groups = _group_by_fingerprint(docs, id_column, text, shingle, max_distance)
    return groups.select(
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`find_near_duplicates`.

    The row with the smallest id is kept. Ties are broken by row content.
    """
    key_column = unique_column_name(docs, "_key")
    row_number_column = unique_column_name(docs, "_number")
    groups = _group_by_fingerprint(docs, id_column, text, shingle, max_distance)
    leaders = (
        groups.filter(col("key") == col("leader"))
        .select(col("key").alias(key_column))
        .distinct()
    )
    keyed = docs.withColumn(
        key_column, document_key(quoted_col(id_column).cast("long"), quoted_col(text))
    )
    deduplicated = keyed.withColumn(
        row_number_column, row_number_within_key(keyed, key_column, text)
    ).filter(col(row_number_column) == 1)
    # Use an inner join: Spark would push a semi join below the window and shuffle the texts twice.
    return deduplicated.join(leaders, key_column).drop(key_column, row_number_column)


def compute_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """Return the unsigned SimHash fingerprint of each text in a chunk."""
    net_votes = sum(
        _compute_bit_votes(section.words, shingle)
        for section in iter_sections(texts, shingle - 1, lower=True)
    )
    return np.packbits(net_votes > 0, axis=1, bitorder="little").view("<u8").ravel()


def _compute_bit_votes(words: TokenizedTexts, shingle: int) -> np.ndarray:
    """For each text and bit, return the number of shingle hashes with the bit set minus the number with it unset."""
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle + 1, 1), 0
    )
    text_indices = np.repeat(np.arange(len(shingle_counts)), shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = np.minimum(starts + shingle, words.bounds[1:].take(text_indices))
    buffer, space_offsets = words.spaced()
    shingles = map(
        buffer.__getitem__,
        map(
            slice,
            memoryview(space_offsets.take(starts) + 1),
            memoryview(space_offsets.take(ends)),
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(starts)
    )

    # Building a histogram per byte and expanding it to bits takes an eighth of the work of counting each bit.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    votes = [
        np.bincount(
            text_indices * 256 + byte, minlength=256 * len(shingle_counts)
        ).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(votes) - shingle_counts[:, None]


def _group_by_fingerprint(
    docs: DataFrame, id_column: str, text: str, shingle: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (its group's canonical key) without shuffling texts."""
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")
    key = document_key(quoted_col(id_column).cast("long"), quoted_col(text))
    texts = docs.select(key.alias("key"), quoted_col(text).alias("text"))
    schema = StructType([texts.schema["key"]]).add("fingerprint", "long")
    fingerprints = materialize(texts.mapInArrow(partial(_fingerprint, shingle), schema))

    roots = connected_components(
        link_fingerprints(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = join_lookup_table(
        fingerprints, roots, ["fingerprint"], "key", "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    with_roots = materialize(with_roots)
    min_key = F.min(struct(col("key.id").isNull(), "key"))["key"]
    leaders = (
        with_roots.groupBy("root")
        .agg(min_key.alias("leader"), count("*").alias("size"))
        .filter("size > 1")
    )
    with_leaders = join_lookup_table(
        with_roots, materialize(leaders.drop("size")), ["root"], "key", "left"
    )
    return with_leaders.select(
        "key", "fingerprint", coalesce("leader", "key").alias("leader")
    )


def _fingerprint(
    shingle: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        fingerprints = compute_fingerprints(chunk["text"], shingle)
        yield pa.record_batch(
            {"key": chunk["key"], "fingerprint": fingerprints.view(np.int64)}
        )
