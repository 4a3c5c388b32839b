"""Find duplicate passages across documents without shuffling one row per word.

A window's *anchor* is its minimizer, the minimum hash of its short n-grams (Schleimer et al., 2003), so identical
windows have the same anchor. Adjacent windows usually share an anchor, and a run of such windows is called a *stretch*.
Only one row per stretch is shuffled:

1. A stretch whose anchor occurs in no other document contains no duplicates and is dropped.
2. A stretch identical to the earliest stretch with the same anchor is matched as a whole.
3. The remaining stretches, at the boundaries of shared passages and around edits, are compared window by window.

Matched windows that are consecutive in both documents are merged into a passage, which is extracted from the earlier
document. To limit skew, a document whose passages total more than its own length is replicated across several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from classwright.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
    rolling_hash,
    rolling_min,
)
from classwright.llm.rows import assign_shard
from classwright.llm.words import chunks, iter_sections
from classwright.operators.groups import join_lookup_table, salted_join
from classwright.session import materialize, eager_shuffle_cleanup
from classwright.sources.folders import scratch_folder, store

# A run of ``length`` windows beginning at word ``start``. ``edition`` distinguishes different texts with the same id.
_RUN_SCHEMA = "doc_id long, edition long, start int, length int, digest long"
_PASSAGE_KEY = ["first_doc_id", "first_edition", "first_start", "n_words"]
_WORDS_PER_PART = 1 << 18
_CUT_BYTES = 2 << 20


def recurring_passages(texts: DataFrame, window: int, shard: Column) -> DataFrame:
    """Return, for each shard, the passages that its documents duplicate from documents with smaller ids.

    ``texts`` must have a non-null ``doc_id``, an ``edition`` and a ``text``. ``shard`` is an expression over ``doc_id``
    and ``edition``. The result has ``shard``, ``first_doc_id`` and ``passage``, an excerpt of at least ``window`` words
    from document ``first_doc_id``.
    """
    spark = texts.sparkSession
    with scratch_folder(spark) as folder:
        stretches = texts.mapInArrow(
            partial(_stretches, window), f"{_RUN_SCHEMA}, anchor long"
        )
        stretches = _with_first_occurrence(stretches, "anchor", f"{folder}/stretches")
        is_later = col("doc_id") > col("earliest.doc_id")
        is_equal = col("digest") == col("earliest.digest")
        is_earliest = struct("doc_id", "edition", "start", "digest") == col("earliest")

        # Re-read only the documents that are the source of a passage or need window-by-window comparison.
        unresolved = collect_set(when(col("varies"), struct("start", "length")))
        candidates = (
            stretches.filter(is_earliest | ~is_equal)
            .groupBy("doc_id", "edition")
            .agg(unresolved.alias("unsettled"))
        )
        candidate_texts = store(
            texts.join(candidates, ["doc_id", "edition"]), f"{folder}/texts"
        )

        windows = candidate_texts.filter(size("unsettled") > 0).mapInArrow(
            partial(_hash_windows, window), _RUN_SCHEMA
        )
        windows = _with_first_occurrence(windows, "digest", f"{folder}/windows")
        matches = (
            stretches.drop("anchor").unionByName(windows).filter(is_equal & is_later)
        )
        duplicates = (
            _merge_adjacent_runs(matches, window)
            .select(shard.alias("shard"), *_PASSAGE_KEY)
            .distinct()
        )
        duplicates = store(duplicates, f"{folder}/repeated")

        schema = "first_doc_id long, first_edition long, first_start int, n_words int, passage string"
        passages = _with_spans(
            candidate_texts.drop("unsettled"), duplicates
        ).mapInArrow(partial(_cut, window), schema)
        shard_passages = salted_join(duplicates, passages, _PASSAGE_KEY, "shard")
        with eager_shuffle_cleanup(spark):
            return materialize(
                shard_passages.select("shard", "first_doc_id", "passage")
            )


def _with_spans(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Attach ``spans`` to each source text, splitting hot keys so a row's spans total about one text length at most."""
    join_keys = ["doc_id", "edition"]
    spans = (
        duplicates.select(*_PASSAGE_KEY).distinct().toDF(*join_keys, "start", "n_words")
    )
    part_size = greatest(F.max(col("start") + col("n_words")), lit(_WORDS_PER_PART))
    hot_keys = materialize(
        spans.groupBy(*join_keys)
        .agg(ceil(F.sum("n_words") / part_size).alias("parts"))
        .filter("parts > 1")
    )
    if hot_keys.count():
        spans, texts = (
            join_lookup_table(df, hot_keys, join_keys, spark_partition_id(), "left")
            for df in (spans, texts)
        )
        num_parts, join_keys = coalesce("parts", lit(1)), [*join_keys, "part"]
        texts = texts.withColumn("part", explode(sequence(lit(0), num_parts - 1)))
        spans = spans.withColumn("part", assign_shard(num_parts, "start", "n_words"))
    grouped_spans = spans.groupBy(*join_keys).agg(
        collect_list(struct("start", "n_words")).alias("spans")
    )
    # Force a sort-merge join: broadcasting the spans would leave all replicas of a text in the same task.
    return texts.join(grouped_spans.hint("merge"), join_keys)


def _with_first_occurrence(runs: DataFrame, key: str, path: str) -> DataFrame:
    """Store runs whose key occurs in multiple documents, adding its ``earliest`` run and whether its digests differ."""
    with scratch_folder(runs.sparkSession) as folder:
        runs = store(runs, f"{folder}/runs")
        key_flags = runs.groupBy(key).agg(
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
        )
        shared = store(
            salted_join(
                runs, key_flags.filter("is_shared"), [key], "doc_id", "left_semi"
            ),
            f"{folder}/shared",
        )
        earliest = F.min(struct("doc_id", "edition", "start", "digest"))
        varies = F.min("digest") != F.max("digest")
        summary = shared.groupBy(key).agg(
            earliest.alias("earliest"), varies.alias("varies")
        )
        return store(salted_join(shared, summary, [key], "doc_id"), path)


def _merge_adjacent_runs(matches: DataFrame, window: int) -> DataFrame:
    """Merge runs that are consecutive in both documents. A passage begins at a run start that is not also a run end."""
    start = col("earliest.start")
    source_keys = col("earliest.doc_id").alias("first_doc_id"), col(
        "earliest.edition"
    ).alias("first_edition")
    starts = collect_set(start)
    ends = collect_set(start + col("length"))
    aligned = matches.groupBy(
        "doc_id", "edition", *source_keys, col("start") - start
    ).agg(
        sort_array(array_except(starts, ends)).alias("starts"),
        sort_array(array_except(ends, starts)).alias("ends"),
    )
    passages = aligned.select(
        "*", inline(arrays_zip("starts", "ends")).alias("first_start", "end")
    )
    return passages.withColumn(
        "n_words", col("end") - col("first_start") + (window - 1)
    )


def _stretches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngram_size = (window + 2) // 3
    for chunk in chunks(batches):
        for words, word_offset, _ in iter_sections(chunk["text"], window - 1):
            hashes = words.hashes()
            counts = np.maximum(words.counts - window + 1, 0)
            positions = concat_ranges(words.bounds[:-1], counts)
            rows = np.repeat(np.arange(len(chunk)), counts)
            anchors = rolling_min(
                rolling_hash(hashes, ngram_size), window - ngram_size + 1
            ).take(positions)
            run_starts = find_run_starts(rows, anchors)
            lengths = np.diff(run_starts, append=len(positions))
            positional_hashes = mix64(
                rolling_hash(hashes, window).take(positions)
                + concat_ranges(0, lengths).view(np.uint64)
            )
            starts = (
                word_offset + positions[run_starts] - words.bounds[rows[run_starts]]
            )
            runs = _build_run_batch(
                chunk,
                rows[run_starts],
                starts,
                lengths,
                np.add.reduceat(positional_hashes, run_starts),
            )
            yield runs.append_column(
                "anchor", pa.array(anchors[run_starts].view(np.int64))
            )


def _hash_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        rows, *stretches = _flatten_spans(chunk["unsettled"])
        for words, word_offset, _ in iter_sections(chunk["text"], window - 1):
            begin, end = _clip_spans(
                *stretches, word_offset, np.maximum(words.counts[rows] - window + 1, 0)
            )
            starts = concat_ranges(begin, end - begin)
            window_rows = np.repeat(rows, end - begin)
            digests = rolling_hash(words.hashes(), window).take(
                words.bounds[window_rows] + starts
            )
            yield _build_run_batch(
                chunk, window_rows, word_offset + starts, np.ones_like(starts), digests
            )


def _flatten_spans(spans: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of spans into arrays of row indices, starts and lengths."""
    return [
        values.to_numpy()
        for values in (spans.value_parent_indices(), *spans.flatten().flatten())
    ]


def _clip_spans(
    starts: np.ndarray, lengths: np.ndarray, word_offset: int, limits: np.ndarray
) -> np.ndarray:
    """Return span starts and ends relative to the section at ``word_offset``, clipped to ``[0, limits]``."""
    return np.clip([starts - word_offset, starts + lengths - word_offset], 0, limits)


def _build_run_batch(
    chunk: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    digests: np.ndarray,
) -> pa.RecordBatch:
    doc_keys = {name: chunk[name].take(rows) for name in ("doc_id", "edition")}
    spans = {
        "start": starts.astype(np.int32),
        "length": lengths.astype(np.int32),
        "digest": digests.view(np.int64),
    }
    return pa.record_batch(doc_keys | spans)


def _cut(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract passages in batches of bounded size. A passage that crosses sections is emitted as overlapping pieces."""
    for chunk in chunks(batches):
        rows, starts, lengths = _flatten_spans(chunk["spans"])
        keys = pa.record_batch(
            [*chunk.select(["doc_id", "edition"]).take(rows).columns, starts, lengths],
            _PASSAGE_KEY,
        )
        for words, word_offset, _ in iter_sections(chunk["text"], window - 1):
            begin, end = words.bounds[rows] + _clip_spans(
                starts, lengths, word_offset, words.counts[rows]
            )
            (text_bytes, space_offsets), valid_indices = words.spaced(), np.flatnonzero(
                end - begin >= window
            )
            left = space_offsets[begin[valid_indices]] + 1
            right = space_offsets[end[valid_indices]]
            for batch_slice in starmap(
                slice,
                pairwise(
                    [
                        *find_run_starts(
                            lengths_to_offsets(right - left)[:-1] // _CUT_BYTES
                        ),
                        None,
                    ]
                ),
            ):
                passages = pa.array(
                    map(
                        text_bytes.__getitem__,
                        map(slice, left[batch_slice], right[batch_slice]),
                    ),
                    pa.binary(),
                )
                yield keys.take(valid_indices[batch_slice]).append_column(
                    "passage", passages.view(pa.string())
                )
