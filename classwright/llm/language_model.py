"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

Every n-gram in the training data is counted by its 64-bit hash. Tasks pre-aggregate their counts and shuffle them as
packed arrays, partitioned by hash range; each range becomes one segment of the filter.

Token probabilities are interpolated across orders, starting from add-one smoothed unigrams:

    p(word | history) = (count(history word) + a * p(word | shorter history)) / (count(history) + a)

This is Witten-Bell smoothing, with the number of distinct successors of a history estimated from its count by Heaps'
law: ``a = prior_weight * count(history) ** prior_growth``. The filter therefore only needs to store n-gram counts.

The baseline score uses exact unigram counts. Counts of the most frequent words are broadcast, and the remaining words
are exploded into narrow rows and joined to their counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    size,
)

from classwright.llm.arrays import lengths_to_offsets, find_run_starts
from classwright.llm.log_bloom import LogBloomFilter
from classwright.llm.ngrams import KeyCounter, Ngrams, SortedMap, iter_ngrams
from classwright.llm.rows import (
    quoted_col,
    document_key,
    process_in_shards,
    shard_count,
    assign_shard,
    limit_arrow_batch_size,
    measure_text_bytes,
)
from classwright.llm.segments import (
    SegmentedMap,
    unpack_lookup_results,
    group_by_segment,
    read_locally,
)
from classwright.llm.words import chunks
from classwright.operators.groups import salted_join
from classwright.session import materialize, eager_shuffle_cleanup
from classwright.sources.folders import (
    read_metadata,
    scratch_folder,
    store,
    write_metadata,
)

_COUNTS_TYPE = "array<struct<key: long, count: long>>"
_SEGMENT_SCHEMA = f"segment long, filter binary, words {_COUNTS_TYPE}, phrases {_COUNTS_TYPE}, tokens long"
_RESULT_TYPE = (
    "struct<n_tokens: long, base_score: double, score: double, rare: array<long>>"
)
_COUNTING_CHUNK_BYTES = 4 << 20
_SCORING_CHUNK_BYTES = 1 << 20
# Minimum count to store a higher-order n-gram as a phrase, so the most frequent need not be looked up by every shard.
_PHRASE_COUNT = 16


@dataclass(frozen=True)
class NgramTrainer:
    """Training configuration. Each segment holds about one order's worth of n-grams from ``segment_bytes`` of text."""

    order: int = 2
    prior_weight: float = 20.0
    prior_growth: float = 0.75
    layout: LogBloomFilter = field(default_factory=LogBloomFilter)
    segment_bytes: int = 8 << 20

    def fit(self, docs: DataFrame, text: str = "text") -> NgramModel:
        """Train on all texts, without truncation or deduplication. A null or empty text is a single end token."""
        if self.order < 1:
            raise ValueError("order must be at least 1")
        texts = docs.select(quoted_col(text).alias("text"))
        segments = shard_count(
            self.order * measure_text_bytes(texts, "text"), self.segment_bytes
        )
        count_ngrams = partial(_count, self.order, segments)
        counts = texts.mapInArrow(
            count_ngrams,
            "segment long, keys array<long>, counts array<int>, is_word boolean",
        )

        def build_segment_row(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"segment": [key[0].as_py()], **_build_segment(self.layout, batches)}
            )

        with eager_shuffle_cleanup(docs.sparkSession), limit_arrow_batch_size(
            docs.sparkSession
        ):
            table = materialize(
                counts.groupBy("segment").applyInArrow(
                    build_segment_row, _SEGMENT_SCHEMA
                )
            )
        num_tokens, vocab_size = (
            total or 0
            for total in table.agg(F.sum("tokens"), F.sum(size("words"))).first()
        )
        return NgramModel(self, table, segments, num_tokens, vocab_size)


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model and its training totals.

    ``table`` has one row per ``segment``, with its ``filter`` and the exact counts of its ``words`` and ``phrases``.
    A model trained on no texts assigns probability 1 to every token.
    """

    settings: NgramTrainer
    table: DataFrame
    segments: int
    tokens: int
    types: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramModel:
        """Load a model written by :meth:`save`."""
        metadata = read_metadata(spark, path, "card")
        settings = NgramTrainer(
            **metadata["settings"]
            | {"layout": LogBloomFilter(**metadata["settings"]["layout"])}
        )
        return cls(
            settings,
            spark.read.schema(_SEGMENT_SCHEMA).parquet(path),
            *metadata["totals"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, with one Parquet file per segment."""
        self.table.write.option("maxRecordsPerFile", 1).parquet(path)
        metadata = {
            "settings": asdict(self.settings),
            "totals": [self.segments, self.tokens, self.types],
        }
        write_metadata(spark, path, "card", metadata)

    def score(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text: str = "text",
        max_broadcast_bytes: int = 192 << 20,
        shard_bytes: int = 6 << 20,
        common_keys: int = 1 << 19,
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the log10 probability of the whole text. ``base_score`` is the same measure under an exact add-one
        smoothed unigram baseline, and ``n_known`` is the number of tokens seen in training.

        A filter of up to ``max_broadcast_bytes`` is broadcast, which avoids shuffling the texts. For a larger filter,
        only the levels of the ``common_keys`` most frequent n-grams are broadcast, and each shard of texts fetches the
        rest with a distributed lookup against the segments. Both strategies produce the same results.

        Null and empty texts are a single end token, and long texts are processed in chunks of bounded size. Null ids
        and duplicate rows are scored normally, other columns are ignored, and empty input returns an empty result.
        """
        layout = self.settings.layout
        payloads = self.table.select("segment", col("filter").alias("payload"))
        bloom = SegmentedMap(payloads, self.segments, layout.read)
        words = self.table.select(inline("words"))
        scorer = _Scorer(
            self.settings,
            self.tokens + self.types + 1,
            _broadcast_most_frequent(words, "count", common_keys),
        )
        key = document_key(quoted_col(id_column).cast("long"), quoted_col(text)).alias(
            "key"
        )
        texts = docs.select(key, quoted_col(text).alias("text"))
        schema = texts.select(
            "key", lit(None).cast(_RESULT_TYPE).alias("result")
        ).schema

        def score_with_lookups(df: DataFrame, num_shards: int) -> DataFrame:
            common = _broadcast_most_frequent(
                self._listed_levels(), "level", common_keys
            )
            shards = df.withColumn("shard", assign_shard(num_shards, "key")).groupBy(
                "shard"
            )
            lookup_results = bloom.answers(
                shards, partial(_Scorer.questions, scorer, common)
            ).groupBy("shard")
            return shards.cogroup(lookup_results).applyInArrow(
                partial(_Scorer.score_answered, scorer, common), schema
            )

        with limit_arrow_batch_size(docs.sparkSession):
            if bloom_broadcast := bloom.broadcast(max_broadcast_bytes):
                scored = texts.mapInArrow(
                    partial(_Scorer.score_locally, scorer, bloom_broadcast), schema
                )
            else:
                scored = process_in_shards(texts, shard_bytes, score_with_lookups)
            return _add_rare_word_scores(
                scored.select(col("key.id").alias("doc_id"), "result.*"), words
            )

    def _listed_levels(self) -> DataFrame:
        """Return the ``key``, exact ``count`` and Bloom filter ``level`` of every stored word and phrase."""
        entries = self.table.select(
            "filter", concat("words", "phrases").alias("listed")
        )
        return entries.mapInArrow(
            partial(_probe_listed, self.settings.layout),
            "key long, count long, level long",
        )


@dataclass(frozen=True)
class _Scorer:
    """The model state that executors need for scoring. ``outcomes`` is the add-one smoothing denominator."""

    settings: NgramTrainer
    outcomes: int
    common_words: Broadcast

    def score_locally(
        self, bloom: Broadcast, docs: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return self._score(
            docs, partial(read_locally, *bloom.value, self.settings.layout.read)
        )

    def questions(self, common: Broadcast, docs: pa.Table) -> np.ndarray:
        """Return the keys a shard must look up: its sorted, distinct n-gram hashes that are not in ``common``."""
        ngram_batches = (
            ngrams
            for chunk in chunks(docs.to_batches())
            for ngrams in iter_ngrams(chunk["text"], self.settings.order)
        )
        keys = _distinct(
            np.concatenate([_distinct(ngrams.hashes) for ngrams in ngram_batches])
        )
        return keys[SortedMap(*common.value).get(keys) == 0]

    def score_answered(
        self, common: Broadcast, docs: pa.Table, lookup_results: pa.Table
    ) -> pa.Table:
        common_levels = SortedMap(*common.value)
        fetched_levels = SortedMap(
            self.questions(common, docs), unpack_lookup_results(lookup_results)
        )
        scored = self._score(
            docs.to_batches(),
            lambda keys: common_levels.get(keys) + fetched_levels.get(keys),
        )
        return pa.Table.from_batches(scored)

    def _score(
        self,
        docs: Iterable[pa.RecordBatch],
        get_levels: Callable[[np.ndarray], np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        """Score texts. ``base_score`` treats ``rare`` words as unseen until their counts are joined in later."""
        for chunk in chunks(docs, size=_SCORING_CHUNK_BYTES):
            sums, rare_keys = np.zeros((4, len(chunk))), []
            for ngrams in iter_ngrams(chunk["text"], self.settings.order):
                keys, inverse = np.unique(ngrams.hashes, return_inverse=True)
                word_counts = (
                    SortedMap(*self.common_words.value).get(keys).take(inverse[0])
                )
                probs = self._probabilities(
                    ngrams, self.settings.layout.counts(get_levels(keys)).take(inverse)
                )
                terms = (
                    1,
                    word_counts == 0,
                    np.log10((word_counts + 1) / self.outcomes),
                    np.log10(probs),
                )
                sums += [ngrams.per_text(term) for term in terms]
                rare_keys.append(
                    ngrams.hashes[0, ngrams.counted & (word_counts == 0)].view(np.int64)
                )
            rare_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(sums[1]).astype(np.int32), np.concatenate(rare_keys)
            )
            result = {
                "n_tokens": sums[0].astype(np.int64),
                "base_score": sums[2],
                "score": sums[3],
                "rare": rare_lists,
            }
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "result": pa.record_batch(result).to_struct_array(),
                }
            )

    def _probabilities(self, ngrams: Ngrams, counts: np.ndarray) -> np.ndarray:
        probability = (counts[0] + 1) / self.outcomes
        for i in range(self.settings.order - 1):
            # Cap each n-gram's count at those of its prefix and suffix, which corrects many false positives.
            history_counts = np.where(ngrams.position > i, np.roll(counts[i], 1), 0)
            counts[i + 1] = np.minimum(
                counts[i + 1], np.minimum(history_counts, counts[i])
            )
            prior = (
                self.settings.prior_weight
                * np.maximum(history_counts, 1) ** self.settings.prior_growth
            )
            probability = (counts[i + 1] + prior * probability) / (
                history_counts + prior
            )
        return np.minimum(probability, 1)


def _broadcast_most_frequent(counts: DataFrame, value: str, limit: int) -> Broadcast:
    """Broadcast ``key`` and ``value`` for up to ``limit`` top keys, using the lowest power-of-two ``count`` cutoff."""
    bit_length, total_keys, min_bits = length(F.bin("count")), 0, 64
    for bits, keys in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        total_keys += keys
        min_bits = bits if total_keys <= limit else min_bits
    keys, values = (
        column.to_numpy()
        for column in counts.filter(bit_length >= min_bits)
        .select("key", value)
        .toArrow()
    )
    order = np.argsort(keys.view(np.uint64))
    return counts.sparkSession.sparkContext.broadcast(
        (keys.view(np.uint64)[order], values[order])
    )


def _add_rare_word_scores(scored: DataFrame, words: DataFrame) -> DataFrame:
    """Join in the counts of ``rare`` words and update the baseline. Fixed-point sums make this order-independent."""
    with scratch_folder(scored.sparkSession) as folder, eager_shuffle_cleanup(
        scored.sparkSession
    ):
        scored = store(scored.withColumn("row", monotonically_increasing_id()), folder)
        matches = salted_join(
            scored.select("row", explode("rare").alias("key")), words, ["key"], "row"
        )
        gain = F.sum(
            (log10(col("count") + 1) * 2**36 + 0.5).cast("long").cast("decimal(18, 0)")
        )
        matches = matches.groupBy("row").agg(
            count("*").alias("found"), (gain.cast("double") / 2**36).alias("gain")
        )
        joined = (
            scored.withColumn("rare", size("rare"))
            .join(matches, "row", "left")
            .fillna(0, ["found", "gain"])
        )
        output_exprs = (
            "n_tokens",
            "n_tokens - rare + found AS n_known",
            "base_score + gain AS base_score",
            "score",
        )
        return materialize(joined.selectExpr("doc_id", *output_exprs))


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys, axis=None)
    return keys[find_run_starts(keys)]


def _count(
    order: int, segments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, size=_COUNTING_CHUNK_BYTES):
        for ngrams in iter_ngrams(chunk["text"], order):
            for history_len, hashes in enumerate(ngrams.hashes):
                keys, counts = np.unique(
                    hashes[ngrams.counted & (ngrams.position >= history_len)],
                    return_counts=True,
                )
                rows = group_by_segment(keys, segments, counts=counts.astype(np.int32))
                yield rows.append_column(
                    "is_word", pa.repeat(history_len == 0, len(rows))
                )


def _build_segment(layout: LogBloomFilter, batches: Iterator[pa.RecordBatch]) -> dict:
    word_counter = KeyCounter()
    phrase_counter = KeyCounter()
    for batch in batches:
        for counter, mask in [
            (word_counter, batch["is_word"]),
            (phrase_counter, pc.invert(batch["is_word"])),
        ]:
            keys, counts = (
                batch[name].filter(mask).flatten().to_numpy()
                for name in ("keys", "counts")
            )
            counter.add(keys.view(np.uint64), counts)
    words = word_counter.merged()
    phrases = phrase_counter.merged()

    def to_list_array(counts: SortedMap, min_count: int) -> pa.ListArray:
        keys, values = (
            array[counts.values >= min_count].view(np.int64) for array in counts
        )
        return pa.ListArray.from_arrays(
            [0, len(keys)], pa.StructArray.from_arrays([keys, values], ["key", "count"])
        )

    filter_bytes = layout.build(*map(np.concatenate, zip(words, phrases, strict=True)))
    count_columns = {
        "words": to_list_array(words, 1),
        "phrases": to_list_array(phrases, _PHRASE_COUNT),
    }
    return {"filter": [filter_bytes], **count_columns, "tokens": [words.values.sum()]}


def _probe_listed(
    layout: LogBloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for filter_bytes, entries in zip(batch["filter"], batch["listed"], strict=True):
            levels = layout.read(
                filter_bytes.as_py(),
                entries.values.field("key").to_numpy().view(np.uint64),
            )
            yield pa.RecordBatch.from_struct_array(entries.values).append_column(
                "level", pa.array(levels)
            )
