"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each character n-gram is hashed to a bucket with an embedding vector. A text's embeddings are averaged and passed to a
linear softmax layer, and both layers are trained jointly. An unseen misspelling still shares most of its n-grams with
the original word.

Insults make up a small fraction of a toxic text, so plain gradient descent would mostly learn the sample's topics. The
embeddings instead use exponentiated updates (Ghai, Hazan and Singer, 2020), with each gradient divided by its standard
error. An embedding with a consistent gradient direction then grows geometrically and dominates those that fit noise.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count_if, octet_length

from classwright.functions.arrow import to_list_array, to_matrix
from classwright.functions.draws import DEFAULT_SEED, random_bits
from classwright.functions.scalars import ColumnOrName
from classwright.llm.rows import quoted_col
from classwright.llm.subwords import SubwordBags
from classwright.llm.words import TokenizedTexts, chunks, iter_sections
from classwright.session import create_local_df, materialize
from classwright.sources.folders import read_metadata, write_metadata

THRESHOLD = 0.5
# One float per bucket is broadcast, so this caps the broadcast at 64 MB.
MAX_BUCKET_BITS = 24

_EMBEDDING_SCHEMA = "bucket long, embedding array<float>"
# The magnitude at which an embedding's growth changes from additive to geometric.
_INIT_EMBEDDING_NORM = 0.05
# The step size shrinks once all gradients are within this many standard errors of zero.
_SIGNIFICANCE_THRESHOLD = 2.0
# Pseudo-count added to every standard error, so that a single occurrence is never significant.
_PRIOR_COUNT = 3.0
# Standard errors change slowly and cost as much as a gradient, so recompute them only at this interval.
_STEPS_PER_NOISE = 5
_BIAS_STEPS = 4


class Gradients(NamedTuple):
    """Cross-entropy gradients. A bucket's embedding gradient is its ``pull`` coefficient times ``direction``."""

    pull: np.ndarray
    direction: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True)
class SubwordClassifier:
    """Per-bucket ``embeddings`` followed by a softmax layer. The number of buckets is a power of two."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SubwordClassifier:
        """Load a model written by :meth:`save`."""
        layer = read_metadata(spark, path, "layer")
        table = spark.read.schema(_EMBEDDING_SCHEMA).parquet(path).toArrow()
        embeddings = np.zeros((layer["buckets"], len(layer["weights"])), np.float32)
        embeddings[table["bucket"].to_numpy()] = to_matrix(
            table["embedding"], embeddings.shape[1]
        )
        return cls(
            embeddings, np.array(layer["weights"], np.float32), np.array(layer["bias"])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory. Buckets unseen in training are all zero and are omitted."""
        nonzero_buckets = np.flatnonzero(self.embeddings.any(axis=1))
        table = pa.table(
            {
                "bucket": nonzero_buckets,
                "embedding": to_list_array(self.embeddings[nonzero_buckets]),
            }
        )
        spark.createDataFrame(table, _EMBEDDING_SCHEMA).write.parquet(path)
        layer = {
            "buckets": len(self.embeddings),
            "weights": self.weights.tolist(),
            "bias": self.bias.tolist(),
        }
        write_metadata(spark, path, "layer", layer)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1. The layer is linear, so it is applied before averaging the embeddings."""
        return _probabilities(self.log_odds(), self.bias, texts)

    def score(self, text: ColumnOrName) -> Column:
        """Score a text column without truncation. Null and empty texts are scored from the bias alone."""
        log_odds_broadcast = SparkSession.active().sparkContext.broadcast(
            self.log_odds()
        )
        bias = self.bias

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(_probabilities(log_odds_broadcast.value, bias, texts))

        return toxicity(text)

    def log_odds(self) -> np.ndarray:
        """Return the difference between each bucket's two logits, which fully determines a two-class softmax."""
        return np.einsum(
            "bd,d->b", self.embeddings, self.weights[:, 1] - self.weights[:, 0]
        )

    def gradients(self, bags: SubwordBags, errors: np.ndarray) -> Gradients:
        """Backpropagate each text's weighted error: its predicted probability of label 1 minus its label."""
        coeffs = bags.credit(
            errors / np.maximum(bags.sizes, 1), len(self.embeddings)
        ).astype(self.embeddings.dtype)
        grads = np.outer(
            np.einsum("b,bd->d", coeffs, self.embeddings), [-1, 1]
        ), errors.sum() * np.array([-1, 1])
        return Gradients(coeffs, self.weights[:, 1] - self.weights[:, 0], *grads)


@dataclass(frozen=True)
class SubwordLearner:
    """Trains a classifier on a bounded sample of the labelled texts, selected by id hash and collected to the driver.

    Each label contributes at most ``max_rows_per_label`` untruncated texts, up to ``max_bytes_per_label`` in total.
    The bias is corrected for this sampling, so scores reflect the class balance of the full label set.
    """

    max_rows_per_label: int = 5000
    max_bytes_per_label: int = 8 << 20
    bucket_bits: int = 20
    dimensions: int = 8
    steps: int = 50
    embedding_rate: float = 0.65
    layer_rate: float = 0.01
    seed: int = DEFAULT_SEED

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        id_column: str = "doc_id",
        text: str = "text",
    ) -> SubwordClassifier:
        """Train on the documents labelled 0 or 1. The text is the only feature.

        Null ids and other labels are ignored. Rows are deduplicated by id: conflicting labels resolve to 1, and the
        first text in sort order is used. Unless both classes are present, the model gives every text the same score,
        which is below the threshold unless all labels are 1.
        """
        if not 1 <= self.bucket_bits <= MAX_BUCKET_BITS:
            raise ValueError(f"bucket_bits must lie between 1 and {MAX_BUCKET_BITS}")
        doc_id = quoted_col(id_column).cast("long").alias("doc_id")
        valid_df = labels.filter(
            quoted_col(label).isin(0, 1) & quoted_col(id_column).isNotNull()
        )
        deduped_df = materialize(
            valid_df.groupBy(doc_id).agg(
                F.max(quoted_col(label)).cast("int").alias("label")
            )
        )
        sample = self.sample(
            docs.select(doc_id, quoted_col(text).alias("text")), deduped_df
        )
        sample_counts = np.bincount(sample["label"].to_numpy(), minlength=2)
        if not sample_counts.all():
            bias = np.log(sample_counts + [1, 0.5])
            return SubwordClassifier(
                np.zeros((2, 1), np.float32), np.zeros((1, 2), np.float32), bias
            )
        model = self.train(sample["text"].combine_chunks(), sample["label"].to_numpy())
        model.bias[:] += np.log(
            deduped_df.agg(*[count_if(col("label") == c) for c in (0, 1)]).first()
            / sample_counts
        )
        return model

    def sample(self, texts: DataFrame, labels: DataFrame) -> pa.Table:
        """Collect a bounded sample of ``doc_id``, ``label`` and ``text``. ``labels`` must have one row per id."""
        sort_key = random_bits("subword sample", "doc_id", seed=self.seed)
        clean_df, toxic_df = (
            labels.filter(col("label") == c).orderBy(sort_key) for c in (0, 1)
        )
        sample_df = clean_df.limit(self.max_rows_per_label).union(
            toxic_df.limit(self.max_rows_per_label)
        )
        sample_df = (
            texts.join(broadcast(sample_df), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
        )
        sample_df = materialize(sample_df)
        remaining_bytes = [self.max_bytes_per_label] * 2
        selected_ids = []
        for _, doc_id, label, size in sorted(
            sample_df.select(
                sort_key, "doc_id", "label", octet_length("text")
            ).collect()
        ):
            # Skip oversized texts so that one document cannot use up the byte budget.
            if (size or 0) <= min(
                remaining_bytes[label], self.max_bytes_per_label // 8
            ):
                remaining_bytes[label] -= size or 0
                selected_ids.append((doc_id,))
        selected_ids_df = broadcast(
            create_local_df(texts.sparkSession, selected_ids, "doc_id long")
        )
        return sample_df.join(selected_ids_df, "doc_id").toArrow().sort_by("doc_id")

    def train(self, texts: pa.Array, labels: np.ndarray) -> SubwordClassifier:
        """Minimise the cross-entropy, updating the embeddings, layer weights and bias in each iteration."""
        weights = (
            np.random.default_rng(self.seed)
            .normal(size=(self.dimensions, 2))
            .astype(np.float32)
        )
        words = TokenizedTexts.of(texts, lower=True)
        # Arrow's pool would otherwise retain the memory of the copies made while collecting and tokenizing the sample.
        pa.default_memory_pool().release_unused()
        bags = SubwordBags.of(words, self.bucket_bits).merged()
        seen_buckets = bags.renumber(2**self.bucket_bits)
        embeddings = np.zeros((len(seen_buckets), self.dimensions), np.float32, "F")
        model = SubwordClassifier(embeddings, weights, np.log(np.bincount(labels)))
        sizes = np.maximum(bags.sizes, 1)
        # Short texts have noisy averages, so weight each text by its length, capped at the median.
        sample_weights = np.minimum(sizes / np.median(sizes), 1)

        for step in range(self.steps + 1):
            mean_log_odds = bags.sums(model.log_odds()) / sizes
            for _ in range(_BIAS_STEPS):
                probs = _softmax(mean_log_odds, model.bias)
                errors = sample_weights * (probs - labels)
                hessians = sample_weights * probs * (1 - probs)
                model.bias[1] -= np.clip(
                    errors.sum() / max(hessians.sum(), 1e-12), -1, 1
                )
            if step == self.steps:
                break
            gradients = model.gradients(bags, errors)
            if step % _STEPS_PER_NOISE == 0:
                # Estimate the variance as the mean of the observed squared errors and those the model expects.
                std_err = bags.credit(
                    (errors**2 + sample_weights * hessians) / (2 * sizes**2),
                    len(seen_buckets),
                    power=2,
                )
                std_err = np.sqrt(
                    std_err + _PRIOR_COUNT * np.mean(errors**2) / np.median(sizes) ** 2
                )
            z_scores = gradients.pull / std_err
            update = np.float32(
                self.embedding_rate
                * z_scores
                / np.abs(z_scores).max(initial=_SIGNIFICANCE_THRESHOLD)
            )
            for component, scale in zip(
                embeddings.T, _max_abs_scale(gradients.direction), strict=True
            ):
                component -= (
                    scale * update * np.sqrt(component**2 + _INIT_EMBEDDING_NORM**2)
                )
            weights -= self.layer_rate * _max_abs_scale(gradients.weights)

        full_embeddings = np.zeros((2**self.bucket_bits, self.dimensions), np.float32)
        full_embeddings[seen_buckets] = embeddings
        return replace(model, embeddings=full_embeddings)


def score_toxicity(
    docs: DataFrame,
    model: SubwordClassifier,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for each row. ``predicted`` is 1 if the score is at least 0.5.

    Every row is scored on its full text, including duplicates and rows with a null id or a null or empty text. Long
    texts are processed in sections of bounded size. Other columns are ignored, and empty input gives an empty result.
    No shuffle is required.
    """
    scored_df = docs.select(
        quoted_col(id_column).alias("doc_id"),
        model.score(quoted_col(text)).alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SubwordClassifier, text: str = "text"
) -> DataFrame:
    """Filter to the rows that :func:`score_toxicity` predicts as 0, preserving all columns."""
    return docs.filter(model.score(quoted_col(text)) < THRESHOLD)


def _probabilities(
    bucket_log_odds: np.ndarray, bias: np.ndarray, texts: pa.Array
) -> np.ndarray:
    mean_log_odds = [np.zeros(0)]
    for chunk in chunks([pa.record_batch({"text": texts})]):
        sums, sizes = np.zeros((2, len(chunk)))
        for section in iter_sections(chunk["text"], lower=True):
            bags = SubwordBags.of(section.words, len(bucket_log_odds).bit_length() - 1)
            sums = sums + bags.sums(bucket_log_odds)
            sizes = sizes + bags.sizes
        mean_log_odds.append(sums / np.maximum(sizes, 1))
    return _softmax(np.concatenate(mean_log_odds), bias)


def _softmax(log_odds: np.ndarray, bias: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, bias[0] - bias[1] - log_odds))


def _max_abs_scale(values: np.ndarray) -> np.ndarray:
    return values / (np.abs(values).max() or 1)
