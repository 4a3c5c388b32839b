"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, sha2

from classwright.llm.clustering import KMeans
from classwright.llm.extraction import BlockLabellerTrainer
from classwright.llm.jaccard import group_by_jaccard
from classwright.llm.language_model import NgramTrainer
from classwright.llm.mixing import MixConfig, Weights
from classwright.llm.packing import pack_pieces
from classwright.llm.simhash import find_near_duplicates
from classwright.llm.substrings import remove_repeated_passages
from classwright.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from classwright.llm.tokens import tokenize_into_pieces
from classwright.llm.toxicity import SubwordClassifier, SubwordLearner, score_toxicity
from classwright.llm.url_rules import ALLOW, BLOCK, Rule, classify_urls, create_rules_df
from classwright.llm.vector_search import VectorIndex
from classwright.session import spread

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
TOKENIZER = "word_bpe_49k.json"
QUERY_STRIDE = 50
EMBEDDING_CLUSTERS = KMeans(clusters=16, dimensions=64, rounds=3, scale=64, seed=1)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicates(_load_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag the fold (one of five) that was held out from training."""
    scores_df = score_toxicity(
        _load_documents(spark, data_dir), fit_toxicity_model(spark, data_dir)
    )
    return scores_df.select(
        "doc_id", _is_in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. Pages that match no rule are allowed."""
    return classify_urls(PAGES.read(spark, data_dir), create_rules_df(spark, URL_RULES))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a hash of the remaining text."""
    deduped_df = remove_repeated_passages(
        _load_documents(spark, data_dir).select("doc_id", "text"), keep_layout=False
    )
    text_hash = sha2(coalesce("document.text", lit("")), 256)
    return deduped_df.select(
        "document.doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using a block labeller trained on unlabelled pages.

    Null or empty markup yields an empty text, and long pages are not truncated. Rows with null ids or URLs and
    duplicate rows are processed normally, extra columns are ignored, and an empty table yields an empty result.
    """
    pages_df = PAGES.read(spark, data_dir)
    return BlockLabellerTrainer().fit_unlabelled(pages_df).extract(spread(pages_df))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document so that the sources match their target weights."""
    plan_df = MixConfig(rotating_weights).plan(_load_documents(spark, data_dir))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise all documents and pack their pieces into sequences of 4,096 tokens."""
    return pack_pieces(
        tokenize_into_pieces(
            _load_documents(spark, data_dir), resolve_tokenizer_path(tokenizer_dir)
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model trained on six of seven folds, and flag the held-out fold."""
    docs_df = _load_documents(spark, data_dir)
    is_held_out = _is_in_fold(2, of=7)
    model = NgramTrainer().fit(docs_df.filter(~is_held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return model.score(docs_df).select(*columns)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, excluding the embedding itself."""
    embeddings_df = EMBEDDINGS.read(spark, data_dir)
    return VectorIndex.build(embeddings_df).search(
        embeddings_df.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings with k-means (k=16), and return the cluster assignments and inertia."""
    embeddings_df = EMBEDDINGS.read(spark, data_dir)
    return EMBEDDING_CLUSTERS.fit(embeddings_df).describe(embeddings_df)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with a 3-word shingle Jaccard similarity >= 0.9."""
    return group_by_jaccard(_load_documents(spark, data_dir), shingle=3, threshold=0.9)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Fit the toxicity classifier on the labelled documents, holding out one of five folds for testing."""
    train_labels_df = LABELS.read(spark, data_dir).filter(~_is_in_fold(0, of=5))
    return SubwordLearner().fit(DOCUMENTS.read(spark, data_dir), train_labels_df)


def rotating_weights(sources: Sequence[str | None]) -> Weights:
    """Assign the repeating weights 1, 2, 3 to the sources, sorted by code point with nulls last."""
    return dict(
        zip(
            sorted(sources, key=lambda name: (name is None, name)),
            cycle([1.0, 2.0, 3.0]),
            strict=False,
        )
    )


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(DOCUMENTS.read(spark, data_dir))


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether a document belongs to ``fold``, based on the CRC-32 of its id. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
