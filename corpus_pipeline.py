"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py INPUT_DIR [OUTPUT_DIR]``.

Each stage reads the previous stage's output and is written as Parquet before the next one starts. All stages but the
last return the documents table schema and drop any extra columns. See each stage's operator for how it handles nulls,
empty and long texts, ties, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when
from pyspark.sql.types import StructType

from classwright.llm.mixing import MixConfig
from classwright.llm.packing import pack_pieces, attach_token_ids
from classwright.llm.queries import (
    rotating_weights,
    resolve_tokenizer_path,
    fit_toxicity_model,
)
from classwright.llm.simhash import drop_near_duplicates
from classwright.llm.substrings import remove_repeated_passages
from classwright.llm.tables import DOCUMENTS
from classwright.llm.tokens import tokenize_into_pieces
from classwright.llm.toxicity import drop_toxic
from classwright.session import get_session, materialize, eager_shuffle_cleanup, spread
from classwright.sources.runs import new_run


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(
        _project_to_document_schema(docs), fit_toxicity_model(spark, sf_dir)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. All texts without words form one cluster."""
    return drop_near_duplicates(
        _project_to_document_schema(docs), shingle=3, max_distance=2
    )


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document, and drop documents that lose all their words.

    ``n_chars`` is recomputed for edited documents. All other documents are unchanged.
    """
    deduplicated_df = remove_repeated_passages(
        _project_to_document_schema(docs), window=50
    )
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("document.n_chars")).otherwise(
        length("document.text")
    )
    retained_df = deduplicated_df.filter(
        is_unchanged | (col("n_removed") < col("n_words"))
    )
    return retained_df.select(
        col("document").withField("n_chars", n_chars).alias("document")
    ).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, keeping its id, to match the target source weights."""
    return MixConfig(rotating_weights).apply(_project_to_document_schema(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenized pieces of every document, once per copy, into sequences of 4,096 tokens.

    The pieces keep their token ids, so ``assemble_sequences`` only needs this stage's output.
    """
    pieces = materialize(
        tokenize_into_pieces(
            _project_to_document_schema(docs), resolve_tokenizer_path()
        )
    )
    return attach_token_ids(pack_pieces(pieces), pieces)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each output under its stage name in the run directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    with new_run(spark, "corpus_pipeline", output_dir) as output, eager_shuffle_cleanup(
        spark
    ):
        for name, stage in STAGES:
            docs = output.store(name, stage(spark, docs, sf_dir))
    return docs


def _project_to_document_schema(docs: DataFrame) -> DataFrame:
    return spread(docs.select(*StructType.fromDDL(DOCUMENTS.schema).names))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "input_dir", help="the folder of the documents and labels tables"
    )
    parser.add_argument("output_dir", nargs="?", help="the folder to write to")
    options = parser.parse_args()
    run(get_session(), options.input_dir, options.output_dir).show()
