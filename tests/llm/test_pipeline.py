"""Test that each stage of the corpus pipeline consumes the output of the previous stage."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from classwright.llm.packing import assemble_sequences
from classwright.llm.tables import DOCUMENTS, LABELS
from classwright.session import create_local_df, materialize
from classwright.sources.runs import get_latest_run
from tests.helpers import copy_tables, to_pandas
from tests.llm.corpus import (
    bag,
    documents,
    make_edge_case_rows,
    prose,
    with_colliding_columns,
    words,
)

# Synthetic documents injected into the stored corpus. The first contains an insult to trigger the toxicity filter.
PASSAGE = prose("passage", 60)
INJECTED_DOCUMENTS = {
    9001: f"{prose('rude', 30)} worthless pathetic idiot",
    9002: prose("original", 2000),
    9003: prose("original", 2000).upper().replace("É", "é"),
    9004: f"{prose('original', 2000)} postscript",
    9005: f"{prose('first', 200)}\n{PASSAGE}",
    9006: f"{PASSAGE}\n{prose('second', 200)}\nend",
    9007: PASSAGE,
}


def test_pipeline_filters_injected_documents_then_mixes_and_packs(
    spark, tmp_path, small_dir
):
    copy_tables(small_dir, tmp_path, "labels")
    docs = DOCUMENTS.read(spark, small_dir).union(
        documents(spark, [(*row, "src0") for row in INJECTED_DOCUMENTS.items()])
    )
    docs.write.parquet(DOCUMENTS.path(tmp_path))
    pieces = to_pandas(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output"))
    )
    run = get_latest_run(spark, str(tmp_path / "output"))
    non_toxic, deduplicated, edited, mixed = tables = [
        to_pandas(run.read(name)) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(table.columns) == docs.columns for table in tables)

    labels = to_pandas(LABELS.read(spark, small_dir))
    pass_rate = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert (
        pass_rate[0] > 0.98
        and pass_rate[1] < 0.25
        and set(non_toxic.doc_id) & set(INJECTED_DOCUMENTS)
        == set(INJECTED_DOCUMENTS) - {9001}
    )
    assert deduplicated.text.is_unique and set(deduplicated.doc_id) & set(
        INJECTED_DOCUMENTS
    ) == {9002, 9005, 9006, 9007}
    injected_texts = edited[edited.doc_id > 9000].set_index("doc_id").text.to_dict()
    assert injected_texts == {
        9002: INJECTED_DOCUMENTS[9002],
        9005: INJECTED_DOCUMENTS[9005],
        9006: f"{prose('second', 200)}\nend",
    }
    assert (edited.n_chars == edited.text.map(len)).all()

    assert (
        set(mixed.text) <= set(edited.text) and mixed.doc_id.value_counts().max() <= 3
    )
    words_per_source = mixed.text.map(words).map(len).groupby(mixed.source).sum()
    weights = np.resize([1, 2, 3], 20)
    np.testing.assert_allclose(
        words_per_source,
        weights / weights.sum() * edited.text.map(words).map(len).sum(),
        rtol=0.02,
    )
    assert Counter(pieces.doc_id[pieces.piece == 0]) == Counter(mixed.doc_id)
    assert pieces.length.sum() / pieces.sequence_id.nunique() > 0.99 * 4096
    sequences = to_pandas(
        assemble_sequences(run.read("best_fit_packing")), "sequence_id"
    )
    assert (
        sequences.ids.map(len).tolist()
        == (4 * pieces.groupby("sequence_id").length.sum()).tolist()
    )


def test_every_stage_handles_edge_case_rows(spark, small_dir):
    docs = documents(spark, make_edge_case_rows())
    non_toxic, deduplicated, edited, mixed, packed = results = [
        materialize(stage(spark, with_colliding_columns(docs), small_dir))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert bag(non_toxic) == bag(docs) and deduplicated.count() == 10
    assert {row[0] for row in bag(docs) - bag(edited)} == {
        9,
        2**63 - 1,
    } and edited.count() == docs.count() - 1
    assert set(bag(mixed)) <= set(bag(docs)) and bag(
        packed.where("piece = 0"), "doc_id"
    ) == bag(docs, "doc_id")


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_pipeline_handles_corpus_without_words_or_labels(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(DOCUMENTS.path(tmp_path))
    create_local_df(spark, [], LABELS.schema).write.parquet(LABELS.path(tmp_path))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)
