"""Test that the operators process a synthetic 50 MB text in chunks without truncating it."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from classwright.llm import language_model, passages, simhash
from classwright.llm.substrings import remove_repeated_passages
from classwright.llm.toxicity import SubwordClassifier
from tests.llm.corpus import prose

WORDS = 4_000_000

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def tokens():
    vocabulary = np.array(
        [
            f"{word}{index:06}"
            for index, word in enumerate(prose("stock", 2000).split())
        ],
        object,
    )
    return vocabulary[np.random.default_rng(22).integers(len(vocabulary), size=WORDS)]


def test_peak_memory_stays_below_text_size(tokens):
    input_batch = pa.record_batch(
        {"doc_id": [1], "edition": [0], "text": [" \n".join(tokens)]}
    )
    classifier = SubwordClassifier(np.ones((16, 1)), np.ones((1, 2)), np.zeros(2))
    tracemalloc.start()
    try:
        assert (
            sum(
                batch["length"].to_numpy().sum()
                for batch in passages._stretches(50, [input_batch])
            )
            == WORDS - 49
        )
        counts = language_model._count(2, 4, [input_batch])
        assert sum(
            batch["counts"].flatten().to_numpy().sum() for batch in counts
        ) == 2 * (WORDS + 1)
        assert classifier.probabilities(input_batch["text"]).tolist() == [0.5]
        assert len(simhash.compute_fingerprints(input_batch["text"], 3)) == 1
        assert tracemalloc.get_traced_memory()[1] < 50e6 < input_batch.nbytes
    finally:
        tracemalloc.stop()


def test_finds_repeated_passages_throughout_long_text(spark, tmp_path, tokens):
    earlier_tokens = [*tokens[:60], "and", *tokens[-70:]]
    later_tokens = tokens[100_000:500_000]
    texts = [" \n".join(words) for words in (earlier_tokens, tokens, later_tokens)]
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": texts}), tmp_path / "long.parquet"
    )
    edited_df = remove_repeated_passages(
        spark.read.parquet(str(tmp_path / "long.parquet")), keep_layout=False
    )
    assert sorted(
        edited_df.select(
            "document.doc_id", "n_words", "removed", length("document.text")
        ).collect()
    ) == [
        (1, 131, [], len(" ".join(earlier_tokens))),
        (2, WORDS, [(0, 60), (WORDS - 70, WORDS)], len(" ".join(tokens[60:-70]))),
        (3, 400_000, [(0, 400_000)], 0),
    ]
