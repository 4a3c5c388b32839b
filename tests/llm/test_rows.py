"""Test that shard sizes stay bounded regardless of how often a row is duplicated."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from classwright.llm import rows
from classwright.llm.rows import (
    document_key,
    process_in_shards,
    explode_by_count,
    assign_shard,
)
from tests.llm.corpus import bag, documents, prose


def test_heavily_duplicated_row_is_processed_once_and_every_row_gets_a_result(spark):
    input_rows = (
        [(None, None)] * 1000
        + [(1, "twice")] * 2
        + [(doc_id, prose(doc_id, 5)) for doc_id in range(2000)]
    )
    texts_df = documents(spark, input_rows).select(
        document_key("doc_id", "text").alias("key"), "text", "source"
    )
    max_shard_sizes = []

    def process_spy(df, num_shards):
        max_shard_sizes.append(
            df.groupBy(assign_shard(num_shards, "key"))
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return df.withColumn("result", length("text")).drop("text")

    actual = bag(
        process_in_shards(texts_df, 6000, process_spy), "key.id", "result", "source"
    )
    assert (
        actual
        == Counter((doc_id, text and len(text), "web") for doc_id, text in input_rows)
        and max_shard_sizes[0] < 150
    )


def test_explode_by_count_numbers_rows_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(rows, "_NUMBERED_AT_ONCE", 3)
    actual = sorted(explode_by_count(spark.range(1, 9), "id").collect())
    assert actual == [
        (count, number) for count in range(1, 9) for number in range(1, count + 1)
    ]
