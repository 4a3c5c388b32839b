"""Test multiset fingerprints against a pure-Python vector sum."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, reverse

from classwright.llm.multiset_hash import (
    LANES,
    add,
    as_hex,
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
    subtract,
)
from classwright.session import create_local_df
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    bag,
    documents,
    make_edge_case_rows,
    reference_multiset_hash,
    prose,
    with_colliding_columns,
)


def of(text):
    return fingerprint(lit(text))


def test_edge_cases_and_lane_overflow_match_reference_without_udf_or_shuffle(spark):
    rows = [*make_edge_case_rows(), (20, "again\r\n" * 150_000)]
    actual = fingerprint_documents(
        with_colliding_columns(documents(spark, rows))
    ).select("doc_id", as_hex("fingerprint"))
    assert bag(actual) == Counter(
        (doc_id, reference_multiset_hash(text)) for doc_id, text, *_ in rows
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(actual))
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_fingerprint_ignores_order_but_depends_on_multiplicity_and_content(spark):
    base, *variants = (
        spark.range(1)
        .select(*map(of, ["a\nb\nb", "b\n\na\r\nb\n", "a\nb", "a\na\nb", "a\nb\nb "]))
        .first()
    )
    assert [variant == base for variant in variants] == [True, False, False, False]


def test_add_and_subtract_update_fingerprint_incrementally(spark):
    updated = subtract(add(of("a\nb\nc"), of("d\na")), of("b"))
    int_limits = array(lit(2**31 - 1), lit(-(2**31)))
    overflow_cols = add(int_limits, int_limits), subtract(
        int_limits, reverse(int_limits)
    )
    row = spark.range(1).select(updated, of("a\na\nc\nd"), *overflow_cols).first()
    assert row[0] == row[1] and row[2:] == ([-2, 0], [-1, 1])


@pytest.mark.parametrize(("lanes", "error"), [(LANES, 0.15), (1024, 0.1)])
def test_similarity_estimates_fraction_of_shared_paragraphs(spark, lanes, error):
    def make_text(seeds):
        return "\n".join(prose(seed, 5) for seed in seeds)

    rows = [
        (
            n_shared / 20,
            make_text(range(20)),
            make_text(range(20 - n_shared, 40 - n_shared)),
        )
        for n_shared in range(21)
    ]
    pairs_df = create_local_df(
        spark,
        [*rows, (1.0, None, ""), (0.0, "", "a")],
        "overlap double, one string, other string",
    )
    estimate = estimate_similarity(
        fingerprint("one", lanes), fingerprint("other", lanes)
    )
    results = np.array(pairs_df.select("overlap", estimate).collect())
    np.testing.assert_allclose(results[:, 1], results[:, 0], atol=error)
    assert results[-3:, 1].tolist() == [1, 1, 0]
