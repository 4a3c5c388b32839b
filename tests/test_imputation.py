"""Test median imputation on hand-computed cases, and the reuse of saved fill values."""

import math

import numpy as np

from classwright.operators.imputation import MedianImputer
from classwright.plans.credit_scoring import credit_impute_and_score
from classwright.session import create_local_df
from classwright.sources.runs import get_latest_run


def test_imputes_missing_values_with_finite_median_or_zero(spark):
    vectors = [
        [1, 5, None],
        [2, math.nan, math.inf],
        [10, 5, None],
        [-math.inf, -1, None],
        [4, None, None],
    ]
    df = create_local_df(spark, enumerate(vectors), "id long, features array<double>")
    imputer = MedianImputer.fit(df, "abc")
    assert imputer.values == (3.0, 5.0, 0.0)
    assert sorted(imputer.apply(df).filter("id IN (1, 3)").collect()) == [
        (1, [2.0, 5.0, 0.0], ["b", "c"]),
        (3, [3.0, -1.0, 0.0], ["a", "c"]),
    ]


def test_medians_are_exact_for_high_cardinality_features(spark):
    df = spark.range(30_000).selectExpr(
        "array(sqrt(id), if(id % 3 = 0, 7D, -id)) AS features"
    )
    expected = np.median([row.features for row in df.collect()], axis=0)
    np.testing.assert_allclose(MedianImputer.fit(df, "ab").values, expected, rtol=1e-15)


def test_saved_fill_values_match_imputed_values(spark, tmp_path, awkward_dir):
    scored_rows = credit_impute_and_score(spark, awkward_dir, str(tmp_path)).collect()
    run = get_latest_run(spark, str(tmp_path))
    imputer = MedianImputer.from_frame(run.read("fill_values"))
    imputed_values = {
        (name, row.features[imputer.names.index(name)])
        for row in scored_rows
        for name in row.imputed
    }
    assert imputed_values == set(
        zip(imputer.names, imputer.values, strict=True)
    ) and run.read("scores").count() == len(scored_rows)
