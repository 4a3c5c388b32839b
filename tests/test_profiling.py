"""Test column profiling, label encoding and feature scaling on small, easily verified inputs."""

import math

import numpy as np
import pytest

from classwright.operators import features
from classwright.operators.scaling import FeatureScaler
from classwright.session import create_local_df
from tests.helpers import to_pandas


def test_max_normalize_returns_null_for_zero_or_null_maximum(spark):
    df = create_local_df(
        spark,
        [(-2, 0, None), (4, -1, None), (None, None, None)],
        "a long, b long, c long",
    )
    normalized = (
        features.max_normalize(df, ["a", "b", "c"])
        .select("a_norm", "b_norm", "c_norm")
        .collect()
    )
    assert set(normalized) == {
        (-0.5, None, None),
        (1.0, None, None),
        (None, None, None),
    }


def test_get_numeric_columns(spark):
    df = create_local_df(
        spark, [], "id long, name string, share double, flag boolean, age int"
    )
    assert features.get_numeric_columns(df, exclude=["id"]) == ["share", "age"]


def test_labels_are_encoded_in_code_point_order(spark):
    names = ["sad", "Sad", "", "\U0001f600", "Ａ", "é", "sad"]
    classes = features.fit_label_encoding(
        create_local_df(spark, zip([*names, None]), "x string"), "x"
    )
    assert to_pandas(classes, "code").values.tolist() == [
        [name, code] for code, name in enumerate(sorted(set(names)))
    ]


def test_scaler_uses_population_standard_deviation(spark):
    def make_df(vectors):
        return create_local_df(spark, zip(vectors), "features array<double>")

    scaler = FeatureScaler.fit(
        make_df([[1.0, 0.1, 1e12 + 1], [2.0, 0.1, 1e12 + 2], [3.0, 0.1, 1e12 + 3]]),
        "abc",
    )
    assert scaler.means == (2, 0.1, 1e12 + 2)
    assert scaler.apply(
        make_df([[3.0, 2.1, 1e12 + 1]])
    ).first().features == pytest.approx([1.224745, 2, -1.224745])
    assert FeatureScaler.from_frame(scaler.to_frame(spark)) == scaler
    assert (
        FeatureScaler.fit(make_df([]), "abc")
        .apply(make_df([[1.0, 2.0, 3.0]]))
        .first()
        .features
        == [None] * 3
    )


def test_scaler_is_bitwise_identical_after_repartitioning(spark):
    matrix = np.random.default_rng(2).lognormal(3, 2, (3000, 2))
    df = create_local_df(spark, zip(matrix), "features array<double>")
    scaler = FeatureScaler.fit(df, "ab")
    assert scaler == FeatureScaler.fit(df.repartition(13), "ab")
    np.testing.assert_allclose(scaler.means, matrix.mean(axis=0), rtol=1e-13)
    np.testing.assert_allclose(scaler.deviations, matrix.std(axis=0), rtol=1e-13)
