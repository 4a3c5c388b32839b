"""Test column expressions on hand-computed cases and edge-case values."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, timestamp_micros

from classwright.datasets import applicants
from classwright.functions import draws, images, scalars, tensors
from classwright.session import create_local_df
from tests.helpers import to_pandas

NULL_OR_NON_FINITE = [None, math.nan, math.inf, -math.inf]


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, values):
        rows = (
            create_local_df(spark, enumerate(values), f"id long, x {data_type}")
            .select("id", expression)
            .collect()
        )
        return [result for _, result in sorted(rows, key=lambda row: row.id)]

    return evaluate_expression


def test_finite_checks_never_return_null(evaluate):
    assert evaluate(scalars.is_finite("x"), "double", [1.0, *NULL_OR_NON_FINITE]) == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate(scalars.is_finite("x"), "long", [-(2**63)]) == [True]
    arrays = [
        [1.0, -3e38],
        None,
        [],
        *([1.0, invalid] for invalid in NULL_OR_NON_FINITE),
        *([invalid, 1.0] for invalid in NULL_OR_NON_FINITE),
    ]
    assert (
        evaluate(tensors.all_finite("x"), "array<float>", arrays)
        == [True] + [False] * 10
    )


def test_clip_and_truncate(evaluate):
    assert evaluate(
        scalars.clip("x", 0, 5), "double", [-1.0, 2.5, 9.0, *NULL_OR_NON_FINITE]
    ) == [0, 2.5, 5, None, None, 5, 0]
    assert evaluate(scalars.clip("x", low=0), "long", [-1, 10**9]) == [0, 10**9]
    assert evaluate(
        scalars.truncate("x"), "double", [-1.9, -0.2, 1.9, 1e300, None]
    ) == [-1, 0, 1, 1e300, None]


def test_sigmoid_saturates_at_extreme_margins(evaluate):
    assert evaluate(scalars.sigmoid("x"), "double", [-1e6, 0.0, 1e6, None]) == [
        0,
        0.5,
        1,
        None,
    ]


def test_array_literal_round_trips_numbers(evaluate):
    numbers = [0.1, -1e-300, 1 / 3, 1e22, np.float64(2.5)]
    assert evaluate(scalars.array_literal(numbers), "int", [0]) == [numbers]
    assert evaluate(scalars.array_literal([-(2**63), 2**63 - 1]), "int", [0]) == [
        [-(2**63), 2**63 - 1]
    ]


def test_category_encoding_requires_exact_match(evaluate):
    categories = applicants.CATEGORIES["education"]
    assert evaluate(
        scalars.encode_category("x", categories),
        "string",
        ["None", "PhD", "phd", "", None],
    ) == [0, 4, None, None, None]
    assert evaluate(
        scalars.decode_category("x", categories), "int", [0, 4, 5, -1, None]
    ) == ["None", "PhD", None, None, None]


def test_to_utc_date_ignores_session_time_zone(evaluate):
    dates = evaluate(
        scalars.to_utc_date(timestamp_micros("x")), "long", [-1, 0, 86_400_000_000 - 1]
    )
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]


def test_ratio_columns(spark):
    column_names = [
        "income",
        "total_debt",
        "monthly_expenses",
        "savings",
        "loan_amount",
        "loan_duration_months",
    ]
    schema = ", ".join(f"{name} long" for name in column_names)
    applications_df = create_local_df(
        spark, [(11988, 23978, 500, 23979, 35967, 12), (-1, 5, 11, None, 7, 0)], schema
    )
    typical_row, edge_case_row = applications_df.select(
        *applicants.build_ratio_columns().values()
    ).collect()
    assert list(typical_row) == [2, 0.5, 1, 3, 2997.25]
    assert list(edge_case_row) == [None, pytest.approx(12), None, None, None]


def test_random_draws_are_independent_and_partition_invariant(spark):
    def draw_samples(num_partitions):
        columns = {
            "u": draws.uniform("a", "id"),
            "v": draws.uniform("b", "id"),
            "z": draws.normal("a", "id"),
        }
        return to_pandas(
            spark.range(0, 40_000, 1, num_partitions).withColumns(columns), "id"
        )

    samples = draw_samples(1)
    five_std_errors = 5 / math.sqrt(40_000)
    assert samples.equals(draw_samples(7))
    assert 0 < samples.u.min() and samples.u.max() < 1
    assert abs(samples.u.mean() - 0.5) < five_std_errors / math.sqrt(12)
    assert (
        abs(samples.z.mean()) < five_std_errors
        and abs(samples.z.std() - 1) < five_std_errors
    )
    assert np.abs(samples.corr() - np.eye(4)).max(axis=None) < five_std_errors


def test_bernoulli_with_boundary_and_invalid_probabilities(evaluate):
    outcomes = evaluate(
        draws.bernoulli("x", "outcome", "id"),
        "double",
        [-1.0, 0.0, 1.0, 2.0, *NULL_OR_NON_FINITE],
    )
    assert outcomes == [0, 0, 1, 1, None, None, None, None]


def test_argmax_returns_first_index_on_ties(evaluate):
    assert evaluate(
        tensors.argmax("x"), "array<float>", [[0.4, 0.4, 0.2], [0.1, 0.2], None]
    ) == [0, 1, None]


def test_add_channel_axis_and_squeeze_update_shape(evaluate):
    assert evaluate(tensors.add_channel_axis("x"), "array<int>", [[8, 8]]) == [
        [8, 8, 1]
    ]
    assert evaluate(tensors.squeeze("x"), "array<int>", [[28, 28, 1], [3]]) == [
        [28, 28],
        [3],
    ]


def test_scale_bands_scales_only_selected_bands(evaluate):
    scaled = tensors.scale_bands("x", 2, [(1, 2, lit(2.0)), (3, 4, lit(-1.0))])
    assert evaluate(scaled, "array<float>", [[1.0] * 10]) == [
        [1, 1, 2, 2, 1, 1, -1, -1, 1, 1]
    ]
    with pytest.raises(ValueError, match="overlap"):
        tensors.scale_bands("x", 2, [(0, 2, lit(2.0)), (1, 3, lit(2.0))])


def test_resize_interpolates(evaluate):
    impulse = [16.0 * (i == 27) for i in range(64)]
    impulse_response, constant = evaluate(
        images.resize("x", (8, 8), (28, 28)), "array<float>", [impulse, [3.0] * 64]
    )
    assert (min(impulse_response), max(impulse_response)) == pytest.approx(
        (-2.122153, 15.198093), abs=1e-6
    )
    assert constant == [3.0] * 784

    non_square_image = np.arange(12.0).reshape(3, 4) ** 2
    (upscaled,) = evaluate(
        images.resize("x", (3, 4), (5, 7), 2.0, "double"),
        "array<float>",
        [non_square_image.ravel()],
    )
    np.testing.assert_allclose(
        np.reshape(upscaled, (5, 7))[::2, ::2], non_square_image / 2, atol=1e-12
    )


def test_resize_rejects_wrong_input_size(evaluate):
    with pytest.raises(PythonException, match="exactly 4 values"):
        evaluate(
            images.resize("x", (2, 2), (4, 4)), "array<float>", [[1.0] * 3, [1.0] * 5]
        )
