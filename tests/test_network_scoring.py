"""Test that Spark inference with the saved networks matches a per-sample reference implementation."""

import numpy as np
import pytest

from classwright.datasets.samples import EMOTIONS
from classwright.plans import network_scoring
from classwright.plans.common_sql import CLIPS, IMAGES
from classwright.streaming.network_streams import stream_digit_recognition
from tests.helpers import run_sql
from tests.plain_networks import expected_probabilities

DIGIT_NETWORKS = ("simple_cnn", "deep_cnn")
EMOTION_NETWORKS = ("emotion_cnn", "emotion_bilstm")


@pytest.fixture(scope="module", params=["tiny_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(data_dir):
    return {
        name: expected_probabilities(data_dir, name)
        for name in (*DIGIT_NETWORKS, *EMOTION_NETWORKS)
    }


def test_digit_predictions_match_reference(spark, data_dir, expected):
    rows = network_scoring.digit_network_predict(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, name) for name in DIGIT_NETWORKS for key in expected[name]
    )
    for key, name, probabilities, prediction in rows:
        np.testing.assert_allclose(probabilities, expected[name][key], rtol=1e-4)
        assert prediction == np.argmax(probabilities)


@pytest.mark.parametrize("name", EMOTION_NETWORKS)
def test_emotion_predictions_match_reference(spark, data_dir, expected, name):
    rows = getattr(network_scoring, f"{name}_predict")(spark, data_dir).collect()
    assert sorted(row.clip_id for row in rows) == sorted(expected[name])
    for key, probabilities, prediction, emotion in rows:
        np.testing.assert_allclose(probabilities, expected[name][key], rtol=1e-9)
        assert (prediction, emotion) == (
            np.argmax(probabilities),
            EMOTIONS[np.argmax(probabilities)],
        )


def test_validation_metrics_match_reference(spark, data_dir, expected):
    actual = {
        row.model_name: row[1:]
        for row in network_scoring.network_validation_pass(spark, data_dir).collect()
    }
    for name, outputs in expected.items():
        key, table = (
            ("image_id", IMAGES) if name in DIGIT_NETWORKS else ("clip_id", CLIPS)
        )
        trainable_sql = (
            f"SELECT {key}, label FROM {table} WHERE is_well_formed AND label >= 0"
        )
        keys, labels = run_sql(data_dir, trainable_sql).columns
        probabilities = np.array([outputs[key] for key in keys.to_pylist()])
        labels = labels.to_numpy()
        loss = -np.log(
            np.maximum(probabilities[np.arange(len(labels)), labels], 1e-7)
        ).mean()
        accuracy = (probabilities.argmax(axis=1) == labels).mean()
        assert actual[name] == pytest.approx((len(labels), loss, accuracy), rel=1e-5)


def test_prediction_audit_matches_reference(spark, data_dir, expected):
    rows = network_scoring.prediction_audit(spark, data_dir).collect()
    assert len({row.image_id for row in rows}) == 16
    for row in rows:
        assert row.prediction == expected["deep_cnn"][row.image_id].argmax()
        assert row.is_correct == (row.prediction == row.digit) and len(row.pixels) == 64


def test_digit_stream_scores_valid_images_and_quarantines_malformed(
    spark, tmp_path, data_dir, expected
):
    outputs = expected["simple_cnn"]
    rows = sorted(stream_digit_recognition(spark, data_dir, str(tmp_path)).collect())
    assert rows == [
        (key, prob.argmax(), pytest.approx(prob.max(), rel=1e-4))
        for key, prob in sorted(outputs.items())
    ]
    quarantined_count = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert (
        quarantined_count
        == run_sql(
            data_dir, f"SELECT 1 FROM {IMAGES} WHERE NOT is_well_formed"
        ).num_rows
    )
