"""Test that randomized queries follow the expected distributions and are reproducible across runs."""

import math

import numpy as np
import pytest

from classwright.datasets.samples import EMOTIONS
from classwright.operators.splits import allocate_split_sizes
from classwright.plans import network_scoring, sampling, scorecard, tensor_preparation
from classwright.plans.common_sql import CLIPS, IMAGES
from classwright.plans.credit_evaluation import roc_curve_approx
from classwright.plans.scorecard_sql import SCORECARD_VALUES
from classwright.plans.tensor_preparation_sql import UPSCALED_IMAGES, NORMALISED_IMAGES
from classwright.sources.runs import get_latest_run
from tests.helpers import reshuffled, run_sql, to_pandas

TRAINABLE_CLIPS = (
    f"SELECT * FROM {CLIPS} WHERE is_well_formed AND label >= 0 ORDER BY clip_id"
)
TRAINABLE_IMAGES = (
    f"SELECT image_id, digit, pixels FROM {IMAGES} WHERE is_well_formed AND label >= 0"
)

RANDOM_QUERIES = [
    scorecard.bernoulli_label,
    scorecard.credit_dataset_build,
    sampling.stratified_split,
    sampling.train_val_test_split,
    sampling.grouped_split,
    sampling.sample_exact,
    sampling.minority_knn_approx,
    sampling.smote_oversample,
    sampling.credit_training_set_build,
    tensor_preparation.emotion_band_gain,
    tensor_preparation.noise_augment,
    tensor_preparation.emotion_training_set_build,
    tensor_preparation.digit_training_set_build,
    network_scoring.prediction_audit,
]


def name_of(query):
    return query.__name__


def assert_normal(noise, sigma):
    tolerance = 5 * sigma / math.sqrt(len(noise))
    assert abs(noise.mean()) < tolerance and abs(
        noise.std() - sigma
    ) < tolerance / math.sqrt(2)


def assert_bernoulli_labels(labels, probabilities):
    assert abs(labels.sum() - probabilities.sum()) <= 1 + 5 * math.sqrt(
        (probabilities * (1 - probabilities)).sum()
    )


def assert_noisy_copies(pdf, originals):
    pixels = np.stack(pdf.pixels).reshape(len(originals), 4, -1)
    assert pdf.sigma.tolist() == [0, 0.05, 0.08, 0.03] * len(originals)
    np.testing.assert_allclose(pixels[:, 0], originals, atol=1e-6)
    assert (pixels[:, 1:].min(), pixels[:, 1:].max()) == (0, 1)
    unclipped = np.abs(originals - 0.5) <= 0.15
    noises = [(pixels[:, variant] - pixels[:, 0])[unclipped] for variant in (1, 2, 3)]
    for noise, sigma in zip(noises, (0.05, 0.08, 0.03), strict=True):
        assert_normal(noise, sigma)
    assert np.abs(
        np.corrcoef([*noises, np.roll(noises[0], 1)]) - np.eye(4)
    ).max() < 5 / math.sqrt(unclipped.sum())


def assert_stratified(pdf, label_col, holdouts):
    for split, sizes in allocate_split_sizes(
        pdf[label_col].value_counts().to_dict(), holdouts
    ).items():
        assert {
            label: ((pdf.split == split) & (pdf[label_col] == label)).sum()
            for label in sizes
        } == sizes


@pytest.fixture(scope="module")
def reshuffled_dir(tmp_path_factory, awkward_dir):
    tables = ("applicants", "credit_predictions", "digit_images", "emotion_clips")
    return reshuffled(awkward_dir, tmp_path_factory.mktemp("reshuffled"), *tables)


@pytest.mark.parametrize("query", RANDOM_QUERIES, ids=name_of)
def test_output_is_independent_of_row_order_and_partitioning(
    spark, settings, awkward_dir, reshuffled_dir, query
):
    baseline = sorted(map(repr, query(spark, awkward_dir).collect()))
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        baseline
        and sorted(map(repr, query(spark, reshuffled_dir).collect())) == baseline
    )


def test_bernoulli_label_rates_match_scores(spark, small_dir):
    pdf = to_pandas(scorecard.bernoulli_label(spark, small_dir))
    assert pdf.prediction_id.is_unique and pdf.label.notna().equals(
        np.isfinite(pdf.score)
    )
    for _, score_bin in pdf.dropna().groupby(np.floor(pdf.score * 10)):
        assert_bernoulli_labels(score_bin.label, score_bin.score)


def test_credit_dataset_build(spark, tmp_path, small_dir):
    pdf = to_pandas(
        scorecard.credit_dataset_build(spark, small_dir, str(tmp_path)),
        "application_id",
    )
    noiseless_scores = (
        run_sql(small_dir, SCORECARD_VALUES)
        .drop_null()
        .sort_by("application_id")["scorecard"]
    )
    assert (
        np.trunc(pdf.base_score.clip(300, 850)).tolist() == noiseless_scores.to_pylist()
    )
    assert pdf.new_score.between(300, 850).all()
    assert_normal(
        (pdf.new_score + 0.5 - pdf.base_score)[pdf.base_score.between(400, 750)], 15
    )
    np.testing.assert_allclose(
        pdf.probability, 1 / (1 + np.exp((pdf.new_score.median() - pdf.new_score) / 40))
    )
    assert_bernoulli_labels(pdf.label, pdf.probability)

    run = get_latest_run(spark, str(tmp_path))
    exported_pdf = to_pandas(run.read("credit_dataset_csv"))
    assert exported_pdf.shape == (len(pdf), 17)
    exported_values = exported_pdf[["credit_score", "creditworthy"]].values.tolist()
    assert sorted(exported_values) == sorted(
        pdf[["new_score", "label"]].values.tolist()
    )
    class_balance = {
        row.label: (row.n, row.n_rows) for row in run.read("class_balance").collect()
    }
    assert class_balance == {
        label: (count, len(pdf)) for label, count in pdf.label.value_counts().items()
    }


def test_emotion_band_gain(spark, small_dir):
    pdf = to_pandas(tensor_preparation.emotion_band_gain(spark, small_dir), "clip_id")
    clips = run_sql(small_dir, TRAINABLE_CLIPS).to_pandas()
    gain_steps = {
        "neutral": 0,
        "calm": 1,
        "happy": 2,
        "sad": 3,
        "angry": 4,
        "fearful": 5,
        "disgust": 6,
        "surprised": 7,
    }
    np.testing.assert_allclose(pdf.class_gain, 1 + clips.emotion.map(gain_steps) / 10)
    assert pdf.delta_gain.between(1, 1.3).all()
    assert_normal(pdf.delta_gain - 1.15, 0.0866)
    gains = np.repeat(
        [pdf.class_gain, pdf.delta_gain, np.ones(len(pdf))], [4000, 4000, 5200], axis=0
    ).T
    np.testing.assert_allclose(
        np.stack(pdf.cells), np.stack(clips.cells) * gains, rtol=1e-6
    )


def test_noise_augment(spark, small_dir):
    originals = (
        run_sql(small_dir, NORMALISED_IMAGES).sort_by("image_id")["pixels"].to_numpy()
    )
    pdf = to_pandas(
        tensor_preparation.noise_augment(spark, small_dir), "image_id", "variant"
    )
    assert_noisy_copies(pdf, np.stack(originals))


def test_sample_exact_returns_sixteen_trainable_images(spark, awkward_dir):
    sampled = sampling.sample_exact(spark, awkward_dir).toArrow().to_pylist()
    trainable = run_sql(awkward_dir, TRAINABLE_IMAGES)
    assert len({row["image_id"] for row in sampled}) == 16 and all(
        row in trainable.to_pylist() for row in sampled
    )


def test_digit_training_set_build(spark, tmp_path, small_dir):
    df = tensor_preparation.digit_training_set_build(spark, small_dir, str(tmp_path))
    pdf = to_pandas(df, "image_id", "variant")
    labelled_sql = f"FROM ({UPSCALED_IMAGES}) SEMI JOIN ({TRAINABLE_IMAGES}) USING (image_id) ORDER BY image_id"
    upscaled = np.stack(run_sql(small_dir, labelled_sql)["pixels"].to_numpy())
    assert_noisy_copies(pdf, upscaled / upscaled.max())
    assert_stratified(pdf, "digit", {"test": 0.15, "val": 0.12})
    assert {tuple(shape) for shape in pdf["shape"]} == {(28, 28, 1)}

    run = get_latest_run(spark, str(tmp_path))
    assert run.read("maximum").first().maximum == pytest.approx(upscaled.max())
    assert run.read("sets/split=val").count() == (pdf.split == "val").sum()
    assert (
        run.read("rejected").count() + len(upscaled)
        == run_sql(small_dir, "FROM digit_images").num_rows
    )


def test_digit_training_set_by_image_keeps_variants_in_same_split(spark, awkward_dir):
    pdf = to_pandas(tensor_preparation.digit_training_set_by_image(spark, awkward_dir))
    assert set(pdf.groupby(["image_id", "split"]).size()) == {4}
    assert_stratified(pdf[pdf.variant == 0], "digit", {"test": 0.15, "val": 0.12})


def test_emotion_training_set_build(spark, tmp_path, small_dir):
    pdf = to_pandas(
        tensor_preparation.emotion_training_set_build(spark, small_dir, str(tmp_path)),
        "clip_id",
    )
    clips = run_sql(small_dir, TRAINABLE_CLIPS).to_pandas()
    assert pdf[["clip_id", "label"]].equals(clips[["clip_id", "label"]])
    np.testing.assert_array_equal(np.stack(pdf.cells), np.stack(clips.cells))
    assert_stratified(pdf, "label", {"test": 0.2, "val": 0.15})
    assert {tuple(shape) for shape in pdf["shape"]} == {(132, 100, 1)}

    run = get_latest_run(spark, str(tmp_path))
    assert sorted(run.read("classes").collect()) == list(enumerate(sorted(EMOTIONS)))
    assert (
        run.read("rejected").count() + len(pdf)
        == run_sql(small_dir, "SELECT 1 FROM emotion_clips").num_rows
    )


def test_credit_training_set_build(spark, tmp_path, small_dir):
    pdf = to_pandas(sampling.credit_training_set_build(spark, small_dir, str(tmp_path)))
    train = pdf[pdf.split == "train"]
    assert_stratified(pdf[~pdf.is_synthetic], "creditworthy", {"test": 0.2})
    assert (
        pdf.application_id.isna().equals(pdf.is_synthetic)
        and train.is_synthetic.sum() == pdf.is_synthetic.sum()
    )
    assert train.creditworthy.mean() == 0.5
    matrix = np.stack(train.features)
    np.testing.assert_allclose(
        [matrix.mean(axis=0), matrix.std(axis=0) - 1], 0, atol=1e-9
    )

    age_stats = (
        get_latest_run(spark, str(tmp_path))
        .read("scaling")
        .where("feature = 'age'")
        .first()
    )
    ages = run_sql(small_dir, "SELECT application_id, age FROM applicants").to_pandas()
    test = pdf[pdf.split == "test"].merge(ages)
    np.testing.assert_allclose(
        np.stack(test.features)[:, 0], (test.age - age_stats.mean) / age_stats.deviation
    )
