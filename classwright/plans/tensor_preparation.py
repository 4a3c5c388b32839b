"""Preprocessing of feature maps and images for neural networks, as individual steps and full training set builds."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from classwright.datasets.samples import (
    CLIPS,
    EMOTIONS,
    UPSCALED_SIZE,
    IMAGES,
    compute_upscaled_max,
    upscale_and_normalize,
)
from classwright.functions import draws, tensors
from classwright.functions.scalars import encode_category
from classwright.operators import augmentation, features
from classwright.operators.splits import TEST, VALIDATION, Split, stratified_split
from classwright.session import create_local_df, concurrent_file_writers
from classwright.sources.runs import Run, new_run
from classwright.sources.wide_rows import row_group_options

# Each holdout fraction applies to the rows remaining after the preceding holdouts.
EMOTION_HOLDOUTS = {TEST: 0.20, VALIDATION: 0.15}
DIGIT_HOLDOUTS = {TEST: 0.15, VALIDATION: 0.12}

# The cepstral gain increases by 0.1 per position in this order; the delta gain increases randomly by up to 0.3.
EMOTIONS_BY_GAIN = (
    "neutral",
    "calm",
    "happy",
    "sad",
    "angry",
    "fearful",
    "disgust",
    "surprised",
)
CEPSTRAL_ROWS, DELTA_ROWS = (0, 40), (40, 80)
CLASS_GAIN_STEP, MAX_DELTA_GAIN = 0.1, 0.3


def emotion_label_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a label encoding on all observed emotions, then encode and decode each clip's label.

    Writes the encoding to ``classes``.
    """
    clips_df = CLIPS.read(spark, data_dir).select("clip_id", "emotion")
    classes_df = features.fit_label_encoding(clips_df, "emotion")
    with new_run(spark, "emotion_label_encode", output_dir) as run:
        run.write(classes=classes_df)
    encoded_df = features.encode_labels(clips_df, "emotion", classes_df).drop("emotion")
    return features.decode_labels(encoded_df, "code", classes_df, "decoded")


def emotion_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose each valid feature map, of any size, from (feature, time) to (time, feature)."""
    matrices_df = CLIPS.spread(CLIPS.read(spark, data_dir)).filter(
        tensors.is_matrix("shape", "cells")
    )
    return augmentation.transpose_tensors(matrices_df, "cells").select(
        "clip_id", "shape", "cells"
    )


def emotion_band_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each trainable clip's cepstral rows by a per-emotion gain and its delta rows by a random gain."""
    gains = {
        "class_gain": 1
        + CLASS_GAIN_STEP * encode_category("emotion", EMOTIONS_BY_GAIN),
        "delta_gain": 1 + MAX_DELTA_GAIN * draws.uniform("delta gain", "clip_id"),
    }
    scaled_cells = tensors.scale_bands(
        "cells",
        CLIPS.shape[1],
        [(*CEPSTRAL_ROWS, "class_gain"), (*DELTA_ROWS, "delta_gain")],
    )
    clips_df = CLIPS.spread(CLIPS.trainable(spark, data_dir))
    return clips_df.withColumns(gains).select(
        "clip_id", *gains, scaled_cells.alias("cells")
    )


def image_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upscale each well-formed image to 28x28 using cubic spline interpolation."""
    images_df = IMAGES.well_formed(spark, data_dir)
    return images_df.select(
        "image_id",
        lit(list(UPSCALED_SIZE)).alias("shape"),
        upscale_and_normalize().alias("pixels"),
    )


def image_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the well-formed images by their global maximum pixel value and add a channel axis."""
    images_df = augmentation.normalize_tensors(
        IMAGES.well_formed(spark, data_dir), "pixels"
    )
    return images_df.select(
        "image_id",
        "dataset_max",
        tensors.add_channel_axis("shape").alias("shape"),
        "pixels",
    )


def noise_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed image, normalised, along with three noise-augmented copies."""
    images_df = augmentation.normalize_tensors(
        IMAGES.well_formed(spark, data_dir), "pixels"
    )
    variants_df = augmentation.noise_augment(
        images_df, "image_id", "pixels", math.prod(IMAGES.shape)
    )
    return variants_df.select("image_id", "variant", "digit", "sigma", "pixels")


def emotion_training_set_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode and split the trainable clips; see :func:`write_emotion_sets`."""
    with new_run(spark, "emotion_training_set_build", output_dir) as run:
        return write_emotion_sets(run, data_dir).rows


def digit_training_set_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upscale, normalise, augment and split the trainable images; see :func:`write_digit_sets`."""
    with new_run(spark, "digit_training_set_build", output_dir) as run:
        return write_digit_sets(run, data_dir).rows


def digit_training_set_by_image(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the digit datasets with all copies of an image in the same split to prevent train/test leakage."""
    with new_run(spark, "digit_training_set_by_image", output_dir) as run:
        return write_digit_sets(run, data_dir, keep_copies_together=True).rows


def write_emotion_sets(run: Run, data_dir: str) -> Split:
    """Write ``sets`` partitioned by split, the label encoding (``classes``), and the ``rejected`` clips."""
    spark = run.spark
    clips_df = CLIPS.trainable(spark, data_dir).withColumn("label", CLIPS.code())
    split = stratified_split(clips_df, ["clip_id"], "label", EMOTION_HOLDOUTS)
    output_df = split.rows.select(
        "clip_id",
        "label",
        "split",
        tensors.add_channel_axis("shape").alias("shape"),
        "cells",
    )
    classes_df = create_local_df(spark, enumerate(EMOTIONS), "code int, name string")
    run.write(rejected=CLIPS.rejected(spark, data_dir), classes=classes_df)
    with concurrent_file_writers(spark, len(split.sizes)):
        stored_df = run.store(
            "sets",
            CLIPS.spread(output_df),
            ["split"],
            **row_group_options(CLIPS.row_bytes),
        )
    return replace(split, rows=stored_df)


def write_digit_sets(
    run: Run, data_dir: str, keep_copies_together: bool = False
) -> Split:
    """Write ``sets`` partitioned by split, the ``maximum`` used for normalisation, and the ``rejected`` images.

    By default each augmented copy is assigned to a split independently. This inflates test metrics, since most test
    rows then have a near-duplicate in the training set; ``keep_copies_together`` splits before augmenting instead.
    """
    spark = run.spark
    images_df = IMAGES.trainable(spark, data_dir).select("image_id", "digit", "pixels")
    max_pixel = compute_upscaled_max(images_df)

    def upscale_and_augment(df: DataFrame) -> DataFrame:
        upscaled_df = IMAGES.spread(df).withColumn(
            "pixels", upscale_and_normalize(max_pixel)
        )
        return augmentation.noise_augment(
            upscaled_df, "image_id", "pixels", math.prod(UPSCALED_SIZE)
        )

    if keep_copies_together:
        split = stratified_split(images_df, ["image_id"], "digit", DIGIT_HOLDOUTS)
        split = split.multiplied(
            upscale_and_augment(split.rows), 1 + len(augmentation.NOISE_SIGMAS)
        )
    else:
        split = stratified_split(
            upscale_and_augment(images_df),
            ["image_id", "variant"],
            "digit",
            DIGIT_HOLDOUTS,
        )

    shape = tensors.add_channel_axis(lit(list(UPSCALED_SIZE)))
    output_df = split.rows.select(
        "image_id", "variant", "digit", "sigma", "split", shape.alias("shape"), "pixels"
    )
    run.write(
        rejected=IMAGES.rejected(spark, data_dir),
        maximum=create_local_df(spark, [(max_pixel,)], "maximum double"),
    )
    return replace(split, rows=run.store("sets", output_df, ["split"]))
