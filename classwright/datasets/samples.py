"""Labelled tensor datasets: speech feature maps and handwritten digits."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from classwright.functions.images import resize, max_resized_pixel
from classwright.functions.scalars import encode_category
from classwright.functions.tensors import all_finite, has_length, has_shape
from classwright.session import spread
from classwright.sources.tables import Table
from classwright.sources.wide_rows import read_in_batches


@dataclass(frozen=True)
class SampleSet:
    """A table with one tensor per unique ``key``, and the ``shape`` and ``classes`` that a model expects."""

    name: str
    table: Table
    key: str
    label: str
    values: str
    shape: tuple[int, int]
    classes: tuple

    @property
    def row_bytes(self) -> int:
        """The size in bytes of a well-formed sample's values."""
        return 4 * math.prod(self.shape)

    def is_well_formed(self) -> Column:
        """Check whether a sample has the expected shape and length, and only finite values. Never returns null."""
        return (
            has_shape("shape", self.shape)
            & has_length(self.values, math.prod(self.shape))
            & all_finite(self.values)
        )

    def is_labelled(self) -> Column:
        """Check whether a sample's label exactly matches one of the classes. Never returns null."""
        return col(self.label).isNotNull() & col(self.label).isin(*self.classes)

    def code(self) -> Column:
        """Return the class index of a sample's label."""
        return encode_category(self.label, self.classes)

    def status(self) -> Column:
        """Return the name of the first validation check that a sample fails, or 'ok'."""
        return (
            when(~has_shape("shape", self.shape), "bad_shape")
            .when(~has_length(self.values, math.prod(self.shape)), "bad_length")
            .when(~all_finite(self.values), "bad_value")
            .when(~self.is_labelled(), "unlabelled")
            .otherwise("ok")
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all samples in batches small enough to fit in task memory."""
        return read_in_batches(
            spark, lambda session: self.table.read(session, data_dir), self.row_bytes
        )

    def labelled(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the labelled samples without validating their tensors."""
        return self.read(spark, data_dir).filter(self.is_labelled())

    def well_formed(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the samples that are valid for inference."""
        return self.read(spark, data_dir).filter(self.is_well_formed())

    def trainable(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the well-formed, labelled samples."""
        return self.read(spark, data_dir).filter(
            self.is_labelled() & self.is_well_formed()
        )

    def rejected(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the samples that fail validation, with the reason in ``status``."""
        return (
            self.read(spark, data_dir)
            .withColumn("status", self.status())
            .filter(col("status") != "ok")
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Ensure the samples are partitioned so that expensive transformations use all cores."""
        return spread(df, self.key)


EMOTIONS = (
    "angry",
    "calm",
    "disgust",
    "fearful",
    "happy",
    "neutral",
    "sad",
    "surprised",
)

# A clip has 132 feature rows (40 cepstral, 40 delta, 40 delta-delta, 12 chroma) by 100 frames.
CLIPS = SampleSet(
    name="emotion",
    table=Table(
        "emotion_clips",
        "clip_id bigint, speaker_id bigint, recorded_at timestamp, emotion string, "
        "shape array<int>, cells array<float>",
    ),
    key="clip_id",
    label="emotion",
    values="cells",
    shape=(132, 100),
    classes=EMOTIONS,
)

IMAGES = SampleSet(
    name="digit",
    table=Table(
        "digit_images",
        "image_id bigint, writer_id bigint, scanned_at timestamp, digit int, shape array<int>, pixels array<float>",
    ),
    key="image_id",
    label="digit",
    values="pixels",
    shape=(8, 8),
    classes=tuple(range(10)),
)

# Input image size of the digit networks.
UPSCALED_SIZE = (28, 28)


def compute_upscaled_max(images_df: DataFrame) -> float:
    """Return the maximum pixel value of well-formed images after upscaling, or 1 if it is zero or null."""
    return (
        images_df.agg(
            F.max(max_resized_pixel("pixels", IMAGES.shape, UPSCALED_SIZE))
        ).first()[0]
        or 1.0
    )


def upscale_and_normalize(
    max_value: float = 1.0, element_type: str = "float"
) -> Column:
    """Upscale a well-formed image and divide its pixels by ``max_value``."""
    return resize("pixels", IMAGES.shape, UPSCALED_SIZE, max_value, element_type)
