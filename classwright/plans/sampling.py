"""Splitting, sampling and class rebalancing for the stored tables. All sampling is deterministic across reruns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from classwright.datasets import applicants
from classwright.datasets.applicants import FEATURES, ID, LABEL, INTEGER_FEATURE_INDICES
from classwright.datasets.samples import IMAGES
from classwright.operators import selection, splits
from classwright.operators.neighbours import nearest_neighbours
from classwright.operators.oversampling import NEIGHBOURS, class_sizes, smote
from classwright.operators.scaling import FeatureScaler
from classwright.operators.splits import TEST, TRAIN, VALIDATION
from classwright.plans.tensor_preparation import DIGIT_HOLDOUTS
from classwright.session import materialize
from classwright.sources.runs import new_run

CREDIT_HOLDOUTS = {TEST: 0.2}
AUDIT_SAMPLE_SIZE = 16

# An approximate neighbour is at most twice as far away as the exact one; in practice they rarely differ.
_APPROXIMATION_TOLERANCE = 1.0


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled applications 80/20, stratified by class and with exact split sizes."""
    labelled_df = applicants.load_applications(spark, data_dir, LABEL).filter(
        applicants.is_labelled()
    )
    split = splits.stratified_split(labelled_df, [ID], LABEL, CREDIT_HOLDOUTS)
    return split.rows.select(
        ID, LABEL, split.class_size(TRAIN).alias("class_train_rows"), "split"
    )


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled images into train, validation and test sets, stratified by class and with exact sizes."""
    labelled_df = IMAGES.labelled(spark, data_dir)
    split = splits.stratified_split(labelled_df, ["image_id"], "digit", DIGIT_HOLDOUTS)
    size_columns = [
        split.class_size(split_name).alias(f"class_{split_name}_rows")
        for split_name in (TRAIN, VALIDATION, TEST)
    ]
    return split.rows.select("image_id", "digit", *size_columns, "split")


def grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled images into train/validation/test by writer. An image with no writer forms its own group."""
    labelled_df = IMAGES.labelled(spark, data_dir).select(
        "image_id", "writer_id", "digit"
    )
    group_keys = [col("writer_id").isNull(), coalesce("writer_id", "image_id")]
    return splits.grouped_split(labelled_df, group_keys, DIGIT_HOLDOUTS)


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 16 trainable images without replacement."""
    images_df = IMAGES.trainable(spark, data_dir).select("image_id", "digit", "pixels")
    return selection.sample_exact(images_df, ["image_id"], AUDIT_SAMPLE_SIZE)


def minority_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest neighbours of every minority-class application within that class."""
    return nearest_neighbours(
        _load_minority_class(spark, data_dir), ID, "features", NEIGHBOURS
    )


def minority_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`minority_knn`, shuffling only a fraction of the data that the exact search does."""
    return nearest_neighbours(
        _load_minority_class(spark, data_dir),
        ID,
        "features",
        NEIGHBOURS,
        slack=_APPROXIMATION_TOLERANCE,
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trainable applications plus enough synthetic SMOTE rows to balance the two classes."""
    balanced_df = _balance(
        materialize(applicants.load_training_applications(spark, data_dir))
    )
    return balanced_df.select(
        ID, "is_synthetic", LABEL, "neighbour_id", "fraction", "features"
    )


@dataclass(frozen=True)
class CreditDatasets:
    """Balanced training set and non-resampled test set, both standardised by ``scaling``, fitted on the training set.

    ``rows`` holds the original applications, each with its ``split``.
    """

    rows: DataFrame
    train: DataFrame
    test: DataFrame
    scaling: FeatureScaler

    @classmethod
    def prepare(cls, spark: SparkSession, data_dir: str) -> CreditDatasets:
        """Build the datasets from the trainable applications, holding out 20% for testing."""
        trainable_df = materialize(
            applicants.load_training_applications(spark, data_dir)
        )
        return cls.of(
            splits.stratified_split(trainable_df, [ID], LABEL, CREDIT_HOLDOUTS).rows
        )

    @classmethod
    def of(cls, df: DataFrame) -> CreditDatasets:
        """Balance and standardise applications that already have a ``split`` column."""
        train_df = materialize(_balance(df.filter(col("split") == TRAIN)))
        scaler = FeatureScaler.fit(train_df, FEATURES)
        return cls(
            df,
            scaler.apply(train_df),
            scaler.apply(df.filter(col("split") == TEST)),
            scaler,
        )


def credit_training_set_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the trainable applications, balance the training set, and standardise both splits.

    Writes ``sets``, partitioned by split, and ``scaling``. Synthetic rows have a null application ID.
    """
    datasets = CreditDatasets.prepare(spark, data_dir)
    train_df = datasets.train.withColumns(
        {ID: when(~col("is_synthetic"), col(ID)), "split": lit(TRAIN)}
    )
    columns = [ID, "is_synthetic", LABEL, "split", "features"]
    combined_df = train_df.select(*columns).union(
        datasets.test.withColumn("is_synthetic", lit(False)).select(*columns)
    )
    with new_run(spark, "credit_training_set_build", output_dir) as run:
        run.write(scaling=datasets.scaling.to_frame(spark))
        return run.store("sets", combined_df, ["split"])


def _balance(df: DataFrame) -> DataFrame:
    return smote(df, ID, LABEL, whole_positions=INTEGER_FEATURE_INDICES)


def _load_minority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    trainable_df = materialize(applicants.load_training_applications(spark, data_dir))
    class_counts = class_sizes(trainable_df, LABEL)
    return trainable_df.filter(
        col(LABEL) == min((0, 1), key=lambda label: class_counts.get(label, 0))
    )
