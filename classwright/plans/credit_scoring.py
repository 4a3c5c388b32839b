"""Batch scoring of the current applications with the saved credit models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, lit, when

from classwright.datasets import applicants
from classwright.datasets.applicants import APPLICANTS, FEATURES, ID, LABEL
from classwright.datasets.saved_models import (
    AVERAGED_MODELS,
    TREE_NODES,
    load_linear_model,
)
from classwright.functions.scalars import encode_category, predicted_class, sigmoid
from classwright.models.trees import (
    in_portions,
    score_with_trees,
    split_gains,
    sum_leaf_values,
)
from classwright.operators import binary
from classwright.operators.imputation import MedianImputer
from classwright.operators.selection import flag_best_per_group
from classwright.plans.credit_training import CREDIT_MODELS
from classwright.session import materialize, spread
from classwright.sources.runs import new_run


def linear_batch_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every application with the saved logistic model and write ``scores``. Incomplete rows get a null score."""
    margin = when(col("is_complete"), load_linear_model(spark, data_dir).margin())
    encoded_df = applicants.encode_applications(
        APPLICANTS.read(spark, data_dir), applicants.is_complete().alias("is_complete")
    )
    margins_df = applicants.with_features(encoded_df.distinct()).select(
        ID, margin.alias("margin")
    )
    scores_df = margins_df.withColumns(
        {
            "score": sigmoid("margin"),
            "prediction": predicted_class("margin", threshold=0),
        }
    )
    with new_run(spark, "linear_batch_score", output_dir) as run:
        return run.store("scores", scores_df)


def tree_batch_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every complete application with each saved tree model and write ``scores``."""
    complete_df = spread(applicants.load_complete_applications(spark, data_dir), ID)
    scores_df = score_with_trees(
        complete_df, [ID], TREE_NODES.read(spark, data_dir), FEATURES, AVERAGED_MODELS
    )
    with new_run(spark, "tree_batch_score", output_dir) as run:
        return run.store(
            "scores", scores_df.withColumn("prediction", predicted_class("score"))
        )


def credit_impute_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every application, including incomplete ones, with the saved second-order boosted model.

    Missing features are imputed with their median over the labelled applications; ratios are not recomputed. Writes
    ``scores`` and ``fill_values``, which :meth:`MedianImputer.from_frame` can load to impute future applications.
    """
    applications_df = applicants.with_features(
        applicants.encode_applications(APPLICANTS.read(spark, data_dir)).distinct()
    )
    features_df = materialize(applications_df.select(ID, LABEL, "features"))
    imputer = MedianImputer.fit(features_df.filter(applicants.is_labelled()), FEATURES)
    nodes_df = TREE_NODES.read(spark, data_dir).filter(
        col("model_name") == "newton_boosting"
    )
    score = sigmoid(sum_leaf_values(in_portions(nodes_df, FEATURES))).alias("score")
    scores_df = imputer.apply(spread(features_df, ID)).select(
        ID, "features", "imputed", score
    )
    with new_run(spark, "credit_impute_and_score", output_dir) as run:
        run.write(fill_values=imputer.to_frame(spark))
        return run.store(
            "scores", scores_df.withColumn("prediction", predicted_class("score"))
        )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the split gain per feature for each saved tree model, measured on the trainable applications."""
    return split_gains(
        _load_labelled_rows(spark, data_dir), TREE_NODES.read(spark, data_dir), FEATURES
    )


def saved_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five saved models on all trainable applications and flag the best ROC AUC, rounded to 4 decimals."""
    labelled_df = materialize(_load_labelled_rows(spark, data_dir))
    linear_df = (
        load_linear_model(spark, data_dir)
        .score(labelled_df)
        .withColumn("model_name", lit("logistic_regression"))
    )
    tree_df = score_with_trees(
        labelled_df,
        [ID, "label"],
        TREE_NODES.read(spark, data_dir),
        FEATURES,
        AVERAGED_MODELS,
    )
    score_counts_df = binary.count_by_score(
        tree_df.union(linear_df.select(*tree_df.columns)), ["model_name"]
    )
    metrics_df = binary.evaluate_scores(score_counts_df).withColumns(
        {
            "rounded_auc": bround("roc_auc", 4),
            "model_no": encode_category("model_name", CREDIT_MODELS),
        }
    )
    flagged_df = flag_best_per_group(
        metrics_df, [], "rounded_auc", ["model_no", "model_name"]
    )
    return flagged_df.select("model_name", "n", *binary.METRICS, "is_best")


def _load_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        applicants.load_training_applications(spark, data_dir), ID
    ).withColumnRenamed(LABEL, "label")
