"""Training jobs for the creditworthiness models."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from classwright.datasets import applicants
from classwright.datasets.applicants import FEATURES, ID, LABEL
from classwright.functions.scalars import predicted_class
from classwright.models.base import Learner, TrainingRows, top_features
from classwright.models.boosting import Boosting
from classwright.models.forest import Forest
from classwright.models.kernel import SupportVectorMachine
from classwright.models.linear import INTERCEPT, LogisticModel, LogisticLearner
from classwright.models.packaged import PackagedClassifier
from classwright.operators import binary
from classwright.operators.splits import TEST, TRAIN, stratified_split
from classwright.plans.sampling import CREDIT_HOLDOUTS, CreditDatasets
from classwright.session import create_local_df, materialize
from classwright.sources.runs import new_run

# Candidate credit models. Their order breaks ties during model selection.
CREDIT_MODELS: dict[str, Learner] = {
    "logistic_regression": LogisticLearner(penalty=1.0, max_iterations=1_000),
    "decision_tree": Forest.single_tree(depth=8),
    "random_forest": Forest(trees=200, depth=10, features_per_split=4),
    "newton_boosting": Boosting(
        trees=200, depth=6, learning_rate=0.05, second_order=True, leaf_penalty=1.0
    ),
    "gradient_boosting": Boosting(
        trees=150, depth=5, learning_rate=0.05, second_order=False, leaf_penalty=0.0
    ),
}
NUM_TOP_FEATURES = 15


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regularised logistic regression model; see :func:`train_and_score`."""
    return train_and_score(spark, data_dir, CREDIT_MODELS["logistic_regression"])


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree of depth 8 using Gini impurity; see :func:`train_and_score`."""
    return train_and_score(spark, data_dir, CREDIT_MODELS["decision_tree"])


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest of 200 trees of depth 10; see :func:`train_and_score`."""
    return train_and_score(spark, data_dir, CREDIT_MODELS["random_forest"])


def newton_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 200 second-order boosted trees of depth 6; see :func:`train_and_score`."""
    return train_and_score(spark, data_dir, CREDIT_MODELS["newton_boosting"])


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 150 gradient-boosted trees of depth 5; see :func:`train_and_score`."""
    return train_and_score(spark, data_dir, CREDIT_MODELS["gradient_boosting"])


def train_and_score(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    """Split the trainable applications 80/20, fit a model on the training split, and score both splits."""
    trainable_df = materialize(applicants.load_training_applications(spark, data_dir))
    split_df = stratified_split(trainable_df, [ID], LABEL, CREDIT_HOLDOUTS).rows
    model = learner.fit(
        TrainingRows.of(split_df.filter(col("split") == TRAIN), LABEL, FEATURES)
    )
    return model.score(split_df).select(
        ID, LABEL, "split", "score", predicted_class("score").alias("prediction")
    )


def support_vector_machine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a kernel SVM on the balanced, standardised training set and compute each trainable application's margin.

    ``test_roc_auc`` is the ROC AUC on the 20% test split. Writes ``model`` and ``margins``.
    """
    datasets = CreditDatasets.prepare(spark, data_dir)
    model = SupportVectorMachine().fit(TrainingRows.of(datasets.train, LABEL, FEATURES))
    with new_run(spark, "support_vector_machine", output_dir) as run:
        PackagedClassifier("support_vector_machine", model, datasets.scaling).save(
            spark, run.path("model")
        )
        margins_df = datasets.scaling.apply(datasets.rows).select(
            ID, LABEL, "split", model.margin().alias("margin")
        )
        margins_df = run.store(
            "margins",
            margins_df.withColumn("prediction", predicted_class("margin", threshold=0)),
        )
    test_df = margins_df.filter(col("split") == TEST).select(
        col(LABEL).alias("label"), col("margin").alias("score")
    )
    roc_auc = binary.evaluate_scores(binary.count_by_score(test_df)).first().roc_auc
    return margins_df.withColumn("test_roc_auc", lit(roc_auc).cast("double"))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficient and odds ratio of each standardised feature, fitted on all trainable applications."""
    training_rows = _load_training_rows(spark, data_dir)
    coefficient_rows = []
    if training_rows.has_both_classes:
        model = LogisticLearner().fit(training_rows)
        term_weights = zip(
            [*FEATURES, INTERCEPT], [*model.weights, model.intercept], strict=True
        )
        coefficient_rows = [
            (term, training_rows.count, weight, math.exp(weight))
            for term, weight in term_weights
        ]
    return create_local_df(
        spark,
        coefficient_rows,
        "term string, n bigint, weight double, odds_ratio double",
    )


def trained_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features by importance in a random forest trained on all trainable applications."""
    forest = CREDIT_MODELS["random_forest"].fit(_load_training_rows(spark, data_dir))
    return top_features(spark, forest.importances(), NUM_TOP_FEATURES)


def boosted_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features by average split gain in second-order boosting on all trainable applications."""
    model = CREDIT_MODELS["newton_boosting"].fit(_load_training_rows(spark, data_dir))
    return top_features(spark, model.importances(), NUM_TOP_FEATURES)


def model_save_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the logistic model, save it with its scaler as ``model``, reload it, and score complete, unlabelled rows."""
    fitted_model = LogisticLearner().fit(_load_training_rows(spark, data_dir))
    with new_run(spark, "model_save_and_score", output_dir) as run:
        fitted_model.save(spark, run.path("model"))
    loaded_model = LogisticModel.load(spark, run.path("model"), FEATURES)
    unlabelled_df = applicants.load_complete_applications(spark, data_dir).filter(
        ~applicants.is_labelled()
    )
    scored_df = loaded_model.score(
        fitted_model.score(unlabelled_df).withColumnRenamed(
            "score", "score_before_save"
        )
    )
    return scored_df.select(
        ID, "score", "score_before_save", predicted_class("score").alias("prediction")
    )


def _load_training_rows(spark: SparkSession, data_dir: str) -> TrainingRows:
    return TrainingRows.of(
        applicants.load_training_applications(spark, data_dir), LABEL, FEATURES
    )
