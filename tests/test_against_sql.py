"""Test that every query expressible in SQL matches DuckDB's rows and types on typical, edge-case and empty tables."""

import pytest

from classwright.plans import (
    credit_evaluation,
    credit_evaluation_sql,
    credit_features,
    credit_features_sql,
    credit_scoring,
    credit_scoring_sql,
    ingest,
    ingest_sql,
    precedents,
    precedents_sql,
    sampling,
    sampling_sql,
    scorecard,
    scorecard_sql,
    tensor_preparation,
    tensor_preparation_sql,
    training_logs,
    training_logs_sql,
)
from classwright.streaming import (
    credit_streams,
    credit_streams_sql,
    network_streams,
    network_streams_sql,
)
from tests.helpers import assert_same_rows, run_sql

REFERENCE_SQL_BY_QUERY = {
    ingest.applicant_csv_ingest: ingest_sql.TYPED_LINES,
    ingest.applicant_upsert: ingest_sql.MERGED_APPLICATIONS,
    ingest.applicant_csv_export: ingest_sql.EXPORTED_APPLICATIONS,
    ingest.applicant_validation: ingest_sql.COLUMN_VALIDITY,
    ingest.tensor_ingest: ingest_sql.SAMPLE_STATUSES,
    credit_features.ratio_features: credit_features_sql.AFFORDABILITY_RATIOS,
    credit_features.ordinal_encode: credit_features_sql.ORDINAL_CODES,
    credit_features.max_normalize: credit_features_sql.MAX_NORMALISED_FEATURES,
    credit_features.credit_feature_matrix: credit_features_sql.FEATURE_MATRIX,
    credit_features.standard_scale: credit_features_sql.STANDARDISED_FEATURES,
    scorecard.credit_scorecard: scorecard_sql.SCORECARD_VALUES,
    scorecard.median_logistic: scorecard_sql.MEDIAN_CENTERED_PROBABILITIES,
    scorecard.scorecard_separation: scorecard_sql.METRICS_BY_EDUCATION,
    tensor_preparation.emotion_label_encode: tensor_preparation_sql.LEARNED_EMOTION_CODES,
    tensor_preparation.emotion_transpose: tensor_preparation_sql.TRANSPOSED_CLIPS,
    tensor_preparation.image_resize: tensor_preparation_sql.UPSCALED_IMAGES,
    tensor_preparation.image_normalize: tensor_preparation_sql.NORMALISED_IMAGES,
    sampling.minority_knn: sampling_sql.MINORITY_NEIGHBOURS,
    precedents.nearest_decided_applications: precedents_sql.NEAREST_LABELLED_APPLICATIONS,
    credit_evaluation.binary_metrics: credit_evaluation_sql.BINARY_METRICS,
    credit_evaluation.roc_auc: credit_evaluation_sql.ROC_AUC,
    credit_evaluation.roc_curve: credit_evaluation_sql.ROC_CURVES,
    credit_evaluation.lender_roc_auc: credit_evaluation_sql.ROC_AUC_BY_LENDER,
    credit_evaluation.credit_evaluation_report: credit_evaluation_sql.ROUNDED_METRICS_WITH_BEST_MODEL,
    training_logs.early_stopping: training_logs_sql.EARLY_STOPPING_DECISIONS,
    training_logs.reduce_lr_on_plateau: training_logs_sql.PLATEAU_LEARNING_RATES,
    training_logs.training_curves: training_logs_sql.LEARNING_CURVES,
    training_logs.best_val_accuracy: training_logs_sql.BEST_VALIDATION_ACCURACIES,
    credit_scoring.linear_batch_score: credit_scoring_sql.LINEAR_SCORES,
    credit_scoring.tree_batch_score: credit_scoring_sql.TREE_SCORES,
    credit_scoring.credit_impute_and_score: credit_scoring_sql.SCORES_AFTER_IMPUTATION,
    credit_scoring.tree_feature_importance: credit_scoring_sql.SPLIT_GAINS,
    credit_scoring.saved_model_comparison: credit_scoring_sql.SAVED_MODEL_METRICS,
    credit_streams.stream_applicant_ingest: credit_streams_sql.CURRENT_FORMS,
    credit_streams.stream_credit_scoring: credit_streams_sql.CREDIT_DECISIONS,
    credit_streams.stream_class_balance: credit_streams_sql.DAILY_CLASS_DISTRIBUTION,
    credit_streams.stream_binary_metrics: credit_streams_sql.DAILY_BINARY_METRICS,
    network_streams.stream_early_stopping: network_streams_sql.CURRENT_STOPPING_DECISIONS,
}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        query(spark, data_dir).toArrow(),
        run_sql(data_dir, REFERENCE_SQL_BY_QUERY[query]),
    )
