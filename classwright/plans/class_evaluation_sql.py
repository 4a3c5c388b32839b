"""DuckDB reference queries for :mod:`classwright.plans.class_evaluation`."""

from classwright.plans.common_sql import CLIPS, EMOTIONS, IMAGES, is_finite_list_sql
from classwright.plans.credit_evaluation_sql import MODEL_EVALUATIONS

_ARGMAX_CLASS = "list_position(probabilities, list_max(probabilities)) - 1"

_DIGIT_PREDICTIONS = f"""(
    SELECT prediction_id, model_id, image_id, writer_id, label, {_ARGMAX_CLASS} AS prediction,
        CASE WHEN is_well_formed THEN pixels END AS pixels
    FROM (SELECT DISTINCT * FROM digit_predictions) JOIN {IMAGES} USING (image_id)
    WHERE label IS NOT NULL AND {is_finite_list_sql("probabilities", 10)}
)"""

_EMOTION_PREDICTIONS = f"""(
    SELECT model_id, label, {_ARGMAX_CLASS} AS prediction
    FROM (SELECT DISTINCT * FROM emotion_predictions) JOIN {CLIPS} USING (clip_id)
    WHERE label IS NOT NULL AND {is_finite_list_sql("probabilities", 8)}
)"""


def _classes(predictions: str) -> str:
    return f"(SELECT DISTINCT model_id, unnest([label, prediction]) AS class FROM {predictions})"


def _class_metrics_sql(predictions: str) -> str:
    return f"""(
    SELECT model_id, class,
        count(*) FILTER (label = class) AS support,
        count(*) FILTER (prediction = class) AS predicted,
        count(*) FILTER (label = class AND prediction = class) AS correct,
        coalesce(correct / nullif(predicted, 0), 0) AS "precision",
        coalesce(correct / nullif(support, 0), 0) AS recall,
        2 * correct / (support + predicted) AS f1
    FROM {_classes(predictions)} JOIN {predictions} USING (model_id) GROUP BY model_id, class
)"""


def _model_metrics_sql(predictions: str) -> str:
    return f"""(
    SELECT model_id, sum(support)::BIGINT AS n, sum(correct) / n AS accuracy, sum(f1 * support) / n AS weighted_f1
    FROM {_class_metrics_sql(predictions)} GROUP BY model_id
)"""


def _classification_report_sql(predictions: str, label_expr: str) -> str:
    return f"""
WITH classes AS {_class_metrics_sql(predictions)}
SELECT model_id, {label_expr} AS label, "precision", recall, f1, support FROM classes
UNION ALL SELECT model_id, 'accuracy', accuracy, accuracy, accuracy, n FROM {_model_metrics_sql(predictions)}
UNION ALL SELECT model_id, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
    FROM classes GROUP BY model_id
UNION ALL SELECT model_id, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT FROM classes GROUP BY model_id
"""


MOST_PROBABLE_EMOTIONS = f"""
SELECT prediction_id, model_id, clip_id,
    CASE WHEN is_intact THEN {_ARGMAX_CLASS} END AS prediction,
    {EMOTIONS}[prediction + 1] AS predicted_emotion,
    CASE WHEN is_intact THEN list_max(probabilities)::DOUBLE END AS confidence
FROM (SELECT DISTINCT *, {is_finite_list_sql("probabilities", 8)} AS is_intact FROM emotion_predictions)
"""

ALIGNED_DIGIT_PREDICTIONS = f"""
SELECT prediction_id, model_id, image_id, writer_id, label AS digit, prediction,
    label = prediction AS is_correct, pixels
FROM {_DIGIT_PREDICTIONS}
"""

DIGIT_CONFUSIONS = f"""
SELECT model_id, label AS digit, prediction, count(prediction_id) AS n
FROM (
    SELECT model_id, a.class AS label, b.class AS prediction
    FROM {_classes(_DIGIT_PREDICTIONS)} a JOIN {_classes(_DIGIT_PREDICTIONS)} b USING (model_id)
) LEFT JOIN {_DIGIT_PREDICTIONS} USING (model_id, label, prediction)
GROUP BY ALL
"""

ACCURACY_BY_DIGIT = f"""
SELECT model_id, label AS digit, count(*) AS n, count(*) FILTER (label = prediction) AS n_correct,
    n_correct / n AS class_accuracy
FROM {_DIGIT_PREDICTIONS} GROUP BY model_id, label
"""

EMOTION_REPORTS = _classification_report_sql(
    _EMOTION_PREDICTIONS, f"{EMOTIONS}[class + 1]"
)

DIGIT_REPORTS = _classification_report_sql(_DIGIT_PREDICTIONS, "class::VARCHAR")

FIRST_MISCLASSIFIED_DIGITS = f"""
SELECT model_id, (row_number() OVER (PARTITION BY model_id ORDER BY image_id, prediction_id))::INT AS place,
    prediction_id, image_id, label AS digit, prediction, pixels
FROM {_DIGIT_PREDICTIONS} WHERE label <> prediction QUALIFY place <= 20
"""

EMOTION_MODEL_METRICS = f"""
SELECT model_id, experiment, model_name, n, accuracy, weighted_f1
FROM {_model_metrics_sql(_EMOTION_PREDICTIONS)} JOIN model_catalog USING (model_id)
"""

BEST_MODEL_ACCURACY_BY_DIGIT = f"""
SELECT experiment, digit, model_id, model_name, model_accuracy, n, n_correct, class_accuracy
FROM (
    SELECT experiment, model_id, model_name, accuracy AS model_accuracy
    FROM {_model_metrics_sql(_DIGIT_PREDICTIONS)} JOIN model_catalog USING (model_id)
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY accuracy DESC, model_no, model_id) = 1
) JOIN ({ACCURACY_BY_DIGIT}) USING (model_id)
"""

RANKED_MODEL_METRICS = f"""
WITH measured AS (
    SELECT model_id, 'credit' AS task, unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc']) AS metric,
        unnest([accuracy, "precision", recall, f1, roc_auc]) AS value FROM {MODEL_EVALUATIONS}
    UNION ALL SELECT model_id, 'digit', unnest(['accuracy', 'weighted_f1']), unnest([accuracy, weighted_f1])
        FROM {_model_metrics_sql(_DIGIT_PREDICTIONS)}
    UNION ALL SELECT model_id, 'emotion', unnest(['accuracy', 'weighted_f1']), unnest([accuracy, weighted_f1])
        FROM {_model_metrics_sql(_EMOTION_PREDICTIONS)}
), catalogued AS (
    SELECT model_id, metric, task, experiment, model_name, value
    FROM measured JOIN model_catalog USING (model_id, task) WHERE value IS NOT NULL
)
SELECT *, (
    SELECT 1 + count(*) FROM catalogued rival
    WHERE rival.experiment = own.experiment AND rival.metric = own.metric AND rival.value - own.value > 1e-12
)::INT AS place
FROM catalogued own
"""
