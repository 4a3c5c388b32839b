"""DuckDB reference queries for :mod:`classwright.plans.credit_evaluation`."""

from classwright.plans.common_sql import VALID_CREDIT_PREDICTIONS, binary_evaluation_sql

MODEL_EVALUATIONS = binary_evaluation_sql(VALID_CREDIT_PREDICTIONS, "model_id")

BINARY_METRICS = f'SELECT model_id, tp, fp, fn, tn, accuracy, "precision", recall, f1 FROM {MODEL_EVALUATIONS}'

ROC_AUC = f"SELECT model_id, positives, negatives, roc_auc FROM {MODEL_EVALUATIONS}"

ROC_CURVES = f"""
WITH steps AS (
    SELECT model_id, score, count(*) FILTER (label = 0) AS bad, count(*) FILTER (label = 1) AS good
    FROM {VALID_CREDIT_PREDICTIONS} GROUP BY ALL
), points AS (
    SELECT model_id, sum(bad) OVER falling AS fp, sum(good) OVER falling AS tp, score FROM steps
    WINDOW falling AS (PARTITION BY model_id ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1 OR [bad, good] IS DISTINCT FROM lead([bad, good]) OVER falling
    UNION ALL SELECT DISTINCT model_id, 0, 0, NULL FROM steps
)
SELECT model_id, fp::BIGINT AS false_positives, tp::BIGINT AS true_positives, score AS threshold,
    fp / nullif(max(fp) OVER model, 0) AS fpr, tp / nullif(max(tp) OVER model, 0) AS tpr
FROM points WINDOW model AS (PARTITION BY model_id)
"""

ROC_AUC_BY_LENDER = f"""
SELECT model_id, lender_id, own.n, own.positives, own.accuracy, own.roc_auc, overall.roc_auc AS model_roc_auc
FROM {binary_evaluation_sql(VALID_CREDIT_PREDICTIONS, "model_id, lender_id")} own
JOIN {MODEL_EVALUATIONS} overall USING (model_id)
"""

ROUNDED_METRICS_WITH_BEST_MODEL = f"""
SELECT model_id, experiment, model_name, n,
    round_even(COLUMNS(['accuracy', 'precision', 'recall', 'f1', 'roc_auc'])::DECIMAL(18, 15), 4)::DOUBLE,
    roc_auc IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY experiment ORDER BY round(roc_auc, 4) DESC NULLS LAST, model_no, model_id
    ) AS is_best
FROM {MODEL_EVALUATIONS} JOIN model_catalog USING (model_id)
"""
