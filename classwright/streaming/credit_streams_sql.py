"""DuckDB reference queries for the final tables of :mod:`classwright.streaming.credit_streams`."""

from classwright.plans.common_sql import (
    APPLICATIONS,
    VALID_CREDIT_PREDICTIONS,
    binary_evaluation_sql,
)
from classwright.plans.credit_scoring_sql import TREE_SCORES
from classwright.plans.ingest_sql import LATEST_VALID_LINES

CURRENT_FORMS = LATEST_VALID_LINES

CREDIT_DECISIONS = f"""
SELECT application_id, score,
    CASE prediction WHEN 1 THEN 'creditworthy' WHEN 0 THEN 'not_creditworthy' ELSE 'incomplete' END AS decision
FROM {APPLICATIONS}
LEFT JOIN (SELECT * FROM ({TREE_SCORES}) WHERE model_name = 'newton_boosting') USING (application_id)
"""

DAILY_CLASS_DISTRIBUTION = f"""
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS day, count(*) AS n,
    count(*) FILTER (creditworthy = 1) AS n_creditworthy,
    count(*) FILTER (creditworthy = 0) AS n_not_creditworthy,
    count(*) FILTER (NOT is_labelled) AS n_unlabelled,
    avg(creditworthy) FILTER (is_labelled) AS creditworthy_share
FROM {APPLICATIONS} GROUP BY 1
"""

_DATED_PREDICTIONS = f"(SELECT *, make_timestamp(epoch_us(scored_at))::DATE AS day FROM {VALID_CREDIT_PREDICTIONS})"

DAILY_BINARY_METRICS = f"""
SELECT model_id, day, tp, fp, fn, tn, accuracy, "precision", recall, f1
FROM {binary_evaluation_sql(_DATED_PREDICTIONS, "model_id, day")}
"""
