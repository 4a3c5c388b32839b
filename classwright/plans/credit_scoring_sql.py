"""DuckDB reference queries for :mod:`classwright.plans.credit_scoring`."""

from classwright.plans.common_sql import (
    APPLICATIONS,
    FEATURE_NAMES,
    binary_evaluation_sql,
)

_FEATURE_VALUES = f"""(
    SELECT application_id, unnest({FEATURE_NAMES}) AS feature, unnest(features) AS x
    FROM {APPLICATIONS} WHERE is_complete
)"""

LINEAR_SCORES = f"""
SELECT application_id, margin, 1 / (1 + exp(-margin)) AS score, (margin > 0)::INT AS prediction
FROM {APPLICATIONS} LEFT JOIN (
    SELECT application_id,
        (SELECT weight FROM linear_terms WHERE feature = 'intercept') + sum(weight * (x - center) / spread) AS margin
    FROM {_FEATURE_VALUES} JOIN linear_terms USING (feature) GROUP BY application_id
) USING (application_id)
"""


def _node_visits_sql(feature_values_sql: str) -> str:
    """Build a subquery listing the tree nodes visited by each application in ``feature_values_sql``."""
    return f"""(
    WITH RECURSIVE cells AS MATERIALIZED {feature_values_sql},
    visits AS (
        SELECT application_id, root.model_name, root.tree_no, 1 AS node_no
        FROM (
            SELECT application_id, unnest((SELECT list(tree_nodes) FROM tree_nodes WHERE node_no = 1)) AS root
            FROM (SELECT DISTINCT application_id FROM cells)
        )
        UNION ALL
        SELECT application_id, model_name, tree_no, 2 * node_no + (x > threshold)::INT
        FROM visits JOIN tree_nodes USING (model_name, tree_no, node_no) JOIN cells USING (application_id, feature)
    )
    SELECT * FROM visits
)"""


_NODE_VISITS = _node_visits_sql(_FEATURE_VALUES)

SCORES_AFTER_IMPUTATION = f"""
WITH given AS (
    SELECT application_id, is_labelled, generate_subscripts(features, 1) AS position,
        unnest({FEATURE_NAMES}) AS feature, unnest([if(isfinite(x), x, NULL) FOR x IN features]) AS known
    FROM {APPLICATIONS}
), filled AS MATERIALIZED (
    SELECT *, coalesce(known, median(known) FILTER (is_labelled) OVER (PARTITION BY feature), 0) AS x FROM given
), scores AS (
    SELECT application_id, 1 / (1 + exp(-sum(node_value))) AS score
    FROM {_node_visits_sql("(FROM filled)")} JOIN tree_nodes USING (model_name, tree_no, node_no)
    WHERE feature IS NULL AND model_name = 'newton_boosting' GROUP BY application_id
)
SELECT application_id, list(x ORDER BY position) AS features,
    coalesce(list(feature ORDER BY position) FILTER (known IS NULL), []) AS imputed,
    score, (score > 0.5)::INT AS prediction
FROM filled JOIN scores USING (application_id) GROUP BY application_id, score
"""

TREE_SCORES = f"""
SELECT application_id, model_name,
    if(model_name IN ('decision_tree', 'random_forest'), avg(node_value), 1 / (1 + exp(-sum(node_value)))) AS score,
    (score > 0.5)::INT AS prediction
FROM {_NODE_VISITS} JOIN tree_nodes USING (model_name, tree_no, node_no)
WHERE feature IS NULL GROUP BY application_id, model_name
"""

SPLIT_GAINS = f"""
WITH splits AS (
    SELECT model_name, tree_no, node_no // 2 AS node_no,
        count(*) FILTER (node_no % 2 = 0) AS a, avg(creditworthy) FILTER (node_no % 2 = 0) AS p,
        count(*) FILTER (node_no % 2 = 1) AS b, avg(creditworthy) FILTER (node_no % 2 = 1) AS q
    FROM {_NODE_VISITS} JOIN {APPLICATIONS} USING (application_id) WHERE is_labelled GROUP BY 1, 2, 3
), gains AS (
    SELECT model_name, feature, count(*) AS n_splits, coalesce(sum(2 * a * b / (a + b) * (p - q) ^ 2), 0) AS gain
    FROM tree_nodes LEFT JOIN splits USING (model_name, tree_no, node_no) WHERE feature IS NOT NULL GROUP BY ALL
)
SELECT *, coalesce(gain / nullif(sum(gain) OVER (PARTITION BY model_name), 0), 0) AS importance FROM gains
"""

_PREDICTIONS = f"""(
    SELECT model_name, creditworthy AS label, score, (score > 0.5)::INT AS prediction
    FROM (
        SELECT application_id, model_name, score FROM ({TREE_SCORES})
        UNION ALL SELECT application_id, 'logistic_regression', score FROM ({LINEAR_SCORES})
    ) JOIN {APPLICATIONS} USING (application_id)
    WHERE is_labelled AND is_complete
)"""

SAVED_MODEL_METRICS = f"""
SELECT model_name, n, accuracy, "precision", recall, f1, roc_auc,
    roc_auc IS NOT NULL AND 1 = row_number() OVER (ORDER BY round(roc_auc, 4) DESC NULLS LAST, list_position(
        ['logistic_regression', 'decision_tree', 'random_forest', 'newton_boosting', 'gradient_boosting'], model_name
    )) AS is_best
FROM {binary_evaluation_sql(_PREDICTIONS, "model_name")}
"""
