"""DuckDB reference queries for the expected results of :mod:`classwright.plans.scorecard`."""

from classwright.plans.common_sql import APPLICATIONS, binary_evaluation_sql

_SCORED = f"""(
    SELECT *, CASE WHEN isfinite(raw) THEN trunc(least(greatest(raw * 2 + 500, 300), 850))::BIGINT END AS score
    FROM (
        SELECT *,
            income / nullif(max(income) OVER (), 0) * 300 + employment_years / 45 * 100
            + savings / nullif(max(savings) OVER (), 0) * 150 - total_debt / nullif(max(total_debt) OVER (), 0) * 200
            - num_late_payments * 25 - num_defaults * 80 - credit_utilisation * 120 + num_credit_lines / 14 * 50 AS raw
        FROM {APPLICATIONS}
    )
)"""

SCORECARD_VALUES = f"SELECT application_id, score AS scorecard FROM {_SCORED}"

MEDIAN_CENTERED_PROBABILITIES = f"""
SELECT application_id, credit_score, median_score, 1 / (1 + exp(-(credit_score - median_score) / 40)) AS probability
FROM (SELECT *, median(credit_score) OVER () AS median_score FROM {APPLICATIONS})
"""

_PREDICTIONS = f"""(
    SELECT if(education_num IS NULL, 'other', education) AS education_level,
        creditworthy AS label, score, (score > median(score) OVER ())::INT AS prediction
    FROM {_SCORED} WHERE is_labelled AND score IS NOT NULL
)"""

METRICS_BY_EDUCATION = f"""
SELECT education_level, n, accuracy, "precision", recall, f1, roc_auc
FROM {binary_evaluation_sql(_PREDICTIONS, "education_level")}
"""
