"""DuckDB subqueries shared by the ``*_sql`` modules.

These queries favour readability over performance and share no code with the Spark plans.
They expect each stored table to be registered as a view of the same name.
"""

NUMERIC_COLUMNS = """age, income, employment_years, num_credit_lines, credit_utilisation, num_late_payments, num_defaults,
    total_debt, monthly_expenses, savings, loan_amount, loan_duration_months, credit_score"""
RATIO_COLUMNS = "debt_to_income, expense_to_income, savings_to_debt, loan_to_income, monthly_loan_payment"
ENCODED_COLUMNS = "education_num, employment_num, marital_num"
FEATURE_COLUMNS = f"{NUMERIC_COLUMNS}, {RATIO_COLUMNS}, {ENCODED_COLUMNS}"
FORM_COLUMNS = (
    f"{NUMERIC_COLUMNS}, education, employment_status, marital_status, creditworthy"
)

FEATURE_NAMES = FEATURE_COLUMNS.replace(",", " ").split()
FORM_COLUMN_NAMES = FORM_COLUMNS.replace(",", " ").split()

EDUCATION_LEVELS = "['None', 'High School', 'Bachelor''s', 'Master''s', 'PhD']"
EMPLOYMENT_STATUSES = "['Unemployed', 'Retired', 'Employed', 'Self-Employed']"
MARITAL_STATUSES = "['Single', 'Divorced', 'Widowed', 'Married']"
EMOTIONS = (
    "['angry', 'calm', 'disgust', 'fearful', 'happy', 'neutral', 'sad', 'surprised']"
)


def is_finite_list_sql(list_expr: str, length: int | str) -> str:
    """Return a null-safe SQL predicate that checks the list has exactly ``length`` elements, all finite."""
    return f"coalesce(len({list_expr}) = {length} AND len(list_filter({list_expr}, lambda v: isfinite(v))) = {length}, false)"


APPLICATIONS = f"""(
    SELECT *,
        total_debt / nullif(income::DOUBLE + 1, 0) AS debt_to_income,
        monthly_expenses / nullif(income::DOUBLE / 12 + 1, 0) AS expense_to_income,
        savings / nullif(total_debt::DOUBLE + 1, 0) AS savings_to_debt,
        loan_amount / nullif(income::DOUBLE + 1, 0) AS loan_to_income,
        loan_amount / nullif(loan_duration_months::DOUBLE, 0) AS monthly_loan_payment,
        list_position({EDUCATION_LEVELS}, education) - 1 AS education_num,
        list_position({EMPLOYMENT_STATUSES}, employment_status) - 1 AS employment_num,
        list_position({MARITAL_STATUSES}, marital_status) - 1 AS marital_num,
        [{FEATURE_COLUMNS}]::DOUBLE[] AS features,
        coalesce(isfinite({" + ".join(f"{name}::DOUBLE" for name in FEATURE_NAMES)}), false) AS is_complete,
        coalesce(creditworthy IN (0, 1), false) AS is_labelled
    FROM (SELECT DISTINCT * FROM applicants)
)"""

CLIPS = f"""(
    SELECT *,
        list_position({EMOTIONS}, emotion) - 1 AS label,
        shape IS NOT DISTINCT FROM [132, 100] AND {is_finite_list_sql("cells", 13200)} AS is_well_formed
    FROM emotion_clips
)"""

IMAGES = f"""(
    SELECT *,
        CASE WHEN digit BETWEEN 0 AND 9 THEN digit END AS label,
        shape IS NOT DISTINCT FROM [8, 8] AND {is_finite_list_sql("pixels", 64)} AS is_well_formed
    FROM digit_images
)"""

VALID_CREDIT_PREDICTIONS = f"""(
    SELECT p.*, lender_id, creditworthy AS label, (score > 0.5)::INT AS prediction
    FROM (SELECT DISTINCT * FROM credit_predictions) p JOIN {APPLICATIONS} USING (application_id)
    WHERE isfinite(score) AND is_labelled
)"""


def binary_evaluation_sql(predictions: str, by: str) -> str:
    """Return a subquery computing binary metrics from label, prediction and score. ROC AUC uses the rank-sum formula."""
    return f"""(
    SELECT {by},
        count(*) AS n,
        count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (label = 0) AS negatives,
        count(*) FILTER (label = 1 AND prediction = 1) AS tp,
        count(*) FILTER (label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (label = 1 AND prediction = 0) AS fn,
        count(*) FILTER (label = 0 AND prediction = 0) AS tn,
        (tp + tn) / n AS accuracy,
        coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
        (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
    FROM (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
        FROM {predictions} WINDOW by_score AS (PARTITION BY {by} ORDER BY score)
    )
    GROUP BY {by}
)"""
