"""DuckDB reference queries for :mod:`classwright.plans.ingest`."""

from classwright.plans.common_sql import (
    APPLICATIONS,
    CLIPS,
    EDUCATION_LEVELS,
    EMPLOYMENT_STATUSES,
    FORM_COLUMNS,
    FORM_COLUMN_NAMES,
    IMAGES,
    MARITAL_STATUSES,
    NUMERIC_COLUMNS,
)

_COLUMN_TYPES = {
    "credit_utilisation": "DOUBLE",
    "education": "TEXT",
    "employment_status": "TEXT",
    "marital_status": "TEXT",
}
_TYPED_FIELDS = ", ".join(
    f"(CASE WHEN status = 'loaded' THEN nullif(fields[{position}], '') END)::{_COLUMN_TYPES.get(name, 'BIGINT')} AS {name}"
    for position, name in enumerate(FORM_COLUMN_NAMES, start=1)
)

# Split each record into fields. It is well-formed CSV if rejoining the fields reproduces the original text.
_PARSED_LINES = rf"""(
    WITH cut AS (
        SELECT DISTINCT *, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
        FROM applicant_lines
    ), unwrapped AS (
        SELECT *, list_transform(raw, lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields FROM cut
    ), judged AS (
        SELECT *, CASE
            WHEN csv_text = '{",".join(FORM_COLUMN_NAMES)}' THEN 'header'
            WHEN application_id IS NOT NULL AND len(raw) = 17 AND array_to_string(raw, ',') = csv_text
                AND list_bool_and(list_transform(fields, lambda f, place:
                    place IN (14, 15, 16)
                    OR regexp_full_match(f, '(-?[0-9]{{1,18}})?')
                    OR (place = 5 AND regexp_full_match(f, '-?[0-9]{{1,18}}\.[0-9]+'))))
                THEN 'loaded'
            ELSE 'rejected' END AS status
        FROM unwrapped
    )
    SELECT line_id, application_id, sent_at, status, {_TYPED_FIELDS} FROM judged
)"""

TYPED_LINES = (
    f"SELECT line_id, application_id, status, {FORM_COLUMNS} FROM {_PARSED_LINES}"
)

LATEST_VALID_LINES = f"""
SELECT application_id, line_id, {FORM_COLUMNS} FROM {_PARSED_LINES} WHERE status = 'loaded'
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY sent_at DESC, line_id DESC) = 1
"""

MERGED_APPLICATIONS = f"""
WITH lines AS ({LATEST_VALID_LINES})
SELECT application_id,
    if(application_id IN (SELECT application_id FROM applicants), 'updated', 'inserted') AS action, line_id, {FORM_COLUMNS}
FROM lines
UNION ALL
SELECT application_id, 'kept', NULL, {FORM_COLUMNS} FROM {APPLICATIONS} ANTI JOIN lines USING (application_id)
"""

EXPORTED_APPLICATIONS = f"""
SELECT application_id, {NUMERIC_COLUMNS},
    nullif(education, '') AS education,
    nullif(employment_status, '') AS employment_status,
    nullif(marital_status, '') AS marital_status,
    creditworthy
FROM {APPLICATIONS}
"""

_INVALID_CONDITIONS = {
    "income": "income IN (-1, -12)",
    "credit_utilisation": "NOT isfinite(credit_utilisation)",
    "total_debt": "total_debt = -1",
    "loan_duration_months": "loan_duration_months = 0",
    "education": f"NOT list_contains({EDUCATION_LEVELS}, education)",
    "employment_status": f"NOT list_contains({EMPLOYMENT_STATUSES}, employment_status)",
    "marital_status": f"NOT list_contains({MARITAL_STATUSES}, marital_status)",
    "creditworthy": "creditworthy NOT IN (0, 1)",
}

COLUMN_VALIDITY = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
        count(*) FILTER ({_INVALID_CONDITIONS.get(name, "false")}) AS n_invalid, n_rows - n_null - n_invalid AS n_valid
    FROM (SELECT DISTINCT * FROM applicants)
    """ for name in FORM_COLUMN_NAMES)

SAMPLE_STATUSES = f"""
SELECT dataset, sample_id, n_values::INT AS n_values, CASE
    WHEN shape IS DISTINCT FROM wanted THEN 'bad_shape'
    WHEN n_values IS DISTINCT FROM wanted[1] * wanted[2] THEN 'bad_length'
    WHEN NOT is_well_formed THEN 'bad_value'
    WHEN label IS NULL THEN 'unlabelled'
    ELSE 'ok' END AS status
FROM (
    SELECT 'emotion', clip_id, shape, [132, 100], len(cells), is_well_formed, label FROM {CLIPS}
    UNION ALL
    SELECT 'digit', image_id, shape, [8, 8], len(pixels), is_well_formed, label FROM {IMAGES}
) samples(dataset, sample_id, shape, wanted, n_values, is_well_formed, label)
"""
