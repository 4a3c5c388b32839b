"""DuckDB reference queries for :mod:`classwright.plans.credit_features`."""

from classwright.plans.common_sql import (
    APPLICATIONS,
    ENCODED_COLUMNS,
    FEATURE_NAMES,
    FEATURE_COLUMNS,
    RATIO_COLUMNS,
)

AFFORDABILITY_RATIOS = f"SELECT application_id, {RATIO_COLUMNS} FROM {APPLICATIONS}"

ORDINAL_CODES = f"SELECT application_id, {ENCODED_COLUMNS} FROM {APPLICATIONS}"

MAX_NORMALISED_FEATURES = f"""
SELECT application_id,
    income / nullif(max(income) OVER (), 0) AS income_norm,
    savings / nullif(max(savings) OVER (), 0) AS savings_norm,
    total_debt / nullif(max(total_debt) OVER (), 0) AS total_debt_norm
FROM {APPLICATIONS}
"""

FEATURE_MATRIX = f"""
SELECT application_id, {FEATURE_COLUMNS}, creditworthy FROM {APPLICATIONS} WHERE is_complete AND is_labelled
"""

_STANDARDISED_COLUMNS = ", ".join(
    f"""({name} - avg({name}) FILTER (is_labelled) OVER ())
        / coalesce(nullif(stddev_pop({name}) FILTER (is_labelled) OVER (), 0), 1) AS {name}"""
    for name in FEATURE_NAMES
)

STANDARDISED_FEATURES = f"""
SELECT application_id, is_labelled AS in_fit, {_STANDARDISED_COLUMNS} FROM {APPLICATIONS} WHERE is_complete
"""
