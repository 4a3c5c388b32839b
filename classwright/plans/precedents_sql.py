"""DuckDB reference query for :mod:`classwright.plans.precedents`, using brute-force pairwise comparison."""

from classwright.plans.common_sql import APPLICATIONS

NEAREST_LABELLED_APPLICATIONS = f"""
WITH complete AS MATERIALIZED (SELECT * FROM {APPLICATIONS} WHERE is_complete),
pairs AS (
    SELECT own.application_id, other.application_id AS neighbour_id,
        list_distance(own.features, other.features) AS distance, other.creditworthy AS neighbour_creditworthy
    FROM complete own JOIN complete other ON other.is_labelled AND NOT own.is_labelled
)
SELECT application_id, (row_number() OVER (PARTITION BY application_id ORDER BY distance, neighbour_id))::INT AS place,
    neighbour_id, distance, neighbour_creditworthy
FROM pairs QUALIFY place <= 5
"""
