"""DuckDB reference queries for :mod:`classwright.plans.sampling`."""

from classwright.plans.common_sql import APPLICATIONS

# Brute-force pairwise comparison, so only suitable for small tables.
MINORITY_NEIGHBOURS = f"""
WITH trainable AS (SELECT * FROM {APPLICATIONS} WHERE is_complete AND is_labelled),
minority AS (
    SELECT application_id, creditworthy, features FROM trainable
    WHERE creditworthy = (SELECT (avg(creditworthy) < 0.5)::INT FROM trainable)
), pairs AS (
    SELECT a.application_id, b.application_id AS neighbour_id, list_distance(a.features, b.features) AS distance
    FROM minority a JOIN minority b USING (creditworthy) WHERE a.application_id <> b.application_id
)
SELECT application_id, (row_number() OVER (PARTITION BY application_id ORDER BY distance, neighbour_id))::INT AS place,
    neighbour_id, distance
FROM pairs QUALIFY place <= 5
"""
