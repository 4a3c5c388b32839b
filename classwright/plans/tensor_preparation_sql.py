"""DuckDB reference queries for the expected results of :mod:`classwright.plans.tensor_preparation`."""

from classwright.plans.common_sql import IMAGES, is_finite_list_sql

LEARNED_EMOTION_CODES = """
SELECT clip_id,
    CASE WHEN emotion IS NOT NULL THEN (dense_rank() OVER (ORDER BY emotion NULLS LAST) - 1)::INT END AS code,
    emotion AS decoded
FROM emotion_clips
"""

TRANSPOSED_CLIPS = f"""
SELECT clip_id, [width, height] AS shape, list(cell ORDER BY place % width, place) AS cells
FROM (
    SELECT clip_id, shape[1] AS height, shape[2] AS width, unnest(range(len(cells))) AS place, unnest(cells) AS cell
    FROM emotion_clips
    WHERE len(shape) = 2 AND shape[1] > 0 AND shape[2] > 0 AND {is_finite_list_sql("cells", "shape[1]::BIGINT * shape[2]")}
)
GROUP BY clip_id, width, height
"""

# The spline coefficients are the mirror-padded samples convolved with sqrt(3) * (sqrt(3) - 2) ^ |lag|.
UPSCALED_IMAGES = f"""
WITH knots AS (
    SELECT target, knot, abs(target * 7 / 27 - knot) AS gap
    FROM (SELECT target, unnest(range(-1, 9)) AS knot FROM range(28) targets(target))
), weights AS (
    SELECT target, 7 - abs(7 - abs(knot + lag) % 14) AS source,
        sum(if(gap < 1, 2 / 3 - gap ^ 2 + gap ^ 3 / 2, (2 - gap) ^ 3 / 6) * sqrt(3) * (sqrt(3) - 2) ^ abs(lag))
        AS weight
    FROM (SELECT *, unnest(range(-40, 41)) AS lag FROM knots WHERE gap < 2) GROUP BY ALL
), taller AS (
    SELECT image_id, target AS new_row, place % 8 AS old_column, sum(weight * pixel) AS pixel
    FROM (SELECT image_id, unnest(range(64)) AS place, unnest(pixels) AS pixel FROM {IMAGES} WHERE is_well_formed)
    JOIN weights ON source = place // 8 GROUP BY ALL
), wider AS (
    SELECT image_id, new_row, target AS new_column, sum(weight * pixel) AS pixel
    FROM taller JOIN weights ON source = old_column GROUP BY ALL
)
SELECT image_id, [28, 28] AS shape, list(if(abs(pixel) < 1e-7, 0, pixel)::FLOAT ORDER BY new_row, new_column) AS pixels
FROM wider GROUP BY image_id
"""

NORMALISED_IMAGES = f"""
SELECT image_id, dataset_max, [8, 8, 1] AS shape,
    list_transform(pixels, lambda p: if(dataset_max = 0, p, p / dataset_max)::FLOAT) AS pixels
FROM (SELECT *, (max(list_max(pixels)) OVER ())::DOUBLE AS dataset_max FROM {IMAGES} WHERE is_well_formed)
"""
