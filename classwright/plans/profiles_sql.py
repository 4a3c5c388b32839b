"""DuckDB reference queries for :mod:`classwright.plans.profiles`."""

from classwright.plans.common_sql import APPLICATIONS, CLIPS, FEATURE_NAMES, IMAGES

_SAMPLES = f"""(
    SELECT 'credit' AS dataset, application_id AS sample_id, CASE WHEN is_labelled THEN creditworthy::TEXT END AS label,
        is_complete AS is_usable, NULL::INT[] AS shape, NULL::FLOAT[] AS cells
    FROM {APPLICATIONS}
    UNION ALL SELECT 'emotion', clip_id, CASE WHEN label >= 0 THEN emotion END, is_well_formed, shape, cells
    FROM {CLIPS}
    UNION ALL SELECT 'digit', image_id, label::TEXT, is_well_formed, shape, pixels FROM {IMAGES}
)"""

DATASET_SIZES = f"""
SELECT dataset, n_rows, count(sample_id) AS n_samples, count(label) AS n_labelled,
    count(label) FILTER (is_usable) AS n_trainable, count(DISTINCT label) FILTER (is_usable) AS n_classes, sample_shape
FROM (
    SELECT 'credit' AS dataset, count(*) AS n_rows, [21] AS sample_shape FROM applicants
    UNION ALL SELECT 'emotion', count(*), [132, 100] FROM emotion_clips
    UNION ALL SELECT 'digit', count(*), [8, 8] FROM digit_images
) LEFT JOIN {_SAMPLES} USING (dataset)
GROUP BY dataset, n_rows, sample_shape
"""

CLASS_DISTRIBUTION = f"""
SELECT dataset, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM {_SAMPLES} WHERE label IS NOT NULL GROUP BY dataset, label
"""

FIRST_SAMPLES_PER_CLASS = f"""
SELECT dataset, label, (row_number() OVER (PARTITION BY dataset, label ORDER BY sample_id))::INT AS place,
    sample_id, shape, cells
FROM {_SAMPLES} WHERE dataset <> 'credit' AND is_usable AND label IS NOT NULL
QUALIFY place <= if(dataset = 'digit', 2, 1)
"""


def _histogram_sql(values_sql: str, num_bins: int) -> str:
    """Bin (series, x) rows. Bounds are doubled so they stay integers when a constant series is padded by 0.5."""
    return f"""(
    WITH observed AS (SELECT * FROM ({values_sql}) v(series, x) WHERE x IS NOT NULL),
    ranges AS (
        SELECT series, 2 * min(x)::HUGEINT - (min(x) = max(x))::INT AS lo,
            2 * max(x)::HUGEINT + (min(x) = max(x))::INT AS hi
        FROM observed GROUP BY series
    ), counts AS (
        SELECT series, least({num_bins} * (2 * x::HUGEINT - lo) // (hi - lo), {num_bins - 1}) AS bin, count(*) AS n
        FROM observed JOIN ranges USING (series) GROUP BY ALL
    )
    SELECT series, bin::INT AS bin, (lo + bin * (hi - lo) / {num_bins}) / 2 AS lower_edge,
        (lo + (bin + 1) * (hi - lo) / {num_bins}) / 2 AS upper_edge, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range({num_bins})) AS bin FROM ranges) LEFT JOIN counts USING (series, bin)
)"""


_INCOME_BINS = _histogram_sql(f"SELECT 'all', income FROM {APPLICATIONS}", 40)
_SCORE_BINS = _histogram_sql(
    f"SELECT creditworthy, credit_score FROM {APPLICATIONS} WHERE is_labelled", 30
)

INCOME_HISTOGRAM = f"SELECT bin, lower_edge, upper_edge, n FROM {_INCOME_BINS}"

SCORE_HISTOGRAMS = (
    f"SELECT series AS creditworthy, bin, lower_edge, upper_edge, n FROM {_SCORE_BINS}"
)

CLIPPED_DEBT_RATIOS = f"""
SELECT application_id, lender_id, creditworthy, least(greatest(debt_to_income, 0), 5) AS ratio
FROM {APPLICATIONS} WHERE is_labelled AND debt_to_income IS NOT NULL
"""

DEBT_RATIO_BOX_PLOTS = f"""
WITH ratios AS ({CLIPPED_DEBT_RATIOS}),
quartiles AS (
    SELECT creditworthy, quantile_cont(ratio, 0.25) AS q1, median(ratio) AS median, quantile_cont(ratio, 0.75) AS q3
    FROM ratios GROUP BY ALL
), boxes AS (
    SELECT creditworthy, count(*) AS n, q1, median, q3,
        least(q1, min(ratio) FILTER (ratio >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
        greatest(q3, max(ratio) FILTER (ratio <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM ratios JOIN quartiles USING (creditworthy) GROUP BY creditworthy, q1, median, q3
)
SELECT boxes.*, count(*) FILTER (ratio NOT BETWEEN whisker_low AND whisker_high) AS outliers
FROM boxes JOIN ratios USING (creditworthy) GROUP BY ALL
"""

LATE_PAYMENT_COUNTS = f"""
SELECT num_late_payments,
    count(*) FILTER (a.creditworthy = 0) AS not_creditworthy, count(*) FILTER (a.creditworthy = 1) AS creditworthy
FROM {APPLICATIONS} a WHERE is_labelled AND num_late_payments <= 8 GROUP BY num_late_payments
"""

ATTRIBUTE_CORRELATIONS = f"""
WITH cells AS (
    SELECT * FROM (
        SELECT application_id, unnest({FEATURE_NAMES[:8]}) AS name, unnest(features[1:8]) AS x FROM {APPLICATIONS}
    ) WHERE isfinite(x)
), measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM cells a JOIN cells b USING (application_id) GROUP BY a.name, b.name
)
SELECT column_a, column_b, coalesce(n, 0) AS n, correlation
FROM (SELECT column_a, unnest({FEATURE_NAMES[:8]}) AS column_b FROM unnest({FEATURE_NAMES[:8]}) names(column_a))
LEFT JOIN measured USING (column_a, column_b)
"""

PROFILE_PANELS = f"""
SELECT panel, series::TEXT AS series, item::TEXT AS item, value::DOUBLE AS value FROM (
    SELECT 'classes', label, 'count', n FROM ({CLASS_DISTRIBUTION}) WHERE dataset = 'credit'
    UNION ALL SELECT 'score', series, bin, n FROM {_SCORE_BINS}
    UNION ALL SELECT 'income', series, bin, n FROM {_INCOME_BINS}
    UNION ALL SELECT 'debt_ratio', creditworthy,
        unnest(['q1', 'median', 'q3', 'whisker_low', 'whisker_high', 'outliers']),
        unnest([q1, median, q3, whisker_low, whisker_high, outliers]) FROM ({DEBT_RATIO_BOX_PLOTS})
    UNION ALL SELECT 'late', unnest([0, 1]), num_late_payments, unnest([not_creditworthy, creditworthy])
        FROM ({LATE_PAYMENT_COUNTS})
    UNION ALL SELECT 'correlation', column_a, column_b, correlation FROM ({ATTRIBUTE_CORRELATIONS})
) panels(panel, series, item, value)
"""
