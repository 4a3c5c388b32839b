"""Brute-force DuckDB reference queries for the corpus results that don't depend on a fitted model."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

URL_VERDICTS = f"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parts AS (
    SELECT row_number() OVER () AS line, page_id,
           {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY length(rule) DESC) = 1
"""

KEPT_WORD_DIGESTS = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS line, doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT line, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words WINDOW ahead AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT *, coalesce(passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY line ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT texts.doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (line)
GROUP BY line, texts.doc_id
"""

# DuckDB has no CRC-32 function, so this query reads each id's ``held_out`` flag from a ``folds`` table.
UNIGRAM_SCORES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, held_out, list_append({_WORDS_SQL}, ' end') AS tokens
    FROM (SELECT doc_id, held_out, {_LOWER_SQL.format("text")} AS text FROM documents JOIN folds USING (doc_id))
),
tokens AS (SELECT line, doc_id, held_out, unnest(tokens) AS token FROM texts),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS types FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + types + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY line, doc_id, held_out, train_tokens
"""

SIMILAR_DOCUMENT_GROUPS = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 2, least(len(words), 1))),
        lambda place: array_to_string(words[place + 1:place + 3], ' ')
    )) AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM (SELECT doc_id, {_LOWER_SQL.format("text")} AS text FROM documents))
),
members AS MATERIALIZED (SELECT line, len(shingles) AS size, unnest(shingles) AS shingle FROM texts),
links AS MATERIALIZED (
    SELECT own.line, other.line AS partner
    FROM members AS own JOIN members AS other USING (shingle)
    WHERE 100 * least(own.size, other.size) >= 90 * greatest(own.size, other.size)
    GROUP BY own.line, other.line, own.size, other.size
    HAVING 100 * count(*) >= 90 * (own.size + other.size - count(*))
),
reached(line, found) AS (
    SELECT line, doc_id FROM texts UNION SELECT partner, found FROM reached JOIN links USING (line)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM texts JOIN (SELECT line, min(found) AS component_id FROM reached GROUP BY line) USING (line)
"""

_ASSIGN_STEP_SQL = """
assigned_{0} AS MATERIALIZED (
    SELECT *, list_sum(list_transform(point, lambda x, axis: (x - centroid[axis]) * (x - centroid[axis]))) AS distance
    FROM points, centroids_{0}
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY distance, cluster) = 1
)"""
_UPDATE_STEP_SQL = """
means_{0} AS (
    SELECT cluster, axis, (sum(x) - (sum(x) % count(*) + count(*)) % count(*)) // count(*) AS mean
    FROM (SELECT cluster, unnest(point) AS x, generate_subscripts(point, 1) AS axis FROM assigned_{0})
    GROUP BY cluster, axis
),
centroids_{1} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, centroid) AS centroid
    FROM centroids_{0} LEFT JOIN (
        SELECT cluster, list(mean::BIGINT ORDER BY axis) AS moved FROM means_{0} GROUP BY cluster
    ) USING (cluster)
)"""

EMBEDDING_CLUSTERS = f"""
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS line, vec_id,
           list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
centroids_0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id), point) - 1)::INT AS cluster, point AS centroid
    FROM points QUALIFY cluster < 16
),
{"".join(f"{_ASSIGN_STEP_SQL},{_UPDATE_STEP_SQL},".format(step, step + 1) for step in range(3))}
{_ASSIGN_STEP_SQL.format(3)}
SELECT vec_id, cluster, distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_3
"""
