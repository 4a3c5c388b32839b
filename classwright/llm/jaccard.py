"""Exact Jaccard similarity self-join on word shingles, returning connected components or document pairs.

Identical texts are deduplicated into one node. :mod:`classwright.llm.pigeonhole` generates candidate pairs with no
false negatives, and :mod:`classwright.llm.tiles` verifies them against the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    first,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    spark_partition_id,
    unhex,
)

from classwright.llm.pigeonhole import (
    BANDS_TYPE,
    PartitionScheme,
    assign_list_roles,
    find_candidate_bands,
)
from classwright.llm.rows import quoted_col
from classwright.llm.tiles import find_verified_pairs, find_component_roots
from classwright.operators.groups import join_lookup_table
from classwright.session import materialize, eager_shuffle_cleanup
from classwright.sources.folders import scratch_folder, store

_THRESHOLD_STEPS = 1_000_000
_BLOCK_BYTES = 2 << 20


class JaccardJoinResult(NamedTuple):
    """Matching pairs of distinct texts, and the mapping from each input row to its representative.

    ``pairs`` has ``left_id``, ``right_id``, ``n_shared``, ``n_union`` and ``similarity``. Both ids are representative
    ids, with the smaller on the left. ``members`` has each row's ``doc_id``, ``n_shingles``, ``representative_id``
    (the smallest id with identical text) and ``n_links`` (the number of other rows it matches, including exact
    duplicates).
    """

    pairs: DataFrame
    members: DataFrame


class _Candidates(NamedTuple):
    """The persisted ``rows``, their distinct texts as ``nodes``, and the ``texts`` and ``roles`` of candidate nodes."""

    partitioning: PartitionScheme
    rows: DataFrame
    nodes: DataFrame
    texts: DataFrame
    roles: DataFrame


def group_by_jaccard(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle: int = 5,
    threshold: float = 0.8,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each document is represented by its set of ``shingle``-word n-grams after ASCII lowercasing; a shorter text is a
    single shingle. Two documents match if their Jaccard similarity is at least ``threshold``. The comparison uses
    integer arithmetic, so pairs exactly at the threshold match.

    Null and empty texts have empty sets and match nothing. Long texts are not truncated, and need about 15 times
    their size in memory in the task that holds their set. Duplicate rows are preserved, and sharing an id does not
    make rows match. ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input returns an empty result.
    """
    with _index_candidates(docs, id_column, text, shingle, threshold) as candidates:
        components = _assign_component_ids(
            candidates.nodes,
            find_component_roots(
                candidates.roles, candidates.texts, candidates.partitioning, block_bytes
            ),
        )
        joined = join_lookup_table(
            candidates.rows, components, ["digest"], spark_partition_id(), "left"
        )
        component_id = coalesce("component_id", "doc_id").alias("component_id")
        return materialize(joined.select("doc_id", "n_shingles", component_id))


def jaccard_join(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle: int = 5,
    threshold: float = 0.8,
    block_bytes: int = _BLOCK_BYTES,
) -> JaccardJoinResult:
    """Return the matching pairs behind :func:`group_by_jaccard`, their exact similarity, and per-row match counts.

    Exact duplicates are never expanded into pairs, however many there are. Distinct texts are, so a cluster of
    near-duplicates has quadratic cost, distributed across tiles. Use :func:`group_by_jaccard` to avoid that cost when
    only the components are needed.

    Edge cases are handled as in that function. A row with no words is its own representative and has no matches, and
    duplicate rows match each other. A text whose ids are all null has a null representative, which sorts first in a
    pair.
    """
    with _index_candidates(docs, id_column, text, shingle, threshold) as candidates:
        edges = find_verified_pairs(
            candidates.roles, candidates.texts, candidates.partitioning, block_bytes
        )
        for join_key, opposite_key in [("node", "other"), ("other", "node")]:
            node_attrs = candidates.nodes.select("node", "first_id", "copies").toDF(
                join_key, f"{join_key}_id", f"{join_key}_copies"
            )
            edges = materialize(
                join_lookup_table(edges, node_attrs, [join_key], opposite_key)
            )
        joined = join_lookup_table(
            candidates.rows,
            _count_links(candidates.nodes, edges),
            ["digest"],
            spark_partition_id(),
            "left",
        )
        members = joined.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(first_id, doc_id) AS representative_id",
            "coalesce(n_links, 0) AS n_links",
        )
        pairs = edges.withColumn(
            "ids", sort_array(array("node_id", "other_id"))
        ).selectExpr(
            "ids[0] AS left_id",
            "ids[1] AS right_id",
            "n_shared",
            "n_union",
            "n_shared / n_union AS similarity",
        )
        return JaccardJoinResult(pairs, materialize(members))


@contextmanager
def _index_candidates(
    docs: DataFrame, id_column: str, text: str, shingle: int, threshold: float
) -> Iterator[_Candidates]:
    """Build the candidate index in a scratch folder that is deleted when the context exits."""
    threshold_ratio = Fraction(threshold).limit_denominator(_THRESHOLD_STEPS)
    if shingle < 1 or not 0 < threshold_ratio <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must lie above 0 and not above 1"
        )
    spark = docs.sparkSession
    partitioning = PartitionScheme(shingle, threshold_ratio)
    texts = docs.select(
        quoted_col(id_column).cast("long").alias("doc_id"),
        quoted_col(text).alias("text"),
    )
    texts = texts.withColumn("digest", unhex(sha2(coalesce("text", lit("")), 256)))

    with scratch_folder(spark) as folder, eager_shuffle_cleanup(spark):
        schema = f"doc_id long, digest binary, n_shingles long, bands {BANDS_TYPE}"
        rows = store(texts.mapInArrow(partitioning.sign, schema), f"{folder}/rows")
        agg_exprs = (
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("bands").alias("bands"),
        )
        nodes = rows.filter("n_shingles > 0").groupBy("digest").agg(*agg_exprs)
        nodes = store(
            nodes.withColumn("node", monotonically_increasing_id()), f"{folder}/nodes"
        )

        candidate_nodes = nodes.select("node", "digest").join(
            find_candidate_bands(nodes), "node"
        )
        candidate_texts = (
            texts.drop("doc_id")
            .dropDuplicates(["digest"])
            .join(materialize(candidate_nodes), "digest")
        )
        candidate_texts = store(candidate_texts.drop("digest"), f"{folder}/involved")
        roles = assign_list_roles(candidate_texts, partitioning, f"{folder}/roles")
        yield _Candidates(
            partitioning,
            rows.drop("bands"),
            nodes.drop("bands"),
            candidate_texts,
            roles,
        )


def _count_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``first_id`` and the per-row match count ``n_links`` for each ``digest`` with at least one match."""
    endpoints = edges.select("node", "other_copies").union(
        edges.select("other", "node_copies")
    )
    link_counts = nodes.join(
        endpoints.groupBy("node").agg(F.sum("other_copies").alias("partners")),
        "node",
        "left",
    )
    link_counts = link_counts.selectExpr(
        "digest", "first_id", "copies - 1 + coalesce(partners, 0) AS n_links"
    )
    return materialize(link_counts.filter("n_links > 0"))


def _assign_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the ``component_id`` for each ``digest``, omitting single-row components."""
    node_roots = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    node_roots = materialize(node_roots)
    components = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("rows")
    )
    joined = join_lookup_table(
        node_roots, materialize(components.filter("rows > 1")), ["root"], "node"
    )
    return materialize(joined.select("digest", "component_id"))
