"""Distributed connected components for graphs of any size.

Two steps alternate until the graph is a set of stars (based on Kiveris et al., 2014). Each task contracts its
partition of the edges into stars rooted at their smallest nodes, then the smaller endpoint of every edge is replaced
by its smallest neighbour. Neither step adds edges, and no component has to be collected in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, when

from classwright.llm.rows import shard_count
from classwright.operators.groups import join_lookup_table
from classwright.session import materialize

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame, task_edges: int = 1_000_000) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must point from a ``node`` to a smaller ``root``, as produced by :func:`build_star_edges`. A node may
    have any number of incoming edges.
    """
    edges = materialize(edges)
    num_edges = edges.count()
    while True:
        partitioned = edges.repartition(shard_count(num_edges, task_edges), "node")
        edges = materialize(partitioned.mapInArrow(_contract_partition, EDGE_SCHEMA))
        parents = materialize(_find_parents(edges))
        num_edges, max_degree = parents.agg(F.sum("leads"), F.max("degree")).first()
        # The graph is a set of stars once every non-root node has degree 1.
        if not num_edges or max_degree == 1:
            return edges
        joined = join_lookup_table(
            edges,
            parents.select(col("end").alias("root"), "parent"),
            ["root"],
            "node",
            "left",
        )
        edges = joined.select("node", coalesce("parent", "root").alias("root"))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps every element to the smallest member of its set."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to the smallest node in its set. ``nodes`` must be sorted ascending."""
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_sets(roots, *node_indices.reshape(2, -1))
        yield build_star_edges(nodes, roots)


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return the out-degree (``leads``), smallest neighbour (``parent``) and ``degree`` of each non-root ``end``."""
    endpoints = edges.select("root", explode(array("node", "root")).alias("end"))
    smaller = when(col("root") < col("end"), col("root"))
    aggregates = (
        count(smaller).alias("leads"),
        F.min(smaller).alias("parent"),
        count("*").alias("degree"),
    )
    return endpoints.groupBy("end").agg(*aggregates).filter("leads > 0")
