"""K-means clustering of embeddings using Lloyd's algorithm and integer arithmetic.

Components are scaled and floored, so sums and distances are exact and results do not depend on row order or
partitioning. Each iteration builds a vantage-point tree over the centroids and broadcasts it. Tasks use the tree to
assign their vectors and emit one partial sum per cluster, so vectors are never shuffled and large clusters cause no skew.

Rows are skipped if the vector is null, has the wrong length, or contains a null or non-finite value. Rows with null or
duplicate ids and duplicate rows are processed normally, extra columns are ignored, and empty input produces empty
output. A component large enough to overflow a 64-bit squared distance raises an error instead of wrapping around.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat,
    forall,
    lit,
    posexplode,
    sha2,
    size,
)

from classwright.functions.arrow import to_list_array, to_matrix
from classwright.functions.scalars import is_finite
from classwright.llm.arrays import find_run_starts
from classwright.llm.rows import quoted_col
from classwright.llm.vantage_tree import VantageTree
from classwright.operators.groups import join_lookup_table
from classwright.session import materialize
from classwright.sources.folders import read_metadata, write_metadata

MAX_CENTROID_BYTES = 128 << 20

_CENTROID_SCHEMA = "cluster int, centroid array<long>"


@dataclass(frozen=True)
class KMeans:
    """K-means configuration. Each component x is quantized to the integer ``floor(scale * x)``."""

    clusters: int
    dimensions: int
    rounds: int = 3
    scale: float = 64.0
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.clusters, self.dimensions) < 1
            or 8 * self.clusters * self.dimensions > MAX_CENTROID_BYTES
        ):
            raise ValueError(
                f"the centroids are broadcast, and so must take 8 to {MAX_CENTROID_BYTES} bytes"
            )

    def fit(
        self, rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding"
    ) -> Centroids:
        """Initialize from the vectors with the smallest SHA-256 of ``<seed>:<id>`` and run ``rounds`` iterations.

        Null ids sort last, and ties between duplicate ids are broken by vector. If there are fewer vectors than
        ``clusters``, every vector becomes a centroid.
        """
        points = _filter_valid_vectors(rows, id_column, vector, self.dimensions)
        id_hash = sha2(concat(lit(f"{self.seed}:"), col("vec_id").cast("string")), 256)
        sample = (
            points.withColumn("ticket", id_hash)
            .orderBy(asc_nulls_last("ticket"), "vector")
            .limit(self.clusters)
        )
        initial_vectors = pa.array(
            [row.vector for row in sample.collect()], pa.list_(pa.float64())
        )
        centroids = Centroids(
            _quantize(initial_vectors, self.dimensions, self.scale), self.scale
        )
        for _ in range(self.rounds):
            centroids = centroids.moved(points)
        return centroids


@dataclass(frozen=True)
class Centroids:
    """Integer centroid ``positions``, indexed by cluster id, and the ``scale`` used to quantize them."""

    positions: np.ndarray
    scale: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Centroids:
        """Load centroids written by :meth:`save`."""
        metadata = read_metadata(spark, path, "card")
        table = (
            spark.read.schema(_CENTROID_SCHEMA)
            .parquet(path)
            .toArrow()
            .sort_by("cluster")
        )
        return cls(
            to_matrix(table["centroid"], metadata["dimensions"]), metadata["scale"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centroids to a new directory."""
        self.to_frame(spark).write.parquet(path)
        write_metadata(
            spark,
            path,
            "card",
            {"dimensions": self.positions.shape[1], "scale": self.scale},
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``cluster`` and its ``centroid``."""
        cluster_ids = np.arange(len(self.positions), dtype=np.int32)
        table = pa.table(
            {"cluster": cluster_ids, "centroid": to_list_array(self.positions)}
        )
        return spark.createDataFrame(table, _CENTROID_SCHEMA)

    def assign(
        self, rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding"
    ) -> DataFrame:
        """Return each valid row's ``vec_id``, nearest ``cluster`` (lowest id on ties) and squared ``distance``."""
        tree = self._broadcast_tree(rows.sparkSession)
        points = _filter_valid_vectors(rows, id_column, vector, self.positions.shape[1])
        return points.mapInArrow(
            partial(_assign_clusters, tree, self.scale),
            "vec_id long, cluster int, distance long",
        )

    def describe(
        self, rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding"
    ) -> DataFrame:
        """Return the output of :meth:`assign` with per-cluster inertia, total inertia and a centroid digest."""
        assigned = materialize(self.assign(rows, id_column, vector))
        sums = materialize(
            assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
        )
        inertia = (
            lit(sums.agg(F.sum("cluster_inertia")).first()[0])
            .cast("long")
            .alias("inertia")
        )
        digest = sha2(
            array_join(col("centroid").cast("array<string>"), ","), 256
        ).alias("centroid_sha256")
        stats = sums.join(
            self.to_frame(rows.sparkSession).select("cluster", inertia, digest),
            "cluster",
        )
        return join_lookup_table(assigned, stats, ["cluster"], "vec_id").select(
            *assigned.columns, *stats.columns[1:]
        )

    def moved(self, points: DataFrame) -> Centroids:
        """Update each centroid to the floored mean of its assigned ``vector`` values. Empty clusters are unchanged."""
        tree = self._broadcast_tree(points.sparkSession)
        schema = "cluster long, size long, sums array<long>"
        partial_sums = points.select("vector").mapInArrow(
            partial(_sum_clusters, tree, self.scale), schema
        )
        exploded = partial_sums.select(
            "cluster", "size", posexplode(col("sums").cast("array<decimal(27, 0)>"))
        )
        totals = exploded.groupBy("cluster", "pos").agg(
            F.sum("col").alias("total"), F.sum("size").alias("size")
        )
        means = totals.selectExpr(
            "cluster", "pos", "(total - pmod(total, size)) div size"
        ).toArrow()
        tree.destroy()
        cluster, axis, mean = (column.to_numpy() for column in means)
        positions = self.positions.copy()
        positions[cluster, axis] = mean
        return replace(self, positions=positions)

    def _broadcast_tree(self, spark: SparkSession) -> Broadcast:
        """Broadcast the tree as plain arrays so that executors can unpickle it without this package."""
        return spark.sparkContext.broadcast(vars(VantageTree.build(self.positions)))


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector: str, dimensions: int
) -> DataFrame:
    points = rows.select(
        quoted_col(id_column).cast("long").alias("vec_id"),
        quoted_col(vector).alias("vector"),
    )
    return points.filter(
        (size("vector") == dimensions)
        & forall("vector", lambda value: is_finite(value))
    )


def _quantize(vectors: pa.Array, dimensions: int, scale: float) -> np.ndarray:
    scaled = np.floor(scale * to_matrix(vectors, dimensions).astype(np.float64))
    limit = math.isqrt((2**63 - 2) // dimensions) // 2
    if np.abs(scaled).max(initial=0) > limit:
        raise ValueError(
            f"a component exceeds {limit / scale:g}, beyond which distances overflow; lower the scale"
        )
    return scaled.astype(np.int64)


def _assign_clusters(
    arrays: Broadcast, scale: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tree = VantageTree(**arrays.value)
    for batch in batches:
        nearest = tree.nearest(
            _quantize(batch["vector"], tree.centroids.shape[1], scale)
        )
        columns = {
            "cluster": nearest.cluster.astype(np.int32),
            "distance": nearest.distance,
        }
        yield pa.record_batch({"vec_id": batch["vec_id"], **columns})


def _sum_clusters(
    arrays: Broadcast, scale: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tree = VantageTree(**arrays.value)
    sums = np.zeros_like(tree.centroids)
    sizes = np.zeros(len(sums), np.int64)
    for batch in batches:
        vectors = _quantize(batch["vector"], sums.shape[1], scale)
        clusters = tree.nearest(vectors).cluster
        order = np.argsort(clusters)
        run_starts = find_run_starts(clusters[order])
        sums[clusters[order[run_starts]]] += np.add.reduceat(vectors[order], run_starts)
        sizes += np.bincount(clusters, minlength=len(sizes))
    non_empty = np.flatnonzero(sizes)
    yield pa.record_batch(
        {
            "cluster": non_empty,
            "size": sizes[non_empty],
            "sums": to_list_array(sums[non_empty]),
        }
    )
