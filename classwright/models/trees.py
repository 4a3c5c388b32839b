"""Inference for tree models stored as node tables.

Traversal starts at node 1 of each tree. From node k, a row moves to 2k if its feature value is at most the threshold
and to 2k + 1 otherwise, until it reaches a leaf (a node with no feature). Trees are broadcast to avoid shuffling rows.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    shiftright,
    when,
)

from classwright.functions.arrow import to_list_array, to_matrix
from classwright.functions.scalars import ColumnOrName, ratio_or_zero, sigmoid
from classwright.operators.groups import join_group_summary
from classwright.operators.ordered import add_row_index
from classwright.session import materialize
from classwright.sources.folders import read_metadata, write_metadata

NODE_SCHEMA = "model_name string, tree_no int, node_no int, feature string, threshold double, node_value double"

# At 36 bytes per node, this is a 72 MB broadcast. Larger node tables are applied in batches.
MAX_BROADCAST_NODES = 2_000_000

FOREST, BOOSTED = "forest", "boosted"

_NODE_KEY = ["model_name", "tree_no", "node_no"]
_ROW_BATCH_SIZE = 4_096


class TooManyNodesError(ValueError):
    """Raised when a node table is too large to broadcast."""


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A trained tree ensemble. ``merits`` holds the unnormalized feature importances from training.

    Its nodes have the model name :data:`FOREST` or :data:`BOOSTED`. If a loaded model is too large to collect,
    ``nodes`` remains a DataFrame backed by the stored table.
    """

    nodes: pa.Table | DataFrame
    names: tuple[str, ...]
    merits: np.ndarray

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, names: Sequence[str] | None = None
    ) -> TreeModel:
        """Load a model written by :meth:`save`. ``names`` sets the feature order, which defaults to training order."""
        raw_importances = read_metadata(spark, path, "merits")
        nodes = spark.read.schema(NODE_SCHEMA).parquet(path)
        with suppress(TooManyNodesError):
            nodes = _collect_nodes(nodes, MAX_BROADCAST_NODES)
        names = tuple(names or raw_importances)
        return cls(
            nodes, names, np.array([raw_importances.get(name, 0.0) for name in names])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self._frame(spark).write.parquet(path)
        write_metadata(
            spark,
            path,
            "merits",
            dict(zip(self.names, self.merits.tolist(), strict=True)),
        )

    def score(self, frame: DataFrame) -> DataFrame:
        spark = frame.sparkSession
        if isinstance(self.nodes, pa.Table) and len(self.nodes) <= MAX_BROADCAST_NODES:
            tree_batches = [BroadcastTrees(spark, self.nodes, self.names)]
        else:
            tree_batches = list(
                in_portions(self._frame(spark), self.names, MAX_BROADCAST_NODES)
            )
        leaf_sum = sum_leaf_values(tree_batches)
        num_trees = sum(batch.tree_counts[0] for batch in tree_batches)
        return frame.withColumn(
            "score",
            (
                leaf_sum / num_trees
                if tree_batches[0].models == [FOREST]
                else sigmoid(leaf_sum)
            ),
        )

    def importances(self) -> dict[str, float]:
        return dict(
            zip(
                self.names,
                (self.merits / (self.merits.sum() or 1)).tolist(),
                strict=True,
            )
        )

    def _frame(self, spark: SparkSession) -> DataFrame:
        return (
            spark.createDataFrame(self.nodes)
            if isinstance(self.nodes, pa.Table)
            else self.nodes
        )


class BroadcastTrees:
    """Whole trees from one or more models, broadcast as flat arrays."""

    def __init__(self, spark: SparkSession, nodes: pa.Table, names: Sequence[str]):
        if len(nodes) > MAX_BROADCAST_NODES:
            raise TooManyNodesError(
                f"more than {MAX_BROADCAST_NODES} nodes cannot be broadcast at once"
            )
        arrays = _flatten_nodes(
            nodes.sort_by([(name, "ascending") for name in _NODE_KEY]), names
        )
        self.models = arrays.models
        self.tree_counts = np.bincount(arrays.tree_model).tolist()
        self._width = len(names)
        self._arrays = spark.sparkContext.broadcast(arrays)

    @classmethod
    def from_frame(
        cls,
        nodes: DataFrame,
        names: Sequence[str],
        max_nodes: int = MAX_BROADCAST_NODES,
    ) -> BroadcastTrees:
        """Broadcast a node table, raising :class:`TooManyNodesError` if it is too large."""
        return cls(nodes.sparkSession, _collect_nodes(nodes, max_nodes), names)

    def leaf_sums(self, features_col: ColumnOrName) -> Column:
        """Return an array column with the sum of the leaf values a row reaches, one element per entry in ``models``."""

        @arrow_udf("array<double>")
        def compute_leaf_sums(vectors: pa.Array) -> pa.Array:
            trees = self._arrays.value
            totals = np.zeros((len(self.models), len(vectors)))
            for row_slice, tree_idx, leaves in _traverse_trees(
                trees, to_matrix(vectors, self._width)
            ):
                totals[trees.tree_model[tree_idx], row_slice] += trees.value.take(
                    leaves
                )
            return to_list_array(totals.T)

        return compute_leaf_sums(features_col)

    def leaf_traffic(self, rows: DataFrame) -> DataFrame:
        """Count the rows (``label``, ``features``) and the positives that reach each leaf, per partition."""

        def count_leaf_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trees = self._arrays.value
            class_counts = np.zeros(2 * len(trees.value), np.int64)
            for batch in batches:
                labels = batch["label"].to_numpy().astype(np.int64)
                for row_slice, _, leaves in _traverse_trees(
                    trees, to_matrix(batch["features"], self._width)
                ):
                    np.add.at(class_counts, 2 * leaves + labels[row_slice], 1)
            negatives = class_counts[0::2]
            positives = class_counts[1::2]
            leaves = np.flatnonzero(negatives + positives)
            tree_idx = np.searchsorted(trees.root, leaves, side="right") - 1
            model_name = pa.array(trees.models, pa.string()).take(
                trees.tree_model[tree_idx]
            )
            counts = [negatives[leaves] + positives[leaves], positives[leaves]]
            yield pa.record_batch(
                [model_name, trees.tree_no[tree_idx], trees.node_no[leaves], *counts],
                [*_NODE_KEY, "n", "positives"],
            )

        schema = "model_name string, tree_no int, node_no int, n long, positives long"
        return rows.select("label", "features").mapInArrow(count_leaf_rows, schema)

    def release(self) -> None:
        """Unpersist the broadcast from the executors."""
        self._arrays.unpersist()


def in_portions(
    nodes: DataFrame, names: Sequence[str], max_nodes: int = MAX_BROADCAST_NODES
) -> Iterator[BroadcastTrees]:
    """Yield a node table as a single broadcast if it fits, otherwise as batches of whole trees."""
    try:
        yield BroadcastTrees.from_frame(nodes, names, max_nodes)
    except TooManyNodesError:
        yield from _iter_tree_batches(nodes, names, max_nodes)


def sum_leaf_values(tree_batches: Iterable[BroadcastTrees]) -> Column:
    """Sum the leaf values for ``features`` across all tree batches of one model. Supports streaming DataFrames."""
    return reduce(
        operator.add, [batch.leaf_sums("features")[0] for batch in tree_batches]
    )


def score_with_trees(
    frame: DataFrame,
    keep: Sequence[str],
    nodes: DataFrame,
    names: Sequence[str],
    averaged: Collection[str] = (),
    max_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Score every row with every model, returning the ``keep`` columns, ``model_name`` and ``score``.

    ``keep`` must include a unique key. Models in ``averaged`` are scored by their mean leaf value. The rest are
    treated as boosted models, whose leaf values sum to log odds.
    """

    def compute_leaf_sums(trees: BroadcastTrees) -> DataFrame:
        return frame.select(
            *keep, posexplode(trees.leaf_sums("features")).alias("model", "leaf_sum")
        ).select(
            *keep,
            lit(trees.models).cast("array<string>")[col("model")].alias("model_name"),
            lit(trees.tree_counts).cast("array<int>")[col("model")].alias("trees"),
            "leaf_sum",
        )

    sums_df, is_batched = _apply_trees(nodes, names, max_nodes, compute_leaf_sums)
    if is_batched:
        sums_df = sums_df.groupBy(*keep, "model_name").agg(
            F.sum("trees").alias("trees"), F.sum("leaf_sum").alias("leaf_sum")
        )
    mean = col("leaf_sum") / col("trees")
    score = when(col("model_name").isin(list(averaged)), mean).otherwise(
        sigmoid("leaf_sum")
    )
    return sums_df.select(*keep, "model_name", score.alias("score"))


def split_gains(
    rows: DataFrame,
    nodes: DataFrame,
    names: Sequence[str],
    max_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Compute the Gini ``gain`` and ``importance`` of each model's features on ``rows`` (``label``, ``features``).

    The scan only counts rows at the leaves. Those counts are then rolled up to all ancestor nodes.
    """
    partial_counts_df, _ = _apply_trees(
        nodes, names, max_nodes, lambda trees: trees.leaf_traffic(rows)
    )
    leaf_counts_df = partial_counts_df.groupBy(*_NODE_KEY).agg(
        F.sum("n").alias("n"), F.sum("positives").alias("positives")
    )
    path_to_root = expr(
        "transform(sequence(0, length(bin(node_no)) - 1), up -> shiftright(node_no, up))"
    )
    branch_conditions = [col("child") % 2 == side for side in (0, 1)]
    n_left, n_right = (
        F.sum(when(condition, col("n"))).cast("double")
        for condition in branch_conditions
    )
    left_positives, right_positives = (
        F.sum(when(condition, col("positives"))) for condition in branch_conditions
    )
    gain = (
        2
        * n_left
        * n_right
        / (n_left + n_right)
        * (left_positives / n_left - right_positives / n_right) ** 2
    )
    splits_df = (
        leaf_counts_df.withColumn("child", explode(path_to_root))
        .groupBy("model_name", "tree_no", shiftright("child", 1).alias("node_no"))
        .agg(gain.alias("gain"))
    )
    feature_gains_df = (
        nodes.filter(col("feature").isNotNull())
        .join(splits_df, _NODE_KEY, "left")
        .groupBy("model_name", "feature")
        .agg(
            count("*").alias("n_splits"),
            coalesce(F.sum("gain"), lit(0.0)).alias("gain"),
        )
    )
    totals_df = feature_gains_df.groupBy("model_name").agg(F.sum("gain").alias("total"))
    importance = ratio_or_zero("gain", "total").alias("importance")
    return join_group_summary(feature_gains_df, totals_df, ["model_name"]).select(
        *feature_gains_df.columns, importance
    )


def _collect_nodes(nodes: DataFrame, max_nodes: int) -> pa.Table:
    table = nodes.limit(max_nodes + 1).toArrow()
    if table.num_rows > max_nodes:
        raise TooManyNodesError(
            f"more than {max_nodes} nodes cannot be broadcast at once"
        )
    return table


def _apply_trees(
    nodes: DataFrame,
    names: Sequence[str],
    max_nodes: int,
    func: Callable[[BroadcastTrees], DataFrame],
) -> tuple[DataFrame, bool]:
    """Apply ``func`` to all trees at once if they fit in one broadcast, otherwise batch by batch.

    Return the combined result and whether batching was needed.
    """
    with suppress(TooManyNodesError):
        return func(BroadcastTrees.from_frame(nodes, names, max_nodes)), False
    results = []
    for batch in _iter_tree_batches(nodes, names, max_nodes):
        results.append(materialize(func(batch)))
        batch.release()
    return reduce(DataFrame.union, results), True


def _iter_tree_batches(
    nodes: DataFrame, names: Sequence[str], max_nodes: int
) -> Iterator[BroadcastTrees]:
    tree_sizes_df = nodes.groupBy("model_name", "tree_no").count()
    num_trees, max_tree_size = tree_sizes_df.agg(count("*"), F.max("count")).first()
    trees_per_batch = max(max_nodes // max_tree_size, 1)
    indexed_df = nodes.join(
        add_row_index(tree_sizes_df.drop("count"), _NODE_KEY[:2], "tree"), _NODE_KEY[:2]
    )
    for start in range(0, num_trees, trees_per_batch):
        yield BroadcastTrees.from_frame(
            indexed_df.filter(col("tree").between(start, start + trees_per_batch - 1)),
            names,
            max_nodes,
        )


def _flatten_nodes(nodes: pa.Table, names: Sequence[str]) -> SimpleNamespace:
    """Flatten sorted nodes into arrays linked by index.

    Leaves point to themselves, so every row can take the same number of traversal steps.
    """
    node_no = nodes["node_no"].to_numpy()
    is_leaf = nodes["feature"].is_null().to_numpy()
    feature_idx = pc.index_in(nodes["feature"], pa.array(names))
    roots = np.flatnonzero(node_no == 1)
    node_ids = (np.cumsum(node_no == 1) << 33) + node_no
    left_child_ids = (node_ids + node_no)[~is_leaf]
    if (
        feature_idx.null_count > is_leaf.sum()
        or not np.isin([left_child_ids, left_child_ids + 1], node_ids).all()
    ):
        raise ValueError("a saved tree splits on an unknown feature or lacks a child")
    left_child_idx = np.arange(len(node_no))
    left_child_idx[~is_leaf] = np.searchsorted(node_ids, left_child_ids)
    models, tree_model = np.unique(
        nodes["model_name"].take(roots).to_pylist(), return_inverse=True
    )
    return SimpleNamespace(
        models=models.tolist(),
        tree_model=tree_model,
        tree_no=nodes["tree_no"].to_numpy()[roots],
        root=roots,
        depth=[int(node_no[end - 1]).bit_length() - 1 for end in np.roll(roots, -1)],
        node_no=node_no,
        left=left_child_idx,
        feature=feature_idx.fill_null(0).to_numpy().astype(np.int64),
        threshold=np.where(is_leaf, math.inf, nodes["threshold"].to_numpy()),
        value=nodes["node_value"].to_numpy(),
    )


def _traverse_trees(
    trees: SimpleNamespace, matrix: np.ndarray
) -> Iterator[tuple[slice, int, np.ndarray]]:
    """Yield (row slice, tree index, leaf index per row), in row batches small enough to fit in the CPU cache."""
    for start in range(0, len(matrix), _ROW_BATCH_SIZE):
        row_slice = slice(start, start + _ROW_BATCH_SIZE)
        row_idx = np.arange(len(matrix[row_slice]))
        values = matrix[row_slice].T.ravel()
        column_offsets = trees.feature * len(row_idx)
        for tree_idx, (root, depth) in enumerate(
            zip(trees.root, trees.depth, strict=True)
        ):
            # Indices were validated when the trees were flattened, so use "wrap" to skip the bounds check.
            node = root
            for _ in range(depth):
                value = values.take(
                    column_offsets.take(node, mode="wrap") + row_idx, mode="wrap"
                )
                node = trees.left.take(node, mode="wrap") + (
                    value > trees.threshold.take(node, mode="wrap")
                )
            yield row_slice, tree_idx, node
