"""Saved model tables. Models trained by the library are stored with the same schemas."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from classwright.datasets.applicants import FEATURES
from classwright.models.linear import TERM_SCHEMA, LogisticModel
from classwright.models.neural.network import LAYER_SCHEMA, Network
from classwright.models.trees import NODE_SCHEMA
from classwright.sources.tables import Table

LINEAR_TERMS = Table("linear_terms", TERM_SCHEMA)
TREE_NODES = Table("tree_nodes", NODE_SCHEMA)
NETWORK_LAYERS = Table("network_layers", LAYER_SCHEMA)

# Saved tree models whose leaf values are class 1 probabilities. The other tree models store log odds.
AVERAGED_MODELS = ("decision_tree", "random_forest")


def load_linear_model(spark: SparkSession, data_dir: str) -> LogisticModel:
    """Load the saved logistic regression model for creditworthiness."""
    return LogisticModel.from_frame(LINEAR_TERMS.read(spark, data_dir), FEATURES)


def saved_network(spark: SparkSession, data_dir: str, name: str) -> Network:
    """Load a saved neural network by name."""
    return Network.from_frame(
        NETWORK_LAYERS.read(spark, data_dir).filter(col("model_name") == name)
    )
