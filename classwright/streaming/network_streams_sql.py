"""DuckDB reference queries for the final tables of :mod:`classwright.streaming.network_streams`."""

from classwright.plans.training_logs_sql import EARLY_STOPPING_DECISIONS

CURRENT_STOPPING_DECISIONS = (
    f"SELECT * EXCLUDE (epochs_saved) FROM ({EARLY_STOPPING_DECISIONS})"
)
