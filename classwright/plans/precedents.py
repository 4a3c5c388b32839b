"""Nearest-neighbour search that gives underwriters labelled precedents for each unlabelled application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from classwright.datasets import applicants
from classwright.datasets.applicants import ID, LABEL
from classwright.operators.groups import salted_join
from classwright.operators.neighbours import NeighbourIndex
from classwright.session import create_local_df, materialize
from classwright.sources.runs import new_run

NUM_PRECEDENTS = 5

_ROUND_SCHEMA = "round int, searchers long, visits long, trips long, cells long"


def nearest_decided_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the five nearest labelled applications, with their labels, for each complete, unlabelled application.

    Uses Euclidean distance on the unscaled features. The labelled applications are written as an ``index``, which
    :meth:`NeighbourIndex.load` can reopen for future queries. ``search_rounds`` records how much of it was scanned.
    """
    complete_df = materialize(
        applicants.load_complete_applications(spark, data_dir).select(
            ID, LABEL, "features"
        )
    )
    labelled_df = complete_df.filter(applicants.is_labelled())
    unlabelled_df = complete_df.filter(~applicants.is_labelled())
    with new_run(spark, "nearest_decided_applications", output_dir) as run:
        NeighbourIndex.build(
            labelled_df, ID, "features", NUM_PRECEDENTS, run.path("index")
        ).save()
        neighbours_df, round_stats = NeighbourIndex.load(
            spark, run.path("index")
        ).nearest_to(unlabelled_df, "features")
        round_rows = [
            (round_number, *stats)
            for round_number, stats in enumerate(round_stats, start=1)
        ]
        run.write(search_rounds=create_local_df(spark, round_rows, _ROUND_SCHEMA))
        labels_df = labelled_df.select(
            col(ID).alias("neighbour_id"), col(LABEL).alias("neighbour_creditworthy")
        )
        precedents_df = salted_join(neighbours_df, labels_df, ["neighbour_id"], ID)
        return run.store(
            "precedents",
            precedents_df.select(*neighbours_df.columns, "neighbour_creditworthy"),
        )
