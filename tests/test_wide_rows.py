"""Test that feature maps are read and written in small batches, regardless of the session config."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from classwright.datasets.samples import CLIPS
from classwright.functions.arrow import to_list_array
from classwright.plans.tensor_preparation import emotion_training_set_build
from classwright.session import clone_session

COUNT = 400
CLIP_BYTES = 4 * 132 * 100
MAX_BYTES = 8 << 20


@pytest.fixture(scope="module")
def clips_dir(tmp_path_factory):
    """Write synthetic clips to a single Parquet row group, with every cell of a clip set to its clip_id."""
    data_dir = tmp_path_factory.mktemp("clips")
    clip_ids = np.arange(COUNT)
    columns = {
        "clip_id": clip_ids,
        "emotion": ["calm", "sad"] * (COUNT // 2),
        "shape": to_list_array(np.tile(np.int32(CLIPS.shape), (COUNT, 1))),
        "cells": to_list_array(
            np.float32(clip_ids)[:, None].repeat(CLIP_BYTES // 4, axis=1)
        ),
    }
    pq.write_table(pa.table(columns), data_dir / "emotion_clips.parquet")
    return str(data_dir)


def test_clips_are_read_in_small_batches_without_changing_session_config(
    spark, settings, clips_dir
):
    settings({"spark.sql.adaptive.enabled": "false"})
    original_conf = spark.conf.getAll
    clips_df = CLIPS.read(spark, clips_dir)
    num_batches = (
        clips_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .executeColumnar()
        .count()
    )
    assert clips_df.count() == COUNT and num_batches >= COUNT * CLIP_BYTES / MAX_BYTES
    assert clips_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_cloned_session_inherits_runtime_config(spark, settings):
    settings({"spark.sql.files.maxPartitionBytes": "123456"})
    cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert cloned_session.conf.getAll == spark.conf.getAll | {
        "spark.sql.shuffle.partitions": "3"
    }


def test_emotion_training_set_writes_all_clips_in_small_row_groups(
    spark, monkeypatch, tmp_path, clips_dir
):
    monkeypatch.setattr("classwright.session._BYTES_PER_BUSY_CORE", 0)
    training_set_df = emotion_training_set_build(spark, clips_dir, str(tmp_path))
    assert (
        training_set_df.filter(
            "array_min(cells) = clip_id AND array_max(cells) = clip_id"
        ).count()
        == COUNT
    )
    file_metadata = [
        pq.read_metadata(path) for path in tmp_path.glob("*/sets/*/*.parquet")
    ]
    rows_per_group = [
        metadata.row_group(i).num_rows
        for metadata in file_metadata
        for i in range(metadata.num_row_groups)
    ]
    assert (
        sum(rows_per_group) == COUNT and max(rows_per_group) * CLIP_BYTES <= MAX_BYTES
    )
