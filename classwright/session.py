"""Spark session setup, the shared checkpoint directory, and helpers that control DataFrame execution."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Delete checkpoint files once their DataFrame is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let each task write a few table partitions concurrently instead of sorting its rows.
    _MAX_CONCURRENT_WRITERS_KEY: "4",
    # Keep streaming deduplication state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Unix domain sockets save about 30 ms per Python task. Local only: cluster temp paths may exceed the socket path limit.
_LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}

# Below this many input bytes per core, a scan has too few splits to keep every core busy.
_BYTES_PER_BUSY_CORE = 3 << 20


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override the library's defaults."""
    defaults = _SESSION_SETTINGS | (
        _LOCAL_SETTINGS if (master or "").startswith("local[") else {}
    )
    builder = SparkSession.builder.appName("classwright").config(
        map={**defaults, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, which serves as a proxy for data size."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="classwright-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that later actions and retries do not recompute it."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting for the actions inside a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with ``settings`` applied. The original and threads using it are unaffected."""
    new_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    return new_session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``spark`` via a union with an empty DataFrame, since a union uses its left side's session."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    ]
    return spark.range(1).select(*null_columns).limit(0).union(df)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each action's shuffle files as soon as it finishes, instead of waiting for garbage collection."""
    return with_setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Enable shuffle cleanup for one DataFrame's actions; a thread-safe variant of :func:`eager_shuffle_cleanup`."""
    return bind_to_session(
        clone_session(df.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}), df
    )


def concurrent_file_writers(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Let each task keep a file open in all ``num_partitions`` table partitions instead of sorting its rows."""
    return with_setting(spark, _MAX_CONCURRENT_WRITERS_KEY, str(num_partitions + 1))


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. A large input is not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )
    return (
        df.repartition(num_cores, *partition_cols)
        if input_bytes < num_cores * _BYTES_PER_BUSY_CORE
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows via Arrow, so Spark can plan and read it without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent Spark actions on up to ``max_workers`` threads and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
