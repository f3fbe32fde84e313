"""Utilities for materializing intermediate results in the cluster's shared scratch directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources import storage

BROADCAST_VALUES = 1_000_000

_scope_paths: ContextVar[list[str]] = ContextVar("written_in_scope")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tripmart-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local_mode(spark):
        return _get_local_temp_dir().name
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can read and write"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this Spark application's subdirectory of the shared directory."""
    app_id = spark.conf.get("spark.app.id")
    return f"{shared_folder(spark)}/tripmart-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    This truncates the lineage, survives executor loss, and allows downstream column pruning.
    It also enables automatic broadcast joins: the planner sees the actual file size and broadcasts
    the data if it is under ``spark.sql.autoBroadcastJoinThreshold``. Otherwise it plans a shuffle
    join, and adaptive query execution splits any skewed partitions.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.mode("errorifexists").parquet(path)
    _scope_paths.get([]).append(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards.

    Other DataFrames are ignored, so an iterative job can safely pass its initial input too.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            _delete_path(df.sparkSession, path)


def _delete_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = storage.resolve(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created inside the block.

    Results must be written elsewhere before the block exits. Mainly for streaming jobs, which run indefinitely.
    """
    written_paths: list[str] = []
    token = _scope_paths.set(written_paths)
    try:
        yield
    finally:
        _scope_paths.reset(token)
        for path in written_paths:
            _delete_path(spark, path)


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized DataFrame of fixed-width columns is small enough for a broadcast hint."""
    return materialized_df.count() * len(materialized_df.columns) <= BROADCAST_VALUES
