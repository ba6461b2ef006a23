"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from touchline import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

_materialized: WeakSet[DataFrame] = WeakSet()
_checkpoint_dir_lock = threading.Lock()
_temp_dir: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    In local mode, defaults to a temporary directory that is deleted at process exit. On a cluster
    it must be configured explicitly, because no local directory is visible to every executor.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="touchline-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/touchline-{app_id}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Redirect ``materialize`` output to a temporary directory that is deleted on exit.

    Final results must be written elsewhere: DataFrames that depend on data materialized inside the
    block cannot be used after it exits.
    """
    temp_dir = new_scratch_path(spark, "steps")
    token = _temp_dir.set(temp_dir)
    try:
        yield
    finally:
        _temp_dir.reset(token)
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, to avoid recomputing it on reuse.

    Uses Parquet rather than a checkpoint so that downstream reads benefit from column pruning and
    the planner has size statistics. A DataFrame already returned by this function is not written
    again.
    """
    if rows in _materialized:
        return rows
    spark = rows.sparkSession
    temp_dir = _temp_dir.get()
    path = (
        f"{temp_dir}/{uuid.uuid4().hex}"
        if temp_dir
        else new_scratch_path(spark, "step")
    )
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage. Unlike ``materialize``, preserves partitioning and order."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()
