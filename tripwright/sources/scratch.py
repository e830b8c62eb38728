"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

They outlive any executor, so a lost machine costs a task and never the job. Only a local
session without that setting gets a temporary folder instead, which lasts until the program ends.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tripwright.functions.expressions import alias_columns
from tripwright.sources.folders import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tripwright-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return (
        f"{_active_scope.get() or _get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column, compression: str | None = None
) -> tuple[DataFrame, list]:
    """`materialize` a DataFrame and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    metrics = {f"value_{i}": aggregate for i, aggregate in enumerate(aggregates)}
    materialized_df = materialize(
        df.observe(observation, *alias_columns(metrics)), compression
    )
    metric_values = observation.get
    return materialized_df, [metric_values[name] for name in metrics]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a new directory that is deleted on exit.

    Write results inside the block: DataFrames built in it cannot be read after it exits.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _active_scope.set(scope_dir)
    try:
        yield
    finally:
        _active_scope.reset(token)
        file_system, hadoop_path = resolve_hadoop_path(spark, scope_dir)
        file_system.delete(hadoop_path, True)
