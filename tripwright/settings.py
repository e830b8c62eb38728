"""Tuning settings, read from the Spark session config under ``spark.tripwright.*``.

These only affect how work is distributed, never what a job returns or writes.
"""

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PARALLELISM_KEY = "spark.tripwright.parallelism"
HEAVY_ROWS_KEY = "spark.tripwright.heavyRows"
ROWS_PER_TASK_KEY = "spark.tripwright.rowsPerTask"
BROADCAST_BYTES_KEY = "spark.tripwright.broadcastBytes"
CHANGES_PER_SNAPSHOT_KEY = "spark.tripwright.changesPerSnapshot"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_override_lock = threading.Lock()


def _get_int_conf(spark: SparkSession, key: str, default: int) -> int:
    return int(spark.conf.get(key, str(default)))


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a shuffle stage. A key with more than one task's share of rows is skewed."""
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    return _get_int_conf(
        spark,
        PARALLELISM_KEY,
        max(shuffle_partitions, spark.sparkContext.defaultParallelism),
    )


def get_skew_row_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a key is never split, since a single task processes it quickly."""
    return _get_int_conf(spark, HEAVY_ROWS_KEY, 50_000)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for in-memory sorts."""
    return _get_int_conf(spark, ROWS_PER_TASK_KEY, 250_000)


def compute_task_count(spark: SparkSession, row_count: int | None) -> int:
    """Compute a task count that targets `get_rows_per_task` rows per task and leaves no core idle."""
    return max(
        math.ceil((row_count or 0) / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def get_broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return _get_int_conf(spark, BROADCAST_BYTES_KEY, 64 * 1024 * 1024)


def get_changes_per_snapshot(spark: SparkSession) -> int:
    """Return the number of versions after which a keyed table's changes are compacted to speed up reads."""
    return _get_int_conf(spark, CHANGES_PER_SNAPSHOT_KEY, 16)


@contextmanager
def shuffle_partitions_at_most(
    spark: SparkSession, limit: int | None
) -> Iterator[None]:
    """Temporarily cap the session's shuffle partition count at ``limit``, if given."""
    with _override_lock:
        original_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            min(original_partitions, limit or original_partitions),
        )
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
