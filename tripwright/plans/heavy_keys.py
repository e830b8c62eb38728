"""Detect heavy (skewed) keys that have too many rows for one task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, count, desc, xxhash64

from tripwright import settings

# Expected number of sampled rows for a key at the skew threshold.
_SAMPLED_ROWS_PER_HEAVY_KEY = 100

# Slices are smaller than regular tasks, so that stages with only heavy keys still use the whole cluster.
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class HeavyKeys:
    """Hashes of the heavy keys in ``columns``, and the total number of slices to split their rows into."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    slices: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds_row(self) -> Column:
        """Return whether a row belongs to a heavy key; never null."""
        return xxhash64(*self.columns).isin(*self.hashes)


def find_heavy_keys(df: DataFrame, columns: Sequence[str]) -> HeavyKeys:
    """Estimate from a sample which keys have too many rows for one task.

    Returns at most `settings.get_parallelism` keys. The estimate only selects the execution path for
    a key's rows: both paths process every row and give the same result.
    """
    spark = df.sparkSession
    skew_threshold = settings.get_skew_row_threshold(spark)
    num_tasks = settings.get_parallelism(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HEAVY_KEY / skew_threshold)
    sample = (
        df.select(*columns)
        .sample(fraction, seed=0)
        .select(xxhash64(*columns).alias("key"))
    )
    estimated_counts = sample.rollup("key").agg((count("*") / fraction).alias("rows"))
    top_counts = estimated_counts.orderBy(desc("rows"), asc_nulls_first("key")).take(
        num_tasks + 1
    )
    if not top_counts:
        return HeavyKeys(tuple(columns))

    grand_total, *key_counts = top_counts
    rows_per_task = max(skew_threshold, grand_total.rows / num_tasks)
    heavy_counts = [entry for entry in key_counts if entry.rows > rows_per_task]
    num_slices = math.ceil(
        _SLICES_PER_TASK * sum(entry.rows for entry in heavy_counts) / rows_per_task
    )
    return HeavyKeys(
        tuple(columns), tuple(entry.key for entry in heavy_counts), num_slices
    )
