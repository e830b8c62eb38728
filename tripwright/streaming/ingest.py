"""Streaming ingestion jobs that write each new row exactly once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, lit, struct, when, xxhash64

from tripwright import settings
from tripwright.functions import timestamps
from tripwright.functions.expressions import row_digest
from tripwright.functions.polygon import Polygon
from tripwright.operators import archive, points
from tripwright.operators.points import POINT_COLUMNS, POINT_SCHEMA
from tripwright.plans.lookup import LookupTable
from tripwright.sources.csv_files import TRIP_FIELDS, TRIP_TEXT_SCHEMA
from tripwright.sources.feed import FEED_SCHEMA
from tripwright.sources.scratch import materialize, materialize_with_metrics
from tripwright.sources.versioned import DAY_COL, AppendTable
from tripwright.streaming.base import StreamJob

_BUCKET_COL = "_bundle"
_BUCKET_S = 600

# This sort order keeps similar rows adjacent, which improves compression.
_POINT_KEYS = ("journey_id", "epoch_s", "data_point_id", "lat", "lon")


def get_quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of invalid raw rows for the streaming job at ``path``."""
    return AppendTable(spark, f"{path}/quarantine", f"{FEED_SCHEMA}, reason string")


def _append_deduplicated(
    table: AppendTable, version: int, df: DataFrame, keys: Sequence[str], bucket: Column
) -> None:
    """Append the minimum row per key, skipping keys that an earlier version wrote to the same day partition.

    ``bucket`` is a hash derived from the keys. Only stored rows in the batch's buckets are compared with it.
    A single shuffle then deduplicates within the batch and against stored rows, and partitions the output.
    """
    bucket_size = col("count")
    value_cols = [name for name in table.columns if name not in keys]

    def deduplicate(candidates_df: DataFrame) -> DataFrame:
        min_row = F.min(struct("is_new", *value_cols)).alias("chosen")
        return (
            candidates_df.groupBy(DAY_COL, *keys)
            .agg(min_row)
            .select(DAY_COL, *keys, "chosen.*")
        )

    buckets_df, (days, row_count, hot_buckets) = materialize_with_metrics(
        df.withColumn(_BUCKET_COL, bucket).groupBy(DAY_COL, _BUCKET_COL).count(),
        collect_set(DAY_COL),
        F.sum(bucket_size),
        collect_set(
            when(
                bucket_size > settings.get_rows_per_task(table.spark), col(_BUCKET_COL)
            )
        ),
    )
    candidates_df = df.withColumn("is_new", lit(True))
    if hot_buckets:
        # Pre-aggregate hot buckets map-side; otherwise all duplicates of a row would shuffle to one task.
        candidates_df = candidates_df.where(~bucket.isin(hot_buckets)).unionByName(
            deduplicate(candidates_df.where(bucket.isin(hot_buckets)))
        )

    prior_partitions = {
        v: shared_days
        for v in table.versions(version - 1)
        if (shared_days := table.days(v) & set(days))
    }
    if prior_partitions:
        is_shared_day = col(DAY_COL).isin(*set().union(*prior_partitions.values()))
        existing_df = (
            table.read_versions(prior_partitions)
            .where(is_shared_day)
            .withColumn(_BUCKET_COL, bucket)
        )
        matched_df = LookupTable(
            buckets_df.where(is_shared_day).select(_BUCKET_COL)
        ).join(existing_df, [_BUCKET_COL], "semi")
        candidates_df = candidates_df.unionByName(
            matched_df.select(DAY_COL, *keys, lit(False).alias("is_new")),
            allowMissingColumns=True,
        )

    partitioned_df = candidates_df.repartitionByRange(
        settings.compute_task_count(table.spark, row_count), DAY_COL, *keys
    )
    table.append(version, deduplicate(partitioned_df).where("is_new"), rebalance=False)


class PointIngest(StreamJob):
    """Appends valid points to a clean table, dropping duplicates and quarantining invalid rows.

    A redelivered point has the same capture date as the original, so however late it arrives, a batch
    only needs to scan the partitions for its own capture dates.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"{POINT_SCHEMA}, first_dt date, first_hr int"
        self.table = AppendTable(spark, f"{path}/points", schema, by_day=True)
        self.quarantine = get_quarantine_table(spark, path)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.quarantine.append(version, points.get_rejected_rows(batch_df))
        valid_df = points.normalize(batch_df).select(
            *POINT_COLUMNS,
            col("dt").alias("first_dt"),
            col("hr").alias("first_hr"),
            timestamps.utc_day(col("epoch_s")).alias(DAY_COL),
        )
        bucket = xxhash64("journey_id", floor(col("epoch_s") / _BUCKET_S))
        _append_deduplicated(self.table, version, valid_df, _POINT_KEYS, bucket)

    def result(self) -> DataFrame:
        return self.table.read()


class TripFilter(StreamJob):
    """Appends valid trips that exceed a length threshold and intersect a polygon, dropping duplicates.

    A duplicate has the same end day as the original, so a batch only scans the partitions for its own end days.
    """

    def __init__(
        self, spark: SparkSession, path: str, polygon: Polygon, threshold_m: int = 100
    ):
        super().__init__(spark, path)
        self._polygon = polygon
        self._threshold_m = threshold_m
        self.table = AppendTable(
            spark, f"{path}/trips", f"{TRIP_TEXT_SCHEMA}, digest binary", by_day=True
        )
        self.rejects = AppendTable(
            spark, f"{path}/rejects", f"{TRIP_TEXT_SCHEMA}, failing_field string"
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.rejects.append(version, archive.get_invalid_rows(batch_df))
        long_trips_df = archive.get_valid_trips(
            batch_df.where(archive.is_longer_than(self._threshold_m))
        )
        intersecting_df = long_trips_df.where(self._polygon.meets_line(col("path")))
        end_day = timestamps.utc_day(col("end_s")).alias(DAY_COL)
        output_df = intersecting_df.select(
            *TRIP_FIELDS, row_digest(*TRIP_FIELDS).alias("digest"), end_day
        )
        _append_deduplicated(
            self.table, version, materialize(output_df), ["digest"], xxhash64("digest")
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("digest")
