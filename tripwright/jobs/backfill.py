"""Backfill trips by segmenting each delivery day independently."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripwright.jobs.concurrency import side_jobs
from tripwright.operators import points, trips
from tripwright.operators.trips import GapLimits
from tripwright.sources import csv_files, folders
from tripwright.sources.feed import list_delivery_days
from tripwright.sources.scratch import scratch_scope


def backfill_by_day(
    feed: DataFrame,
    output_root: str,
    limits: GapLimits = GapLimits(),
    max_workers: int = 4,
) -> list[date]:
    """Write each day's trips as CSV to ``<output_root>/dt=<day>`` and return the days processed.

    A day is marked finished once its partition is fully written. A rerun skips finished days and reprocesses the rest.
    """
    spark = feed.sparkSession

    def get_partition_path(day: date) -> str:
        return f"{output_root}/dt={day}"

    def run_day(day: date) -> None:
        daily_feed = feed.where(col("dt") == day)
        with scratch_scope(spark):
            trips_df = trips.segment_trips(
                points.normalize(daily_feed),
                limits,
                heavy=trips.heavy_journeys(daily_feed),
            )
            csv_files.write_csv(trips.as_trip_rows(trips_df), get_partition_path(day))
        folders.mark_finished(spark, get_partition_path(day))

    pending_days = [
        day
        for day in list_delivery_days(feed)
        if not folders.is_finished(spark, get_partition_path(day))
    ]
    with side_jobs(spark, max_workers) as submit:
        for day in pending_days:
            submit(run_day, day)
    return pending_days
