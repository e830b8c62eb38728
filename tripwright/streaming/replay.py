"""Backfill streaming jobs by replaying stored tables as input files."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripwright.sources import csv_files
from tripwright.sources.feed import list_delivery_days, stream_feed
from tripwright.streaming.base import StreamJob


def replay_feed(
    feed_df: DataFrame, job: StreamJob, input_dir: str, num_batches: int = 3
) -> None:
    """Write raw rows to an empty input directory in batches of delivery days, running the job after each.

    The job can then resume with any new files that arrive in that directory.
    """
    days = list_delivery_days(feed_df)
    days_per_batch = max(math.ceil(len(days) / num_batches), 1)
    for offset in range(0, len(days), days_per_batch):
        feed_df.where(
            col("dt").isin(days[offset : offset + days_per_batch])
        ).write.mode("append").parquet(input_dir)
        job.catch_up(stream_feed(feed_df.sparkSession, input_dir))


def replay_trip_rows(
    trips_df: DataFrame, job: StreamJob, input_dir: str, num_batches: int = 3
) -> None:
    """Write trip rows to an empty input directory as CSV files, then run the job over them in batches."""
    spark = trips_df.sparkSession
    files_per_batch = spark.sparkContext.defaultParallelism
    csv_files.write_csv(trips_df.repartition(num_batches * files_per_batch), input_dir)
    job.catch_up(csv_files.stream_trip_files(spark, input_dir, files_per_batch))
