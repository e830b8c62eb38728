"""I/O for the raw point feed: Parquet files with nested position and metrics, usually partitioned by hour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripwright.sources.folders import glob, create_overwrite_writer

FIX_COLUMNS = ("dataPointId", "journeyId", "capturedTimestamp", "location", "metrics")
FIX_SCHEMA = (
    "dataPointId string, journeyId string, capturedTimestamp string, "
    "location struct<latitude: double, longitude: double>, "
    "metrics struct<speed: double, heading: double>"
)
FEED_SCHEMA = f"{FIX_SCHEMA}, dt date, hr int"

HOURLY_FILES = "dt=*/hr=*/*.gz.parquet"


def read_feed(
    spark: SparkSession, path: str, base_path: str | None = None
) -> DataFrame:
    """Read point files from a path or glob, ignoring columns not in `FEED_SCHEMA`.

    The delivery day ``dt`` and hour ``hr`` come from the files or their partition directories. If a glob
    matches paths inside those directories, set ``base_path`` to the table root to retain both columns.
    """
    reader = spark.read.schema(FEED_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read point files as a stream, in arrival order."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_hourly_folders(feed_df: DataFrame, path: str) -> None:
    """Write raw rows as gzip-compressed Parquet, partitioned by delivery day and hour."""
    create_overwrite_writer(feed_df.hint("rebalance", "dt", "hr"), "dt", "hr").parquet(
        path, compression="gzip"
    )


def read_hourly_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read the files written by `write_hourly_folders`, ignoring any other files."""
    has_partitions = bool(glob(spark, f"{path}/dt=*"))
    return read_feed(
        spark, f"{path}/{HOURLY_FILES}" if has_partitions else path, base_path=path
    )


def list_delivery_days(feed_df: DataFrame) -> list[date]:
    """Return the distinct delivery days in ascending order."""
    return sorted(row.dt for row in feed_df.select("dt").distinct().collect())
