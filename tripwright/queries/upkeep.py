"""Trip table maintenance: corrections, incremental loads, backfills, compaction and upserts."""

from pyspark.sql import DataFrame, SparkSession

from tripwright.functions.expressions import create_literal_df
from tripwright.jobs import archive
from tripwright.jobs.backfill import backfill_by_day
from tripwright.jobs.corrections import CorrectedTrips
from tripwright.jobs.incremental import DailyTrips
from tripwright.operators.trips import TRIP_ROW_SCHEMA
from tripwright.queries.inputs import QueryInputs, with_numeric_distance
from tripwright.sources.csv_files import read_trip_files


def trips_refresh_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the supplier's corrections to a stored trip table and return the added and removed trips."""
    inputs = QueryInputs(spark, data_dir)
    corrected_trips = CorrectedTrips(spark, inputs.output("corrected-trips"))
    corrected_trips.load(inputs.feed())
    return corrected_trips.refresh(1, inputs.corrections())


def trips_daily_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a trip table incrementally and return its size and changes after each delivery day."""
    inputs = QueryInputs(spark, data_dir)
    daily_trips = DailyTrips(spark, inputs.output("daily-trips"))
    daily_trips.catch_up(inputs.feed())
    return daily_trips.ledger.read()


def trips_backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill trips, processing each delivery day independently."""
    inputs = QueryInputs(spark, data_dir)
    output_path = inputs.output("backfill")
    if not backfill_by_day(inputs.feed(), output_path):
        return create_literal_df(spark, [], f"dt date, {TRIP_ROW_SCHEMA}")
    return with_numeric_distance(
        read_trip_files(spark, output_path, partitions="dt date"), "dt"
    )


def trip_archive_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a stored, typed table with one row per trip."""
    inputs = QueryInputs(spark, data_dir)
    return archive.compact(
        inputs.archive(), inputs.output("compacted"), inputs.output("rejects")
    )


def trip_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly built trips, replacing all rows for their journeys, and return the updated archive."""
    inputs = QueryInputs(spark, data_dir)
    trip_archive = archive.TripArchive(spark, inputs.output("archive"))
    trip_archive.load(inputs.archive())
    trip_archive.upsert(1, inputs.feed())
    return trip_archive.table.read()
