"""Maintenance jobs for the trip archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from tripwright.functions import planar, wkt
from tripwright.operators import archive, points, trips
from tripwright.operators.simplify import simplify
from tripwright.operators.trips import TRIP_ROW_SCHEMA, GapLimits
from tripwright.sources import csv_files, folders
from tripwright.sources.scratch import materialize, scratch_scope
from tripwright.sources.versioned import KeyedTable


def parse_trip_files(
    spark: SparkSession, input_path: str, quarantine_path: str
) -> DataFrame:
    """Parse trip CSV files into typed trips, writing invalid rows to the quarantine directory."""
    folders.require_input_outside_output(spark, input_path, quarantine_path)
    raw_df = csv_files.read_trip_files(spark, input_path)
    folders.write_table(archive.get_invalid_rows(raw_df), quarantine_path)
    return archive.get_valid_trips(raw_df)


def compact(raw_df: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """Overwrite a table, partitioned by ``end_date``, with one typed row per trip, and return it."""
    folders.write_table(archive.get_invalid_rows(raw_df), rejects_path)
    compacted_df = archive.compacted_trips(raw_df).select(
        *archive.TRIP_KEY, "end_date", "distance_m", "wkt", "copies"
    )
    return folders.write_and_read_table(compacted_df, table_path, "end_date")


def write_simplified(
    raw_df: DataFrame, output_path: str, tolerance_degrees: float = 0.0001
) -> DataFrame:
    """Write the compacted trips with simplified lines as trip CSV, and return which vertices were ``kept``.

    The length is recomputed from the simplified line, so the file passes a length audit.
    """
    simplified_df = simplify(
        archive.with_paths(archive.compacted_trips(raw_df)), tolerance_degrees
    )
    simplified_df = materialize(
        simplified_df.select(
            *archive.TRIP_KEY, size("path").alias("vertices"), "kept", "simple_path"
        )
    )
    line_wkt = wkt.format_linestring(col("simple_path"))
    length_m = planar.path_length_m(col("simple_path"))
    csv_files.write_csv(
        simplified_df.select(
            line_wkt.alias("wkt"), *archive.TRIP_KEY, length_m.alias("distance_m")
        ),
        output_path,
    )
    return simplified_df.drop("simple_path")


class TripArchive:
    """A versioned trip archive in which newly segmented trips replace the provisional rows of the same journeys."""

    def __init__(self, spark: SparkSession, path: str, limits: GapLimits = GapLimits()):
        self._spark = spark
        self._limits = limits
        self.rejects_path = f"{path}/rejects"
        self.table = KeyedTable(
            spark, f"{path}/trips", f"{TRIP_ROW_SCHEMA}, source string", ["journey_id"]
        )

    def load(self, raw_df: DataFrame) -> None:
        """Load the valid raw rows as version 0 and quarantine the rest. No-op if already loaded."""
        if self.table.is_loaded():
            return
        folders.write_table(archive.get_invalid_rows(raw_df), self.rejects_path)
        self.table.load(
            archive.get_valid_trips(raw_df).withColumn("source", lit("archive"))
        )

    def upsert(self, version: int, feed_df: DataFrame) -> None:
        """Recompute and atomically replace the trips of every journey that has a valid point in the feed."""
        if self.table.has(version):
            return
        with scratch_scope(self._spark):
            valid_df = points.normalize(feed_df)
            trips_df = trips.segment_trips(
                valid_df, self._limits, heavy=trips.heavy_journeys(feed_df)
            )
            updates_df = trips.as_trip_rows(trips_df).withColumn("source", lit("feed"))
            self.table.replace(
                version, updates_df, cleared=valid_df.select("journey_id").distinct()
            )
