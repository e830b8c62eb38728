"""Schemas and a reader for the tables in a data directory, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripwright.sources.csv_files import TRIP_TEXT_SCHEMA
from tripwright.sources.feed import FIX_SCHEMA, read_feed

CORRECTION_SCHEMA = (
    f"correction_id bigint, op string, issued_at timestamp, {FIX_SCHEMA}"
)
JOURNEY_REQUEST_SCHEMA = (
    "request_id bigint, journey_id string, kind string, requested_at timestamp"
)
JOB_REQUEST_SCHEMA = (
    "run_id bigint, input_path string, output_path string, target string, param string"
)
ZONE_SCHEMA = "zone_code string, kind string, wkt string"
ROAD_SCHEMA = "road_id bigint, speed_limit int, wkt string"


@dataclass(frozen=True)
class TableReader:
    """Reads tables with explicit schemas to avoid triggering a Spark job for schema inference."""

    spark: SparkSession
    data_dir: str

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    @property
    def feed_path(self) -> str:
        """Path to the raw GPS points table."""
        return self._path("gps_points")

    def feed(self) -> DataFrame:
        """Read the raw GPS points, one row per delivered fix."""
        return read_feed(self.spark, self.feed_path)

    def corrections(self) -> DataFrame:
        """Read the supplier's corrections: upserts and deletes of individual points."""
        return self._read("gps_corrections", CORRECTION_SCHEMA)

    def archive(self) -> DataFrame:
        """Read the archived trip rows, with all columns as strings."""
        return self._read("trip_archive", TRIP_TEXT_SCHEMA)

    def journey_requests(self) -> DataFrame:
        """Read the requests to export or erase individual journeys."""
        return self._read("journey_requests", JOURNEY_REQUEST_SCHEMA)

    def job_requests(self) -> DataFrame:
        """Read the queued job requests, each holding the command-line arguments for one run."""
        return self._read("job_requests", JOB_REQUEST_SCHEMA)

    def zones(self) -> DataFrame:
        """Read the zone polygons; ``zone_code`` is unique."""
        return self._read("zones", ZONE_SCHEMA)

    def roads(self) -> DataFrame:
        """Read the road network; ``road_id`` is unique."""
        return self._read("roads", ROAD_SCHEMA)

    def zone_text(self, zone_code: str) -> str | None:
        """Return a zone's WKT, or None if the zone does not exist."""
        zone = self.zones().where(col("zone_code") == zone_code).select("wkt").first()
        return zone.wkt if zone else None
