"""Preprocessed inputs and default parameters shared by the queries."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripwright.functions.polygon import Polygon, InvalidPolygonError
from tripwright.operators import archive, points, trips
from tripwright.operators.zone_index import ZoneIndex
from tripwright.plans.heavy_keys import HeavyKeys
from tripwright.plans.sequences import OrderedGroups
from tripwright.sources import csv_files
from tripwright.sources.scratch import new_scratch_path
from tripwright.sources.tables import TableReader

log = logging.getLogger(__name__)

# Default query parameters: the study area, the ring road through it, the shuttle that never
# rotates its journey id, and the length above which a trip is classified as long.
STUDY_ZONE = "study_area"
CORRIDOR_ZONE = "r1_belt"
SHUTTLE_JOURNEY = "5f3a9c0e7b1d4862a0c4e19b73d6f2580b9e41c7"
LENGTH_THRESHOLD_M = 100


class QueryInputs(TableReader):
    """Reads the tables in a data directory and prepares them for the operators."""

    def points(self) -> DataFrame:
        """Return the valid points with a flattened schema."""
        return points.normalize(self.feed())

    def heavy_journeys(self) -> HeavyKeys:
        """Return the keys of journeys that are too large for a single task."""
        return trips.heavy_journeys(self.feed())

    def trip_vertices(self) -> OrderedGroups:
        """Segment all valid points into trips and return the trip vertices."""
        return trips.trip_vertices(self.points(), heavy=self.heavy_journeys())

    def archived_trips(self) -> DataFrame:
        """Return the valid archive rows as typed trips, including duplicates."""
        return archive.get_valid_trips(self.archive())

    def keyed_trips(self) -> DataFrame:
        """Return the valid archive rows, keyed for vertex- and segment-level processing."""
        return archive.keyed_trips(self.archive())

    def compacted_trips(self) -> DataFrame:
        """Return archived trips with their paths, deduplicated by journey and end time."""
        return archive.with_paths(archive.compacted_trips(self.archive()))

    def archive_files(self) -> str:
        """Write the archive in its source CSV format for file-based jobs and return the directory."""
        output_dir = self.output("trip-files")
        csv_files.write_csv(self.archive(), output_dir)
        return output_dir

    def zone_index(self, kind: str | None = None) -> ZoneIndex:
        """Build an index of the zones, optionally filtered by kind."""
        return ZoneIndex(self.zones(), kind)

    def polygon(self, zone_code: str) -> Polygon | None:
        """Return a zone's polygon, or log a warning and return None if the zone is missing or invalid."""
        try:
            return Polygon(self.zone_text(zone_code))
        except InvalidPolygonError as error:
            log.warning(
                "zone %s is missing or unreadable, so nothing lies in it: %s",
                zone_code,
                error,
            )
            return None

    def output(self, label: str) -> str:
        """Return a new job output path in the shared scratch space."""
        return new_scratch_path(self.spark, label)


def with_numeric_distance(csv_df: DataFrame, *leading_cols: str) -> DataFrame:
    """Select the trip columns from our own CSV output, casting ``distance`` to a numeric ``distance_m``."""
    distance_m = col("distance").cast("bigint").alias("distance_m")
    return csv_df.select(*leading_cols, "wkt", "journey_id", "end_time", distance_m)
