"""Jobs that process all zones in a single run."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripwright.operators import points, trips, zones
from tripwright.operators.trips import GapLimits
from tripwright.operators.zone_index import ZoneIndex, get_invalid_zones
from tripwright.plans.lookup import LookupTable
from tripwright.sources import csv_files, folders
from tripwright.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


def report_invalid_zones(zone_table: DataFrame, report_path: str) -> int:
    """Write invalid zones to ``report_path``, log a warning if there are any, and return their count."""
    invalid_count = folders.write_and_read_table(
        get_invalid_zones(zone_table), report_path
    ).count()
    if invalid_count:
        log.warning(
            "%d zones are unreadable and were left out; see %s",
            invalid_count,
            report_path,
        )
    return invalid_count


def write_trips_per_zone(
    feed: DataFrame,
    zone_table: DataFrame,
    output_root: str,
    limits: GapLimits = GapLimits(),
) -> None:
    """Segment the points in each zone into trips and write them as CSV to ``trips/zone=<label>``.

    Invalid zones are written to ``unreadable_zones``. See `folders.to_safe_folder_name` for the label format.
    """
    report_invalid_zones(zone_table, f"{output_root}/unreadable_zones")
    with scratch_scope(feed.sparkSession):
        zone_index = ZoneIndex(zone_table)
        skewed_journeys = trips.heavy_journeys(feed)
        trips_df = zones.segment_trips_per_zone(
            points.normalize(feed), zone_index, limits, heavy=skewed_journeys
        )
        output_df = trips.as_trip_rows(
            trips_df.withColumn("zone", folders.to_safe_folder_name(col("zone_code"))),
            "zone",
        )
        csv_files.write_csv(
            output_df.hint("rebalance", "zone"),
            f"{output_root}/trips",
            partition_by=["zone"],
        )


def read_trips_per_zone(zone_table: DataFrame, output_root: str) -> DataFrame:
    """Read the output of `write_trips_per_zone` as string columns and add each row's ``zone_code``."""
    trips_df = csv_files.read_trip_files(
        zone_table.sparkSession, f"{output_root}/trips", partitions="zone string"
    )
    zone_lookup = LookupTable(
        zone_table.select(
            "zone_code", folders.to_safe_folder_name(col("zone_code")).alias("zone")
        )
    )
    return zone_lookup.join(trips_df, ["zone"]).drop("zone")
