"""Queries for traffic within zones and between districts."""

from pyspark.sql import DataFrame, SparkSession

from tripwright.jobs.zones import (
    read_trips_per_zone,
    report_invalid_zones,
    write_trips_per_zone,
)
from tripwright.operators import districts, sketches, zones
from tripwright.queries.inputs import QueryInputs, with_numeric_distance
from tripwright.sources.folders import write_and_read_table


def points_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points and journeys inside each valid zone."""
    inputs = QueryInputs(spark, data_dir)
    report_invalid_zones(inputs.zones(), inputs.output("unreadable-zones"))
    return zones.count_points_per_zone(inputs.points(), inputs.zone_index())


def make_trips_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trips from the points inside each zone, write one directory per zone and read them back."""
    inputs = QueryInputs(spark, data_dir)
    output_path = inputs.output("zone-trips")
    write_trips_per_zone(inputs.feed(), inputs.zones(), output_path)
    return with_numeric_distance(
        read_trips_per_zone(inputs.zones(), output_path), "zone_code"
    )


def trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify archived trips as internal, inbound, outbound or through traffic for each zone they intersect."""
    inputs = QueryInputs(spark, data_dir)
    return zones.classify_trip_movements(inputs.keyed_trips(), inputs.zone_index())


def zone_distance_driven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance in metres that archived trips cover within each zone."""
    inputs = QueryInputs(spark, data_dir)
    return zones.compute_distance_driven(inputs.keyed_trips(), inputs.zone_index())


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry and exit times for each journey and zone."""
    inputs = QueryInputs(spark, data_dir)
    return zones.find_visits(
        inputs.points(), inputs.zone_index(), heavy=inputs.heavy_journeys()
    )


def zone_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and maximum vehicle dwell times per zone."""
    return zones.compute_dwell_times(zone_visits(spark, data_dir))


def zone_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum number of concurrent vehicles in each zone."""
    inputs = QueryInputs(spark, data_dir)
    return zones.compute_peak_occupancy(
        inputs.points(), inputs.zone_index(), heavy=inputs.heavy_journeys()
    )


def zone_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speeds by zone and local hour of day."""
    inputs = QueryInputs(spark, data_dir)
    return zones.compute_speed_profile(inputs.points(), inputs.zone_index())


def approx_zone_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct journeys per zone, by day and overall, from stored daily sketches."""
    inputs = QueryInputs(spark, data_dir)
    daily_sketches = sketches.build_daily_zone_sketches(
        inputs.points(), inputs.zone_index()
    )
    return sketches.estimate_distinct_journeys(
        write_and_read_table(daily_sketches, inputs.output("zone-sketches"))
    )


def district_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the district origin-destination matrix from archived trips."""
    inputs = QueryInputs(spark, data_dir)
    return districts.build_od_matrix(
        inputs.archived_trips(), inputs.zone_index("district")
    )


def district_popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent district sequences for each origin-destination pair."""
    inputs = QueryInputs(spark, data_dir)
    return districts.find_popular_routes(
        inputs.keyed_trips(), inputs.zone_index("district")
    )


def district_longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest archived trips for each origin district."""
    inputs = QueryInputs(spark, data_dir)
    return districts.find_longest_trips(
        inputs.compacted_trips(), inputs.zone_index("district")
    )


def district_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and upper-tail travel times between districts."""
    inputs = QueryInputs(spark, data_dir)
    return districts.compute_travel_times(
        inputs.trip_vertices(), inputs.zone_index("district")
    )
