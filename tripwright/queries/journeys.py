"""Queries for journey analysis and trip segmentation."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators import companions, journeys, smoothing, trips
from tripwright.operators.points import POINT_COLUMNS
from tripwright.operators.trips import GapLimits
from tripwright.queries.inputs import QueryInputs

GAP_LIMIT_GRID = tuple(
    GapLimits(*thresholds) for thresholds in product((60, 300, 900), (250, 1000, 4000))
)


def point_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time and distance between consecutive points and flag trip breaks."""
    inputs = QueryInputs(spark, data_dir)
    return trips.point_gaps(inputs.points(), heavy=inputs.heavy_journeys())


def trip_break_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trip breaks by cause: time gap, distance gap or both."""
    inputs = QueryInputs(spark, data_dir)
    return trips.count_gaps_by_cause(inputs.points(), heavy=inputs.heavy_journeys())


def point_trip_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each point with its segmentation role and trip number."""
    inputs = QueryInputs(spark, data_dir)
    roles_df = trips.assign_point_roles(
        inputs.points().select(*POINT_COLUMNS), heavy=inputs.heavy_journeys()
    )
    return roles_df.select("journey_id", "seq", "data_point_id", "role", "trip_no")


def journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the points, time span, speeds and trips of each journey."""
    inputs = QueryInputs(spark, data_dir)
    return trips.journey_summary(inputs.points(), heavy=inputs.heavy_journeys())


def trip_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's start, end, stationary time, and planar and geodesic lengths."""
    inputs = QueryInputs(spark, data_dir)
    return trips.trip_details(inputs.points(), heavy=inputs.heavy_journeys())


def trip_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare segmentation totals across nine combinations of time and distance thresholds."""
    inputs = QueryInputs(spark, data_dir)
    return trips.compare_limits(
        inputs.points(), GAP_LIMIT_GRID, heavy=inputs.heavy_journeys()
    )


def make_trips_despiked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment journeys into trips after removing single-point GPS spikes."""
    inputs = QueryInputs(spark, data_dir)
    return trips.as_trip_rows(
        trips.segment_despiked_trips(inputs.points(), heavy=inputs.heavy_journeys())
    )


def journey_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stops where a vehicle was stationary for at least two minutes."""
    inputs = QueryInputs(spark, data_dir)
    return journeys.detect_stops(inputs.points(), heavy=inputs.heavy_journeys())


def harsh_driving_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect harsh braking and acceleration events, with their time and location."""
    inputs = QueryInputs(spark, data_dir)
    return journeys.detect_harsh_events(inputs.points(), heavy=inputs.heavy_journeys())


def journeys_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all journeys to aligned ten-second intervals."""
    inputs = QueryInputs(spark, data_dir)
    return journeys.resample(inputs.points(), heavy=inputs.heavy_journeys())


def journeys_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running, smoothed position estimate for each point."""
    inputs = QueryInputs(spark, data_dir)
    return smoothing.smooth(inputs.points(), heavy=inputs.heavy_journeys())


def journey_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of journeys that were close together at the same time."""
    return companions.find_encounters(QueryInputs(spark, data_dir).points())


def journey_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link journeys to reconstruct drives that were split by journey id rotation."""
    return companions.link_journeys(QueryInputs(spark, data_dir).points())
