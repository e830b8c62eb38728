"""Queries that run each streaming job to completion on a replay of the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tripwright.functions.expressions import create_literal_df
from tripwright.queries.inputs import LENGTH_THRESHOLD_M, STUDY_ZONE, QueryInputs
from tripwright.sources.csv_files import TRIP_TEXT_SCHEMA
from tripwright.sources.folders import get_size_bytes
from tripwright.sources.scratch import scratch_scope
from tripwright.streaming.aggregates import CellSpeeds, LatestPositions, ZoneTraffic
from tripwright.streaming.base import StreamJob
from tripwright.streaming.ingest import PointIngest, TripFilter
from tripwright.streaming.replay import replay_feed, replay_trip_rows
from tripwright.streaming.revisions import LiveTrips, ReportingSessions, ZoneCrossings

_FEED_BYTES_PER_STATE_PARTITION = 1 << 30


def _get_state_partition_count(inputs: QueryInputs) -> int:
    partitions_by_size = (
        get_size_bytes(inputs.spark, inputs.feed_path)
        // _FEED_BYTES_PER_STATE_PARTITION
    )
    return max(partitions_by_size, inputs.spark.sparkContext.defaultParallelism)


def _run_job_on_feed(inputs: QueryInputs, job: StreamJob) -> DataFrame:
    with scratch_scope(inputs.spark):
        replay_feed(inputs.feed(), job, inputs.output("inbox"))
    return job.result()


def stream_make_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip table from a stream, updating trips as late points arrive."""
    inputs = QueryInputs(spark, data_dir)
    return _run_job_on_feed(inputs, LiveTrips(spark, inputs.output("live-trips")))


def stream_points_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate streamed points, and return the cleaned table."""
    inputs = QueryInputs(spark, data_dir)
    return _run_job_on_feed(inputs, PointIngest(spark, inputs.output("ingest")))


def stream_zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed points and journeys per zone and 15-minute window."""
    inputs = QueryInputs(spark, data_dir)
    return _run_job_on_feed(
        inputs, ZoneTraffic(spark, inputs.output("zone-traffic"), inputs.zone_index())
    )


def stream_cell_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed per grid cell over a 15-minute sliding window."""
    inputs = QueryInputs(spark, data_dir)
    job = CellSpeeds(
        spark,
        inputs.output("cell-speeds"),
        max_state_partitions=_get_state_partition_count(inputs),
    )
    return _run_job_on_feed(inputs, job)


def stream_zone_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a journey enters or exits a toll zone."""
    inputs = QueryInputs(spark, data_dir)
    return _run_job_on_feed(
        inputs,
        ZoneCrossings(spark, inputs.output("crossings"), inputs.zone_index("toll")),
    )


def stream_journey_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known position of each journey."""
    inputs = QueryInputs(spark, data_dir)
    job = LatestPositions(
        spark,
        inputs.output("latest"),
        max_state_partitions=_get_state_partition_count(inputs),
    )
    return _run_job_on_feed(inputs, job)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions during which each journey's GPS device was reporting."""
    inputs = QueryInputs(spark, data_dir)
    return _run_job_on_feed(inputs, ReportingSessions(spark, inputs.output("sessions")))


def stream_trip_filter(
    spark: SparkSession,
    data_dir: str,
    zone_code: str = STUDY_ZONE,
    threshold_m: int = LENGTH_THRESHOLD_M,
) -> DataFrame:
    """Stream trip files and return deduplicated trips longer than ``threshold_m`` that intersect a zone."""
    inputs = QueryInputs(spark, data_dir)
    area = inputs.polygon(zone_code)
    if area is None:
        return create_literal_df(spark, [], TRIP_TEXT_SCHEMA)
    job = TripFilter(spark, inputs.output("trip-filter"), area, threshold_m)
    with scratch_scope(spark):
        replay_trip_rows(inputs.archive(), job, inputs.output("inbox"))
    return job.result()
