"""Queries that run the file-based jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripwright.functions.expressions import create_literal_df
from tripwright.jobs import requests, study, trip_files
from tripwright.operators.journeys import EXPORT_FIELDS
from tripwright.operators.trips import TRIP_ROW_SCHEMA
from tripwright.queries.inputs import (
    CORRIDOR_ZONE,
    LENGTH_THRESHOLD_M,
    SHUTTLE_JOURNEY,
    STUDY_ZONE,
    QueryInputs,
    with_numeric_distance,
)
from tripwright.sources.csv_files import TRIP_TEXT_SCHEMA, read_trip_files


def _rejects(inputs: QueryInputs) -> trip_files.RejectPolicy:
    return trip_files.RejectPolicy(inputs.output("rejects"))


def make_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment journeys into continuous trips, each with a linestring, journey ID, end time and length."""
    inputs = QueryInputs(spark, data_dir)
    output_path = inputs.output("trips")
    trip_files.make_trips(
        spark, inputs.feed_path, output_path, rejects=_rejects(inputs)
    )
    return with_numeric_distance(read_trip_files(spark, output_path))


def make_trips_in_polygon(
    spark: SparkSession, data_dir: str, zone_code: str = STUDY_ZONE
) -> DataFrame:
    """Build trips using only the points inside a zone."""
    inputs = QueryInputs(spark, data_dir)
    area = inputs.polygon(zone_code)
    output_path = inputs.output("trips")
    if area is None:
        return create_literal_df(spark, [], TRIP_ROW_SCHEMA)
    trip_files.make_trips_in_polygon(
        spark, inputs.feed_path, output_path, area.text, rejects=_rejects(inputs)
    )
    return with_numeric_distance(read_trip_files(spark, output_path))


def filter_trips_by_length(
    spark: SparkSession, data_dir: str, threshold_m: int = LENGTH_THRESHOLD_M
) -> DataFrame:
    """Return the unmodified archive rows whose stored length exceeds ``threshold_m``."""
    inputs = QueryInputs(spark, data_dir)
    output_path = inputs.output("long-trips")
    trip_files.filter_by_length(
        spark,
        inputs.archive_files(),
        output_path,
        threshold_m,
        rejects=_rejects(inputs),
    )
    return read_trip_files(spark, output_path)


def filter_trips_by_polygon(
    spark: SparkSession, data_dir: str, zone_code: str = STUDY_ZONE
) -> DataFrame:
    """Return the unmodified archive rows whose linestring intersects a zone."""
    inputs = QueryInputs(spark, data_dir)
    area = inputs.polygon(zone_code)
    output_path = inputs.output("meeting-trips")
    if area is None:
        return create_literal_df(spark, [], TRIP_TEXT_SCHEMA)
    trip_files.filter_by_polygon(
        spark, inputs.archive_files(), output_path, area.text, rejects=_rejects(inputs)
    )
    return read_trip_files(spark, output_path, header=False)


def export_journey(
    spark: SparkSession, data_dir: str, journey_id: str = SHUTTLE_JOURNEY
) -> DataFrame:
    """Export one journey to a file and return its rows with line numbers."""
    inputs = QueryInputs(spark, data_dir)
    lines, _ = trip_files.write_journey(
        inputs.feed(), journey_id, inputs.output("journey"), rejects=_rejects(inputs)
    )
    return lines.select("line_no", *EXPORT_FIELDS)


def run_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all queued requests and return the status and output row count of each."""
    inputs = QueryInputs(spark, data_dir)
    return requests.run_queue(
        inputs.job_requests(),
        inputs.feed_path,
        inputs.archive_files(),
        inputs.output("runs"),
    )


def study_trips_end_to_end(
    spark: SparkSession,
    data_dir: str,
    zone_code: str = STUDY_ZONE,
    threshold_m: int = LENGTH_THRESHOLD_M,
    corridor_code: str = CORRIDOR_ZONE,
) -> DataFrame:
    """Chain all three file jobs to find long trips inside the study zone that intersect the corridor."""
    inputs = QueryInputs(spark, data_dir)
    area = inputs.polygon(zone_code)
    corridor = inputs.polygon(corridor_code)
    if area is None or corridor is None:
        return create_literal_df(spark, [], TRIP_ROW_SCHEMA)
    path = study.run_study(
        spark,
        inputs.feed_path,
        inputs.output("study"),
        area.text,
        threshold_m,
        corridor.text,
    )
    return with_numeric_distance(read_trip_files(spark, path, header=False))
