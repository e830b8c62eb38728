"""Queries that clean, validate and serve the point feed."""

from pyspark.sql import DataFrame, SparkSession

from tripwright.functions.expressions import create_literal_df
from tripwright.jobs import journey_requests
from tripwright.jobs.corrections import PointStore
from tripwright.jobs.trip_files import RejectPolicy
from tripwright.jobs.tiles import TileStore
from tripwright.operators import points, sketches
from tripwright.operators.points import POINT_COLUMNS, POINT_SCHEMA
from tripwright.queries.inputs import STUDY_ZONE, QueryInputs
from tripwright.sources import feed, folders


def points_normalize(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the valid points as a flat, typed table. Log invalid row counts, or fail on them in strict mode."""
    raw_df = QueryInputs(spark, data_dir).feed()
    RejectPolicy(strict=strict).take(points.get_rejected_rows(raw_df))
    return points.normalize(raw_df).drop("dt", "hr")


def points_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw rows for the supplier and return them with their rejection reasons."""
    inputs = QueryInputs(spark, data_dir)
    quarantine_df = folders.write_and_read_table(
        points.get_rejected_rows(inputs.feed()), inputs.output("quarantine")
    )
    report_df = quarantine_df.select(
        "dataPointId", "journeyId", "capturedTimestamp", "dt", "hr", "reason"
    )
    return report_df.toDF(
        "data_point_id", "journey_id", "captured_ts", "dt", "hr", "reason"
    )


def points_in_polygon(
    spark: SparkSession, data_dir: str, zone_code: str = STUDY_ZONE
) -> DataFrame:
    """Return the valid points strictly inside a zone."""
    inputs = QueryInputs(spark, data_dir)
    polygon = inputs.polygon(zone_code)
    if polygon is None:
        return create_literal_df(spark, [], POINT_SCHEMA)
    return points.filter_inside_polygon(inputs.points(), polygon).select(*POINT_COLUMNS)


def feed_folder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the feed by day and hour, and report size, validity and lateness per partition."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = inputs.output("hourly-feed")
    feed.write_hourly_folders(inputs.feed(), output_dir)
    return points.build_delivery_report(feed.read_hourly_folders(spark, output_dir))


def points_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest revision per point id and return the written rows."""
    inputs = QueryInputs(spark, data_dir)
    latest_df = points.get_latest_revisions(inputs.points())
    return folders.write_and_read_table(latest_df, inputs.output("points")).select(
        *POINT_COLUMNS, "speed", "copies"
    )


def points_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the supplier's corrections into a point store and return its valid points."""
    inputs = QueryInputs(spark, data_dir)
    store = PointStore(spark, inputs.output("point-store"))
    store.load(inputs.feed())
    store.merge(1, inputs.corrections())
    return store.valid_points().select(*POINT_COLUMNS, "speed", "corrected")


def journeys_sample(spark: SparkSession, data_dir: str, one_in: int = 10) -> DataFrame:
    """Write a deterministic sample of complete journeys in the raw feed format and return its points."""
    inputs = QueryInputs(spark, data_dir)
    sample_df = folders.write_and_read_table(
        points.sample_journeys(inputs.feed(), one_in), inputs.output("sample")
    )
    return points.normalize(sample_df).select(*POINT_COLUMNS)


def export_requested_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all requested journeys and return the exported rows with their line numbers."""
    inputs = QueryInputs(spark, data_dir)
    exported_df = journey_requests.export_requested(
        inputs.feed(), inputs.journey_requests(), inputs.output("exports")
    )
    return exported_df.select(
        "journey_id", "line_no", "captured_ts", "lat", "lon", "speed"
    )


def journeys_erase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests and report the deletions from points, corrections and trips per journey."""
    inputs = QueryInputs(spark, data_dir)
    return journey_requests.erase_requested(
        inputs.journey_requests(),
        inputs.feed(),
        inputs.corrections(),
        inputs.archive(),
        inputs.output("erased"),
    )


def approx_heavy_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter journey ids in the feed, such as those from stuck devices."""
    return sketches.find_heavy_hitter_journeys(QueryInputs(spark, data_dir).feed())


def points_tile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the feed as balanced map tiles and return the tile catalogue."""
    inputs = QueryInputs(spark, data_dir)
    store = TileStore(spark, inputs.output("tile-store"))
    store.write(inputs.feed())
    return store.catalogue()
