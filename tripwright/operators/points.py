"""Validate, flatten, filter and deduplicate raw GPS points."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    conv,
    count,
    count_distinct,
    count_if,
    format_string,
    sha2,
    struct,
    substring,
    when,
)

from tripwright.functions import timestamps
from tripwright.functions.expressions import with_columns_evaluated_once
from tripwright.functions.polygon import Polygon
from tripwright.sources.feed import FIX_COLUMNS

POINT_COLUMNS = ("data_point_id", "journey_id", "epoch_s", "lat", "lon")
POINT_SCHEMA = (
    "data_point_id string, journey_id string, epoch_s bigint, lat double, lon double"
)
MAX_SPEED_KMH = 300


@cache
def _has_journey_and_position() -> Column:
    in_range = col("location.latitude").between(-90, 90) & col(
        "location.longitude"
    ).between(-180, 180)
    return col("journeyId").isNotNull() & in_range


@cache
def _capture_second() -> Column:
    return timestamps.parse_capture_epoch_s(col("capturedTimestamp"))


def is_valid_point() -> Column:
    """Check that a raw row has a journey id, in-range coordinates and a valid capture timestamp."""
    return _has_journey_and_position() & _capture_second().isNotNull()


@cache
def rejection_reason() -> Column:
    """Return the first validation failure for a raw row, or null if it is valid."""
    return (
        when(col("journeyId").isNull(), "no_journey")
        .when(col("capturedTimestamp").isNull(), "no_time")
        .when(_capture_second().isNull(), "bad_time")
        .when(
            col("location.latitude").isNull() | col("location.longitude").isNull(),
            "no_position",
        )
        .when(~_has_journey_and_position(), "bad_position")
    )


def has_valid_speed(min_speed: float = 0) -> Column:
    """Check that a point's speed is in range. Null, NaN and error codes such as -1 do not pass."""
    return col("speed").between(min_speed, MAX_SPEED_KMH)


def normalize(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Flatten the valid raw rows into typed points, with the capture time in epoch seconds.

    Invalid rows are dropped, or fail the query if ``strict``. Columns that are not part of a GPS fix,
    such as the delivery day and hour, are passed through. The timestamp is parsed last, after any
    filters the caller applies to the other columns.
    """
    predicate = _has_journey_and_position()
    if strict:
        error_message = format_string(
            "invalid point %s: %s", "dataPointId", rejection_reason()
        )
        predicate = assert_true(is_valid_point(), error_message).isNull()
    parsed = with_columns_evaluated_once(
        feed.where(predicate), epoch_s=_capture_second()
    ).where(col("epoch_s").isNotNull())
    return parsed.select(
        col("dataPointId").alias("data_point_id"),
        col("journeyId").alias("journey_id"),
        col("capturedTimestamp").alias("captured_ts"),
        "epoch_s",
        col("location.latitude").alias("lat"),
        col("location.longitude").alias("lon"),
        "metrics.speed",
        "metrics.heading",
        *(name for name in feed.columns if name not in FIX_COLUMNS),
    )


def get_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the raw rows that `normalize` drops, with all their columns and a rejection ``reason``."""
    return feed.where(~is_valid_point().eqNullSafe(True)).withColumn(
        "reason", rejection_reason()
    )


def filter_inside_polygon(points: DataFrame, polygon: Polygon) -> DataFrame:
    """Return the points strictly inside a polygon, excluding holes and boundaries."""
    return points.where(polygon.contains_point(col("lon"), col("lat")))


def get_latest_revisions(points: DataFrame) -> DataFrame:
    """Deduplicate by point id, keeping the latest revision and counting the ``copies`` delivered.

    Ties within the latest delivery go to the greatest values, so the result is independent of input order.
    """
    order_columns = ("dt", "hr", "journey_id", "epoch_s", "lat", "lon", "speed")
    other_columns = [
        name for name in points.columns if name not in (*order_columns, "data_point_id")
    ]
    latest = points.groupBy("data_point_id").agg(
        F.max(struct(*order_columns, *other_columns)).alias("winner"),
        count("*").alias("copies"),
    )
    return latest.select("data_point_id", "winner.*", "copies")


def sample_journeys(feed: DataFrame, one_in: int = 10) -> DataFrame:
    """Sample journeys deterministically by id hash, returning all valid raw rows of each sampled journey."""
    journey_hash = conv(substring(sha2("journeyId", 256), 1, 8), 16, 10).cast("bigint")
    return feed.where((journey_hash % one_in == 0) & is_valid_point())


def build_delivery_report(
    feed: DataFrame, late_after_s: int = timestamps.HOUR_S
) -> DataFrame:
    """Report row counts, validity and lateness for each hourly delivery partition."""
    parsed = with_columns_evaluated_once(
        feed, second=when(_has_journey_and_position(), _capture_second())
    )
    capture_s = col("second")
    hour_start_s = timestamps.hour_start_s(col("dt"), col("hr"))
    return parsed.groupBy("dt", "hr").agg(
        count("*").alias("n_rows"),
        count(capture_s).alias("n_valid"),
        count_distinct(when(capture_s.isNotNull(), col("journeyId"))).alias("journeys"),
        count_if(capture_s < hour_start_s - late_after_s).alias("n_late"),
        count_if(capture_s >= hour_start_s + timestamps.HOUR_S).alias("n_early"),
        F.min(capture_s).alias("first_s"),
        F.max(capture_s).alias("last_s"),
    )
