"""Per-journey time series analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, struct, when

from tripwright.functions import geodesy
from tripwright.functions.geodesy import position
from tripwright.functions.timestamps import parse_capture_time, floor_to
from tripwright.operators.points import POINT_COLUMNS, has_valid_speed
from tripwright.operators.trips import (
    JOURNEY_ORDER,
    GapLimits,
    order_by_journey,
    compute_journey_steps,
)
from tripwright.plans.heavy_keys import HeavyKeys
from tripwright.plans.sequences import (
    OrderedGroups,
    lead,
    preceding_max,
    lag,
    row_number,
    running_sum,
)

STANDARD_GRAVITY = 9.80665
EXPORT_FIELDS = ("captured_ts", "journey_id", "lat", "lon", "speed")


def keep_last_per_second(journeys: OrderedGroups) -> OrderedGroups:
    """Deduplicate each journey to its last point per second. The leading sort column must be ``epoch_s``."""
    return journeys.scan(after=lead("epoch_s")).where(
        ~col("after.epoch_s").eqNullSafe(col("epoch_s"))
    )


def detect_stops(
    points: DataFrame, min_duration_s: int = 120, *, heavy: HeavyKeys | None = None
) -> DataFrame:
    """Find runs of two or more points at an identical position that last at least ``min_duration_s``."""
    steps = compute_journey_steps(
        order_by_journey(points.select(*POINT_COLUMNS), heavy), exact_up_to_m=0
    )
    # Gaps and islands: the difference between the original and filtered row numbers is constant within a run.
    stationary = steps.where(col("same_place")).scan(place=row_number())
    runs = stationary.with_columns(run=col("seq") - col("place")).collapse(
        "run",
        start_s=F.min("before.epoch_s"),
        end_s=F.max("epoch_s"),
        lat=F.min("lat"),
        lon=F.min("lon"),
        points=count("*") + 1,
    )
    return (
        runs.rows().where(col("end_s") - col("start_s") >= min_duration_s).drop("run")
    )


def detect_harsh_events(
    points: DataFrame,
    min_g: float = 0.3,
    max_step_s: int = 5,
    *,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Detect harsh braking and acceleration, in m/s^2, between consecutive speeds at most ``max_step_s`` apart."""
    valid_points = points.where(has_valid_speed()).select(*POINT_COLUMNS, "speed")
    deduplicated = keep_last_per_second(
        OrderedGroups.of(valid_points, ["journey_id"], [*JOURNEY_ORDER, "speed"], heavy)
    )
    pairs = deduplicated.scan(before=lag("epoch_s", "speed")).rows()
    step_s = col("epoch_s") - col("before.epoch_s")
    accel = (col("speed") - col("before.speed")) / 3.6 / step_s
    return pairs.where(
        (step_s <= max_step_s) & (F.abs(accel) >= min_g * STANDARD_GRAVITY)
    ).select(
        "journey_id",
        "epoch_s",
        when(accel < 0, "brake").otherwise("accelerate").alias("kind"),
        accel.alias("accel"),
        col("before.speed").alias("from_speed"),
        "lat",
        "lon",
    )


def _wrap_degrees(degrees: Column) -> Column:
    return (
        when(degrees > 180, degrees - 360)
        .when(degrees < -180, degrees + 360)
        .otherwise(degrees)
    )


def resample(
    points: DataFrame,
    interval_s: int = 10,
    limits: GapLimits = GapLimits(),
    *,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Resample positions to a fixed, epoch-aligned interval, interpolating between points within the gap limits."""
    prev = col("before")
    epoch_s = col("epoch_s")
    tick = col("tick")
    deduplicated = keep_last_per_second(
        order_by_journey(points.select(*POINT_COLUMNS), heavy)
    )
    pairs = deduplicated.scan(before=lag("epoch_s", "lon", "lat")).rows()
    can_interpolate = (epoch_s - prev["epoch_s"] < limits.max_gap_s) & (
        geodesy.distance_m(prev, position(), limits.max_gap_m) < limits.max_gap_m
    )
    exclusive_start_s = when(can_interpolate, prev["epoch_s"]).otherwise(epoch_s - 1)
    spans = pairs.withColumn(
        "tick", floor_to(exclusive_start_s, interval_s) + interval_s
    )
    ticks = spans.withColumn(
        "tick", explode(when(tick <= epoch_s, sequence(tick, epoch_s, lit(interval_s))))
    )

    is_observed = tick == epoch_s
    fraction = (tick - prev["epoch_s"]) / (epoch_s - prev["epoch_s"])
    lat = prev["lat"] + (col("lat") - prev["lat"]) * fraction
    lon = _wrap_degrees(
        prev["lon"] + _wrap_degrees(col("lon") - prev["lon"]) * fraction
    )
    return ticks.select(
        "journey_id",
        tick.alias("epoch_s"),
        when(is_observed, col("lat")).otherwise(lat).alias("lat"),
        when(is_observed, col("lon")).otherwise(lon).alias("lon"),
        is_observed.alias("observed"),
    )


def get_latest_positions(points: DataFrame) -> DataFrame:
    """Return the most recently captured point and the point count for each journey."""
    latest = F.max(struct(*JOURNEY_ORDER, "speed")).alias("latest")
    fields = [
        f"latest.{name}" for name in ("data_point_id", "epoch_s", "lat", "lon", "speed")
    ]
    journeys = points.groupBy("journey_id").agg(latest, count("*").alias("points"))
    return journeys.select("journey_id", *fields, "points")


def build_reporting_spans(points: DataFrame, session_gap_s: int) -> DataFrame:
    """Pre-aggregate points for `merge_spans` into spans too short to contain a session gap."""
    time_buckets = points.groupBy(
        "journey_id", floor_to(col("epoch_s"), session_gap_s).alias("slot")
    )
    spans = time_buckets.agg(
        F.min("epoch_s").alias("start_s"),
        F.max("epoch_s").alias("end_s"),
        count("*").alias("points"),
    )
    return spans.drop("slot")


def merge_spans(spans: DataFrame, session_gap_s: int) -> DataFrame:
    """Sessionize each journey by merging spans that overlap or are less than ``session_gap_s`` apart."""
    ordered = OrderedGroups.of(spans, ["journey_id"], ["start_s"]).numbered(
        "seq", heard_s=preceding_max(col("end_s"))
    )
    new_session_flag = when(
        col("start_s") - col("heard_s") >= session_gap_s, 1
    ).otherwise(0)
    sessions = ordered.scan(session=running_sum(new_session_flag)).collapse(
        "session",
        start_s=F.min("start_s"),
        end_s=F.max("end_s"),
        points=F.sum("points"),
    )
    return sessions.rows().drop("session")


def is_exportable() -> Column:
    """Check that a raw row has a non-null position and speed. Exports do not validate the values further."""
    latitude = col("location.latitude")
    longitude = col("location.longitude")
    speed = col("metrics.speed")
    return latitude.isNotNull() & longitude.isNotNull() & speed.isNotNull()


def build_export_lines(feed: DataFrame, by_instant: bool = False) -> DataFrame:
    """Select `EXPORT_FIELDS` from raw rows and add a per-journey ``line_no``.

    Rows sort by the timestamp string, so a change of UTC offset can put a later instant first.
    ``by_instant`` sorts by the parsed timestamp instead, with unparseable timestamps first.
    """
    fields = (
        "capturedTimestamp",
        "journeyId",
        "location.latitude",
        "location.longitude",
        "metrics.speed",
    )
    lines = (
        feed.where(col("journeyId").isNotNull() & is_exportable())
        .select(*fields)
        .toDF(*EXPORT_FIELDS)
    )
    order_by = ["captured_ts", "lat", "lon", "speed"]
    if by_instant:
        lines = lines.withColumn("instant", parse_capture_time(col("captured_ts")))
        order_by.insert(0, "instant")
    return (
        OrderedGroups.of(lines, ["journey_id"], order_by)
        .numbered("line_no")
        .rows()
        .drop("instant")
    )


def get_requested_journeys(requests: DataFrame, kind: str) -> DataFrame:
    """Return one row per requested journey with its count of ``requests`` of the given kind."""
    matching_requests = requests.where(
        (col("kind") == kind) & col("journey_id").isNotNull()
    )
    return matching_requests.groupBy("journey_id").agg(count("*").alias("requests"))
