"""Per-zone traffic metrics. Zones may overlap, in which case a point or trip counts in each."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_union,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    greatest,
    lit,
    min_by,
    stack,
    struct,
    when,
)

from tripwright.functions import planar, timestamps
from tripwright.functions.expressions import repeat_rows, with_columns_evaluated_once
from tripwright.functions.geodesy import position
from tripwright.operators.archive import TRIP_KEY, destination, origin
from tripwright.operators.journeys import keep_last_per_second
from tripwright.operators.points import POINT_COLUMNS, has_valid_speed
from tripwright.operators.trips import GapLimits, segment_trips, order_by_journey
from tripwright.operators.zone_index import ZoneIndex
from tripwright.plans.heavy_keys import HeavyKeys
from tripwright.plans.percentiles import count_agg, mean_agg, compute_percentiles
from tripwright.plans.sequences import OrderedGroups, lead, lag, running_sum
from tripwright.sources.scratch import materialize

ALL_HOURS = -1


def count_points_per_zone(points: DataFrame, index: ZoneIndex) -> DataFrame:
    """Return the point count, journey count and time range per zone, including zones with no traffic."""
    counts = (
        index.per_zone(points.select(*POINT_COLUMNS), position())
        .groupBy("zone_code")
        .agg(
            count("*").alias("points"),
            count_distinct("journey_id").alias("journeys"),
            F.min("epoch_s").alias("first_s"),
            F.max("epoch_s").alias("last_s"),
        )
    )
    return index.codes.join(counts, "zone_code", "left").fillna(
        0, ["points", "journeys"]
    )


def segment_trips_per_zone(
    points: DataFrame,
    index: ZoneIndex,
    limits: GapLimits = GapLimits(),
    *,
    heavy: HeavyKeys | None = None
) -> DataFrame:
    """Segment trips separately for each ``zone_code``, using only the points inside that zone."""
    return segment_trips(
        index.per_zone(points.select(*POINT_COLUMNS), position()),
        limits,
        by=["zone_code"],
        heavy=heavy,
    )


def classify_trip_movements(trips: DataFrame, index: ZoneIndex) -> DataFrame:
    """Join `archive.keyed_trips` to the zones they intersect and classify them by origin and destination."""
    trips_with_zones = index.with_zones(
        index.with_zones(trips, origin(), "starts_in"), destination(), "ends_in"
    )
    trip_columns = ["trip_key", *TRIP_KEY, "distance_m", "copies"]
    segments = trips_with_zones.select(
        *trip_columns,
        "starts_in",
        "ends_in",
        explode(planar.segments(col("path"))).alias("line")
    )

    starts_inside, ends_inside = (
        array_contains(name, col("zone_code")) for name in ("starts_in", "ends_in")
    )
    movement = (
        when(starts_inside & ends_inside, "internal")
        .when(starts_inside, "outbound")
        .when(ends_inside, "inbound")
        .otherwise("through")
    )
    # A trip that does not start inside a zone can only intersect it by touching its boundary.
    intersections = index.touched_zones(segments, known="starts_in")
    trip_zone_pairs = intersections.select(
        "zone_code", *trip_columns, movement.alias("movement")
    ).distinct()
    return repeat_rows(trip_zone_pairs, col("copies")).select(
        "zone_code", *TRIP_KEY, "distance_m", "movement"
    )


def compute_distance_driven(trips: DataFrame, index: ZoneIndex) -> DataFrame:
    """Sum the planar distance in metres of `archive.keyed_trips` inside each zone or on its boundary."""
    segment = col("line")
    segments = trips.select(
        "copies", explode(planar.segments(col("path"))).alias("line")
    )
    clipped = index.clipped(segments.where(~planar.spans_date_line(segment)))
    total_degrees = F.sum(col("share") * planar.segment_length(segment) * col("copies"))
    distances = clipped.groupBy("zone_code").agg(
        planar.degrees_to_m(total_degrees).alias("driven_m")
    )
    return index.codes.join(distances, "zone_code", "left").fillna(0.0, ["driven_m"])


def _sessionize_visits(
    points: DataFrame, index: ZoneIndex, session_gap_s: int, heavy: HeavyKeys | None
) -> OrderedGroups:
    def get_unshared_zones(neighbour: Column) -> Column:
        same_session = F.abs(col("epoch_s") - neighbour["epoch_s"]) < session_gap_s
        return when(same_session, array_except("zones", neighbour["zones"])).otherwise(
            col("zones")
        )

    def explode_visit_endpoints(df: DataFrame) -> DataFrame:
        marked = with_columns_evaluated_once(
            df,
            opens=get_unshared_zones(col("before")),
            closes=get_unshared_zones(col("after")),
        )
        return marked.withColumn("zone_code", explode(array_union("opens", "closes")))

    points_with_zones = index.with_zones(points.select(*POINT_COLUMNS), position())
    journeys = order_by_journey(points_with_zones, heavy).numbered(
        "seq", before=lag("epoch_s", "zones"), after=lead("epoch_s", "zones")
    )
    # Keep only the first and last point of each visit; their sequence numbers give the point count.
    starts_visit = array_contains("opens", col("zone_code")).cast("int")
    endpoints = (
        journeys.transform(explode_visit_endpoints)
        .grouped_by("zone_code", "journey_id")
        .scan(visit_no=running_sum(starts_visit))
    )
    return endpoints.collapse(
        "visit_no",
        enter_s=F.min("epoch_s"),
        leave_s=F.max("epoch_s"),
        points=F.max("seq") - F.min("seq") + 1,
    )


def find_visits(
    points: DataFrame,
    index: ZoneIndex,
    session_gap_s: int = 300,
    *,
    heavy: HeavyKeys | None = None
) -> DataFrame:
    """Sessionize journeys into zone visits, ended by a point outside the zone or ``session_gap_s`` without data."""
    return _sessionize_visits(points, index, session_gap_s, heavy).rows()


def compute_dwell_times(visits: DataFrame) -> DataFrame:
    """Compute dwell time statistics per zone from the output of `find_visits`."""
    return compute_percentiles(
        visits.withColumn("dwell_s", col("leave_s") - col("enter_s")),
        ["zone_code"],
        "dwell_s",
        {"median_s": 50, "p90_s": 90, "max_s": 100},
        {"visits": count_agg()},
        distinct=("journeys", "journey_id"),
    ).select("zone_code", "visits", "journeys", "median_s", "p90_s", "max_s")


def compute_peak_occupancy(
    points: DataFrame,
    index: ZoneIndex,
    session_gap_s: int = 300,
    *,
    heavy: HeavyKeys | None = None
) -> DataFrame:
    """Compute each zone's peak number of concurrent journeys, when it first occurred, and total occupied time."""
    visits = (
        _sessionize_visits(points, index, session_gap_s, heavy)
        .scan(last_visit=lag("leave_s"))
        .rows()
    )
    # Count a journey only once if it leaves and re-enters within the same second.
    start_s = greatest("enter_s", col("last_visit.leave_s") + 1)
    end_exclusive_s = col("leave_s") + 1
    occupancy_deltas = stack(lit(2), start_s, lit(1), end_exclusive_s, lit(-1))
    events = visits.select("zone_code", occupancy_deltas.alias("second", "change"))
    changes = materialize(
        events.groupBy("zone_code", "second").agg(F.sum("change").alias("change"))
    )

    occupancy = col("present")
    duration_s = col("until.second") - col("second")
    timeline = OrderedGroups.of(changes, ["zone_code"], ["second"]).scan(
        present=running_sum(col("change")), until=lead("second")
    )
    return timeline.where(occupancy > 0).aggregate(
        peak=F.max(occupancy),
        peak_s=min_by("second", struct(-occupancy, "second")),
        occupied_s=F.sum(duration_s),
        vehicle_s=F.sum(duration_s * occupancy),
    )


def compute_speed_profile(points: DataFrame, index: ZoneIndex) -> DataFrame:
    """Compute speed statistics per zone and local hour, with an all-day rollup as hour `ALL_HOURS`."""
    local_hour = timestamps.extract_local_hour(col("captured_ts")).alias("local_hour")
    return compute_percentiles(
        index.per_zone(
            points.where(has_valid_speed()).select("lon", "lat", "speed", local_hour),
            position(),
        ),
        ["zone_code", "local_hour"],
        "speed",
        {"p85_speed": 85},
        {
            "points": count_agg(),
            "standing": count_agg(col("speed") == 0),
            "mean_speed": mean_agg("speed"),
        },
        overall=("local_hour", ALL_HOURS),
    )


def detect_crossings(
    points_with_zones: DataFrame,
    by: Sequence[str] = (),
    *,
    heavy: HeavyKeys | None = None
) -> DataFrame:
    """Emit ``enter`` and ``exit`` events when a journey's ``zones`` change, using the last point per second."""
    journeys = order_by_journey(
        points_with_zones.select(*by, *POINT_COLUMNS, "zones"), heavy, by
    )
    pairs = keep_last_per_second(journeys).scan(before=lag("epoch_s", "zones")).rows()
    current_zones = col("zones")
    prev_zones = col("before.zones")
    directions = create_map(
        lit("enter"),
        array_except(current_zones, prev_zones),
        lit("exit"),
        array_except(prev_zones, current_zones),
    )
    transitions = pairs.where(current_zones != prev_zones).select(
        "*", explode(directions).alias("crossing", "crossed")
    )
    return transitions.select(
        explode("crossed").alias("zone_code"),
        "journey_id",
        "epoch_s",
        "crossing",
        "data_point_id",
    )
