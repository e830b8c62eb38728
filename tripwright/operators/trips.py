"""Segment journeys into continuous trips.

Two consecutive points of a journey have a *gap* between them if they differ in position and reach
the time or distance threshold; a stationary step is never a gap. The point after a gap ends the
current line and is dropped, and the point after a dropped one always starts the next line.
In a run of consecutive gaps every second point is therefore dropped, and a point's role follows from
the number of gaps immediately before it. Segmentation thus needs only two passes of window functions.

Here and in the other journey operators, ``heavy`` identifies skewed journeys that are too large for
one task. If omitted, they are detected from the points; `heavy_journeys` is a cheaper way to find them.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    least,
    lit,
    percentile_approx,
    sort_array,
    struct,
    try_divide,
    when,
)

from tripwright.functions import geodesy, planar, timestamps, wkt
from tripwright.functions.expressions import create_literal_df, repeat_rows
from tripwright.functions.geodesy import position
from tripwright.operators.points import POINT_COLUMNS, has_valid_speed
from tripwright.plans.heavy_keys import HeavyKeys, find_heavy_keys
from tripwright.plans.sequences import (
    Scan,
    OrderedGroups,
    lead,
    group_sum,
    preceding_max,
    lag,
    running_sum,
)

JOURNEY_ORDER = ("epoch_s", "data_point_id", "lat", "lon")
TRIP_ROW_COLUMNS = ("wkt", "journey_id", "end_time", "distance_m")
TRIP_ROW_SCHEMA = "wkt string, journey_id string, end_time string, distance_m bigint"


@dataclass(frozen=True)
class GapLimits:
    """Time and distance thresholds. Consecutive points are continuous if the step is below both."""

    max_gap_s: int = 300
    max_gap_m: int = 1000

    def exceeded(self) -> Column:
        """Return whether a step from `compute_journey_steps` reaches either threshold."""
        return (col("gap_s") >= self.max_gap_s) | (col("gap_m") >= self.max_gap_m)

    def is_gap(self) -> Column:
        """Return whether a step ends a trip; false for the first point of a journey."""
        return coalesce(~col("same_place") & self.exceeded(), lit(False))


def heavy_journeys(df: DataFrame, column: str = "journeyId") -> HeavyKeys:
    """Find journeys with too many rows for one task. On the raw feed this reads one column without parsing."""
    return find_heavy_keys(
        df.select(col(column).alias("journey_id")).dropna(), ["journey_id"]
    )


def order_by_journey(
    points: DataFrame, heavy: HeavyKeys | None, by: Sequence[str] = ()
) -> OrderedGroups:
    """Group points by the ``by`` columns and journey, ordered by `JOURNEY_ORDER`."""
    return OrderedGroups.of(points, [*by, "journey_id"], JOURNEY_ORDER, heavy)


def compute_journey_steps(
    journeys: OrderedGroups, exact_up_to_m: float
) -> OrderedGroups:
    """Add the row number ``seq``, the previous point ``before``, and the time and distance from that point."""
    numbered = journeys.numbered("seq", before=lag("epoch_s", "lon", "lat"))
    return numbered.with_columns(**_step_measures(exact_up_to_m))


@cache
def _step_measures(exact_up_to_m: float) -> dict[str, Column]:
    previous, current = col("before"), position()
    return {
        "gap_s": col("epoch_s") - previous["epoch_s"],
        "gap_m": geodesy.distance_m(previous, current, exact_up_to_m),
        "gap_degrees": planar.step_length(previous, current),
        "same_place": (current["lat"] == previous["lat"])
        & (current["lon"] == previous["lon"]),
    }


@dataclass(frozen=True)
class _TripSegmentation:
    """Window functions that segment `compute_journey_steps` output, and the columns derived from them.

    ``line`` identifies the points from one gap up to the next, which form at most one line.
    """

    scans: dict[str, Scan]
    line: Column
    role: Column


@cache
def _cut(limits: GapLimits) -> _TripSegmentation:
    is_gap, seq = limits.is_gap(), col("seq")
    last_gap, last_non_gap = (
        f"last_{kind}_{limits.max_gap_s}_{limits.max_gap_m}"
        for kind in ("gap", "joined")
    )
    preceding_gap_count = seq - 1 - col(last_non_gap)
    return _TripSegmentation(
        scans={
            last_gap: preceding_max(when(is_gap, seq)),
            last_non_gap: preceding_max(when(~is_gap, seq)),
        },
        line=when(is_gap, seq).otherwise(coalesce(last_gap, lit(1))),
        role=when((seq == 1) | (preceding_gap_count % 2 == 1), "start")
        .when(is_gap, "dropped")
        .when(col("same_place"), "still")
        .otherwise("vertex"),
    )


def _with_roles(journeys: OrderedGroups, limits: GapLimits) -> OrderedGroups:
    segmentation = _cut(limits)
    return (
        compute_journey_steps(journeys, limits.max_gap_m)
        .scan(**segmentation.scans)
        .with_columns(line=segmentation.line, role=segmentation.role)
    )


def _when_role(value: str | Column, *roles: str) -> Column:
    return when(
        col("role").isin(*roles), col(value) if isinstance(value, str) else value
    )


@cache
def _line_aggregates() -> dict[str, Column]:
    """Return aggregates over the points of a line. A line is a trip if its ``distance_m`` is positive."""
    role = col("role")
    return {
        "distance_m": planar.degrees_to_rounded_m(
            coalesce(F.sum(_when_role("gap_degrees", "vertex")), lit(0.0))
        ),
        "points": count_if(role != "dropped"),
        "dropped_points": count_if(role == "dropped"),
    }


def _is_trip() -> Column:
    return col("distance_m") > 0


@cache
def _vertex_columns() -> dict[str, Column]:
    """Return vertex columns to project before aggregating, so they use codegen instead of being interpreted."""
    return {
        "vertex": _when_role(struct("seq", "lon", "lat"), "start", "vertex"),
        "vertex_text": _when_role(
            struct("seq", wkt.pair_text(position()).alias("text")), "start", "vertex"
        ),
    }


@cache
def _trip_aggregates() -> dict[str, Column]:
    return {
        "start_s": F.min(_when_role("epoch_s", "start")),
        "end_s": F.max("epoch_s"),
        "still_s": coalesce(F.sum(_when_role("gap_s", "still")), lit(0)),
        "geodesic_m": F.sum(_when_role("gap_m", "vertex")),
        "typical_step_m": percentile_approx(_when_role("gap_m", "vertex"), 0.75),
        "first_point": F.min(_when_role(struct(*JOURNEY_ORDER), "start")),
        "last_point": F.max(struct(*JOURNEY_ORDER)),
        "vertices": count(_when_role("seq", "start", "vertex")),
        "path": sort_array(collect_list("vertex")),
        "wkt": wkt.pairs_to_linestring(sort_array(collect_list("vertex_text"))["text"]),
    }


def _aggregate_trips(
    journeys: OrderedGroups, limits: GapLimits, numbered: bool = False
) -> DataFrame:
    vertices = _with_roles(journeys, limits).with_columns(**_vertex_columns())
    trips = vertices.collapse("line", **_line_aggregates(), **_trip_aggregates()).where(
        _is_trip()
    )
    trips_df = (
        (trips.numbered("trip_no") if numbered else trips).rows().drop("dropped_points")
    )
    return trips_df.withColumn(
        "path", arrays_zip("path.lon", "path.lat").cast(wkt.PATH_TYPE)
    )


def segment_trips(
    points: DataFrame,
    limits: GapLimits = GapLimits(),
    *,
    by: Sequence[str] = (),
    numbered: bool = False,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Segment each journey into trips, separately for each value of the ``by`` columns.

    The following columns are computed only if the caller selects them:

    * ``path`` and ``wkt``: the geometry; no other column requires collecting a trip's vertices
    * ``distance_m`` and ``geodesic_m``: the planar and geodesic lengths
    * ``typical_step_m``: the 75th percentile of the distances between consecutive vertices
    * ``start_s``, ``end_s`` and ``still_s``: the start time, end time and time spent stationary
    * ``points`` and ``vertices``: the point and vertex counts
    * ``first_point`` and ``last_point``: the sort keys of the trip's endpoints within its journey
    * ``line``: the trip's ID within its journey; if ``numbered``, also a 1-based ``trip_no``
    """
    return _aggregate_trips(
        order_by_journey(points.select(*by, *POINT_COLUMNS), heavy, by),
        limits,
        numbered,
    )


def _with_line_length(labeled_points: OrderedGroups) -> OrderedGroups:
    """Group points by line and add the line's ``distance_m`` to each point."""
    lines = labeled_points.grouped_by("journey_id", "line").scan(
        degrees=group_sum(_when_role("gap_degrees", "vertex"))
    )
    return lines.with_columns(distance_m=planar.degrees_to_rounded_m(col("degrees")))


def trip_vertices(
    points: DataFrame,
    limits: GapLimits = GapLimits(),
    *,
    heavy: HeavyKeys | None = None,
) -> OrderedGroups:
    """Return the `compute_journey_steps` rows that are trip vertices, with their ``role``, grouped by trip."""
    labeled_points = _with_roles(
        order_by_journey(points.select(*POINT_COLUMNS), heavy), limits
    )
    return _with_line_length(
        labeled_points.where(col("role").isin("start", "vertex"))
    ).where(_is_trip())


@cache
def _end_time() -> Column:
    return timestamps.format_utc_timestamp(col("end_s"))


def as_trip_rows(trips: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns`` followed by the trip file columns, `TRIP_ROW_COLUMNS`."""
    return trips.withColumn("end_time", _end_time()).select(
        *leading_columns, *TRIP_ROW_COLUMNS
    )


def segment_despiked_trips(
    points: DataFrame,
    limits: GapLimits = GapLimits(),
    spike_m: float = 300,
    spike_s: int = 60,
    *,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Segment trips after deduplicating points and removing single-point spikes.

    A point is a spike if it is at least ``spike_m`` from both neighbours while they are less than
    ``spike_m`` and ``spike_s`` apart. Filtering and segmentation share one shuffle.
    """

    def is_near(a: Column, b: Column) -> Column:
        return geodesy.distance_m(a, b, spike_m) < spike_m

    current_point = struct(*JOURNEY_ORDER)
    prev_point = col("earlier")
    next_point = col("later")
    journeys = order_by_journey(points.select(*POINT_COLUMNS), heavy)
    deduplicated = journeys.scan(earlier=lag(*JOURNEY_ORDER)).where(
        ~prev_point.eqNullSafe(current_point)
    )
    is_spike = (
        ~is_near(prev_point, position())
        & ~is_near(position(), next_point)
        & is_near(prev_point, next_point)
        & (next_point["epoch_s"] - prev_point["epoch_s"] < spike_s)
    )
    return _aggregate_trips(
        deduplicated.scan(later=lead("epoch_s", "lon", "lat")).where(
            ~is_spike.eqNullSafe(True)
        ),
        limits,
    )


def point_gaps(
    points: DataFrame,
    limits: GapLimits = GapLimits(),
    *,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Compute the time and geodesic distance between consecutive points, and flag the gaps."""
    steps = compute_journey_steps(
        order_by_journey(points.select(*POINT_COLUMNS), heavy), float("inf")
    ).rows()
    return steps.where(col("seq") > 1).select(
        "journey_id",
        "seq",
        "epoch_s",
        "gap_s",
        "gap_m",
        "same_place",
        limits.is_gap().alias("is_gap"),
    )


def count_gaps_by_cause(
    points: DataFrame,
    limits: GapLimits = GapLimits(),
    *,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Count the ``steps`` between points and the gaps caused by time, distance or both, per UTC day."""
    steps = compute_journey_steps(
        order_by_journey(points.select(*POINT_COLUMNS), heavy), limits.max_gap_m
    ).rows()
    too_long = col("gap_s") >= limits.max_gap_s
    too_far = col("gap_m") >= limits.max_gap_m
    steps_by_date = steps.where(col("seq") > 1).groupBy(
        timestamps.utc_date(col("epoch_s")).alias("capture_date")
    )
    return steps_by_date.agg(
        count("*").alias("steps"),
        count_if(limits.is_gap() & ~too_far).alias("silences"),
        count_if(too_far & ~too_long).alias("jumps"),
        count_if(too_far & too_long).alias("outages"),
    )


def assign_point_roles(
    points: DataFrame,
    limits: GapLimits = GapLimits(),
    *,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Add each point's ``seq``, segmentation ``role`` and ``trip_no``."""
    lines = _with_line_length(_with_roles(order_by_journey(points, heavy), limits))
    in_trip = _is_trip() & (col("role") != "dropped")
    starts_trip = (in_trip & (col("role") == "start")).cast("int")
    numbered_points = (
        lines.grouped_by("journey_id").scan(started=running_sum(starts_trip)).rows()
    )
    return numbered_points.select(
        *points.columns, "seq", "role", when(in_trip, col("started")).alias("trip_no")
    )


def trip_details(
    points: DataFrame,
    limits: GapLimits = GapLimits(),
    *,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Compute the times, counts, planar and geodesic lengths, and mean speed of each trip."""
    mean_kmh = try_divide(3.6 * col("geodesic_m"), col("end_s") - col("start_s"))
    metric_columns = (
        "start_s",
        "end_s",
        "points",
        "vertices",
        "still_s",
        "distance_m",
        "geodesic_m",
    )
    trips = segment_trips(points, limits, numbered=True, heavy=heavy)
    return trips.select(
        "journey_id", "trip_no", *metric_columns, mean_kmh.alias("mean_kmh")
    )


def journey_summary(
    points: DataFrame,
    limits: GapLimits = GapLimits(),
    *,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Summarize the point counts, time range, speeds and trip totals of each journey."""
    points_with_speed = points.select(
        *POINT_COLUMNS, when(has_valid_speed(), col("speed")).alias("speed")
    )
    lines = _with_roles(order_by_journey(points_with_speed, heavy), limits).collapse(
        "line",
        **_line_aggregates(),
        first_s=F.min("epoch_s"),
        last_s=F.max("epoch_s"),
        speed_sum=F.sum("speed"),
        speeds=count("speed"),
        max_speed=F.max("speed"),
    )
    return lines.aggregate(
        points=F.sum(col("points") + col("dropped_points")),
        first_s=F.min("first_s"),
        last_s=F.max("last_s"),
        mean_speed=try_divide(F.sum("speed_sum"), F.sum("speeds")),
        max_speed=F.max("max_speed"),
        trips=count_if(_is_trip()),
        distance_m=F.sum("distance_m"),
        dropped_points=F.sum("dropped_points"),
        unused_points=F.sum(when(_is_trip(), 0).otherwise(col("points"))),
    )


def compare_limits(
    points: DataFrame,
    candidates: Sequence[GapLimits],
    *,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Compute segmentation totals for each pair of limits, at little more than the cost of a single run."""
    segmentations = {limits: _cut(limits) for limits in candidates}
    blocks = _merge_invariant_steps(
        order_by_journey(points.select(*POINT_COLUMNS), heavy), candidates
    )
    scanned = blocks.scan(
        **{
            name: scan
            for seg in segmentations.values()
            for name, scan in seg.scans.items()
        }
    )

    limit_columns = ("max_gap_s", "max_gap_m")
    labels = array(
        *(
            struct(*map(lit, astuple(limits)), seg.line, seg.role)
            for limits, seg in segmentations.items()
        )
    )
    labeled_blocks = scanned.transform(
        lambda df: df.select("*", inline(labels).alias(*limit_columns, "line", "role"))
    )
    lines = labeled_blocks.grouped_by("journey_id", *limit_columns, "line").aggregate(
        **_line_aggregates(), vertices=1 + F.sum(_when_role("moves", "vertex"))
    )
    line_metrics = lines.select(
        *limit_columns,
        _is_trip().cast("bigint").alias("trips"),
        "distance_m",
        when(_is_trip(), col("vertices")).alias("vertices"),
        "dropped_points",
    )
    zero_rows = create_literal_df(
        points.sparkSession,
        [(*astuple(limits), 0, 0, 0, 0) for limits in segmentations],
        line_metrics.schema,
    )
    totals = [
        F.sum(name).alias(name)
        for name in line_metrics.columns
        if name not in limit_columns
    ]
    return line_metrics.union(zero_rows).groupBy(*limit_columns).agg(*totals)


def _merge_invariant_steps(
    journeys: OrderedGroups, candidates: Sequence[GapLimits]
) -> OrderedGroups:
    """Compute journey steps, merging points whose roles are the same under all candidates.

    Only the first two points after a gap under the strictest limits can be dropped or start a new
    line. The remaining points up to the next gap are merged into one step with a ``moves`` count.
    """
    time_limits, distance_limits = zip(*map(astuple, candidates))
    strictest = _cut(GapLimits(min(time_limits), min(distance_limits)))
    steps = compute_journey_steps(journeys, max(distance_limits)).scan(
        **strictest.scans
    )
    has_moved = ~col("same_place")
    blocks = steps.with_columns(block=least("seq", strictest.line + 2)).collapse(
        "block",
        gap_s=F.max(when(has_moved, col("gap_s"))),
        gap_m=F.max("gap_m"),
        gap_degrees=F.sum("gap_degrees"),
        same_place=bool_and("same_place"),
        moves=count_if(has_moved),
    )
    return blocks.numbered("seq")


def diff_trips(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``added`` and ``removed`` trip rows, comparing the inputs as multisets."""
    signed = new.select(*TRIP_ROW_COLUMNS, lit(1).alias("sign")).union(
        old.select(*TRIP_ROW_COLUMNS, lit(-1))
    )
    net_counts = signed.groupBy(*TRIP_ROW_COLUMNS).agg(F.sum("sign").alias("surplus"))
    change_type = when(col("surplus") > 0, "added").otherwise("removed")
    return repeat_rows(net_counts, F.abs("surplus")).select(
        change_type.alias("change"), *TRIP_ROW_COLUMNS
    )
