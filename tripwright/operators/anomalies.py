"""Anomaly scoring of trips by their deviation from typical routes for the same origin-destination pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    when,
)

from tripwright.functions import geodesy, grid, planar
from tripwright.functions.expressions import round_half_up, with_columns_evaluated_once
from tripwright.operators.archive import TRIP_KEY, destination, origin
from tripwright.operators.districts import OD_COLUMNS, with_origin_and_destination
from tripwright.operators.grids import get_traversed_cells
from tripwright.operators.trips import GapLimits
from tripwright.operators.zone_index import ZoneIndex
from tripwright.plans.lookup import LookupTable
from tripwright.plans.percentiles import count_agg, compute_percentiles
from tripwright.sources.scratch import materialize

# A trip that ends this close to its origin is a round trip, with no direct route to compare against.
_ROUND_TRIP_M = 500

# With fewer peers than this, fall back to the circuity (length / direct distance) of a street grid.
_MIN_PEERS = 4
_STREET_CIRCUITY = 1.4

# Normal trips score below 2, so these penalties rank every detour and faulty line above them.
_PENALTIES = {"detour": 1.0, "faulty_line": 4.0}


def detect_anomalous_trips(
    trips: DataFrame,
    districts: ZoneIndex,
    zoom: int = 9,
    limits: GapLimits = GapLimits(),
) -> DataFrame:
    """Score each trip, unique by journey and end time, against its ``peers`` between the same districts.

    ``usual_m`` is the expected length: the trip's direct distance times the peers' median circuity, or null
    for a round trip. ``off_route`` is the fraction of peers that do not traverse a cell, averaged over the
    trip's cells; all other trips together count as one additional peer.

    ``finding`` is the first match among ``faulty_line`` (a step reaches the gap limit), ``round_trip``,
    ``detour`` (at least twice the expected length), ``rare_route`` (at least 20% longer than expected, with
    under a third of the median peer overlap) and ``usual``. ``score`` sums ``off_route``, a penalty for the
    finding, and the log2 ratios of length to expected length and longest step to gap limit, each floored at 0.
    """
    with_od = with_origin_and_destination(trips, districts)
    with_steps = with_columns_evaluated_once(
        with_od, steps_m=planar.map_adjacent(col("path"), geodesy.short_distance_m)
    )
    trip_metrics = materialize(
        with_steps.select(
            *TRIP_KEY,
            *OD_COLUMNS,
            "path",
            round_half_up(planar.array_sum(col("steps_m"))).alias("length_m"),
            floor(array_max("steps_m")).alias("longest_step_m"),
            geodesy.short_distance_m(origin(), destination()).alias("direct_m"),
        )
    )
    length_m = col("length_m")
    direct_m = col("direct_m")
    is_round_trip = direct_m < _ROUND_TRIP_M
    with_circuity = trip_metrics.drop("path").withColumn(
        "circuity", when(~is_round_trip, length_m / direct_m)
    )
    with_overlap = materialize(
        with_circuity.join(_compute_peer_overlap(trip_metrics, zoom), list(TRIP_KEY))
    )
    overlap_stats = compute_percentiles(
        with_overlap,
        OD_COLUMNS,
        "company",
        {"usual_company": 50},
        {"peers": count_agg() - 1},
    )
    one_way_trips = with_overlap.where(~is_round_trip)
    circuity_stats = compute_percentiles(
        one_way_trips,
        OD_COLUMNS,
        "circuity",
        {"usual_circuity": 50},
        {"ways": count_agg()},
    )
    with_baselines = LookupTable(
        overlap_stats.join(circuity_stats, list(OD_COLUMNS), "left")
    ).join(with_overlap, OD_COLUMNS)

    peers = col("peers")
    expected_circuity = when(col("ways") > _MIN_PEERS, col("usual_circuity")).otherwise(
        _STREET_CIRCUITY
    )
    expected_m = when(~is_round_trip, round_half_up(direct_m * expected_circuity))
    off_route = 1 - col("company") / (peers + 1)
    detour_ratio = length_m / expected_m
    gap_ratio = col("longest_step_m") / limits.max_gap_m
    finding = (
        when(gap_ratio >= 1, "faulty_line")
        .when(is_round_trip, "round_trip")
        .when(detour_ratio >= 2, "detour")
        .when(
            (detour_ratio >= 1.2)
            & (peers >= _MIN_PEERS)
            & (col("company") < col("usual_company") / 3),
            "rare_route",
        )
        .otherwise("usual")
    )
    penalty = sum(
        when(finding == name, value).otherwise(0.0)
        for name, value in _PENALTIES.items()
    )
    score = (
        off_route
        + penalty
        + sum(log2(greatest(ratio, lit(1.0))) for ratio in (detour_ratio, gap_ratio))
    )
    return with_baselines.select(
        *TRIP_KEY,
        *OD_COLUMNS,
        peers,
        length_m,
        expected_m.alias("usual_m"),
        "longest_step_m",
        off_route.alias("off_route"),
        score.alias("score"),
        finding.alias("finding"),
    )


def _compute_peer_overlap(trips: DataFrame, zoom: int) -> DataFrame:
    """Compute ``company``, the number of peers traversing a cell, averaged over each trip's cells."""
    trip_cells = materialize(get_traversed_cells(trips, [*TRIP_KEY, *OD_COLUMNS], zoom))
    od_cell_counts = trip_cells.groupBy(*OD_COLUMNS, *grid.CELL_COLUMNS).agg(
        count("*").alias("trips")
    )
    cell_totals = od_cell_counts.groupBy(*grid.CELL_COLUMNS).agg(
        F.sum("trips").alias("all_trips")
    )
    overlap = col("trips") - 1 + (col("all_trips") - 1) / col("all_trips")
    overlap_lookup = LookupTable(
        od_cell_counts.join(cell_totals, list(grid.CELL_COLUMNS)).select(
            *OD_COLUMNS, *grid.CELL_COLUMNS, overlap.alias("company")
        )
    )
    return (
        overlap_lookup.join(trip_cells, [*OD_COLUMNS, *grid.CELL_COLUMNS])
        .groupBy(*TRIP_KEY)
        .agg(avg("company").alias("company"))
    )
