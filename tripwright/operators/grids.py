"""Heat maps and graph analytics over grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
)

from tripwright.functions import grid, planar
from tripwright.functions.geodesy import position
from tripwright.operators.archive import destination, origin
from tripwright.operators.points import has_valid_speed
from tripwright.plans import graphs
from tripwright.plans.percentiles import count_agg, compute_percentiles
from tripwright.plans.sequences import OrderedGroups, lag
from tripwright.sources.scratch import materialize, materialize_with_metrics

# The shortest-path search is partitioned into blocks of 64 by 64 cells.
_BLOCK_BITS = 6


def build_speed_tiles(
    points: DataFrame, zooms: Sequence[int] = (4, 6, 8, 10)
) -> DataFrame:
    """Compute point count, journey count and mean speed per cell. Coarser zoom levels are rolled up from the finest."""
    max_zoom = max(zooms)
    speed = when(has_valid_speed(), col("speed"))
    base_stats = points.groupBy(
        *grid.cell_columns(position(), max_zoom), "journey_id"
    ).agg(
        count("*").alias("points"),
        F.sum(speed).alias("speed_sum"),
        count(speed).alias("speeds"),
    )
    parent_cells = [
        struct(
            lit(zoom).alias("zoom"),
            *(
                shiftright(axis, max_zoom - zoom).alias(axis)
                for axis in grid.CELL_COLUMNS
            ),
        )
        for zoom in zooms
    ]
    stats_by_zoom = base_stats.select(
        inline(array(*parent_cells)), "journey_id", "points", "speed_sum", "speeds"
    )
    return stats_by_zoom.groupBy("zoom", *grid.CELL_COLUMNS).agg(
        F.sum("points").alias("points"),
        count_distinct("journey_id").alias("journeys"),
        try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
    )


def get_traversed_cells(
    trips: DataFrame, keep_cols: Sequence[str], zoom: int
) -> DataFrame:
    """Return ``keep_cols`` with the distinct cells that paths cross, including cells that contain no vertex."""

    def build_segments(a: Column, b: Column) -> Column:
        segment = planar.segment(a, b)
        endpoints = array(planar.point_to_segment(a), planar.point_to_segment(b))
        return when(planar.spans_date_line(segment), endpoints).otherwise(
            array(segment)
        )

    vertex_pairs = trips.select(*keep_cols, inline(planar.adjacent_pairs(col("path"))))
    segments = vertex_pairs.select(
        *keep_cols, explode(build_segments(col("from"), col("to"))).alias("line")
    )
    return (
        grid.explode_segment_cells(segments, col("line"), zoom)
        .select(*keep_cols, *grid.CELL_COLUMNS)
        .distinct()
    )


def compute_trip_density(trips: DataFrame, zoom: int = 9) -> DataFrame:
    """Count the trips and distinct journeys that pass through each cell, from `archive.keyed_trips`."""
    traversed_cells = get_traversed_cells(
        trips, ["trip_key", "journey_id", "copies"], zoom
    )
    return traversed_cells.groupBy(*grid.CELL_COLUMNS).agg(
        F.sum("copies").alias("trips"), count_distinct("journey_id").alias("journeys")
    )


def find_trip_end_hotspots(
    trips: DataFrame, zoom: int = 10, min_ends: int = 2
) -> DataFrame:
    """Cluster adjacent cells with at least the mean endpoint count and ``min_ends``, identified by their smallest cell."""
    endpoints = trips.select(inline(array(origin(), destination())))
    cell_stats = endpoints.groupBy(
        grid.position_to_cell_id(position(), zoom).alias("node")
    ).agg(
        count("*").alias("trip_ends"),
        F.sum("lon").alias("lon"),
        F.sum("lat").alias("lat"),
    )
    cells, (mean_ends,) = materialize_with_metrics(cell_stats, avg("trip_ends"))
    dense_cells = cells.where(col("trip_ends") >= max(min_ends, mean_ends or 0))

    x, y = grid.unpack_cell(col("node"))
    forward_neighbours = array(
        *(
            grid.pack_cell(x + dx, y + dy)
            for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))
        )
    )
    candidate_edges = dense_cells.select(
        col("node").alias("src"), explode(forward_neighbours).alias("dst")
    )
    edges = candidate_edges.join(
        dense_cells.select(col("node").alias("dst")), "dst", "semi"
    )

    labelled = dense_cells.join(graphs.connected_components(edges), "node", "left")
    hotspots = labelled.groupBy(coalesce("component", "node").alias("hotspot")).agg(
        count("*").alias("cells"),
        F.sum("trip_ends").alias("trip_ends"),
        *((F.sum(axis) / F.sum("trip_ends")).alias(axis) for axis in ("lon", "lat")),
    )
    return hotspots.select(
        *grid.unpack_cell(col("hotspot")), "cells", "trip_ends", "lon", "lat"
    )


def rank_cells_by_flow(
    trips: DataFrame, zoom: int = 8, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the graph of cell-to-cell transitions in typed trips."""
    transitions = trips.select(inline(planar.adjacent_pairs(col("path")))).select(
        grid.position_to_cell_id(col("from"), zoom).alias("src"),
        grid.position_to_cell_id(col("to"), zoom).alias("dst"),
    )
    edges = (
        transitions.where(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )
    return graphs.page_rank(edges, iterations, damping).select(
        *grid.unpack_cell(col("node")),
        col("weight_in").alias("moves_in"),
        col("weight_out").alias("moves_out"),
        "score",
    )


def compute_shortest_drive_times(vertices: OrderedGroups, zoom: int = 8) -> DataFrame:
    """Compute the shortest drive time from the busiest cell to every reachable cell, from `trips.trip_vertices`.

    An edge's cost is the median observed time between entering its source and destination cells.
    """

    def get_block_id(cell: Column) -> Column:
        return grid.pack_cell(
            *(shiftright(axis, _BLOCK_BITS) for axis in grid.unpack_cell(cell))
        )

    enters_cell = (col("role") == "start") | (
        col("cell") != grid.position_to_cell_id(col("before"), zoom)
    )
    entries = vertices.with_columns(
        cell=grid.position_to_cell_id(position(), zoom)
    ).where(enters_cell)
    entry_pairs = (
        entries.scan(left=lag("cell", "epoch_s")).rows().where(col("left").isNotNull())
    )
    transitions = entry_pairs.select(
        col("left.cell").alias("src"),
        col("cell").alias("dst"),
        (col("epoch_s") - col("left.epoch_s")).alias("seconds"),
    )
    edges = materialize(
        compute_percentiles(
            transitions, ["src", "dst"], "seconds", {"cost": 50}, {"seen": count_agg()}
        )
    )
    departure_counts = edges.groupBy(col("src").alias("node")).agg(
        F.sum("seen").alias("seen")
    )
    busiest_cell = departure_counts.orderBy(desc("seen"), "node").limit(1)
    path_costs = graphs.shortest_paths(edges, busiest_cell, get_block_id)
    return path_costs.select(
        *grid.unpack_cell(col("node")), col("cost").alias("travel_s")
    )
