"""Match GPS points to the road network."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    radians,
    struct,
    try_divide,
    when,
)

from tripwright.functions import grid, planar, wkt
from tripwright.functions.expressions import (
    round_half_up,
    transform_unrolled,
    with_columns_evaluated_once,
)
from tripwright.functions.geodesy import position
from tripwright.operators.points import has_valid_speed
from tripwright.plans.cell_index import (
    ENTRIES,
    PLACE_X,
    PLACE_Y,
    CellIndex,
    zoom_for_extent,
)
from tripwright.plans.lookup import LookupTable
from tripwright.plans.percentiles import count_agg, mean_agg, compute_percentiles

# Cells of about 100 m; longer segments are indexed in coarser cells.
_FINEST_ZOOM = 10
_TYPICAL_SEGMENTS_PER_CELL = 5

# Roads whose distances from a point differ by no more than this are treated as tied.
_TIE_TOLERANCE_M = 0.001


def get_valid_roads(roads: DataFrame) -> DataFrame:
    """Return the roads whose WKT is a valid line, with the parsed ``path``."""
    return with_columns_evaluated_once(roads, path=wkt.parse_line(col("wkt"))).where(
        col("path").isNotNull()
    )


def find_junctions(roads: DataFrame) -> DataFrame:
    """Pair each ``road_id`` from `get_valid_roads` with every ``other`` road sharing a vertex at ``lon``, ``lat``."""
    vertices = roads.select("road_id", inline(array_distinct("path")))
    shared_vertices = vertices.join(
        vertices.withColumnRenamed("road_id", "other"), ["lon", "lat"]
    )
    return shared_vertices.where(col("road_id") != col("other"))


def _pieces(roads: DataFrame, buffer_m: float) -> DataFrame:
    """Return one row for each road segment and grid cell within ``buffer_m`` of it."""
    zoom = col("zoom")
    x0, y0, x1, y1 = planar.ends(col("line"))

    def interpolate_x(y: Column) -> Column:
        return x0 + try_divide((y - y0) * (x1 - x0), y1 - y0)

    segments = roads.select(
        "road_id", explode(planar.segments(col("path"))).alias("line")
    )
    segments = segments.withColumn(
        "zoom", zoom_for_extent(greatest(F.abs(x1 - x0), y1 - y0), _FINEST_ZOOM)
    )
    lat_buffer = buffer_m / planar.METRES_PER_DEGREE
    bands = segments.withColumn(
        "cell_y", explode(grid.cell_index_range(y0 - lat_buffer, y1 + lat_buffer, zoom))
    )

    south, north = (
        (col("cell_y") + side) / grid.cells_per_degree(zoom) for side in (0, 1)
    )
    entry_x = coalesce(
        when(south - lat_buffer > y0, interpolate_x(south - lat_buffer)), x0
    )
    exit_x = coalesce(
        when(north + lat_buffer < y1, interpolate_x(north + lat_buffer)), x1
    )
    lon_buffer = lat_buffer / cos(
        radians(least(greatest(F.abs(south), F.abs(north)), lit(90.0)))
    )
    west = greatest(least(entry_x, exit_x) - lon_buffer, lit(-180.0))
    east = least(greatest(entry_x, exit_x) + lon_buffer, lit(180.0))
    cells = bands.withColumn("cell_x", explode(grid.cell_index_range(west, east, zoom)))
    return cells.withColumn("entry", struct("road_id", "line"))


class RoadIndex:
    """Spatial index of valid road segments, keyed by the grid cells within ``within_m`` of each."""

    def __init__(self, roads: DataFrame, within_m: float = 30):
        self.roads = get_valid_roads(roads)
        self.within_m = within_m
        self._cells = CellIndex(_pieces(self.roads, within_m + 2 * _TIE_TOLERANCE_M))

    def with_offsets(self, df: DataFrame, point: Column) -> DataFrame:
        """Add ``offsets``: ``metres`` and ``road_id`` for every segment in the search radius, and possibly others."""
        candidates = self._cells.at(df, point).withColumn(
            "x_scale", cos(radians(PLACE_Y))
        )
        return with_columns_evaluated_once(
            candidates, offsets=_segment_offsets()
        ).select(*df.columns, "offsets")


@cache
def _segment_offsets() -> Column:
    def compute_offset(entry: Column) -> Column:
        distance_m = planar.distance_to_segment_m(
            entry["line"], col(PLACE_X), col(PLACE_Y), col("x_scale")
        )
        return struct(distance_m.alias("metres"), entry["road_id"].alias("road_id"))

    return transform_unrolled(col(ENTRIES), compute_offset, _TYPICAL_SEGMENTS_PER_CELL)


def snap_to_roads(points: DataFrame, index: RoadIndex) -> DataFrame:
    """Add the nearest ``road_id`` and its ``offset_m``, or nulls if no road is within the search radius.

    Ties go to the smallest id, so a duplicated road counts once.
    """
    min_distance = col("least")
    with_distances = with_columns_evaluated_once(
        index.with_offsets(points, position()), least=array_min("offsets.metres")
    )
    nearest_id = array_min(
        F.filter(
            "offsets",
            lambda offset: offset["metres"] <= min_distance + _TIE_TOLERANCE_M,
        )["road_id"]
    )
    is_on_map = min_distance < index.within_m
    return with_distances.select(
        *points.columns,
        when(is_on_map, nearest_id).alias("road_id"),
        when(is_on_map, round_half_up(min_distance).cast("int")).alias("offset_m"),
    )


def road_speeds(points: DataFrame, index: RoadIndex) -> DataFrame:
    """Compute traffic, speed and speeding statistics for every valid road, including those with no traffic."""
    speed_limits = index.roads.select("road_id", "speed_limit")
    snapped = snap_to_roads(
        points.where(has_valid_speed()).select("journey_id", "lon", "lat", "speed"),
        index,
    )
    is_speeding = col("speed") > col("speed_limit")
    road_stats = compute_percentiles(
        LookupTable(speed_limits.fillna({"speed_limit": 0})).join(snapped, ["road_id"]),
        ["road_id", "speed_limit"],
        "speed",
        {"p85_speed": 85},
        {
            "points": count_agg(),
            "mean_speed": mean_agg("speed"),
            "speeding": count_agg(is_speeding),
        },
        distinct=("journeys", "journey_id"),
    )
    all_roads = speed_limits.join(
        road_stats.drop("speed_limit"), "road_id", "left"
    ).fillna(0, ["points", "journeys", "speeding"])
    speeding_count = when(col("speed_limit").isNotNull(), col("speeding"))
    return all_roads.select(
        "road_id",
        "points",
        "journeys",
        "mean_speed",
        "p85_speed",
        speeding_count.alias("speeding"),
    )


def find_unmapped_cells(
    points: DataFrame,
    index: RoadIndex,
    zoom: int = 10,
    min_speed: float = 10,
    min_journeys: int = 2,
) -> DataFrame:
    """Return grid cells where at least ``min_journeys`` journeys have moving points that match no known road."""
    is_off_map = col("offset_m").isNull()
    moving = points.where(has_valid_speed(min_speed)).select("journey_id", "lon", "lat")
    cells = (
        snap_to_roads(moving, index)
        .groupBy(*grid.cell_columns(position(), zoom))
        .agg(
            count("*").alias("points"),
            count_if(is_off_map).alias("off_points"),
            count_distinct(when(is_off_map, col("journey_id"))).alias("off_journeys"),
        )
    )
    return cells.where(col("off_journeys") >= min_journeys)
