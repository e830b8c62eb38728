"""Spatial index for joining points and segments to a table of zones."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    bool_and,
    col,
    collect_list,
    concat,
    exists,
    explode,
    flatten,
    greatest,
    inline,
    struct,
    transform,
    when,
)

from tripwright.functions import grid, planar, wkt
from tripwright.functions.expressions import with_columns_evaluated_once
from tripwright.plans.cell_index import (
    ENTRIES,
    PLACE_X,
    PLACE_Y,
    CellIndex,
    zoom_for_extent,
)

# Pad cells by this many degrees so that rounding errors cannot exclude an edge on a cell boundary.
_EPSILON = 1e-9


@cache
def _polygons() -> Column:
    return wkt.parse_polygons(col("wkt"))


def get_valid_zones(zones: DataFrame) -> DataFrame:
    """Return the zones whose WKT is a valid POLYGON or MULTIPOLYGON, with the parsed ``polygons``."""
    return with_columns_evaluated_once(zones, polygons=_polygons()).where(
        col("polygons").isNotNull()
    )


def get_invalid_zones(zones: DataFrame) -> DataFrame:
    """Return the zones with invalid polygon WKT, which are excluded from all zone analyses."""
    return zones.where(_polygons().isNull())


class ZoneIndex:
    """Grid index of the valid zones, optionally filtered by ``kind``.

    Each row is tested only against the few edges indexed for its cell, or none if a zone covers the
    cell. A higher ``zoom`` makes lookups faster and the index larger; at 9, cells are about 200 m wide.
    """

    def __init__(self, zones: DataFrame, kind: str | None = None, zoom: int = 9):
        selected_zones = zones if kind is None else zones.where(col("kind") == kind)
        self.codes = selected_zones.where(_polygons().isNotNull()).select("zone_code")
        self._cells = CellIndex(_pieces(selected_zones, zoom))

    def with_zones(
        self, df: DataFrame, point: Column, output_column: str = "zones"
    ) -> DataFrame:
        """Add an array column with the codes of the zones that strictly contain ``point``."""
        return with_columns_evaluated_once(
            self._cells.at(df, point), **{output_column: _containing_zones()}
        ).select(*df.columns, output_column)

    def per_zone(self, df: DataFrame, point: Column) -> DataFrame:
        """Join each row to the ``zone_code`` of every zone that strictly contains ``point``."""
        return self.with_zones(df, point).select(
            *df.columns, explode("zones").alias("zone_code")
        )

    def touched_zones(self, df: DataFrame, known: str) -> DataFrame:
        """Join each row to every ``zone_code`` whose boundary its ``line`` intersects; may return duplicates.

        Zones in the array column ``known`` skip the intersection test and match in any cell shared with the segment.
        """
        return self._cells.along(df).select(
            *df.columns, explode(_intersecting_zones(known)).alias("zone_code")
        )

    def clipped(self, df: DataFrame) -> DataFrame:
        """Clip each row's segment ``line`` by zone and cell, adding ``zone_code`` and the length fraction ``share``.

        Per zone, ``share`` sums to the fraction of the segment inside the zone or on its boundary.
        """
        t_enter, t_exit = col("enters"), col("leaves")
        midpoint = dict(
            zip(
                (PLACE_X, PLACE_Y), planar.point_at(col("line"), (t_enter + t_exit) / 2)
            )
        )
        candidates = (
            self._cells.along(df)
            .where(t_enter < t_exit)
            .withColumns(midpoint)
            .select("*", inline(ENTRIES))
        )
        return candidates.select(
            *df.columns, "zone_code", _covered_fraction().alias("share")
        )


def _pieces(zones: DataFrame, finest_zoom: int) -> DataFrame:
    """Build one index entry per zone and intersecting cell.

    ``parts`` is null if the zone covers the whole cell. Otherwise it holds the edges that a ray cast
    east from the cell can cross, which is enough for a point-in-polygon test within that cell.
    """
    exprs = _clipping_steps(finest_zoom)
    valid_zones = get_valid_zones(
        zones.repartition(
            zones.sparkSession.sparkContext.defaultParallelism, "zone_code"
        )
    )
    polygon_edges = valid_zones.withColumn("zoom", exprs["zoom"]).select(
        "zone_code", "zoom", exprs["edges"].alias("edges")
    )
    bands = with_columns_evaluated_once(
        polygon_edges.withColumn("cell_y", exprs["cell_y"]), band=exprs["band"]
    )
    cells = with_columns_evaluated_once(
        bands.withColumn("cell_x", exprs["cell_x"]), eastward=exprs["eastward"]
    )
    return (
        cells.where(exprs["is_reached"])
        .groupBy("zone_code", "zoom", *grid.CELL_COLUMNS)
        .agg(exprs["entry"].alias("entry"))
    )


@cache
def _clipping_steps(finest_zoom: int) -> dict[str, Column]:
    """Return the expressions that split a zone into polygons, then grid rows, then cells."""

    def compute_extent(rings: Column) -> Column:
        vertices = flatten(rings)
        return greatest(
            *(
                array_max(vertices[axis]) - array_min(vertices[axis])
                for axis in ("lon", "lat")
            )
        )

    def explode_cell_indices(*coordinates: str) -> Column:
        values = concat(*coordinates)
        return explode(
            grid.cell_index_range(
                array_min(values) - _EPSILON, array_max(values) + _EPSILON, col("zoom")
            )
        )

    cell_size = 1 / grid.cells_per_degree(col("zoom"))
    west = col("cell_x") * cell_size - _EPSILON
    south = col("cell_y") * cell_size - _EPSILON
    east = west + cell_size + 2 * _EPSILON
    north = south + cell_size + 2 * _EPSILON
    is_boundary_cell = exists("eastward", lambda edge: planar.west(edge) <= east)
    contains_centre = planar.strictly_inside(
        array("eastward"), (west + east) / 2, (south + north) / 2
    )
    return {
        "zoom": zoom_for_extent(
            array_max(transform("polygons", compute_extent)), finest_zoom
        ),
        "edges": explode(
            transform(
                "polygons", lambda rings: flatten(transform(rings, planar.segments))
            )
        ),
        "cell_y": explode_cell_indices("edges.y0", "edges.y1"),
        "band": F.filter(
            "edges", lambda edge: (edge["y1"] >= south) & (edge["y0"] <= north)
        ),
        "cell_x": explode_cell_indices("band.x0", "band.x1"),
        "eastward": F.filter("band", lambda edge: planar.east(edge) >= west),
        "is_reached": is_boundary_cell | contains_centre,
        "entry": struct(
            "zone_code",
            when(bool_and(is_boundary_cell), collect_list("eastward")).alias("parts"),
        ),
    }


@cache
def _containing_zones() -> Column:
    def contains_point(entry: Column) -> Column:
        return entry["parts"].isNull() | planar.strictly_inside(
            entry["parts"], col(PLACE_X), col(PLACE_Y)
        )

    return F.filter(ENTRIES, contains_point)["zone_code"]


def _intersects_edge(parts: Column) -> Column:
    return exists(
        flatten(parts), lambda edge: planar.segments_intersect(col("line"), edge)
    )


@cache
def _intersecting_zones(known: str) -> Column:
    matches = F.filter(
        ENTRIES,
        lambda entry: array_contains(known, entry["zone_code"])
        | _intersects_edge(entry["parts"]),
    )
    return matches["zone_code"]


@cache
def _covered_fraction() -> Column:
    segment = col("line")
    parts = col("parts")
    t_enter = col("enters")
    t_exit = col("leaves")
    contains_midpoint = planar.strictly_inside(parts, col(PLACE_X), col(PLACE_Y))
    subsegments = planar.split_at_rings(
        segment, flatten(parts), lambda _: parts, t_enter, t_exit
    )
    return (
        when(parts.isNull(), t_exit - t_enter)
        .when(
            ~_intersects_edge(parts),
            when(contains_midpoint, t_exit - t_enter).otherwise(0.0),
        )
        .otherwise(
            planar.array_sum(
                F.filter(subsegments, lambda subsegment: subsegment["covered"])["share"]
            )
        )
    )
