"""Planar geometry in degrees, with x as longitude, y as latitude and no wrapping at the antimeridian.

A *segment* is a ``struct<x0, y0, x1, y1>`` that starts at its lower endpoint, so results do not depend
on the vertex order of a line or ring. The *edges* of a polygon are the segments of all its rings,
and *parts* is an array with the edges of each polygon in a geometry.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    coalesce,
    concat,
    exists,
    flatten,
    greatest,
    least,
    lit,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tripwright.functions.expressions import let, alias_columns, round_half_up

SEGMENT_TYPE = "struct<x0:double,y0:double,x1:double,y1:double>"

# Trip lengths treat a degree in any direction as a degree of arc on a sphere of this radius.
TRIP_RADIUS_M = 6371393
METRES_PER_DEGREE = math.pi * TRIP_RADIUS_M / 180

_OUTSIDE, _INSIDE, _ON_RING = 0, 1, 2


def degrees_to_m(length: Column) -> Column:
    """Convert a planar length from degrees to metres, without rounding."""
    return length / 180 * math.pi * TRIP_RADIUS_M


def degrees_to_rounded_m(length: Column) -> Column:
    """Convert a planar length from degrees to whole metres, as stored in trip files."""
    return round_half_up(degrees_to_m(length))


def _norm(dx: Column, dy: Column) -> Column:
    return sqrt(dx * dx + dy * dy)


def step_length(a: Column, b: Column) -> Column:
    """Return the planar distance between two positions in degrees."""
    return _norm(b["lon"] - a["lon"], b["lat"] - a["lat"])


def segment_length(seg: Column) -> Column:
    """Return the planar length of a segment in degrees."""
    return _norm(seg["x1"] - seg["x0"], seg["y1"] - seg["y0"])


def map_adjacent(items: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func`` to each pair of adjacent elements in a non-empty array."""
    count = size(items) - 1
    return zip_with(F.slice(items, 1, count), F.slice(items, 2, count), func)


def adjacent_pairs(items: Column) -> Column:
    """Return each pair of adjacent elements in a non-empty array as a struct of ``from`` and ``to``."""
    count = size(items) - 1
    return arrays_zip(
        F.slice(items, 1, count).alias("from"), F.slice(items, 2, count).alias("to")
    )


def array_sum(values: Column) -> Column:
    """Sum an array of doubles in element order."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def path_length_m(path: Column) -> Column:
    """Return the length of a path in whole metres, as stored in trip files."""
    return degrees_to_rounded_m(array_sum(map_adjacent(path, step_length)))


def _directed_segment(start: Column, end: Column) -> Column:
    return struct(
        *alias_columns(
            {"x0": start["lon"], "y0": start["lat"], "x1": end["lon"], "y1": end["lat"]}
        )
    )


def segment(a: Column, b: Column) -> Column:
    """Build the segment between two positions, lower endpoint first."""
    a_is_lower = (a["lat"] < b["lat"]) | (
        (a["lat"] == b["lat"]) & (a["lon"] <= b["lon"])
    )
    return when(a_is_lower, _directed_segment(a, b)).otherwise(_directed_segment(b, a))


def point_to_segment(point: Column) -> Column:
    """Convert a position to a zero-length segment."""
    return _directed_segment(point, point)


def segments(path: Column) -> Column:
    """Return the segments between consecutive vertices of a path."""
    return map_adjacent(path, segment)


def west(seg: Column) -> Column:
    """Return the minimum x of a segment."""
    return least(seg["x0"], seg["x1"])


def east(seg: Column) -> Column:
    """Return the maximum x of a segment."""
    return greatest(seg["x0"], seg["x1"])


def spans_date_line(seg: Column) -> Column:
    """Check whether a segment spans over 180 degrees of longitude, indicating an antimeridian crossing."""
    return F.abs(seg["x1"] - seg["x0"]) > 180


def point_at(seg: Column, fraction: Column) -> tuple[Column, Column]:
    """Interpolate x and y at a fraction along a segment."""
    return seg["x0"] + fraction * (seg["x1"] - seg["x0"]), seg["y0"] + fraction * (
        seg["y1"] - seg["y0"]
    )


def ends(seg: Column) -> tuple[Column, Column, Column, Column]:
    """Return a segment's endpoint coordinates ``x0``, ``y0``, ``x1`` and ``y1``."""
    return seg["x0"], seg["y0"], seg["x1"], seg["y1"]


def _orientations(seg: Column, *points: tuple[Column, Column]) -> list[Column]:
    """Return the orientation of each (x, y): positive if left of the segment, negative if right, zero if collinear."""
    x0, y0, x1, y1 = ends(seg)
    dx, dy = x1 - x0, y1 - y0
    return [dx * (y - y0) - dy * (x - x0) for x, y in points]


def _endpoint_orientations(seg: Column, other: Column) -> list[Column]:
    x0, y0, x1, y1 = ends(other)
    return _orientations(seg, (x0, y0), (x1, y1))


def _ray_cast(edges: Column, x: Column, y: Column) -> Column:
    """Classify a point as outside, inside or on a ring by casting a ray east. Edges that miss it may be omitted."""

    def update_state(state: Column, edge: Column) -> Column:
        (side,) = _orientations(edge, (x, y))
        return (
            when((y < edge["y0"]) | (y > edge["y1"]) | (state == _ON_RING), state)
            .when(
                (x < west(edge)) | (side > 0),
                when(y < edge["y1"], _INSIDE - state).otherwise(state),
            )
            .when(x.between(west(edge), east(edge)) & (side == 0), _ON_RING)
            .otherwise(state)
        )

    return aggregate(edges, lit(_OUTSIDE), update_state)


def strictly_inside(parts: Column, x: Column, y: Column) -> Column:
    """Check whether a position is inside any of the polygons, excluding holes and boundaries."""
    return exists(parts, lambda edges: _ray_cast(edges, x, y) == _INSIDE)


def segments_intersect(a: Column, b: Column) -> Column:
    """Check whether two segments intersect, including at their endpoints."""

    def straddles(seg: Column, other: Column) -> Column:
        start_side, end_side = _endpoint_orientations(seg, other)
        return signum(start_side) * signum(end_side) <= 0

    y_ranges_overlap = (a["y0"] <= b["y1"]) & (b["y0"] <= a["y1"])
    x_ranges_overlap = (west(a) <= east(b)) & (west(b) <= east(a))
    return y_ranges_overlap & x_ranges_overlap & straddles(a, b) & straddles(b, a)


def _intersection_range(seg: Column, edge: Column) -> Column:
    """Return the start and end fractions of a segment's intersection with an edge. The two must intersect."""
    dx = seg["x1"] - seg["x0"]
    dy = seg["y1"] - seg["y0"]

    def project(x: Column, y: Column) -> Column:
        return try_divide(
            (x - seg["x0"]) * dx + (y - seg["y0"]) * dy, dx * dx + dy * dy
        )

    # Project a vertex that lies on the segment, so that both of its edges yield exactly the same fraction.
    start_side, end_side = _endpoint_orientations(seg, edge)
    t_start = when(start_side == 0, project(edge["x0"], edge["y0"]))
    t_end = when(end_side == 0, project(edge["x1"], edge["y1"]))
    seg_start_side, seg_end_side = _endpoint_orientations(edge, seg)
    t_crossing = try_divide(seg_start_side, seg_start_side - seg_end_side)
    return sort_array(
        array(
            coalesce(t_start, t_end, t_crossing, lit(0.0)),
            coalesce(t_end, t_start, t_crossing, lit(0.0)),
        )
    )


def split_at_rings(
    seg: Column,
    edges: Column,
    parts_at: Callable[[Column], Column],
    start: Column,
    end: Column,
) -> Column:
    """Split a segment, between the fractions ``start`` and ``end``, wherever it intersects a geometry's rings.

    ``edges`` must include every edge that intersects this range, and ``parts_at(y)`` the edges needed to
    ray cast from a point of it at that y. Each piece has its ``share`` of the segment, whether it
    is strictly ``inside`` the geometry, and whether it is ``covered`` (inside or on a ring).
    """

    def build_pieces(intersections: Column) -> Column:
        def build_piece(low: Column, high: Column) -> Column:
            midpoint = (low + high) / 2
            along_edge = exists(
                intersections, lambda span: (span[0] < midpoint) & (midpoint < span[1])
            )

            def classify_piece(locations: Column) -> Column:
                inside = array_contains(locations, _INSIDE)
                on_ring = array_contains(locations, _ON_RING)
                # Rounding error can move the midpoint of a piece along a slanted edge to either side of it.
                rounded_off_edge = along_edge & ~on_ring
                fields = {
                    "share": high - low,
                    "inside": inside & ~rounded_off_edge,
                    "covered": inside | on_ring | rounded_off_edge,
                }
                return struct(*alias_columns(fields))

            def locate_point(point: Column) -> Column:
                return transform(
                    parts_at(point[1]), lambda part: _ray_cast(part, point[0], point[1])
                )

            return let(
                let(array(*point_at(seg, midpoint)), locate_point), classify_piece
            )

        interior_splits = F.filter(
            flatten(intersections),
            lambda fraction: (fraction > start) & (fraction < end),
        )
        splits = concat(
            array(start), sort_array(array_distinct(interior_splits)), array(end)
        )
        return let(
            splits, lambda sorted_splits: map_adjacent(sorted_splits, build_piece)
        )

    intersecting_edges = F.filter(edges, lambda edge: segments_intersect(seg, edge))
    return let(
        transform(intersecting_edges, lambda edge: _intersection_range(seg, edge)),
        build_pieces,
    )


def distance_to_segment_m(seg: Column, x: Column, y: Column, x_scale: Column) -> Column:
    """Return the planar distance in metres from a position to a segment, with x scaled by ``x_scale``."""
    ax, ay = (seg["x0"] - x) * x_scale, seg["y0"] - y
    dx = (seg["x1"] - seg["x0"]) * x_scale
    dy = seg["y1"] - seg["y0"]
    dot_product = -(ax * dx + ay * dy)
    return degrees_to_m(
        when(dot_product <= 0, _norm(ax, ay))
        .when(dot_product >= dx * dx + dy * dy, _norm(ax + dx, ay + dy))
        .otherwise(F.abs(ax * dy - ay * dx) / _norm(dx, dy))
    )
