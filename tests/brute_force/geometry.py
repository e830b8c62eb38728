"""Geometry operations on (lon, lat) tuples. Planar predicates use exact rational arithmetic."""

import math
import re
from decimal import Decimal
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np

METRES_PER_DEGREE = math.pi * 6371393 / 180


@cache
def geodesic_m(a, b):
    """Return the distance in metres using Vincenty's formula, which may not converge for near-antipodal points."""
    semi_major, f = 6378137.0, 1 / 298.257223563
    semi_minor = semi_major * (1 - f)
    u1, u2 = (math.atan((1 - f) * math.tan(math.radians(lat))) for _, lat in (a, b))
    s1 = math.sin(u1)
    c1 = math.cos(u1)
    s2 = math.sin(u2)
    c2 = math.cos(u2)
    lam = delta_lon = math.radians(math.remainder(b[0] - a[0], 360))
    for _ in range(1000):
        sin_s = math.hypot(c2 * math.sin(lam), c1 * s2 - s1 * c2 * math.cos(lam))
        if sin_s == 0:
            return 0.0
        cos_s = s1 * s2 + c1 * c2 * math.cos(lam)
        sigma = math.atan2(sin_s, cos_s)
        sin_a = c1 * c2 * math.sin(lam) / sin_s
        cos2_a = 1 - sin_a**2
        cos_m = cos_s - 2 * s1 * s2 / cos2_a if cos2_a else 0.0
        c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
        prev_lam = lam
        lam = delta_lon + (1 - c) * f * sin_a * (
            sigma + c * sin_s * (cos_m + c * cos_s * (2 * cos_m**2 - 1))
        )
        if abs(lam - prev_lam) < 1e-15:
            break
    u_sq = cos2_a * (semi_major**2 - semi_minor**2) / semi_minor**2
    k = (math.sqrt(1 + u_sq) - 1) / (math.sqrt(1 + u_sq) + 1)
    coeff_a = (1 + k * k / 4) / (1 - k)
    coeff_b = k * (1 - 3 * k * k / 8)
    third_term = coeff_b / 6 * cos_m * (4 * sin_s**2 - 3) * (4 * cos_m**2 - 3)
    return (
        semi_minor
        * coeff_a
        * (
            sigma
            - coeff_b
            * sin_s
            * (cos_m + coeff_b / 4 * (cos_s * (2 * cos_m**2 - 1) - third_term))
        )
    )


def planar_length_m(line):
    return math.floor(
        sum(math.dist(a, b) for a, b in pairwise(line)) * METRES_PER_DEGREE + 0.5
    )


def line_wkt(line):
    def format_coordinate(value):
        text = format(Decimal(repr(value)), "f")
        if len(text.partition(".")[2]) > 16:
            text = f"{value:.16f}"
        return text.rstrip("0").rstrip(".") if float(text) else "0"

    return (
        "LINESTRING ("
        + ", ".join(f"{format_coordinate(x)} {format_coordinate(y)}" for x, y in line)
        + ")"
    )


def _parse_wkt(wkt):
    """Parse WKT into its geometry type and nested coordinate lists. Raise ValueError if it is malformed."""
    geometry_type, *tokens = [
        token.strip() for token in re.split(r"([(),])", wkt or "") if token.strip()
    ] or [""]
    tokens = [*tokens, "end"]

    def parse_item():
        token = tokens.pop(0)
        if token != "(":
            x, y = (
                (
                    float(part)
                    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", part)
                    else math.inf
                )
                for part in token.split()
            )
            if abs(x) > 180 or abs(y) > 90:
                raise ValueError(token)
            return x, y
        items = [parse_item()]
        while (separator := tokens.pop(0)) == ",":
            items.append(parse_item())
        if separator != ")":
            raise ValueError(separator)
        return items

    coordinates = parse_item()
    if tokens != ["end"]:
        raise ValueError(tokens)
    return geometry_type.upper(), coordinates


def _is_path(value, min_vertices):
    return (
        isinstance(value, list)
        and len(value) >= min_vertices
        and all(isinstance(vertex, tuple) for vertex in value)
    )


def parse_linestring(wkt):
    try:
        geometry_type, line = _parse_wkt(wkt)
    except ValueError:
        return None
    return line if geometry_type == "LINESTRING" and _is_path(line, 2) else None


def parse_shape(wkt):
    try:
        geometry_type, coordinates = _parse_wkt(wkt)
    except ValueError:
        return None
    polygons = {"POLYGON": [coordinates], "MULTIPOLYGON": coordinates}.get(
        geometry_type
    )
    if polygons and all(
        _is_path(ring, 4) and ring[0] == ring[-1]
        for rings in polygons
        for ring in rings
    ):
        return Shape(polygons)
    return None


def _to_fractions(point):
    return Fraction(point[0]), Fraction(point[1])


def _cross(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def _orientation(a, b, p):
    approx_cross = _cross(a, b, (float(p[0]), float(p[1])))
    return (
        approx_cross
        if abs(approx_cross) > 1e-9
        else _cross(_to_fractions(a), _to_fractions(b), _to_fractions(p))
    )


def _box(points):
    xs, ys = zip(*points)
    return min(xs), min(ys), max(xs), max(ys)


def _boxes_intersect(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def _interpolate(a, b, t):
    return a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])


class Shape:
    def __init__(self, polygons):
        self.parts = [
            [edge for ring in rings for edge in pairwise(ring)] for rings in polygons
        ]
        self.edges = [(_box(edge), edge) for part in self.parts for edge in part]
        self.box = _box([vertex for _, edge in self.edges for vertex in edge])

    def locate(self, p):
        """Classify a point as interior ("in"), on the boundary ("on") or exterior ("out")."""
        if not _boxes_intersect(self.box, (*p, *p)):
            return "out"
        location = "out"
        for edges in self.parts:
            scanline_edges = [
                (a, b, _orientation(a, b, p))
                for a, b in edges
                if a[1] <= p[1] <= b[1] or b[1] <= p[1] <= a[1]
            ]
            if any(
                orientation == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0])
                for a, b, orientation in scanline_edges
            ):
                location = "on"
            elif (
                sum(
                    (a[1] > p[1]) != (b[1] > p[1])
                    and (orientation > 0) == (b[1] > a[1])
                    for a, b, orientation in scanline_edges
                )
                % 2
            ):
                return "in"
        return location

    def holds(self, p):
        return self.locate(p) == "in"

    def contacts(self, p, q):
        """Return boundary intersections as fractions along segment pq, including endpoints of collinear overlaps."""
        bbox, intersections = _box([p, q]), set()
        if p == q or not _boxes_intersect(bbox, self.box):
            return intersections
        for edge in (
            edge for edge_bbox, edge in self.edges if _boxes_intersect(bbox, edge_bbox)
        ):
            start, end, a, b = map(_to_fractions, (p, q, *edge))
            orientations = _cross(start, end, a), _cross(start, end, b)
            if orientations == (0, 0):
                axis = 0 if p[0] != q[0] else 1
                intersections |= {
                    min(
                        max(
                            (vertex[axis] - start[axis]) / (end[axis] - start[axis]), 0
                        ),
                        1,
                    )
                    for vertex in (a, b)
                }
            elif orientations[0] * orientations[1] <= 0:
                t = _cross(a, b, start) / (_cross(a, b, start) - _cross(a, b, end))
                intersections |= {t} if 0 <= t <= 1 else set()
        return intersections

    def pieces(self, p, q):
        """Split segment pq at the boundary and return (length fraction, location) for each subsegment."""
        if not _boxes_intersect(_box([p, q]), self.box):
            return [(1, "out")]
        intersections = self.contacts(p, q)
        if not intersections:
            return [(1, self.locate(p))]
        splits = sorted(intersections | {0, 1})
        return [
            (
                b - a,
                self.locate(
                    _interpolate(
                        _to_fractions(p), _to_fractions(q), Fraction(a + b) / 2
                    )
                ),
            )
            for a, b in pairwise(splits)
        ]

    def near(self, line):
        return _boxes_intersect(_box(line), self.box)

    def meets(self, line):
        return self.near(line) and (
            self.locate(line[0]) != "out"
            or any(self.contacts(*segment) for segment in pairwise(line))
        )

    def contains(self, line):
        locations = {
            location
            for segment in pairwise(line)
            for _, location in self.pieces(*segment)
        }
        return "in" in locations and "out" not in locations


def point_to_cell(point, cells_per_degree):
    return math.floor(point[0] * cells_per_degree), math.floor(
        point[1] * cells_per_degree
    )


def cells_on_segment(p, q, cells_per_degree):
    """Return the cells on segment pq by sampling its endpoints, grid line crossings and the midpoints between them."""
    endpoint_cells = point_to_cell(p, cells_per_degree), point_to_cell(
        q, cells_per_degree
    )
    if endpoint_cells[0] == endpoint_cells[1]:
        return {endpoint_cells[0]}
    p, q, splits = _to_fractions(p), _to_fractions(q), {Fraction(0), Fraction(1)}
    for axis in (0, 1):
        low, high = sorted(cell[axis] for cell in endpoint_cells)
        splits |= {
            (Fraction(grid_line, cells_per_degree) - p[axis]) / (q[axis] - p[axis])
            for grid_line in range(low + 1, high + 1)
        }
    samples = splits | {(a + b) / 2 for a, b in pairwise(sorted(splits))}
    return {point_to_cell(_interpolate(p, q, t), cells_per_degree) for t in samples}


def distance_to_segment(p, a, b):
    length_sq = (b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2
    t = (
        ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])) / length_sq
        if length_sq
        else 0
    )
    return math.dist(p, _interpolate(a, b, min(max(t, 0), 1)))


class Lines:
    """Polylines that support distance queries in a local planar projection centred on the query position."""

    def __init__(self, lines):
        segments = [
            (line_index, *a, *b)
            for line_index, line in enumerate(lines)
            for a, b in zip(line, line[1:])
        ]
        self.count = len(lines)
        self.segments = np.array(segments).reshape(-1, 5)
        self.south, self.north = np.sort(self.segments[:, 2::2]).T

    def metres_from(self, position):
        """Return the distance in metres to each line.

        Segments more than about 100 m to the north or south are treated as infinitely far away.
        """
        x, y = position
        line_indices, x0, y0, x1, y1 = self.segments[
            (self.south < y + 0.001) & (self.north > y - 0.001)
        ].T
        lon_scale = math.cos(math.radians(y))
        a = (x0 - x) * lon_scale + 1j * (y0 - y)
        b = (x1 - x) * lon_scale + 1j * (y1 - y)
        t = np.clip(
            -(a * (b - a).conj()).real / np.maximum(abs(b - a) ** 2, 1e-300), 0, 1
        )
        distances_m = np.full(self.count, math.inf)
        np.minimum.at(
            distances_m,
            line_indices.astype(int),
            abs(a + t * (b - a)) * METRES_PER_DEGREE,
        )
        return distances_m
