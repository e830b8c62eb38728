"""Parsing and spatial predicates for a polygon passed as a job parameter."""

import json
import math
import re
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    exists,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    transform,
)

from tripwright.functions import planar, wkt
from tripwright.functions.expressions import let

Ring = list[tuple[float, float]]


class InvalidPolygonError(ValueError):
    """Raised when the WKT is not a valid POLYGON or MULTIPOLYGON."""


def _parse_ring(text: str) -> Ring:
    ring = [(float(lon), float(lat)) for lon, lat in re.findall(wkt.PAIR_PATTERN, text)]
    if ring[0] != ring[-1]:
        raise InvalidPolygonError(f"the ring that starts at {ring[0]} is not closed")
    for lon, lat in ring:
        if abs(lon) > 180 or abs(lat) > 90:
            raise InvalidPolygonError(f"the corner {(lon, lat)} is out of range")
    return ring


class Polygon:
    """A POLYGON or MULTIPOLYGON with optional holes, validated on construction without Spark.

    Its edges are embedded in the query plan as one literal, indexed by latitude band, so each row is
    compared only with the few edges at its latitude, regardless of the polygon's vertex count.
    """

    def __init__(self, text: str | None):
        if text is None or not re.fullmatch(wkt.POLYGONS_PATTERN, text, re.ASCII):
            raise InvalidPolygonError(
                "expected a POLYGON or MULTIPOLYGON with four or more 'longitude latitude' pairs per ring"
            )
        self.text = text
        self.polygons = [
            [
                _parse_ring(ring)
                for ring in re.split(wkt.RING_SEPARATOR_PATTERN, polygon)
            ]
            for polygon in re.split(wkt.POLYGON_SEPARATOR_PATTERN, text)
        ]
        self._rings = [ring for polygon in self.polygons for ring in polygon]
        lons, lats = zip(*(vertex for ring in self._rings for vertex in ring))
        self.west, self.east = min(lons), max(lons)
        self.south, self.north = min(lats), max(lats)

    def contains_point(self, lon: Column, lat: Column) -> Column:
        """Check whether a position is strictly inside. The bounding box filter is pushed down to the Parquet scan."""
        in_bbox = lon.between(self.west, self.east) & lat.between(
            self.south, self.north
        )
        return in_bbox & planar.strictly_inside(self._parts_at(lat), lon, lat)

    def meets_line(self, path: Column) -> Column:
        """Check whether a path intersects the polygon, including its boundary."""

        def intersects_ring(seg: Column) -> Column:
            return exists(
                self._edges_beside(seg),
                lambda edge: planar.segments_intersect(seg, edge),
            )

        bboxes_overlap = (
            (array_max(path["lon"]) >= self.west)
            & (array_min(path["lon"]) <= self.east)
            & (array_max(path["lat"]) >= self.south)
            & (array_min(path["lat"]) <= self.north)
        )
        starts_inside = self.contains_point(path[0]["lon"], path[0]["lat"])
        return bboxes_overlap & (
            starts_inside | exists(planar.segments(path), intersects_ring)
        )

    def contains_line(self, path: Column) -> Column:
        """Check whether a path is covered by the polygon and does not lie entirely on its boundary."""

        def split_segment(seg: Column) -> Column:
            edges = self._edges_beside(seg)
            return planar.split_at_rings(seg, edges, self._parts_at, lit(0.0), lit(1.0))

        def is_contained(pieces: Column) -> Column:
            return array_min(pieces["covered"]) & array_max(pieces["inside"])

        in_bbox = (
            (array_min(path["lon"]) >= self.west)
            & (array_max(path["lon"]) <= self.east)
            & (array_min(path["lat"]) >= self.south)
            & (array_max(path["lat"]) <= self.north)
        )
        return in_bbox & let(
            flatten(transform(planar.segments(path), split_segment)), is_contained
        )

    @cached_property
    def _bands_per_degree(self) -> float:
        """The band resolution, chosen so that the average edge overlaps three bands."""
        heights = [abs(a[1] - b[1]) for ring in self._rings for a, b in pairwise(ring)]
        return 2 * len(heights) / sum(heights) if any(heights) else 0.0

    def _band_number(self, lat: float) -> int:
        return math.floor((lat - self.south) * self._bands_per_degree)

    @cached_property
    def _bands(self) -> Column:
        """The edges overlapping each band, grouped by polygon, with bands ordered south to north."""
        bands = [{} for _ in range(self._band_number(self.north) + 1)]
        for part_index, rings in enumerate(self.polygons):
            for edge in (edge for ring in rings for edge in pairwise(ring)):
                (y0, x0), (y1, x1) = sorted((lat, lon) for lon, lat in edge)
                for band in bands[self._band_number(y0) : self._band_number(y1) + 1]:
                    band.setdefault(part_index, []).append(
                        {"x0": x0, "y0": y0, "x1": x1, "y1": y1}
                    )
        bands_json = json.dumps([list(band.values()) for band in bands])
        return from_json(lit(bands_json), f"array<array<array<{planar.SEGMENT_TYPE}>>>")

    def _band_of(self, lat: Column) -> Column:
        clamped = least(greatest(lat, lit(self.south)), lit(self.north))
        return floor((clamped - self.south) * self._bands_per_degree).cast("int")

    def _parts_at(self, lat: Column) -> Column:
        return get(self._bands, self._band_of(lat))

    def _edges_beside(self, seg: Column) -> Column:
        first_band = self._band_of(seg["y0"])
        last_band = self._band_of(seg["y1"])
        return flatten(
            flatten(F.slice(self._bands, first_band + 1, last_band - first_band + 1))
        )
