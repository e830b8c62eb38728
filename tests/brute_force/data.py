"""In-memory reference dataset and its core entities: valid points, trips, zones and roads."""

import math
import re
from collections import defaultdict, namedtuple
from datetime import UTC, datetime, timedelta
from functools import cache, cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from tests.brute_force.geometry import (
    Lines,
    geodesic_m,
    line_wkt,
    planar_length_m,
    parse_linestring,
    parse_shape,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

Point = namedtuple("Point", "id journey second lat lon at speed heading text dt hr")
Trip = namedtuple("Trip", "journey number members vertices metres")
Archived = namedtuple("Archived", "wkt journey end_time distance line end_s metres")


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def null_safe_sort_key(value):
    """Return a sort key that orders nulls first and NaNs last."""
    return (0, 0) if value is None else (2, 0) if value != value else (1, value)


def nearest_rank_percentile(values, percent):
    return sorted(values)[-(-percent * len(values) // 100) - 1] if values else None


def mean(values):
    return math.fsum(values) / len(values) if values else None


def format_utc_timestamp(epoch_s):
    return (EPOCH + timedelta(seconds=epoch_s)).isoformat().replace("+00:00", "Z")


def partition_start_s(row):
    return (row.dt - EPOCH.date()).days * 86400 + row.hr * 3600


def parse_epoch_seconds(text, suffix_pattern):
    if text is None or not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d" + suffix_pattern, text, re.ASCII
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text).replace(microsecond=0)
    except ValueError:
        return None
    return (
        (timestamp - EPOCH) // timedelta(seconds=1)
        if abs(timestamp.utcoffset()) <= timedelta(hours=18)
        else None
    )


def parse_integer(text):
    return (
        int(text)
        if text is not None and re.fullmatch(r"[+-]?\d{1,18}", text, re.ASCII)
        else None
    )


def flatten(row):
    """Flatten a raw GPS row into a Point, even if the row is invalid."""
    lat, lon = ((row.location or {}).get(name) for name in ("latitude", "longitude"))
    speed, heading = ((row.metrics or {}).get(name) for name in ("speed", "heading"))
    epoch_s = parse_epoch_seconds(row.capturedTimestamp, r"\.\d{3}[+-]\d\d[0-5]\d")
    partition = getattr(row, "dt", None), getattr(row, "hr", None)
    return Point(
        row.dataPointId,
        row.journeyId,
        epoch_s,
        lat,
        lon,
        (lon, lat),
        speed,
        heading,
        row.capturedTimestamp,
        *partition,
    )


def get_rejection_reason(point):
    if point.journey is None:
        return "no_journey"
    if point.second is None:
        return "no_time" if point.text is None else "bad_time"
    if point.lat is None or point.lon is None:
        return "no_position"
    return None if abs(point.lat) <= 90 and abs(point.lon) <= 180 else "bad_position"


def parse_valid_points(rows):
    """Parse raw row dicts and return only the valid points."""
    return [
        point
        for row in rows
        if not get_rejection_reason(point := flatten(SimpleNamespace(**row)))
    ]


def core(point):
    return point.id, point.journey, point.second, point.lat, point.lon


def filter_by_speed(points, min_speed=0):
    return [
        point
        for point in points
        if point.speed is not None and min_speed <= point.speed <= 300
    ]


def journeys(points):
    return group_by_key(
        sorted(
            points,
            key=lambda p: (p.second, p.id, p.lat, p.lon, null_safe_sort_key(p.speed)),
        ),
        lambda p: p.journey,
    )


def deduplicate_by_second(sorted_points):
    return list({point.second: point for point in sorted_points}.values())


def assign_point_roles(sorted_points, max_gap_s=300, max_gap_m=1000):
    roles = []
    for i, point in enumerate(sorted_points):
        previous = sorted_points[i - 1]
        if i == 0 or roles[-1] == "dropped":
            roles.append("start")
        elif point.at == previous.at:
            roles.append("still")
        else:
            within_limits = (
                point.second - previous.second < max_gap_s
                and geodesic_m(previous.at, point.at) < max_gap_m
            )
            roles.append("vertex" if within_limits else "dropped")
    return roles


def split_journey_into_trips(sorted_points, *gap_limits):
    """Split one journey's sorted points into trips whose members are (seq, role, point) tuples."""
    candidate_trips, trips = [], []
    for seq, (role, point) in enumerate(
        zip(assign_point_roles(sorted_points, *gap_limits), sorted_points), 1
    ):
        if role == "start":
            candidate_trips.append([])
        if role != "dropped":
            candidate_trips[-1].append((seq, role, point))
    for members in candidate_trips:
        vertices = [point for _, role, point in members if role != "still"]
        if length_m := planar_length_m([point.at for point in vertices]):
            trips.append(
                Trip(
                    sorted_points[0].journey,
                    len(trips) + 1,
                    members,
                    vertices,
                    length_m,
                )
            )
    return trips


def segment_trips(points, *gap_limits):
    return [
        trip
        for sorted_points in journeys(points).values()
        for trip in split_journey_into_trips(sorted_points, *gap_limits)
    ]


def build_trip_rows(points):
    return [
        (
            line_wkt([point.at for point in trip.vertices]),
            trip.journey,
            format_utc_timestamp(trip.members[-1][2].second),
            trip.metres,
        )
        for trip in segment_trips(points)
    ]


class ReferenceDataset:
    def __init__(self, data_dir):
        self.folder = data_dir
        self.zones_at = cache(
            lambda position: sorted(
                code for code, shape in self.shapes.items() if shape.holds(position)
            )
        )

    def table(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def feed(self):
        return [flatten(row) for row in self.table("gps_points")]

    @cached_property
    def points(self):
        return [point for point in self.feed if not get_rejection_reason(point)]

    @cached_property
    def journeys(self):
        return journeys(self.points)

    @cached_property
    def trips(self):
        return segment_trips(self.points)

    @cached_property
    def archive_rows(self):
        return [
            (row.wkt, row.journey_id, row.end_time, row.distance)
            for row in self.table("trip_archive")
        ]

    @cached_property
    def archived(self):
        parsed = [
            Archived(
                *row,
                parse_linestring(row[0]),
                parse_epoch_seconds(row[2], "Z"),
                parse_integer(row[3]),
            )
            for row in self.archive_rows
        ]
        return [trip for trip in parsed if None not in trip]

    @cached_property
    def versions(self):
        return group_by_key(self.archived, lambda trip: (trip.journey, trip.end_time))

    @cached_property
    def compacted(self):
        return {
            key: min(versions, key=lambda trip: (-trip.metres, trip.wkt))
            for key, versions in self.versions.items()
        }

    @cached_property
    def kinds(self):
        return {zone.zone_code: zone.kind for zone in self.table("zones")}

    @cached_property
    def shapes(self):
        return {
            zone.zone_code: shape
            for zone in self.table("zones")
            if (shape := parse_shape(zone.wkt))
        }

    @cached_property
    def points_by_zone(self):
        zone_points = {code: [] for code in self.shapes}
        for point in self.points:
            for code in self.zones_at(point.at):
                zone_points[code].append(point)
        return zone_points

    def district(self, position):
        return next(
            (
                code
                for code in self.zones_at(position)
                if self.kinds[code] == "district"
            ),
            "outside",
        )

    def meets(self, code, line):
        return (
            code in self.shapes and line is not None and self.shapes[code].meets(line)
        )

    @cached_property
    def roads(self):
        return {
            road.road_id: (road.speed_limit, line)
            for road in self.table("roads")
            if (line := parse_linestring(road.wkt))
        }

    @cached_property
    def snapped(self):
        """Map each point position to its nearest road ID and offset in metres by scanning all roads."""
        lines = Lines([line for _, line in self.roads.values()])
        matches = defaultdict(lambda: (None, None))
        road_ids = np.array(list(self.roads), dtype=np.int64)
        for position in {point.at for point in self.points}:
            distances_m = lines.metres_from(position)
            min_distance_m = distances_m.min(initial=math.inf)
            if min_distance_m < 30:
                matches[position] = int(
                    road_ids[distances_m <= min_distance_m + 0.001].min()
                ), math.floor(min_distance_m + 0.5)
        return matches
