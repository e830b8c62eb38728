"""Reference implementations of the zone and district queries, each named after its query."""

from collections import Counter
from itertools import combinations, groupby, pairwise
from math import dist, fsum

from tests.brute_force.data import (
    core,
    partition_start_s,
    group_by_key,
    mean,
    deduplicate_by_second,
    nearest_rank_percentile,
    build_trip_rows,
    filter_by_speed,
)
from tests.brute_force.geometry import METRES_PER_DEGREE, parse_linestring


def points_in_polygon(data):
    return [core(p) for p in data.points_by_zone.get("study_area", [])]


def make_trips_in_polygon(data):
    return build_trip_rows(data.points_by_zone.get("study_area", []))


def study_trips_end_to_end(data):
    return [
        row
        for row in make_trips_in_polygon(data)
        if row[3] > 100 and data.meets("r1_belt", parse_linestring(row[0]))
    ]


def points_by_zone(data):
    for zone_code, points in data.points_by_zone.items():
        event_times = [p.second for p in points]
        time_range = min(event_times, default=None), max(event_times, default=None)
        yield zone_code, len(points), len({p.journey for p in points}), *time_range


def make_trips_per_zone(data):
    return [
        (zone_code, *row)
        for zone_code, points in data.points_by_zone.items()
        for row in build_trip_rows(points)
    ]


def trips_by_zone(data):
    trip_types = {
        (True, True): "internal",
        (True, False): "outbound",
        (False, True): "inbound",
        (False, False): "through",
    }
    for trip in data.archived:
        for zone_code, shape in data.shapes.items():
            if shape.meets(trip.line):
                endpoints_inside = shape.holds(trip.line[0]), shape.holds(trip.line[-1])
                yield zone_code, trip.journey, trip.end_time, trip.metres, trip_types[
                    endpoints_inside
                ]


def zone_distance_driven(data):
    for zone_code, shape in data.shapes.items():
        segments = [
            (a, b)
            for t in data.archived
            if shape.near(t.line)
            for a, b in pairwise(t.line)
            if abs(a[0] - b[0]) <= 180
        ]
        lengths = [
            fraction * dist(*segment)
            for segment in segments
            for fraction, location in shape.pieces(*segment)
            if location != "out"
        ]
        yield zone_code, fsum(lengths) * METRES_PER_DEGREE


def district_od_matrix(data):
    trips_by_od_pair = group_by_key(
        data.archived, lambda t: (data.district(t.line[0]), data.district(t.line[-1]))
    )
    origin_counts = Counter(data.district(t.line[0]) for t in data.archived)
    for od_pair, trips in trips_by_od_pair.items():
        median = nearest_rank_percentile([t.metres for t in trips], 50)
        yield *od_pair, len(trips), len({t.journey for t in trips}), median, len(
            trips
        ) / origin_counts[od_pair[0]]


def district_popular_routes(data):
    routes = [
        [district for district, _ in groupby(map(data.district, trip.line))]
        for trip in data.archived
    ]
    for od_pair, od_routes in group_by_key(
        routes, lambda route: (route[0], route[-1])
    ).items():
        ranking = sorted(
            Counter(map(">".join, od_routes)).items(),
            key=lambda entry: (-entry[1], entry[0]),
        )
        yield from (
            (*od_pair, rank, *entry) for rank, entry in enumerate(ranking[:3], 1)
        )


def district_longest_trips(data):
    for origin, trips in group_by_key(
        data.compacted.values(), lambda t: data.district(t.line[0])
    ).items():
        ranking = sorted(trips, key=lambda t: (-t.metres, t.end_time, t.journey))
        yield from (
            (origin, rank, t.journey, t.end_time, t.metres)
            for rank, t in enumerate(ranking[:5], 1)
        )


def district_travel_times(data):
    legs = []
    for trip in data.trips:
        first_arrivals = {}
        for vertex in trip.vertices:
            first_arrivals.setdefault(data.district(vertex.at), vertex.second)
        first_arrivals.pop("outside", None)
        legs += [
            (a, b, first_arrivals[b] - first_arrivals[a])
            for a, b in combinations(first_arrivals, 2)
        ]
    for od_pair, rows in group_by_key(legs, lambda leg: leg[:2]).items():
        travel_times = [row[2] for row in rows]
        yield *od_pair, len(travel_times), nearest_rank_percentile(
            travel_times, 50
        ), nearest_rank_percentile(travel_times, 90)


def zone_visits(data):
    for journey, points in data.journeys.items():
        visits_by_zone = {}
        for previous, point in zip([None, *points], points):
            for zone_code in data.zones_at(point.at):
                if not (
                    previous
                    and zone_code in data.zones_at(previous.at)
                    and point.second - previous.second < 300
                ):
                    visits_by_zone.setdefault(zone_code, []).append([])
                visits_by_zone[zone_code][-1].append(point.second)
        for zone_code, visits in visits_by_zone.items():
            yield from (
                (zone_code, journey, visit_number, visit[0], visit[-1], len(visit))
                for visit_number, visit in enumerate(visits, 1)
            )


def zone_dwell_times(data):
    for zone_code, visits in group_by_key(
        zone_visits(data), lambda visit: visit[0]
    ).items():
        dwell_times = [exit_s - entry_s for *_, entry_s, exit_s, _ in visits]
        yield zone_code, len(dwell_times), len({visit[1] for visit in visits}), *(
            nearest_rank_percentile(dwell_times, p) for p in (50, 90, 100)
        )


def zone_peak_occupancy(data):
    for zone_code, visits in group_by_key(
        zone_visits(data), lambda visit: visit[0]
    ).items():
        journey_seconds = {
            (journey, second)
            for _, journey, _, entry_s, exit_s, _ in visits
            for second in range(entry_s, exit_s + 1)
        }
        occupancy = Counter(second for _, second in journey_seconds)
        peak = max(occupancy.values())
        peak_s = min(second for second, count in occupancy.items() if count == peak)
        yield zone_code, peak, peak_s, len(occupancy), len(journey_seconds)


def zone_speed_profile(data):
    for zone_code, points in data.points_by_zone.items():
        hourly_speeds = [
            (hour, p.speed)
            for p in filter_by_speed(points)
            for hour in (int(p.text[11:13]), -1)
        ]
        for hour, rows in group_by_key(hourly_speeds, lambda row: row[0]).items():
            speeds = [speed for _, speed in rows]
            yield zone_code, hour, len(speeds), speeds.count(0), mean(
                speeds
            ), nearest_rank_percentile(speeds, 85)


def stream_zone_traffic(data):
    for zone_code, points in data.points_by_zone.items():
        on_time_points = [p for p in points if partition_start_s(p) - p.second <= 7200]
        for window, rows in group_by_key(
            on_time_points, lambda p: p.second // 900 * 900
        ).items():
            yield zone_code, window, len(rows), len({p.journey for p in rows})


def stream_zone_crossings(data):
    for journey, points in data.journeys.items():
        for a, b in pairwise(deduplicate_by_second(points)):
            for zone_code in set(data.zones_at(a.at)) ^ set(data.zones_at(b.at)):
                if data.kinds[zone_code] == "toll":
                    yield zone_code, journey, b.second, (
                        "enter" if zone_code in data.zones_at(b.at) else "exit"
                    ), b.id
