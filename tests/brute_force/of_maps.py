"""Reference implementations of the road and grid cell queries, each named after its query."""

from collections import Counter
from itertools import groupby, pairwise, product
from math import inf

from tests.brute_force.data import (
    core,
    group_by_key,
    mean,
    nearest_rank_percentile,
    filter_by_speed,
)
from tests.brute_force.geometry import point_to_cell, cells_on_segment


def points_snap_to_roads(data):
    return [(*core(p), *data.snapped[p.at]) for p in data.points]


def road_speeds(data):
    points_by_road = group_by_key(
        filter_by_speed(data.points), lambda p: data.snapped[p.at][0]
    )
    for road, (speed_limit, _) in data.roads.items():
        speeds = [p.speed for p in points_by_road[road]]
        n_speeding = (
            None
            if speed_limit is None
            else sum(speed > speed_limit for speed in speeds)
        )
        yield road, len(speeds), len({p.journey for p in points_by_road[road]}), mean(
            speeds
        ), nearest_rank_percentile(speeds, 85), n_speeding


def traffic_jams(data):
    def is_congested(road, points):
        return (
            len({p.journey for p in points}) > 1
            and nearest_rank_percentile([p.speed for p in points], 50)
            < free_flow_speeds[road] / 2
        )

    def are_adjacent(a, b):
        return abs(a[0] - b[0]) <= 900 and set(data.roads[a[1]][1]) & set(
            data.roads[b[1]][1]
        )

    free_flow_speeds = {row[0]: row[4] for row in road_speeds(data)}
    points_by_slot = group_by_key(
        filter_by_speed(data.points),
        lambda p: (p.second // 900 * 900, data.snapped[p.at][0]),
    )
    unvisited = {
        slot
        for slot, points in points_by_slot.items()
        if slot[1] is not None and is_congested(slot[1], points)
    }
    while unvisited:
        jam = [unvisited.pop()]
        for slot in jam:
            neighbours = {other for other in unvisited if are_adjacent(slot, other)}
            unvisited -= neighbours
            jam += neighbours
        affected_journeys = {p.journey for slot in jam for p in points_by_slot[slot]}
        yield *min(jam), max(jam)[0] + 900, len(jam), len(
            {road for _, road in jam}
        ), len(affected_journeys)


def unmapped_road_cells(data):
    for cell, points in group_by_key(
        filter_by_speed(data.points, 10), lambda p: point_to_cell(p.at, 1024)
    ).items():
        off_road_journeys = [p.journey for p in points if data.snapped[p.at][0] is None]
        if len(set(off_road_journeys)) >= 2:
            yield *cell, len(points), len(off_road_journeys), len(
                set(off_road_journeys)
            )


def speed_grid_tiles(data):
    for zoom in (4, 6, 8, 10):
        for cell, points in group_by_key(
            data.points, lambda p: point_to_cell(p.at, 2**zoom)
        ).items():
            speeds = [p.speed for p in filter_by_speed(points)]
            yield zoom, *cell, len(points), len({p.journey for p in points}), mean(
                speeds
            )


def stream_cell_speeds(data):
    windowed_speeds = [
        (*point_to_cell(p.at, 128), (p.second // 300 - window_offset) * 300, p.speed)
        for p in filter_by_speed(data.points)
        for window_offset in range(3)
    ]
    for key, rows in group_by_key(windowed_speeds, lambda row: row[:3]).items():
        speeds = [row[3] for row in rows]
        yield *key, len(speeds), sum(speed < 10 for speed in speeds), mean(speeds)


def trip_density_grid(data):
    cell_visits = []
    for trip in data.archived:
        cells = {point_to_cell(vertex, 512) for vertex in trip.line}
        cells = cells.union(
            *(
                cells_on_segment(a, b, 512)
                for a, b in pairwise(trip.line)
                if abs(a[0] - b[0]) <= 180
            )
        )
        cell_visits += [(cell, trip.journey) for cell in cells]
    return [
        (*cell, len(rows), len(set(rows)))
        for cell, rows in group_by_key(cell_visits, lambda row: row[0]).items()
    ]


def trip_end_hotspots(data):
    endpoints_by_cell = group_by_key(
        (trip.line[i] for trip in data.archived for i in (0, -1)),
        lambda position: point_to_cell(position, 1024),
    )
    unvisited = {
        cell
        for cell, endpoints in endpoints_by_cell.items()
        if len(endpoints) >= 2
        and len(endpoints) * len(endpoints_by_cell) >= 2 * len(data.archived)
    }
    while unvisited:
        cluster = [unvisited.pop()]
        for x, y in cluster:
            neighbours = unvisited & set(product((x - 1, x, x + 1), (y - 1, y, y + 1)))
            unvisited -= neighbours
            cluster += neighbours
        xs, ys = zip(
            *(position for cell in cluster for position in endpoints_by_cell[cell])
        )
        yield *min(cluster), len(cluster), len(xs), mean(xs), mean(ys)


def cell_flow_rank(data):
    steps = (
        step
        for trip in data.archived
        for step in pairwise(point_to_cell(vertex, 256) for vertex in trip.line)
    )
    transitions = Counter((a, b) for a, b in steps if a != b)
    outflow = Counter(a for a, _ in transitions.elements())
    inflow = Counter(b for _, b in transitions.elements())
    cells = outflow.keys() | inflow.keys()
    scores = {cell: 1 / len(cells) for cell in cells}
    for _ in range(20):
        dangling_mass = sum(scores[cell] for cell in cells if not outflow[cell])
        contributions = {cell: dangling_mass / len(cells) for cell in cells}
        for (a, b), count in transitions.items():
            contributions[b] += scores[a] * count / outflow[a]
        scores = {
            cell: 0.15 / len(cells) + 0.85 * contributions[cell] for cell in cells
        }
    return [(*cell, inflow[cell], outflow[cell], scores[cell]) for cell in cells]


def cell_travel_reach(data):
    transitions = []
    for trip in data.trips:
        cell_entries = [
            (cell, next(run).second)
            for cell, run in groupby(trip.vertices, lambda p: point_to_cell(p.at, 256))
        ]
        transitions += [
            (a, b, arrival_s - entry_s)
            for (a, entry_s), (b, arrival_s) in pairwise(cell_entries)
        ]
    if not transitions:
        return []
    edge_weights = {
        edge: nearest_rank_percentile([row[2] for row in rows], 50)
        for edge, rows in group_by_key(transitions, lambda row: row[:2]).items()
    }
    departures = Counter(row[0] for row in transitions)
    travel_times = {min(departures, key=lambda cell: (-departures[cell], cell)): 0}
    previous_times = None
    while travel_times != previous_times:
        previous_times = dict(travel_times)
        for (a, b), seconds in edge_weights.items():
            if travel_times.get(a, inf) + seconds < travel_times.get(b, inf):
                travel_times[b] = travel_times[a] + seconds
    return [(*cell, seconds) for cell, seconds in travel_times.items()]
