"""Check error bounds, held-out accuracy and invariants for queries with no exact expected output."""

import math
from collections import Counter
from itertools import combinations, pairwise
from statistics import median

import numpy as np

from tests.brute_force.data import (
    group_by_key,
    journeys,
    mean,
    format_utc_timestamp,
    filter_by_speed,
)
from tests.brute_force.geometry import (
    METRES_PER_DEGREE,
    Lines,
    point_to_cell,
    distance_to_segment,
    parse_linestring,
)
from tests.brute_force.of_points import current_revisions, trip_details
from tests.comparing import assert_same_rows
from tripwright.queries.models import ARCHIVE_CUTOFF_S, FEED_CUTOFF_S

CHECKS = {}


def checks_query(check):
    CHECKS[check.__name__] = check
    return check


def _douglas_peucker_count(line):
    vertex_count, stack = 2, [line]
    while stack:
        subline = stack.pop()
        distances = [
            distance_to_segment(vertex, subline[0], subline[-1]) for vertex in subline
        ]
        if max(distances) > 0.0001:
            split_index = distances.index(max(distances))
            vertex_count += 1
            stack += [subline[: split_index + 1], subline[split_index:]]
    return vertex_count


@checks_query
def trips_simplify(rows, data):
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(trip.line)) for key, trip in data.compacted.items()],
    )
    for row in rows:
        line = data.compacted[row[:2]].line
        assert (row.kept[0], row.kept[-1]) == (1, len(line))
        for a, b in pairwise(row.kept):
            assert a < b
            assert all(
                distance_to_segment(vertex, line[a - 1], line[b - 1]) <= 0.0001 + 1e-12
                for vertex in line[a : b - 1]
            )
    reference_count = sum(
        _douglas_peucker_count(trip.line) for trip in data.compacted.values()
    )
    assert sum(len(row.kept) for row in rows) <= 1.2 * reference_count


@checks_query
def approx_heavy_journeys(rows, data):
    counts = Counter(p.journey for p in data.feed if p.journey is not None)
    total = counts.total()
    reported_ids = {row.journey_id for row in rows}
    assert_same_rows(
        rows, [(journey_id, counts[journey_id], total) for journey_id in reported_ids]
    )
    assert {
        journey_id for journey_id, count in counts.items() if count >= 0.002 * total
    } <= reported_ids
    assert all(counts[journey_id] >= 0.001 * total for journey_id in reported_ids)


@checks_query
def approx_zone_journeys(rows, data):
    observations = [
        (code, day, p.journey)
        for code, points in data.points_by_zone.items()
        for p in points
        for day in (format_utc_timestamp(p.second)[:10], "all")
    ]
    groups = group_by_key(observations, lambda row: row[:2])
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(group)) for key, group in groups.items()]
    )
    for row in rows:
        exact_count = len(set(groups[row[:2]]))
        assert row.journeys >= 1 and abs(row.journeys - exact_count) <= max(
            2, 0.05 * exact_count
        )


@checks_query
def approx_speed_quantiles(rows, data):
    points_by_cell = group_by_key(
        (p for p in filter_by_speed(data.points) if p.speed > 0),
        lambda p: point_to_cell(p.at, 64),
    )
    assert_same_rows(
        [row[:3] for row in rows],
        [(*cell, len(points)) for cell, points in points_by_cell.items()],
    )
    for row in rows:
        speeds = np.array([p.speed for p in points_by_cell[row[:2]]])
        assert speeds.min() <= row.p15 <= row.p50 <= row.p85 <= speeds.max()
        for quantile, estimate in zip((0.15, 0.5, 0.85), row[3:]):
            assert (speeds < estimate).sum() <= (quantile + 0.01) * len(speeds) + 1
            assert (speeds <= estimate).sum() >= (quantile - 0.01) * len(speeds) - 1


@checks_query
def approx_similar_trips(rows, data):
    cells_by_trip = {
        key: {point_to_cell(vertex, 256) for vertex in trip.line}
        for key, trip in data.compacted.items()
    }

    def jaccard_similarity(a, b):
        return (
            len(cells_by_trip[a] & cells_by_trip[b])
            / len(cells_by_trip[a] | cells_by_trip[b])
            if a[0] != b[0]
            else 0
        )

    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(cells)) for key, cells in cells_by_trip.items()],
    )
    for row in rows:
        assert (
            row[3:] == (None, None, None)
            or row.similarity == jaccard_similarity(row[:2], row[3:5]) >= 0.7
        )
    expected_matches = [
        row
        for row in rows
        if any(jaccard_similarity(row[:2], other) >= 0.85 for other in cells_by_trip)
    ]
    assert sum(row.similarity is None for row in expected_matches) <= math.ceil(
        0.05 * len(expected_matches)
    )


@checks_query
def trip_duration_model(rows, data):
    trips = [
        (journey_id, trip_no, end - start, end)
        for journey_id, trip_no, start, end, *_ in trip_details(data)
    ]
    train_durations = [trip[2] for trip in trips if trip[3] < FEED_CUTOFF_S]
    assert_same_rows(
        [row[:3] for row in rows],
        [trip[:3] for trip in trips if trip[3] >= FEED_CUTOFF_S],
    )
    assert all(
        0 <= row.predicted_s < math.inf if train_durations else row.predicted_s == 0
        for row in rows
    )
    if len(train_durations) >= 100 and len(rows) >= 50:
        baseline = median(train_durations)
        baseline_error = median(abs(row.actual_s - baseline) for row in rows)
        assert (
            median(abs(row.actual_s - row.predicted_s) for row in rows)
            <= baseline_error / 2
        )


@checks_query
def trip_destination_model(rows, data):
    trips = [
        (*key, data.district(t.line[-1]), t.end_s)
        for key, t in data.compacted.items()
        if len(t.line) >= 10
    ]
    train_label_counts = Counter(
        trip[2] for trip in trips if trip[3] < ARCHIVE_CUTOFF_S
    )
    assert_same_rows(
        [row[:3] for row in rows],
        [trip[:3] for trip in trips if trip[3] >= ARCHIVE_CUTOFF_S],
    )
    assert all(row.predicted in (train_label_counts or ["outside"]) for row in rows)
    if train_label_counts.total() >= 200:
        majority_class = min(
            train_label_counts, key=lambda code: (-train_label_counts[code], code)
        )
        min_lift = 2 if train_label_counts.total() >= 2000 else 1
        assert sum(row.actual == row.predicted for row in rows) >= min_lift * sum(
            row.actual == majority_class for row in rows
        )


@checks_query
def region_demand_forecast(rows, data):
    week_s = 168 * 3600
    regions = [code for code in data.shapes if data.kinds[code] == "region"]
    arrivals = Counter(
        (code, t.end_s // 3600 * 3600)
        for t in data.compacted.values()
        for code in data.zones_at(t.line[-1])
    )
    train_hours = range(ARCHIVE_CUTOFF_S - 3 * week_s, ARCHIVE_CUTOFF_S, 3600)
    forecast_hours = range(ARCHIVE_CUTOFF_S, ARCHIVE_CUTOFF_S + week_s, 3600)
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (code, hour, arrivals[code, hour])
            for code in regions
            for hour in forecast_hours
        ],
    )
    assert all(0 <= row.forecast < math.inf for row in rows)

    def sum_squared_errors(predict):
        return sum((row.actual - predict(row)) ** 2 for row in rows)

    train_totals = {
        code: sum(arrivals[code, hour] for hour in train_hours) for code in regions
    }
    if sum(train_totals.values()) >= 200:
        assert sum_squared_errors(lambda row: row.forecast) <= 0.9 * sum_squared_errors(
            lambda row: arrivals[row.zone_code, row.hour_s - week_s]
        )
    if sum(train_totals.values()) >= 2000:
        assert sum_squared_errors(
            lambda row: row.forecast
        ) <= 0.85 * sum_squared_errors(
            lambda row: train_totals[row.zone_code] / len(train_hours)
        )


@checks_query
def expected_speed_model(rows, data):
    moving_points = filter_by_speed([point for point, _ in current_revisions(data)], 5)
    train_speeds = [p.speed for p in moving_points if p.second < FEED_CUTOFF_S]
    assert_same_rows(
        [row[:2] for row in rows],
        [(p.id, p.speed) for p in moving_points if p.second >= FEED_CUTOFF_S],
    )
    assert all(5 <= row.predicted <= 300 for row in rows)
    if len(train_speeds) >= 10_000:
        actual, predicted = np.array([row[1:] for row in rows]).T
        max_error_ratio = 0.92 if len(train_speeds) >= 100_000 else 1.05
        assert np.linalg.norm(actual - predicted) <= max_error_ratio * np.linalg.norm(
            actual - mean(train_speeds)
        )


def _squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def _best_known_cost(points, num_clusters):
    """Return the lowest within-cluster sum of squares found by standard k-means with random restarts."""
    rng = np.random.default_rng(1)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(100):
        centroids = rng.choice(unique_points, num_clusters, replace=False)
        for _ in range(25):
            labels = _squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(_squared_distances(points, centroids).min(axis=1).sum())
    return min(costs) + 1e-20


@checks_query
def trip_end_centres(rows, data):
    endpoints = [
        trip.line[-1]
        for trip in data.archived
        if "study_area" in data.zones_at(trip.line[-1])
    ]
    rows = sorted(rows, key=lambda row: (row.lon, row.lat))
    assert [row.centre_no for row in rows] == list(
        range(1, min(8, len(set(endpoints))) + 1)
    )
    if not endpoints:
        return
    endpoints = np.array(endpoints)
    distances = _squared_distances(
        endpoints, np.array([(row.lon, row.lat) for row in rows])
    )
    for label, row in enumerate(rows):
        cluster_points = endpoints[distances.argmin(axis=1) == label]
        assert row.trip_ends == len(cluster_points) >= 1
        assert math.dist(cluster_points.mean(axis=0), (row.lon, row.lat)) <= 0.0001
    assert distances.min(axis=1).sum() <= 1.5 * _best_known_cost(endpoints, len(rows))


@checks_query
def driving_style_clusters(rows, data):
    features = []
    for journey_id, sorted_points in journeys(filter_by_speed(data.points)).items():
        speeds = dict(sorted((p.second, p.speed) for p in sorted_points))
        abs_accelerations = [
            abs(speeds[b] - speeds[a]) / (b - a)
            for a, b in pairwise(speeds)
            if b - a <= 15
        ]
        if len(abs_accelerations) >= 10:
            features.append(
                (journey_id, mean(speeds.values()), mean(abs_accelerations))
            )
    assert_same_rows([row[:3] for row in rows], features, relative=1e-11)
    if not rows:
        return

    raw = np.array([row[1:3] for row in rows])
    styles = np.array([row.style for row in rows])
    num_clusters = min(3, len(np.unique(raw, axis=0)))
    assert set(styles) == set(range(num_clusters))
    scaled = (raw - raw.mean(axis=0)) / np.where(
        raw.std(axis=0) > 0, raw.std(axis=0), 1
    )
    centroids = np.array(
        [scaled[styles == style].mean(axis=0) for style in range(num_clusters)]
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    distances = _squared_distances(scaled, centroids)
    assigned_distances = distances[np.arange(len(rows)), styles]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= 1.3 * _best_known_cost(scaled, num_clusters)


@checks_query
def trips_map_match(rows, data):
    legs_by_trip = group_by_key(
        sorted(rows, key=lambda row: row.leg_no), lambda row: row[:2]
    )
    assert legs_by_trip.keys() == data.compacted.keys()
    for key, legs in legs_by_trip.items():
        assert [leg.leg_no for leg in legs] == list(range(1, len(legs) + 1))
        covered_vertices = [
            vertex_no
            for leg in legs
            if leg.first_vertex
            for vertex_no in range(leg.first_vertex, leg.last_vertex + 1)
        ]
        assert covered_vertices == list(range(1, len(data.compacted[key].line) + 1))
        assert not legs[0].connected
        assert all(leg.mean_offset_m is None or leg.mean_offset_m < 50 for leg in legs)
        for a, b in pairwise(legs):
            assert not b.connected or set(data.roads[a.road_id][1]) & set(
                data.roads[b.road_id][1]
            )


@checks_query
def road_turn_counts(rows, data):
    assert len({row[:2] for row in rows}) == len(rows)
    for turns in group_by_key(rows, lambda row: row.from_road).values():
        for turn in turns:
            assert turn.from_road != turn.to_road
            assert set(data.roads[turn.from_road][1]) & set(data.roads[turn.to_road][1])
            assert turn.share == turn.turns / sum(other.turns for other in turns)


@checks_query
def unusual_trips(rows, data):
    od_pairs = {
        key: (data.district(trip.line[0]), data.district(trip.line[-1]))
        for key, trip in data.compacted.items()
    }
    od_counts = Counter(od_pairs.values())
    assert_same_rows(
        [row[:5] for row in rows],
        [(*key, *pair, od_counts[pair] - 1) for key, pair in od_pairs.items()],
    )
    assert all(
        0 <= row.off_route <= 1 and row.off_route <= row.score < math.inf
        for row in rows
    )


@checks_query
def points_tile_store(rows, data):
    positions = np.array([p.at for p in data.points]).reshape(-1, 2)
    rows = sorted(rows, key=lambda row: row[1:3])
    assert [row.tile_no for row in rows] == list(range(1, len(rows) + 1)) and len(
        rows
    ) <= 256
    assert sum(row.points for row in rows) == len(positions)
    for row in rows:
        tile_points = positions[
            ((positions >= row[1:3]) & (positions <= row[3:5])).all(axis=1)
        ]
        assert (
            *tile_points.min(axis=0),
            *tile_points.max(axis=0),
            len(tile_points),
        ) == row[1:]
        assert row.points <= math.ceil(2 * len(positions) / 64) or row[1:3] == row[3:5]
    for a, b in combinations(rows, 2):
        assert a.max_lon < b.min_lon or a.max_lat < b.min_lat or b.max_lat < a.min_lat


@checks_query
def road_limit_model(rows, data):
    point_counts = Counter(data.snapped[p.at][0] for p in filter_by_speed(data.points))
    expected = [
        (road_id, point_counts[road_id], limit)
        for road_id, (limit, _) in data.roads.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    label_counts = Counter(
        row.speed_limit for row in rows if row.speed_limit is not None
    )
    assert all(
        row.predicted in (label_counts - Counter([row.speed_limit]) or [None])
        for row in rows
    )
    eval_rows = [
        row for row in rows if row.speed_limit is not None and row.points >= 30
    ]
    if len(eval_rows) >= 100:
        baseline_errors = len(eval_rows) - max(
            Counter(row.speed_limit for row in eval_rows).values()
        )
        max_error_ratio = 0.6 if len(eval_rows) >= 400 else 0.9
        assert (
            sum(row.predicted != row.speed_limit for row in eval_rows)
            <= max_error_ratio * baseline_errors
        )


def _planar_distances_m(positions, origin):
    return (
        np.hypot(
            *(
                (np.asarray(positions) - origin)
                * (math.cos(math.radians(origin[1])), 1)
            ).T
        )
        * METRES_PER_DEGREE
    )


def compute_road_proposal_coverage(rows, data):
    """Return (numerator, denominator) pairs for vertex recall, segment recall and length-weighted precision.

    Recall is measured over supported vertices (off-map vertices with at least three off-map journeys
    within 30 m) and the trip segments shorter than 100 m between them.
    """
    lines = [parse_linestring(row.wkt) for row in rows]
    roads = Lines([line for _, line in data.roads.values()])
    proposals = Lines(lines)
    vertices = [
        (trip.journey, vertex)
        for trip in data.compacted.values()
        for vertex in trip.line
    ]
    off_map = [
        (journey_id, vertex)
        for journey_id, vertex in vertices
        if roads.metres_from(vertex).min(initial=30) >= 30
    ]
    journey_ids = np.array([row[0] for row in off_map])
    positions = np.array([row[1] for row in off_map])
    proposal_distances = {
        vertex: proposals.metres_from(vertex) for _, vertex in off_map
    }
    for i, row in enumerate(rows):
        assert row.journeys == len(
            {
                journey_id
                for journey_id, vertex in off_map
                if proposal_distances[vertex][i] <= 30
            }
        )

    supported_vertices = [
        vertex
        for _, vertex in off_map
        if len(set(journey_ids[_planar_distances_m(positions, vertex) <= 30])) >= 3
    ]
    coverage_masks = {
        vertex: proposal_distances[vertex] <= 15 for vertex in supported_vertices
    }
    segments = [
        segment
        for trip in data.compacted.values()
        for segment in pairwise(trip.line)
        if coverage_masks.keys() >= set(segment)
    ]
    segments = [(a, b) for a, b in segments if _planar_distances_m(a, b) < 100]

    proposed_m = true_positive_m = 0
    for i, line in enumerate(lines):
        lengths = [_planar_distances_m(a, b) for a, b in pairwise(line)]
        assert 0 < sum(lengths) <= 2 * _planar_distances_m(line[0], line[-1])
        for (a, b), length in zip(pairwise(line), lengths):
            for sample in np.linspace(a, b, 21)[1::2]:
                other_road_distances = np.append(
                    roads.metres_from(sample),
                    np.delete(proposals.metres_from(sample), i),
                )
                proposed_m += length / 10
                true_positive_m += (
                    length
                    / 10
                    * (
                        _planar_distances_m(list(coverage_masks), sample).min() <= 50
                        and other_road_distances.min(initial=99) > 10
                    )
                )
    return (
        (
            sum(coverage_masks[vertex].any() for vertex in supported_vertices),
            len(supported_vertices),
        ),
        (
            sum((coverage_masks[a] & coverage_masks[b]).any() for a, b in segments),
            len(segments),
        ),
        (true_positive_m, proposed_m),
    )


@checks_query
def missing_road_lines(rows, data):
    assert len({row.wkt for row in rows}) == len(rows)
    for (matched, total), min_ratio in zip(
        compute_road_proposal_coverage(rows, data), (0.9, 0.7, 0.8)
    ):
        assert matched >= math.floor(min_ratio * total)
