"""Reference implementations of the GPS feed queries, each named after its query."""

from bisect import bisect_right
from collections import Counter
from datetime import date
from hashlib import sha256
from itertools import groupby, pairwise, product

from tests.brute_force.data import (
    core,
    segment_trips,
    get_rejection_reason,
    flatten,
    partition_start_s,
    group_by_key,
    journeys,
    mean,
    deduplicate_by_second,
    assign_point_roles,
    null_safe_sort_key,
    build_trip_rows,
    split_journey_into_trips,
    format_utc_timestamp,
    filter_by_speed,
)
from tests.brute_force.geometry import geodesic_m


def make_trips(data):
    return build_trip_rows(data.points)


stream_make_trips = make_trips


def export_lines(points):
    complete_points = [
        p for p in points if None not in (p.journey, p.lat, p.lon, p.speed)
    ]
    return enumerate(
        sorted(
            complete_points,
            key=lambda p: [
                null_safe_sort_key(v) for v in (p.text, p.lat, p.lon, p.speed)
            ],
        ),
        1,
    )


def export_journey(data, journey="5f3a9c0e7b1d4862a0c4e19b73d6f2580b9e41c7"):
    lines = export_lines(p for p in data.feed if p.journey == journey)
    return [
        (line_number, p.text, p.journey, p.lat, p.lon, p.speed)
        for line_number, p in lines
    ]


def _count_requests(data, kind):
    return Counter(
        r.journey_id
        for r in data.table("journey_requests")
        if r.kind == kind and r.journey_id is not None
    )


def export_requested_journeys(data):
    points_by_journey = group_by_key(data.feed, lambda p: p.journey)
    lines = (
        line
        for journey in _count_requests(data, "export")
        for line in export_lines(points_by_journey[journey])
    )
    return [
        (p.journey, line_number, p.text, p.lat, p.lon, p.speed)
        for line_number, p in lines
    ]


def journeys_erase(data):
    counts_per_table = [
        Counter(p.journey for p in data.feed),
        Counter(c.journeyId for c in data.table("gps_corrections")),
        Counter(row[1] for row in data.archive_rows),
    ]
    return [
        (journey, n_requests, *(counts[journey] for counts in counts_per_table))
        for journey, n_requests in _count_requests(data, "erase").items()
    ]


def points_normalize(data):
    return [
        (p.id, p.journey, p.text, p.second, p.lat, p.lon, p.speed, p.heading)
        for p in data.points
    ]


def points_quarantine(data):
    return [
        (p.id, p.journey, p.text, p.dt, p.hr, get_rejection_reason(p))
        for p in data.feed
        if get_rejection_reason(p)
    ]


def feed_folder_report(data):
    for partition, rows in group_by_key(data.feed, lambda p: (p.dt, p.hr)).items():
        valid_points = [p for p in rows if not get_rejection_reason(p)]
        event_times, start_s = [p.second for p in valid_points], partition_start_s(
            rows[0]
        )
        n_late = sum(s < start_s - 3600 for s in event_times)
        n_early = sum(s >= start_s + 3600 for s in event_times)
        time_range = min(event_times, default=None), max(event_times, default=None)
        yield *partition, len(rows), len(valid_points), len(
            {p.journey for p in valid_points}
        ), n_late, n_early, *time_range


def current_revisions(data):
    def revision_sort_key(p):
        return (
            p.dt,
            p.hr,
            p.journey,
            p.second,
            p.lat,
            p.lon,
            null_safe_sort_key(p.speed),
        )

    return [
        (max(revisions, key=revision_sort_key), len(revisions))
        for revisions in group_by_key(data.points, lambda p: p.id).values()
    ]


def points_deduplicate(data):
    return [
        (*core(p), p.speed, n_revisions) for p, n_revisions in current_revisions(data)
    ]


def _apply_corrections(data):
    valid_corrections = [
        c for c in data.table("gps_corrections") if c.op in ("upsert", "delete")
    ]
    latest_corrections = {
        c.dataPointId: c
        for c in sorted(valid_corrections, key=lambda c: (c.issued_at, c.correction_id))
    }
    upserted = [flatten(c) for c in latest_corrections.values() if c.op == "upsert"]
    return [p for p in data.points if p.id not in latest_corrections], [
        p for p in upserted if not get_rejection_reason(p)
    ]


def points_apply_corrections(data):
    return [
        (*core(p), p.speed, bool(is_corrected))
        for is_corrected, rows in enumerate(_apply_corrections(data))
        for p in rows
    ]


def trips_refresh_after_corrections(data):
    unchanged, upserted = _apply_corrections(data)
    old_trips = Counter(make_trips(data))
    new_trips = Counter(build_trip_rows(unchanged + upserted))
    return [("removed", *row) for row in (old_trips - new_trips).elements()] + [
        ("added", *row) for row in (new_trips - old_trips).elements()
    ]


def trips_daily_increment(data):
    old_trips = Counter()
    for day in sorted({p.dt for p in data.feed}):
        new_trips = Counter(build_trip_rows(p for p in data.points if p.dt <= day))
        yield day, new_trips.total(), sum(row[3] for row in new_trips.elements()), (
            new_trips - old_trips
        ).total(), (old_trips - new_trips).total()
        old_trips = new_trips


def trips_backfill_by_day(data):
    return [
        (day, *row)
        for day, points in group_by_key(data.points, lambda p: p.dt).items()
        for row in build_trip_rows(points)
    ]


def journeys_sample(data):
    return [
        core(p)
        for p in data.points
        if int(sha256(p.journey.encode()).hexdigest()[:8], 16) % 10 == 0
    ]


def point_gaps(data):
    for journey, points in data.journeys.items():
        for seq, (a, b) in enumerate(pairwise(points), 2):
            seconds = b.second - a.second
            metres = geodesic_m(a.at, b.at)
            is_gap = a.at != b.at and (seconds >= 300 or metres >= 1000)
            yield journey, seq, b.second, seconds, metres, a.at == b.at, is_gap


def trip_break_causes(data):
    for day, steps in group_by_key(
        point_gaps(data),
        lambda step: date.fromisoformat(format_utc_timestamp(step[2])[:10]),
    ).items():
        causes = Counter(
            (seconds >= 300, metres >= 1000)
            for *_, seconds, metres, _, is_gap in steps
            if is_gap
        )
        yield day, len(steps), causes[True, False], causes[False, True], causes[
            True, True
        ]


def point_trip_roles(data):
    for journey, points in data.journeys.items():
        trip_number_by_seq = {
            seq: trip.number
            for trip in split_journey_into_trips(points)
            for seq, _, _ in trip.members
        }
        for seq, (point, role) in enumerate(zip(points, assign_point_roles(points)), 1):
            yield journey, seq, point.id, role, trip_number_by_seq.get(seq)


def journey_summary(data):
    for journey, points in data.journeys.items():
        speeds, trips = [
            p.speed for p in filter_by_speed(points)
        ], split_journey_into_trips(points)
        n_dropped = assign_point_roles(points).count("dropped")
        n_unused = len(points) - n_dropped - sum(len(trip.members) for trip in trips)
        point_stats = (
            len(points),
            points[0].second,
            points[-1].second,
            mean(speeds),
            max(speeds, default=None),
        )
        yield journey, *point_stats, len(trips), sum(
            trip.metres for trip in trips
        ), n_dropped, n_unused


def trip_details(data):
    for trip in data.trips:
        start_s = trip.members[0][2].second
        end_s = trip.members[-1][2].second
        stationary_s = sum(
            b.second - a.second
            for (_, _, a), (_, role, b) in pairwise(trip.members)
            if role == "still"
        )
        metres = sum(geodesic_m(a.at, b.at) for a, b in pairwise(trip.vertices))
        speed = 3.6 * metres / (end_s - start_s) if end_s > start_s else None
        counts = len(trip.members), len(trip.vertices)
        yield trip.journey, trip.number, start_s, end_s, *counts, stationary_s, trip.metres, metres, speed


def trip_threshold_sweep(data):
    for thresholds in product((60, 300, 900), (250, 1000, 4000)):
        trips = segment_trips(data.points, *thresholds)
        n_dropped = sum(
            assign_point_roles(points, *thresholds).count("dropped")
            for points in data.journeys.values()
        )
        yield *thresholds, len(trips), sum(t.metres for t in trips), sum(
            len(t.vertices) for t in trips
        ), n_dropped


def make_trips_despiked(data):
    distinct_points = {core(p): p for p in data.points}
    for points in journeys(distinct_points.values()).values():
        for a, b, c in zip(points, points[1:], points[2:]):
            is_far_from_neighbours = (
                min(geodesic_m(a.at, b.at), geodesic_m(b.at, c.at)) >= 300
            )
            if (
                is_far_from_neighbours
                and geodesic_m(a.at, c.at) < 300
                and c.second - a.second < 60
            ):
                del distinct_points[core(b)]
    return build_trip_rows(distinct_points.values())


def journey_stops(data):
    for journey, points in data.journeys.items():
        for run in (list(run) for _, run in groupby(points, lambda p: p.at)):
            if run[-1].second - run[0].second >= 120:
                yield journey, run[0].second, run[-1].second, run[0].lat, run[
                    0
                ].lon, len(run)


def harsh_driving_events(data):
    for journey, points in journeys(filter_by_speed(data.points)).items():
        for a, b in pairwise(deduplicate_by_second(points)):
            accel = (b.speed - a.speed) / 3.6 / (b.second - a.second)
            if b.second - a.second <= 5 and abs(accel) >= 0.3 * 9.80665:
                yield journey, b.second, (
                    "brake" if accel < 0 else "accelerate"
                ), accel, a.speed, b.lat, b.lon


def journeys_resample(data):
    def wrap_longitude(degrees):
        return degrees - 360 * (degrees > 180) + 360 * (degrees < -180)

    for journey, points in data.journeys.items():
        deduplicated = deduplicate_by_second(points)
        yield from (
            (journey, p.second, p.lat, p.lon, True)
            for p in deduplicated
            if p.second % 10 == 0
        )
        for a, b in pairwise(deduplicated):
            if b.second - a.second < 300 and geodesic_m(a.at, b.at) < 1000:
                for second in (s for s in range(a.second + 1, b.second) if s % 10 == 0):
                    fraction = (second - a.second) / (b.second - a.second)
                    lon = wrap_longitude(
                        a.lon + fraction * wrap_longitude(b.lon - a.lon)
                    )
                    yield journey, second, a.lat + fraction * (
                        b.lat - a.lat
                    ), lon, False


def journeys_smooth(data):
    for journey, points in data.journeys.items():
        for seq, (a, b) in enumerate(zip([None, *points], points), 1):
            if (
                not a
                or b.second - a.second >= 300
                or abs(b.lon - a.lon) > 180
                or geodesic_m(a.at, b.at) >= 1000
            ):
                lat, lon, variance = b.lat, b.lon, 25.0
            else:
                prior_variance = variance + 9 * (b.second - a.second)
                gain = prior_variance / (prior_variance + 25)
                lat = lat + gain * (b.lat - lat)
                lon = lon + gain * (b.lon - lon)
                variance = (1 - gain) * prior_variance
            yield journey, seq, lat, lon, variance


def journey_encounters(data):
    sorted_points = sorted(data.points, key=lambda p: p.second)
    encounters = set()
    for i, a in enumerate(sorted_points):
        for b in sorted_points[
            i + 1 : bisect_right(sorted_points, a.second + 5, key=lambda p: p.second)
        ]:
            if (
                a.journey != b.journey
                and abs(a.lat - b.lat) < 0.001
                and geodesic_m(a.at, b.at) < 50
            ):
                left, right = sorted((a, b), key=lambda p: p.journey)
                encounters.add((left.journey, right.journey, left.second))
    for pair, rows in group_by_key(encounters, lambda row: row[:2]).items():
        yield *pair, len(rows), min(rows)[2], max(rows)[2]


def journey_chains(data):
    starts = sorted(
        (points[0].second, journey, points[0].at)
        for journey, points in data.journeys.items()
    )
    successors = {}
    for journey, (*_, last_point) in data.journeys.items():
        candidates = (
            other
            for start_s, other, position in starts
            if 1 <= start_s - last_point.second <= 30
            and geodesic_m(last_point.at, position) < 300
        )
        successors[journey] = next(candidates, None)
    for journey in successors:
        chain_end, hops = journey, 0
        while successors[chain_end] is not None:
            chain_end, hops = successors[chain_end], hops + 1
        yield journey, successors[journey], chain_end, hops


def stream_points_ingest(data):
    return [
        (*key, *min((p.dt, p.hr) for p in duplicates))
        for key, duplicates in group_by_key(data.points, core).items()
    ]


def stream_journey_latest(data):
    for journey, points in data.journeys.items():
        latest = points[-1]
        yield journey, latest.id, latest.second, latest.lat, latest.lon, latest.speed, len(
            points
        )


def stream_reporting_sessions(data):
    for journey, points in data.journeys.items():
        session_boundaries = [
            i
            for i, (a, b) in enumerate(pairwise(points), 1)
            if b.second - a.second >= 300
        ]
        for start, stop in pairwise([0, *session_boundaries, len(points)]):
            yield journey, points[start].second, points[stop - 1].second, stop - start
