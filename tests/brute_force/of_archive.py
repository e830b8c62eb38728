"""Reference implementations of the trip archive queries, each named after its query."""

from datetime import date

from tests.brute_force.data import (
    group_by_key,
    nearest_rank_percentile,
    parse_integer,
    build_trip_rows,
)
from tests.brute_force.geometry import (
    geodesic_m,
    line_wkt,
    planar_length_m,
    parse_linestring,
    parse_shape,
)
from tests.brute_force.of_points import export_journey, make_trips


def filter_trips_by_length(data, threshold=100):
    return [
        row
        for row in data.archive_rows
        if (metres := parse_integer(row[3])) is not None and metres > threshold
    ]


def filter_trips_by_polygon(data):
    return [
        row
        for row in data.archive_rows
        if data.meets("study_area", parse_linestring(row[0]))
    ]


def stream_trip_filter(data):
    return {
        trip[:4]
        for trip in data.archived
        if trip.metres > 100 and data.meets("study_area", trip.line)
    }


def _run_request(data, request):
    if not (request.input_path and request.output_path and request.target):
        return "rejected", None
    shape = parse_shape(request.param)
    threshold = parse_integer(request.param)
    match request.target.strip(bytes(range(33)).decode()).lower():
        case "make_trips":
            return "done", len(make_trips(data))
        case "filter_jouney":
            return "done", len(export_journey(data, request.param))
        case "filter_distance" if threshold is not None:
            return "done", len(filter_trips_by_length(data, threshold))
        case "filter_raw_bbox_make_trips" if shape:
            return "done", len(
                build_trip_rows(p for p in data.points if shape.holds(p.at))
            )
        case "filter_bbox" if shape:
            lines = filter(
                None, (parse_linestring(row[0]) for row in data.archive_rows)
            )
            return "done", sum(map(shape.meets, lines))
        case "filter_distance" | "filter_raw_bbox_make_trips" | "filter_bbox":
            return "failed", None
    return "ignored", None


def run_job_requests(data):
    return [
        (request.run_id, *_run_request(data, request))
        for request in data.table("job_requests")
    ]


def trips_parse(data):
    for trip in data.archived:
        xs, ys = zip(*trip.line)
        bbox = min(xs), min(ys), max(xs), max(ys)
        yield trip.journey, trip.end_s, trip.metres, len(xs), *trip.line[0], *trip.line[
            -1
        ], *bbox


def trips_length_audit(data):
    return [
        (t.journey, t.end_time, t.metres, planar_length_m(t.line))
        for t in data.archived
        if abs(t.metres - planar_length_m(t.line)) > 1
    ]


def trips_inside_polygon(data):
    shape = data.shapes.get("study_area")
    return [
        (t.journey, t.end_time, t.metres)
        for t in data.archived
        if shape and shape.contains(t.line)
    ]


def trip_archive_compact(data):
    for key, trip in data.compacted.items():
        yield *key, date.fromisoformat(trip.end_time[:10]), trip.metres, trip.wkt, len(
            data.versions[key]
        )


def trip_archive_upsert(data):
    unchanged_rows = [
        (t.wkt, t.journey, t.end_time, t.metres, "archive")
        for t in data.archived
        if t.journey not in data.journeys
    ]
    return unchanged_rows + [(*row, "feed") for row in make_trips(data)]


def trips_trim_ends(data):
    for trip in data.archived:
        line = trip.line
        first = next(
            (i for i in range(len(line)) if geodesic_m(line[0], line[i]) >= 200),
            len(line),
        )
        last = next(
            (
                i
                for i in reversed(range(len(line)))
                if geodesic_m(line[-1], line[i]) >= 200
            ),
            -1,
        )
        if first < last:
            yield line_wkt(
                line[first : last + 1]
            ), trip.journey, trip.end_time, planar_length_m(line[first : last + 1])


def trip_length_percentiles(data):
    daily_lengths = [
        (day, trip.metres)
        for trip in data.archived
        for day in (trip.end_time[:10], "all")
    ]
    for day, rows in group_by_key(daily_lengths, lambda row: row[0]).items():
        lengths = [metres for _, metres in rows]
        yield day, len(lengths), sum(m > 100 for m in lengths), *(
            nearest_rank_percentile(lengths, p) for p in (10, 50, 90, 99, 100)
        )
