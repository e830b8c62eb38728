"""Generate a small edge-case dataset with ties, duplicates, boundary values and malformed records.

Coordinates lie on a grid of binary fractions around (0, 0), so they fall exactly on zone edges,
zone vertices and cell boundaries. All IDs and malformed strings are synthetic.
"""

import math
from random import Random

from tests.brute_force.data import format_utc_timestamp
from tests.brute_force.geometry import line_wkt, planar_length_m
from tests.builders import (
    START_S,
    make_correction,
    make_gps_point,
    timestamp_at,
    write_dataset,
)
from tripwright.queries.inputs import SHUTTLE_JOURNEY

STEP = 1 / 1024
EDGE_CASE_IDS = [
    "",
    " ",
    " padded ",
    "PADDED",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "#1",
    "_2",
    "été",
    "🚌",
    "x" * 300,
]
EDGE_CASE_SPEEDS = [
    None,
    math.nan,
    math.inf,
    -1.0,
    655.35,
    0.0,
    -0.0,
    0.0,
    5.0,
    10.0,
    300.0,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2023-11-05T22:00:00.000Z",
    "2023-11-05T22:00:00.000-04:00",
    "2023-11-05T22:00:00-0400",
    "2023-11-31T22:00:00.000-0400",
    "2023-02-29T22:00:00.000-0400",
    "2023-11-05T24:00:00.000-0400",
    "2023-11-05T22:00:60.000-0400",
    "2023-11-05T22:00:00.000+1801",
    "2023-11-05T22:00:00.000+0060",
    "2023-11-05T22:00:00.000-0400\n",
    "2023-11-05T22:00:0٣.000-0400",
]
INVALID_POSITIONS = [
    (None, 0.0),
    (0.0, None),
    (math.nan, 0.0),
    (0.0, math.inf),
    (90.5, 0.0),
    (0.0, -180.5),
]


def ring_wkt(*vertices):
    closed_ring = [*vertices, vertices[0]]
    return line_wkt([(x * STEP, y * STEP) for x, y in closed_ring]).removeprefix(
        "LINESTRING "
    )


def box(west, south, east, north):
    return ring_wkt((west, south), (east, south), (east, north), (west, north))


CONCAVE_OUTLINE = ring_wkt(
    (-8, -8), (8, -8), (10, 0), (8, 8), (2, 8), (0, 4), (-2, 8), (-8, 8)
)
STUDY_AREA = f"POLYGON ({CONCAVE_OUTLINE}, {box(-4, -4, -1, 0)})"
ZONES = [
    ("study_area", "study", STUDY_AREA),
    (
        "r1_belt",
        "toll",
        f"polygon({box(-7, -7, 7, 7)},{ring_wkt((0, -5), (5, 0), (0, 5), (-5, 0))})",
    ),
    (
        "gates",
        "toll",
        f"MULTIPOLYGON (({box(-3, -3, 2, 2)}), ({box(0, 0, 5, 5)}), ({box(5, 0, 9, 3)}))",
    ),
    ("west", "district", f"POLYGON ({box(-12, -12, 0, 12)})"),
    ("West", "district", f" Polygon ( {box(-3, 2, 3, 6)} ) "),
    ("süd", "district", f"POLYGON ({ring_wkt((0, -12), (12, -12), (0, 0))})"),
    ("", "district", f"POLYGON ({box(4, 4, 12, 12)})"),
    ("east/1", "District", f"POLYGON ({box(4, -4, 8, 4)})"),
    ("county", "region", "POLYGON ((-1 -1, 1 -1, 1 1, -1 -1))"),
    ("continent", None, "POLYGON ((-40 -30, 40 -30, 40 0, -40 0, -40 -30))"),
    (
        "date_line",
        "region",
        "MULTIPOLYGON (((179.9 9, 180 9, 180 11, 179.9 9)), ((-180 9, -179.9 9, -180 11, -180 9)))",
    ),
    ("flat", "depot", f"POLYGON ({ring_wkt((0, 1), (3, 1), (6, 1))})"),
    ("far_away", "depot", "POLYGON ((50 50, 50.01 50, 50.01 50.01, 50 50))"),
    ("no_text", "district", None),
    ("empty", "toll", "POLYGON EMPTY"),
    ("open", "toll", "POLYGON ((0 0, 1 0, 1 1, 0 1))"),
    ("too_few", "toll", "POLYGON ((0 0, 1 1, 0 0))"),
    ("too_far", "toll", "POLYGON ((0 0, 181 0, 1 1, 0 0))"),
    ("cut_off", "toll", STUDY_AREA[:-3]),
]


def _generate_random_walk(rng, num_steps, reach=2):
    x, y = rng.randint(-9, 9), rng.randint(-9, 9)
    for _ in range(num_steps):
        yield x * STEP, y * STEP
        max_step = rng.choice(
            [0, 1, 1, 1, reach, reach, 12 if rng.random() < 0.4 else 1]
        )
        x, y = (
            max(-13, min(13, coord + rng.randint(-max_step, max_step)))
            for coord in (x, y)
        )


def generate_journey_points(rng, journey_id, num_steps, elapsed_s):
    for i, (lon, lat) in enumerate(_generate_random_walk(rng, num_steps)):
        elapsed_s += rng.choice(
            [0, 1, 3, 3, 3, 5, 5, 6, 10, 10, 10, 30, 59, 60, 120, 299, 300, 900]
        )
        row = make_gps_point(
            journey_id,
            elapsed_s,
            lat,
            lon,
            point_id=f"{journey_id[:9]}/{rng.choice([i, i, i, 0])}",
            speed=(
                rng.choice(EDGE_CASE_SPEEDS)
                if rng.random() < 0.3
                else float(rng.randint(1, 90))
            ),
            offset_h=rng.choice([0, -4, 5.75, 18, -18]),
            delay_s=rng.choice([0] * 12 + [-7200, 7200, 10800, 90000]),
        )
        yield from [row] * rng.choice([1] * 9 + [2, 3])
        if rng.random() < 0.05:
            yield {**row, "dt": timestamp_at(95000).date(), "hr": 23}


def _points(rng):
    rows = list(generate_journey_points(rng, SHUTTLE_JOURNEY, 400, 0))
    for journey_id in EDGE_CASE_IDS + [f"j{i}" for i in range(14)]:
        rows += generate_journey_points(
            rng, journey_id, rng.choice([1, 2, 15, 40, 40]), rng.choice([0, 0, 6000])
        )
    rows += [make_gps_point("stuck", 50, STEP, STEP)] * 150 + [
        make_gps_point("stuck", 40, 0.5, 0.5),
        make_gps_point("stuck", 60, STEP, 2 * STEP),
    ]
    for leg in range(9):
        rows += [
            make_gps_point(
                f"relay{leg}", 40 * leg + 10 * i, 20 + (2 * leg + i) * STEP, 20.0
            )
            for i in (0, 1)
        ]
    for step in range(8):
        lon = math.remainder(179.9992 + 0.0003 * step, 360)
        rows += [
            make_gps_point("eastbound", 7 * step, 10.0, lon),
            make_gps_point("westbound", 7 * step + 5, 10.0001, -lon),
        ]
        rows += [
            make_gps_point(
                f"polar{side}", 9 * step, 89.9999 - 0.00002 * step, 170.0 * side - 40.0
            )
            for side in (0, 1)
        ]
    rows += [
        make_gps_point("tiny", elapsed_s, 0.00001, lon)
        for elapsed_s, lon in enumerate(
            [-0.0, 1e-7, 0.1 + 0.2 - 0.3, 0.00012345678901234567]
        )
    ]
    rows += [
        make_gps_point(
            "j1", epoch_s - START_S, STEP, epoch_s * STEP, delay_s=START_S + 9000
        )
        for epoch_s in (-3, -1, 1)
    ]
    rows += [
        make_gps_point("j2", 5, 0.0, 0.0, capturedTimestamp=timestamp)
        for timestamp in INVALID_TIMESTAMPS
    ]
    rows += [
        make_gps_point(SHUTTLE_JOURNEY, 5, 0.0, 0.0, capturedTimestamp=timestamp)
        for timestamp in INVALID_TIMESTAMPS[:3]
    ]
    rows += [
        make_gps_point(journey_id, 5, *position)
        for position in INVALID_POSITIONS
        for journey_id in ("only_invalid", SHUTTLE_JOURNEY)
    ]
    rows += [
        make_gps_point(None, 5, 0.0, 0.0),
        make_gps_point("j3", 5, 0, 0, location=None),
        make_gps_point("j3", 6, 0.0, 0.0, metrics=None),
    ]
    rows += [make_gps_point(None, 300_000, 0.0, 0.0)]
    rng.shuffle(rows)
    return rows


def _generate_corrections(rng, points):
    rows = []
    targets = rng.sample(points, 25) + [make_gps_point("never_delivered", 7, 0.0, 0.0)]
    for i in range(60):
        target = rng.choice(targets)
        other = rng.choice(points)
        values = rng.choice(
            [
                other,
                {**target, "location": other["location"]},
                {**target, "metrics": None},
            ]
        )
        op = rng.choice(["upsert"] * 5 + ["delete", "delete", "UPSERT", "hold", None])
        row = make_correction(
            i, op, 200_000 + rng.randint(0, 2), target["dataPointId"], values
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_archive_rows(rng):
    lines = [
        list(_generate_random_walk(rng, rng.choice([2, 2, 2, 3, 3, 6, 14]), reach=4))
        for _ in range(260)
    ]
    lines += [
        [(179.9995, 10.0), (-179.9995, 10.0), (-179.99, 10.001)],
        [(0.3, 0.1), (-0.2, -0.1)],
        [(0.0, 0.0)] * 2,
    ]
    lines += [
        [(30 + x * STEP, 30 + x % 2 * STEP)] * 2 for x in range(14) for _ in range(3)
    ]
    rows = []
    for line in lines:
        length_m = planar_length_m(line)
        distance = rng.choice(
            [f"{length_m}"] * 9
            + [f"+{length_m + 1}", f"00{length_m + 2}", "100", "101", "-1", "9" * 18]
        )
        journey_id = rng.choice(
            EDGE_CASE_IDS + ["only_invalid"] + [f"old{i}" for i in range(40)]
        )
        trip_wkt = rng.choice(
            [str] * 6 + [str.lower, lambda wkt: f" {wkt.replace(', ', ' ,  ')} "]
        )(line_wkt(line))
        end_time = format_utc_timestamp(START_S - 86400 * rng.randint(5, 30))
        rows += [(trip_wkt, journey_id, end_time, distance)] * rng.choice([1] * 8 + [3])
    valid_row = rows[0]
    invalid_bodies = [
        "EMPTY",
        "(0 0)",
        "(0 0, NaN NaN)",
        "(0 0, 1e-3 0)",
        "(0 0, 0 91)",
        "(0 0 0, 1 1 1)",
        "(0 0, .5 1)",
    ]
    invalid_wkts = [
        None,
        "",
        "_1",
        *(f"LINESTRING {body}" for body in invalid_bodies),
        valid_row[0][:-1],
        valid_row[0] + "x",
    ]
    invalid_end_times = [
        None,
        "2023-10-05",
        "2023-09-31T00:00:00Z",
        "2023-10-05T07:08:09.0Z",
    ]
    rows += [(text, *valid_row[1:]) for text in invalid_wkts]
    rows += [(*valid_row[:2], text, "500") for text in invalid_end_times]
    rows += [
        (*valid_row[:3], text)
        for text in (None, "", "250.0", " 250", "n/a", "1" * 19, "250\n")
    ]
    return rows + [
        (valid_row[0], None, *valid_row[2:]),
        ("_1", "_2", "_3", "_4"),
        (None,) * 4,
    ]


def _generate_roads():
    lines = [
        [(x * STEP, y * STEP) for y in range(-12, 13, 4)] for x in (-8, -4, 0, 0, 4.25)
    ]
    lines += [[(x * STEP, y * STEP) for x in range(-12, 13, 4)] for y in (-4, 0, 8)]
    lines += [
        [(-0.5, -0.5), (0.5, 0.5)],
        [(-10.0, 10.0), (10.0, -10.0)],
        [(3 * STEP, 6 * STEP)] * 2,
    ]
    lines += [[(179.999, 10.0), (180.0, 10.0)], [(100.0, 89.9999), (100.01, 89.9999)]]
    roads = [
        (100 - i, [30, 50, None][i % 3], line_wkt(line)) for i, line in enumerate(lines)
    ]
    return roads + [
        (1, 50, None),
        (2, 50, "LINESTRING (0 0, 0 0.0"),
        (3, 0, "linestring(60 60,60.01 60)"),
    ]


def _generate_job_requests():
    job_specs = [
        ("make_trips", "unused"),
        (" Filter_Raw_BBox_Make_Trips\t", ZONES[2][2]),
        ("FILTER_DISTANCE", "-2"),
        ("filter_bbox", ZONES[1][2]),
        ("filter_jouney", ""),
        ("filter_jouney", None),
        ("filter_distance", " 100"),
        ("filter_distance", None),
        ("filter_bbox", "POINT (0 0)"),
        ("filter_raw_bbox_make_trips", None),
        ("filter_journey", "j1"),
        (" ", None),
        ("", None),
        (None, None),
    ]
    rows = [("in", "out", *spec) for spec in job_specs]
    rows += [(None, "out", "make_trips", None), ("in", "", "make_trips", None)]
    return [(request_id, *row) for request_id, row in enumerate(rows)]


def write_edge_case_dataset(data_dir, seed=7):
    rng = Random(seed)
    points = _points(rng)
    requested_journeys = [
        SHUTTLE_JOURNEY,
        SHUTTLE_JOURNEY.upper(),
        "old3",
        "unknown",
        "only_invalid",
        None,
        *EDGE_CASE_IDS,
        *EDGE_CASE_IDS[:3],
    ]
    requests = [
        (journey_id, kind)
        for journey_id in requested_journeys
        for kind in ("export", "erase")
    ] + [("j1", "Erase"), ("j2", None)]
    return write_dataset(
        data_dir,
        gps_points=points,
        gps_corrections=_generate_corrections(rng, points),
        trip_archive=_generate_archive_rows(rng),
        journey_requests=[
            (request_id, *request, timestamp_at(0))
            for request_id, request in enumerate(requests)
        ],
        zones=ZONES,
        roads=_generate_roads(),
        job_requests=_generate_job_requests(),
    )
