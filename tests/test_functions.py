"""Tests for timestamp, distance, WKT and polygon predicate functions. Malformed inputs are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import array, col, struct

from tests.awkward import INVALID_TIMESTAMPS, STEP, ZONES
from tests.brute_force import geometry
from tripwright.functions import geodesy, grid, timestamps, wkt
from tripwright.functions.expressions import create_literal_df
from tripwright.functions.polygon import Polygon, InvalidPolygonError

SQUARE_WITH_HOLE = Polygon(
    "POLYGON ((0 0, 8 0, 8 8, 0 8, 0 0), (2 2, 6 2, 6 6, 2 6, 2 2))"
)


def evaluate(spark, schema, rows, expression):
    input_df = create_literal_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [row[0] for row in input_df.select(expression).collect()]


def compute_distances(spark, pairs):
    distance_m = geodesy.distance_m(
        geodesy.position("x0", "y0"), geodesy.position("x1", "y1")
    )
    return evaluate(
        spark, "x0 double, y0 double, x1 double, y1 double", pairs, distance_m
    )


def test_parses_capture_timestamps_to_epoch_seconds(spark):
    cases = {
        "2021-09-01T20:34:59.000-0400": 1630542899,
        "2021-09-01T17:26:07.000-0700": 1630542367,
        "2021-09-02T06:19:59.999+0545": 1630542899,
        "1969-12-31T23:59:59.999+0000": -1,
        "2024-02-29T00:00:00.000-1800": 1709229600,
        "2021-03-14T02:30:00.000-0000": 1615689000,
        "1582-10-10T00:00:00.000+0000": -12219724800,
    }
    assert evaluate(
        spark, "text string", cases, timestamps.parse_capture_epoch_s(col("text"))
    ) == list(cases.values())
    assert set(
        evaluate(
            spark,
            "text string",
            INVALID_TIMESTAMPS,
            timestamps.parse_capture_epoch_s(col("text")),
        )
    ) == {None}


def test_utc_formatting_ignores_session_time_zone_dst_gap(spark):
    formatted = evaluate(
        spark,
        "second bigint",
        [1615689000, -1],
        timestamps.format_utc_timestamp(col("second")),
    )
    assert formatted == ["2021-03-14T02:30:00Z", "1969-12-31T23:59:59Z"]


def test_geodesic_distances_match_known_values(spark):
    # The meridian and equator of WGS84, and the worked examples in Karney (2013).
    cases = {
        (0, -90, 0, 90): 20003931.4586,
        (0, 0, 180, 0): 20003931.4586,
        (10, 30, -170, -30): 20003931.4586,
        (0, 0, 33, 90): 10001965.7293,
        (0, 0, 90, 0): 10018754.1714,
        (0, -30, 179.8, 29.9): 19989832.8276,
        (0, -30.12345, 0.00005, -30.12344): 4.944208,
        (0, 40, 137.84490004377, 41.79331020506): 10_000_000,
        (5, 5, 5, 5): 0,
    }
    assert compute_distances(spark, cases) == pytest.approx(
        list(cases.values()), rel=0, abs=1e-3
    )


def test_geodesic_distances_match_iterative_reference_at_all_scales(spark):
    random, pairs = Random(3), []
    for _ in range(2000):
        x = random.uniform(-180, 180)
        y = random.uniform(-90, 90)
        max_offset = 10 ** random.uniform(-6, 2.1)
        x1 = (x + random.uniform(-max_offset, max_offset) + 180) % 360 - 180
        y1 = y + random.uniform(-max_offset, max_offset)
        pairs.append((x, y, x1, max(-90, min(90, random.choice([y, y1, y1, y1])))))
    expected = [geometry.geodesic_m(pair[:2], pair[2:]) for pair in pairs]
    assert compute_distances(spark, pairs) == pytest.approx(
        expected, rel=1e-9, abs=1e-7
    )


def test_formats_coordinates_as_shortest_plain_decimals(spark):
    cases = {
        37.0: "37",
        100.0: "100",
        -180.0: "-180",
        1e-5: "0.00001",
        -121.85583: "-121.85583",
        -0.0: "0",
        -1e-20: "0",
    }
    cases |= {
        -0.5: "-0.5",
        1 / 3: "0.3333333333333333",
        0.1 + 0.2: "0.3",
        100 / 3: "33.333333333333336",
    }
    assert evaluate(
        spark, "value double", cases, wkt.format_coordinate(col("value"))
    ) == list(cases.values())


def test_large_linestring_round_trips(spark):
    random = Random(5)
    text = geometry.line_wkt(
        [
            (random.uniform(1, 180), round(random.uniform(-1, 1), 6))
            for _ in range(50_000)
        ]
    )
    assert evaluate(
        spark, "text string", [text], wkt.format_linestring(wkt.parse_line(col("text")))
    ) == [text]


def test_polygon_class_and_column_parser_agree_on_validity(spark):
    wkt_strings = [text for _, _, text in ZONES] + [
        "",
        "POINT (1 1)",
        "MULTIPOLYGON ((0 0, 1 0, 1 1, 0 0))",
    ]
    wkt_strings += [
        "POLYGON (((0 0, 1 0, 1 1, 0 0)))",
        "POLYGON\n((0 0,\n1 0, +1 1, 0.0 -0))",
        "POLYGON ((0 0, 1e0 0, 1 1, 0 0))",
    ]

    def is_valid_polygon(text):
        try:
            return bool(Polygon(text))
        except InvalidPolygonError:
            return False

    expected = [geometry.parse_shape(text) is not None for text in wkt_strings]
    assert [is_valid_polygon(text) for text in wkt_strings] == expected
    assert (
        evaluate(
            spark,
            "text string",
            wkt_strings,
            wkt.parse_polygons(col("text")).isNotNull(),
        )
        == expected
    )


def test_contains_point_excludes_boundaries_and_holes(spark):
    cases = {
        (1, 1): True,
        (1, 2): True,
        (0, 4): False,
        (8, 8): False,
        (2, 4): False,
        (4, 4): False,
        (9, 1): False,
    }
    actual = evaluate(
        spark,
        "x double, y double",
        cases,
        SQUARE_WITH_HOLE.contains_point(col("x"), col("y")),
    )
    assert actual == list(cases.values())


def test_line_polygon_intersection_and_containment(spark):
    cases = {
        "3 3, 5 5": [False, False],
        "9 0, 9 8": [False, False],
        "2 3, 2 5": [True, False],
        "8 8, 9 9": [True, False],
        "-1 4, 9 4": [True, False],
        "1 4, 7 4": [True, False],
        "1 3, 3 1": [True, True],
        "2 1, 2 7": [True, True],
        "1 1, 1 1": [True, True],
    }
    path = wkt.path_of(col("text"))
    predicates = array(
        SQUARE_WITH_HOLE.meets_line(path), SQUARE_WITH_HOLE.contains_line(path)
    )
    assert evaluate(spark, "text string", cases, predicates) == list(cases.values())


@pytest.mark.parametrize(
    "text",
    [text for _, _, text in ZONES[:3]],
    ids=["bay", "diamond hole", "overlapping parts"],
)
def test_predicates_match_exact_arithmetic_on_random_lattice_lines(spark, text):
    random = Random(11)
    polygon = Polygon(text)
    reference = geometry.parse_shape(text)
    lines = [
        [
            (random.randint(-9, 10) * STEP, random.randint(-9, 9) * STEP)
            for _ in range(2)
        ]
        for _ in range(1500)
    ]
    path = wkt.path_of(col("text"))
    predicates = array(polygon.meets_line(path), polygon.contains_line(path))
    actual = evaluate(spark, "text string", map(geometry.line_wkt, lines), predicates)
    assert actual == [
        [reference.meets(line), reference.contains(line)] for line in lines
    ]


def test_cell_packing_preserves_order_and_round_trips(spark):
    cells = sorted(
        (x, y) for x in (-184320, -1, 0, 184320) for y in (-92160, -1, 0, 92160)
    )
    packed = evaluate(spark, "x int, y int", cells, grid.pack_cell(col("x"), col("y")))
    assert packed == sorted(set(packed))
    assert (
        evaluate(spark, "cell bigint", packed, struct(*grid.unpack_cell(col("cell"))))
        == cells
    )
