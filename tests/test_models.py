"""Tests for models and map matching on synthetic inputs with known results."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, get, lit, randn, when

from tests.bounds import CHECKS
from tests.brute_force.data import ReferenceDataset, format_utc_timestamp
from tests.brute_force.geometry import line_wkt
from tests.builders import START_S, make_gps_point, write_dataset
from tripwright.functions.expressions import create_literal_df
from tripwright.models.kmeans import fit_centres
from tripwright.queries import maps, models
from tripwright.queries.models import ARCHIVE_CUTOFF_S, FEED_CUTOFF_S

# A city block of about 220 m.
BLOCK_DEGREES = 0.002


def make_street_wkt(*vertices):
    return line_wkt([(10 + x * BLOCK_DEGREES, y * BLOCK_DEGREES) for x, y in vertices])


def archived(journey_id, *vertices, end_s=ARCHIVE_CUTOFF_S - 1):
    return make_street_wkt(*vertices), journey_id, format_utc_timestamp(end_s), "1"


def make_zone(code, kind, west, east):
    boundary_wkt = make_street_wkt(
        (west, -50), (east, -50), (east, 50), (west, 50), (west, -50)
    )
    return code, kind, boundary_wkt.replace("LINESTRING ", "POLYGON (") + ")"


def test_map_matching_follows_connected_roads(spark, tmp_path):
    avenues = [
        (10 + y, 50, make_street_wkt(*((x, y) for x in range(5)))) for y in range(3)
    ]
    cross_streets = [
        (20 + x, 50, make_street_wkt(*((x, y) for y in range(3)))) for x in range(5)
    ]
    trips = [
        archived(
            "straight",
            (0.3, 0.03),
            (0.6, 0.05),
            (1.0, 0.06),
            (1.5, 0.02),
            (2.01, -0.05),
            (2.5, 0),
        ),
        archived("turning", (0.5, 0), (1.5, 0), (1.9, 0), (2, 0.3), (2, 0.8), (2, 1.5)),
        archived("sparse", (0.3, 0), (0.7, 0), (1.3, 1), (1.7, 1)),
        archived("leaving", (3.2, 0), (3.5, 0), (3.8, 0), (4.5, 0), (5, 0)),
    ]
    folder = write_dataset(tmp_path, roads=avenues + cross_streets, trip_archive=trips)
    legs_by_journey = {}
    for leg in maps.trips_map_match(spark, folder).orderBy("leg_no").collect():
        legs_by_journey.setdefault(leg.journey_id, []).append(
            (leg.road_id, leg.first_vertex, leg.last_vertex, leg.connected)
        )
    assert legs_by_journey == {
        "straight": [(10, 1, 6, False)],
        "turning": [(10, 1, 3, False), (22, 4, 6, True)],
        "sparse": [(10, 1, 2, False), (21, None, None, True), (11, 3, 4, True)],
        "leaving": [(10, 1, 3, False), (None, 4, 5, False)],
    }
    assert sorted(maps.road_turn_counts(spark, folder).collect()) == [
        (10, 21, 1, 0.5),
        (10, 22, 1, 0.5),
        (21, 11, 1, 1),
    ]


def test_injected_anomalies_score_higher_than_commuter_trips(spark, tmp_path):
    trips = [archived(f"commuter{i}", *((x, 0.5) for x in range(21))) for i in range(8)]
    trips += [
        archived("rare_route", (0, 0.5), *((x, 3.5) for x in range(21)), (20, 0.5)),
        archived("detour", *((x / 2, 0.5 + 3 * (x % 2)) for x in range(41))),
        archived("faulty_line", (0, 0.5), (10, 400), (20, 0.5)),
    ]
    zones = [
        make_zone("home", "district", -1, 5),
        make_zone("work", "district", 15, 25),
    ]
    folder = write_dataset(tmp_path, trip_archive=trips, zones=zones)
    ranking = models.unusual_trips(spark, folder).orderBy(desc("score")).collect()
    assert [row.journey_id for row in ranking[:3]] == [
        "faulty_line",
        "detour",
        "rare_route",
    ]
    assert [row.finding for row in ranking] == [
        "faulty_line",
        "detour",
        "rare_route",
    ] + ["usual"] * 8


def test_long_direct_trip_among_short_trips_is_not_anomalous(spark, tmp_path):
    trips = [
        archived(f"short{y}", *((x, y) for x in range(4 + y % 3))) for y in range(9)
    ]
    trips += [
        archived("long", *((x, 20) for x in range(30))),
        archived("round_trip", *((x, 30) for x in [*range(20), *range(20, -1, -1)])),
        archived(
            "detour", *((0, y) for y in range(6)), *((4, y) for y in range(5, -1, -1))
        ),
        archived("faulty_line", (0, 0), (1, 0), (6.4, 0), (7, 0)),
    ]
    folder = write_dataset(
        tmp_path, trip_archive=trips, zones=[make_zone("town", "district", -1, 40)]
    )
    ranking = (
        models.unusual_trips(spark, folder)
        .sort(desc("score"))
        .select("journey_id", "finding")
        .collect()
    )
    assert ranking[:2] == [("faulty_line", "faulty_line"), ("detour", "detour")]
    assert [row for row in ranking[2:] if row[1] != "usual"] == [
        ("round_trip", "round_trip")
    ]


def test_infers_missing_intersection_and_ring_road_but_ignores_single_trace(
    spark, tmp_path
):
    rng = np.random.default_rng(2)

    def make_noisy_trip(journey_id, vertices):
        return archived(
            journey_id, *(vertices + rng.normal(3, 0.01, np.shape(vertices))).tolist()
        )

    offsets = np.linspace(-2, 2, 40)
    shapes = [
        [(x, 0) for x in offsets],
        [(0, y) for y in offsets],
        [(6 + np.cos(1.6 * t), np.sin(1.6 * t)) for t in offsets],
    ]
    trips = [make_noisy_trip(f"j{i}", shapes[i % 3]) for i in range(15)]
    folder = write_dataset(
        tmp_path,
        trip_archive=[*trips, make_noisy_trip("lone", [(9, y) for y in offsets])],
    )
    rows = maps.missing_road_lines(spark, folder).collect()
    CHECKS["missing_road_lines"](rows, ReferenceDataset(folder))
    assert 4 <= len(rows) <= 7 and min(row.journeys for row in rows) >= 5


@pytest.mark.parametrize("stated", [None, 30, 80, 120])
def test_speed_limit_prediction_uses_only_labels_from_other_roads(
    spark, tmp_path, stated
):
    limits = [stated, 30, 80, 30]
    speeds = [75.0, 28.0, 78.0]
    roads = [
        (y, limit, make_street_wkt((0, y), (1, y))) for y, limit in enumerate(limits)
    ]
    points = [
        make_gps_point(f"j{y}", 0, y * BLOCK_DEGREES, 10.001, speed=speed)
        for y, speed in enumerate(speeds)
    ]
    predictions_df = models.road_limit_model(
        spark, write_dataset(tmp_path, roads=roads, gps_points=points)
    ).sort("road_id")
    assert predictions_df.first() == (0, 1, stated, 80)


def make_train_test_journeys(test_step_s, test_speed):
    """Build training journeys sampled every 5 seconds at 40 km/h, plus one test journey after the cutoff."""
    cutoff = FEED_CUTOFF_S - START_S
    train_rows = [
        make_gps_point(f"j{i}", 5 * step, step / 2000, 10.0, speed=40.0)
        for i in range(6)
        for step in range(12)
    ]
    return train_rows + [
        make_gps_point(
            "later", cutoff + test_step_s * step, step / 2000, 10.0, speed=test_speed
        )
        for step in range(9)
    ]


@pytest.mark.parametrize(("step_s", "speed"), [(5, 40.0), (100, 250.0)])
def test_duration_and_speed_models_have_no_target_leakage(
    spark, tmp_path, step_s, speed
):
    folder = write_dataset(tmp_path, gps_points=make_train_test_journeys(step_s, speed))
    assert models.trip_duration_model(spark, folder).collect() == [
        ("later", 1, 8 * step_s, 40.0)
    ]
    assert {
        row[1:] for row in models.expected_speed_model(spark, folder).collect()
    } == {(speed, 40.0)}


def test_destination_prediction_uses_only_trip_prefix(spark, tmp_path):
    eastward = [(x, 0) for x in range(12)]
    westward = [(-x, 0) for x in range(12)]
    trips = [archived(f"e{i}", *eastward) for i in range(5)]
    trips += [archived(f"w{i}", *westward) for i in range(7)]
    test_routes = {
        "east": eastward,
        "turns_back": eastward[:5] + westward,
        "elsewhere": [(x, 9000) for x in range(12)],
    }
    trips += [
        archived(journey_id, *line, end_s=ARCHIVE_CUTOFF_S)
        for journey_id, line in test_routes.items()
    ]
    zones = [
        make_zone("east", "district", 5, 20),
        make_zone("west", "district", -20, -5),
    ]
    rows = models.trip_destination_model(
        spark, write_dataset(tmp_path, trip_archive=trips, zones=zones)
    ).collect()
    expected = {
        "east": ("east", "east"),
        "turns_back": ("west", "east"),
        "elsewhere": ("outside", "west"),
    }
    assert {row.journey_id: (row.actual, row.predicted) for row in rows} == expected


def test_forecast_captures_daily_seasonality_and_ignores_future_data(spark, tmp_path):
    morning_times = [
        ARCHIVE_CUTOFF_S - day * 86400 + 8 * 3600 + second
        for day in range(1, 22)
        for second in range(20)
    ]
    future_spike_times = [ARCHIVE_CUTOFF_S + 3600 + second for second in range(200)]
    trips = [
        archived("j", (0, 0), (1, 0), end_s=second)
        for second in morning_times + future_spike_times
    ]
    folder = write_dataset(
        tmp_path, trip_archive=trips, zones=[make_zone("town", "region", -5, 5)]
    )
    for row in models.region_demand_forecast(spark, folder).collect():
        assert row.forecast == pytest.approx(
            20 if row.hour_s % 86400 == 8 * 3600 else 0, abs=0.5
        )


def test_kmeans_finds_small_distant_clusters_in_large_dataset(spark):
    true_centres = np.array([(-40.0, 3.0), (0.0, 0.0), (9.0, 9.0), (60.0, -5.0)])
    cluster = when(col("id") % 50 < 4, col("id") % 50).otherwise(1).cast("int")
    x, y = (
        get(lit(axis.tolist()), cluster) + randn(seed)
        for seed, axis in enumerate(true_centres.T)
    )
    df = spark.range(40_000).select(x.alias("x"), y.alias("y"), lit(1).alias("weight"))
    assert fit_centres(df, 4, tolerance=1e-6) == pytest.approx(true_centres, abs=0.2)


@pytest.mark.parametrize("count", [3, 8])
def test_kmeans_separates_positions_in_same_grid_cell(spark, count):
    positions = [(0.0, 0.0), (1e-9, 0.0), (1000.0, 0.0)]
    df = create_literal_df(
        spark,
        [(*position, 3) for position in Random(1).sample(positions * 2, 6)],
        "x double, y double, weight int",
    )
    assert fit_centres(df, count, tolerance=1e-12) == pytest.approx(
        np.array(positions), rel=0, abs=1e-12
    )
