"""Tests for per-tile encounter detection at normal traffic density. All journeys are synthetic."""

import math
from random import Random

from tests.brute_force.data import ReferenceDataset
from tests.builders import START_S, make_gps_point, write_dataset
from tests.exact import assert_matches_reference
from tests.watching import watching
from tripwright.queries.journeys import journey_encounters


def make_boundary_crossing_journeys():
    """Yield points of nearby journeys crossing tile boundaries, including antimeridian, polar and pre-1970 cases."""
    random = Random(8)
    for lat, lon, start_s in [
        (0.0, -0.01, 0),
        (-20.5, 179.99, 0),
        (89.99, 10.0, 0),
        (50.0, 10.0, -START_S - 70),
    ]:
        for id_prefix in (
            "a",
            "B",
            "\N{FULLWIDTH LATIN SMALL LETTER A}",
            "\N{AUTOMOBILE}",
        ):
            for second in random.sample(range(140), 50):
                east_m = 20 * second + random.gauss(0, 30)
                north_m = random.gauss(0, 30)
                point_lon = math.remainder(
                    lon + east_m / 111_320 / math.cos(math.radians(lat)), 360
                )
                yield make_gps_point(
                    f"{id_prefix}{lat}",
                    start_s + second,
                    lat + north_m / 111_320,
                    point_lon,
                )


def test_unskewed_traffic_avoids_shuffling_boxes_or_pairs(small_task_spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, gps_points=list(make_boundary_crossing_journeys())
    )
    with watching(small_task_spark) as plans:
        rows = journey_encounters(small_task_spark, data_dir).collect()
    assert_matches_reference("journey_encounters", rows, ReferenceDataset(data_dir))
    assert len(rows) == 4 * 6
    assert not [node for plan in plans for node in plan if "Join" in node.name]
    assert not [
        node
        for plan in plans
        for node in plan
        if node.name == "Exchange" and "box" in node.description
    ]


def test_seconds_are_counted_once_across_adjacent_skewed_and_unskewed_tiles(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.tripwright.heavyRows", "50")
    data_dir = write_dataset(
        tmp_path, gps_points=list(make_boundary_crossing_journeys())
    )
    assert_matches_reference(
        "journey_encounters",
        journey_encounters(session, data_dir),
        ReferenceDataset(data_dir),
    )
