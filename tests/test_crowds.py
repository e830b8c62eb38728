"""Tests for journey proximity queries on data heavily skewed towards one location and time."""

import math
from random import Random

import pytest

from tests.bounds import CHECKS
from tests.brute_force.data import ReferenceDataset, format_utc_timestamp
from tests.brute_force.geometry import line_wkt
from tests.builders import START_S, make_gps_point, write_dataset
from tests.exact import assert_matches_reference
from tests.watching import count_join_output_rows, watching
from tripwright.queries.catalog import get_all_queries


@pytest.mark.parametrize(
    ("name", "reach_m"), [("journey_chains", 300), ("journey_encounters", 50)]
)
def test_journey_clusters_near_distance_threshold_match_reference(
    spark, tmp_path, name, reach_m
):
    random, rows = Random(6), []
    for lat, lon in [(0.0, 0.0), (-20.5, 179.999), (71.0, 25.0), (89.99, -60.0)]:
        for i in range(160):
            is_later = i % 2
            north_m = random.gauss(0, 8)
            east_m = random.gauss(is_later * reach_m, 8)
            point_lon = math.remainder(
                lon + east_m / 111_320 / math.cos(math.radians(lat)), 360
            )
            rows.append(
                make_gps_point(
                    f"j{len(rows)}",
                    is_later * random.choice([5, 6]),
                    lat + north_m / 111_320,
                    point_lon,
                )
            )
    data_dir = write_dataset(tmp_path, gps_points=rows)
    assert_matches_reference(
        name, get_all_queries()[name](spark, data_dir), ReferenceDataset(data_dir)
    )


@pytest.fixture(scope="module")
def counting_spark(spark):
    """Return a session with predicate pushdown disabled, so joins output every candidate pair before filtering."""
    session = spark.newSession()
    rules = (
        "PushDownPredicates",
        "PushPredicateThroughJoin",
        "PushExtraPredicateThroughJoin",
        "ReorderJoin",
    )
    excluded_rules = ",".join(
        f"org.apache.spark.sql.catalyst.optimizer.{rule}" for rule in rules
    )
    session.conf.set("spark.sql.optimizer.excludedRules", excluded_rules)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def make_point_clusters(points_per_journey, apart_m, seconds):
    """Yield GPS points for two journeys, each sampled uniformly from a disc of 10 m radius on the equator."""
    random = Random(7)
    for i in range(2 * points_per_journey):
        radius_m = 10 * math.sqrt(random.random())
        angle = random.uniform(0, math.tau)
        north_m = radius_m * math.sin(angle)
        east_m = radius_m * math.cos(angle) + i % 2 * apart_m
        yield make_gps_point(
            f"j{i % 2}", random.randrange(seconds), north_m / 110_574, east_m / 111_320
        )


def test_dense_cluster_edges_near_distance_threshold_match_reference(
    either_spark, tmp_path
):
    data_dir = write_dataset(
        tmp_path, gps_points=list(make_point_clusters(1200, apart_m=69.3, seconds=12))
    )
    assert_matches_reference(
        "journey_encounters",
        get_all_queries()["journey_encounters"](either_spark, data_dir),
        ReferenceDataset(data_dir),
    )


@pytest.mark.parametrize("apart_m", [0, 71], ids=["one spot", "just out of reach"])
def test_encounters_avoid_pairwise_point_comparison_for_dense_journeys(
    counting_spark, tmp_path, apart_m
):
    data_dir = write_dataset(
        tmp_path, gps_points=list(make_point_clusters(8000, apart_m, seconds=4))
    )
    with watching(counting_spark) as plans:
        assert get_all_queries()["journey_encounters"](
            counting_spark, data_dir
        ).count() == (apart_m == 0)
    assert count_join_output_rows(plans) < 20 * 8000


def test_similar_trips_skips_candidate_pairs_from_same_journey(
    counting_spark, tmp_path
):
    def make_trip(journey_id, index):
        line = [(x / 256, 0.0) for x in range(40)] + [(index / 256, 1.0)]
        return line_wkt(line), journey_id, format_utc_timestamp(START_S + index), "1"

    data_dir = write_dataset(
        tmp_path, trip_archive=[make_trip("shuttle", i) for i in range(1500)]
    )
    with watching(counting_spark) as plans:
        rows = get_all_queries()["approx_similar_trips"](
            counting_spark, data_dir
        ).collect()
    CHECKS["approx_similar_trips"](rows, ReferenceDataset(data_dir))
    assert count_join_output_rows(plans) < 100 * 1500
