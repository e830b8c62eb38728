"""Tests that map matching is partitioned by vertex count. Roads and trips are synthetic."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.builders import write_dataset
from tests.watching import watching
from tripwright.queries import maps


@pytest.fixture
def corner(tmp_path):
    """Write a dataset of 600 five-vertex trips that all turn from road 1 onto road 2."""
    roads = [
        (1, 50, "LINESTRING (0 0, 0.01 0)"),
        (2, 50, "LINESTRING (0.01 0, 0.01 0.01)"),
    ]
    line = "LINESTRING (0.004 0, 0.007 0, 0.0095 0, 0.01 0.001, 0.01 0.004)"
    trips = [(line, f"j{i}", "2023-10-05T07:08:09Z", "1100") for i in range(600)]
    return write_dataset(tmp_path, roads=roads, trip_archive=trips)


def test_map_matching_balances_vertices_across_partitions(small_task_spark, corner):
    legs_df = maps.trips_map_match(small_task_spark, corner).withColumn(
        "task", spark_partition_id()
    )
    vertex_counts = [
        row[1]
        for row in legs_df.groupBy("task")
        .agg(expr("sum(last_vertex - first_vertex + 1)"))
        .collect()
    ]
    assert sum(vertex_counts) == 3000
    assert max(vertex_counts) <= 200


def test_turn_count_partitions_are_sized_by_vertex_count(small_task_spark, corner):
    with watching(small_task_spark) as plans:
        assert maps.road_turn_counts(small_task_spark, corner).collect() == [
            (1, 2, 600, 1.0)
        ]
    (turn_count_plan,) = (
        plan for plan in plans if any(node.name == "Window" for node in plan)
    )
    trip_shuffles = [
        node.description
        for node in turn_count_plan
        if node.name == "Exchange" and "journey_id" in node.description
    ]
    # One shuffle repartitions the paths into 30 partitions; the other moves only the matched legs.
    assert sorted(", 30)" in shuffle for shuffle in trip_shuffles) == [False, True]
