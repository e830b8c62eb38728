"""Tests for skew handling, graph algorithms and the physical plans of the main operators."""

import re
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    floor,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tests.comparing import assert_same_rows
from tripwright.functions.expressions import create_literal_df
from tripwright.functions.planar import SEGMENT_TYPE
from tripwright.operators import trips
from tripwright.plans import graphs
from tripwright.plans import sequences as scans
from tripwright.plans.cell_index import CellIndex
from tripwright.plans.heavy_keys import find_heavy_keys
from tripwright.plans.lookup import LookupTable
from tripwright.plans.sequences import OrderedGroups
from tripwright.queries.catalog import get_all_queries
from tripwright.queries.inputs import QueryInputs


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def make_skewed_df(spark, num_rows):
    """Build a DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000 + 1)
    return spark.range(num_rows, numPartitions=16).select(
        key.alias("key"), xxhash64("id").alias("place"), (col("id") % 7).alias("value")
    )


def test_default_settings_flag_only_oversized_keys_as_heavy(spark):
    heavy_keys = find_heavy_keys(make_skewed_df(spark, 600_000), ["key"])
    assert make_skewed_df(spark, 3000).where(heavy_keys.holds_row()).select(
        "key"
    ).distinct().collect() == [(0,)]
    assert not find_heavy_keys(make_skewed_df(spark, 6000), ["key"])


@pytest.mark.parametrize(
    "order", ["place", "key"], ids=["distinct rows", "identical rows"]
)
def test_heavy_key_is_split_across_partitions(spark, order):
    numbered_df = (
        OrderedGroups.of(make_skewed_df(spark, 600_000), ["key"], [order])
        .numbered("seq")
        .sliced
    )
    assert count_shuffles(numbered_df) == 1
    partition_sizes = [
        size
        for _, size in numbered_df.groupBy(spark_partition_id())
        .agg(count_distinct("seq"))
        .collect()
    ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 40_000


def test_sliced_scans_match_window_functions(strained_spark):
    df = make_skewed_df(strained_spark, 3000)
    sparse_value = when(col("place") % 97 == 0, col("value"))
    groups = OrderedGroups.of(df, ["key"], ["place"])
    assert groups.sliced is not None
    actual = groups.scan(
        number=scans.row_number(),
        before=scans.lag("place"),
        after=scans.lead("place"),
        running=scans.running_sum(sparse_value),
        greatest=scans.preceding_max(sparse_value),
        total=scans.group_sum(sparse_value),
    )
    window = Window.partitionBy("key").orderBy("place")
    expected = df.select(
        "*",
        row_number().over(window),
        lag(struct("place")).over(window),
        lead(struct("place")).over(window),
        F.sum(sparse_value).over(window),
        F.max(sparse_value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum(sparse_value).over(Window.partitionBy("key")),
    )
    assert_same_rows(actual.rows(), expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_broadcasts_small_tables_and_salts_large_tables(
    spark, strained_spark, how
):
    def make_lookup_df(session):
        return session.range(0, 40, 2).select(
            col("id").alias("key"), explode(lit(["a", "b"])).alias("label")
        )

    broadcast_df = LookupTable(make_lookup_df(spark)).join(
        make_skewed_df(spark, 900), ["key"], how
    )
    salted_df = LookupTable(make_lookup_df(strained_spark)).join(
        make_skewed_df(strained_spark, 900), ["key"], how
    )
    assert (
        "BroadcastHashJoin" in get_physical_plan(broadcast_df)
        and count_shuffles(broadcast_df) == 0
    )
    assert "Broadcast" not in get_physical_plan(
        salted_df
    ) and "_salt" in get_physical_plan(salted_df)
    expected = (
        make_skewed_df(spark, 900).join(make_lookup_df(spark), "key", how).collect()
    )
    assert_same_rows(broadcast_df, expected)
    assert_same_rows(salted_df, expected)


def test_connected_components_on_long_paths_with_random_node_ids(spark):
    nodes = Random(2).sample(range(600), 600)
    paths = nodes[:400], nodes[400:598], nodes[598:]
    edges_df = create_literal_df(
        spark,
        [pair for path in paths for pair in zip(path, path[1:])],
        "src bigint, dst bigint",
    )
    expected = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    assert_same_rows(graphs.connected_components(edges_df), expected)


def test_find_chain_ends_resolves_long_chain(spark):
    edges_df = spark.range(300).select(
        col("id").alias("src"), (col("id") + 1).alias("dst")
    )
    assert_same_rows(
        graphs.find_chain_ends(edges_df),
        [(node, 300, 300 - node) for node in range(300)],
    )


def test_shortest_paths_finds_cheaper_route_across_blocks(spark):
    rows = [
        (0, 1, 50),
        (1, 2, 0),
        (2, 1, 0),
        (0, 10, 1),
        (10, 20, 1),
        (20, 1, 1),
        (2, 11, 5),
        (30, 0, 1),
    ]
    edges_df = create_literal_df(spark, rows, "src bigint, dst bigint, cost bigint")
    actual = graphs.shortest_paths(
        edges_df,
        create_literal_df(spark, [(0,)], "node bigint"),
        lambda node: floor(node / 10),
    )
    assert_same_rows(actual, [(0, 0), (10, 1), (20, 2), (1, 3), (2, 3), (11, 8)])


def test_trip_segmentation_uses_one_shuffle_and_no_python_udfs(spark, folders):
    trips_df = trips.as_trip_rows(
        trips.segment_trips(QueryInputs(spark, folders["sf0.001"]).points())
    )
    assert count_shuffles(trips_df) == 1
    assert "Python" not in get_physical_plan(
        trips_df
    ) and "metrics" not in get_physical_plan(trips_df)


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("points_in_polygon", 0),
        ("points_snap_to_roads", 0),
        ("trips_inside_polygon", 0),
        ("point_trip_roles", 1),
        ("journey_summary", 1),
        ("make_trips_despiked", 1),
        ("journeys_smooth", 1),
        ("zone_visits", 1),
        ("trips_by_zone", 1),
        ("trips_map_match", 1),
        ("trip_threshold_sweep", 2),
    ],
)
def test_query_shuffle_count(spark, folders, name, count):
    assert count_shuffles(get_all_queries()[name](spark, folders["sf0.001"])) == count


def test_point_gaps_query_uses_no_python_udfs(spark, folders):
    assert "Python" not in get_physical_plan(
        get_all_queries()["point_gaps"](spark, folders["sf0.001"])
    )


def test_globe_spanning_line_is_refined_only_in_occupied_cells(spark):
    index = CellIndex(
        create_literal_df(
            spark,
            [(9, 5, 5120, "zone")],
            "zoom int, cell_x int, cell_y int, entry string",
        )
    )
    line = {"x0": 179.99, "y0": 10.0, "x1": -179.99, "y1": 10.001}
    lines_df = create_literal_df(spark, [(line,)], f"line {SEGMENT_TYPE}")
    assert index.candidate_cells(lines_df).count() == 256
    assert [row.entries for row in index.along(lines_df).collect()] == [["zone"]]


def test_polygon_bounding_box_filter_is_pushed_down_to_scan(spark, folders, capsys):
    area = QueryInputs(spark, folders["sf0.001"]).polygon("study_area")
    get_all_queries()["points_in_polygon"](spark, folders["sf0.001"]).explain(
        "formatted"
    )
    assert (
        f"GreaterThanOrEqual(location.longitude,{area.west})" in capsys.readouterr().out
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, folders):
    plan = get_physical_plan(
        get_all_queries()["district_longest_trips"](spark, folders["sf0.001"])
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)
