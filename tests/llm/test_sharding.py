"""Tests for shard assignment using a weighted hash tree."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tests.llm.corpora import assert_passed_through, documents, make_edge_case_documents
from tripwright.llm.sharding import (
    ShardLocation,
    ShardTree,
    assign_shards,
    write_shards,
)

NUM_KEYS = 40_000


def count_shard_assignments(spark, *trees):
    """Count the keys assigned to each combination of shard locations across the trees."""
    location_cols = [
        tree.locate(col("id")).alias(f"tree{i}") for i, tree in enumerate(trees)
    ]
    return {
        tuple(row[:-1]): row[-1]
        for row in spark.range(NUM_KEYS).groupBy(*location_cols).count().collect()
    }


@pytest.mark.parametrize("shards", [15, 40, 63])
def test_adding_shard_keeps_balance_and_moves_keys_only_to_new_shard(spark, shards):
    assignment_counts = count_shard_assignments(
        spark, ShardTree.regular(shards), ShardTree.regular(shards + 1)
    )
    assert all(new == old or new.shard == shards for old, new in assignment_counts)
    sizes = Counter(new.shard for _, new in Counter(assignment_counts).elements())
    assert sorted(sizes) == list(range(shards + 1))
    assert all(
        size == pytest.approx(NUM_KEYS / (shards + 1), rel=0.18)
        for size in sizes.values()
    )


def test_increasing_shard_weight_moves_keys_only_into_its_ancestor_subtrees(spark):
    uniform_tree = ShardTree.regular(12, regions=3, racks=2, bays=2)
    target = uniform_tree.places[0]
    assignment_counts = count_shard_assignments(
        spark,
        uniform_tree,
        ShardTree((replace(target, weight=4), *uniform_tree.places[1:])),
    )
    for old, new in assignment_counts:
        level = next(
            (
                level
                for level in ("region", "rack", "shard")
                if old[level] != new[level]
            ),
            None,
        )
        assert (
            level is None
            or new[level] == getattr(target, level)
            and new.region == target.region
        )
    assert sum(
        count for (_, new), count in assignment_counts.items() if new.shard == 0
    ) == pytest.approx(NUM_KEYS * 4 / 15, rel=0.05)


def test_slots_are_contiguous_and_independent_of_row_order(spark, strained_spark):
    rows = (
        make_edge_case_documents()
        + [(doc_id, "same") for doc_id in range(300)]
        + [(7, f"text {n}") for n in range(150)]
    )
    tree = ShardTree.regular(5)
    sharded_rows = assign_shards(documents(spark, rows), tree).collect()
    assert_same_rows([(row.doc_id, row.text) for row in sharded_rows], rows)
    sizes = Counter(row.shard for row in sharded_rows)
    assert sorted((row.shard, row.slot) for row in sharded_rows) == [
        (s, slot) for s in range(5) for slot in range(sizes[s])
    ]
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == len(
        {doc_id for doc_id, _ in rows}
    )
    assert_passed_through(sharded_rows[0], "region", "rack", "shard", "slot")
    assert_same_rows(
        assign_shards(documents(strained_spark, rows[::-1]), tree), sharded_rows
    )


def test_sharding_uses_no_python_udfs(spark):
    sharded_df = assign_shards(
        spark.range(9).select(col("id").alias("doc_id")), ShardTree.regular(40)
    )
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()


def test_write_shards_partitions_by_region_rack_and_shard(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(60)]
    write_shards(
        documents(spark, rows),
        ShardTree.regular(3, regions=2, racks=2, bays=1),
        f"{tmp_path}/out",
    )
    partition_dirs = sorted(
        str(path.relative_to(tmp_path / "out"))
        for path in tmp_path.glob("out/*/*/shard=*")
    )
    assert partition_dirs == [
        f"region=region{n % 2}/rack=rack{n // 2}/shard={n}" for n in (0, 2, 1)
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "text"), rows
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), ShardTree.regular(40)).collect() == []


@pytest.mark.parametrize(
    "places",
    [
        [("a", None, 1)],
        [("a", 0, 1), ("b", 0, 1)],
        [("a", 0, 1), ("a", 1, 1)],
        [("a", 0, 0)],
    ],
    ids=["no shard", "shard twice", "place twice", "no weight"],
)
def test_rejects_invalid_tree(places):
    with pytest.raises(ValueError):
        ShardTree(
            tuple(ShardLocation("north", "rack", *location) for location in places)
        )
