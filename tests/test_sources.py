"""Tests for CSV files, versioned tables and scratch storage. The edge-case strings are synthetic."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.builders import make_dataframe
from tests.comparing import assert_same_rows
from tripwright import settings
from tripwright.functions.expressions import create_literal_df
from tripwright.sources import csv_files, scratch
from tripwright.sources.versioned import KeyedTable

SCHEMA = "key string, value int"


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, header):
    texts = [
        None,
        "",
        *(
            "".join(chars)
            for length in (1, 2, 3)
            for chars in product('a ,"\\\n\r\t#é', repeat=length)
        ),
    ]
    texts += [
        "\0",
        "\0a",
        "a\0b",
        "\x1a",
        "\x85",
        "\u2028",
        "null",
        "\\N",
        "\\n",
        "␛",
        "␛n",
        "␛e\n",
        "␛\r␛␛r",
    ]
    rows = [
        row
        for text in texts
        for row in ((text, "a", text, None), ("", text, "b", text))
    ]
    csv_files.write_csv(
        make_dataframe(spark, "trip_archive", rows).repartition(5),
        str(tmp_path),
        header,
    )
    assert_same_rows(csv_files.read_trip_files(spark, str(tmp_path), header), rows)


@pytest.mark.parametrize("odd_text", ['say "hi", \\', 'a\\"\nb', "a\rb"])
def test_large_csv_with_special_characters_is_splittable(spark, tmp_path, odd_text):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    rows = [("LINESTRING (0 0, 1 1)", f"j{i}", "", None) for i in range(300)] + [
        (odd_text,) * 4
    ]
    csv_files.write_csv(
        make_dataframe(session, "trip_archive", rows).repartition(1), str(tmp_path)
    )
    trips_df = csv_files.read_trip_files(session, str(tmp_path))
    assert_same_rows(trips_df, rows)
    assert trips_df.select(spark_partition_id()).distinct().count() > 1


def test_reads_trip_files_from_external_writers(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'_1,_2,_3,_4\r\n"LINESTRING (0 0, 1 1)",j,2023-10-05T07:08:09Z,157\r\n'
    )
    (tmp_path / "b.csv").write_text("_1,_2,_3,_4\n")
    (tmp_path / "c.csv").write_text('_1,_2,_3,_4\n,"",,7\n')
    expected = [
        ("LINESTRING (0 0, 1 1)", "j", "2023-10-05T07:08:09Z", "157"),
        (None, "", None, "7"),
    ]
    assert_same_rows(csv_files.read_trip_files(spark, f"{tmp_path}/*.csv"), expected)


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    keyed_table.load(
        create_literal_df(spark, [("a", 1), ("a", 1), ("b", 2), ("c", 3)], SCHEMA)
    )
    return keyed_table


def test_new_version_replaces_all_rows_with_matching_keys(spark, table):
    table.replace(
        1,
        create_literal_df(spark, [("a", 5), ("d", 6)], SCHEMA),
        cleared=create_literal_df(spark, [("b", 0)], SCHEMA),
    )
    table.replace(2, create_literal_df(spark, [("d", 7), ("d", 8)], SCHEMA))
    assert_same_rows(table.read(), [("a", 5), ("c", 3), ("d", 7), ("d", 8)])
    assert_same_rows(table.read(up_to=1), [("a", 5), ("c", 3), ("d", 6)])
    assert_same_rows(table.replaced_by(1)[0], [("a", 1), ("a", 1), ("b", 2)])


def test_uncommitted_version_is_invisible_and_overwritten_on_retry(
    spark, table, tmp_path
):
    create_literal_df(
        spark, [("a", 9, False)], f"{SCHEMA}, cleared boolean"
    ).write.parquet(f"{tmp_path}/changes/version=1")
    assert_same_rows(table.read().where("key = 'a'"), [("a", 1), ("a", 1)])
    for value in (4, 5):
        table.replace(1, create_literal_df(spark, [("b", value)], SCHEMA))
    assert_same_rows(table.read(), [("a", 1), ("a", 1), ("b", 4), ("c", 3)])


def test_rejects_out_of_order_versions(spark, table):
    table.replace(5, create_literal_df(spark, [("a", 5)], SCHEMA))
    with pytest.raises(ValueError, match="does not follow"):
        table.replace(4, create_literal_df(spark, [("a", 4)], SCHEMA))


def test_read_skips_versions_older_than_snapshot(spark, table, tmp_path):
    session = spark.newSession()
    session.conf.set(settings.CHANGES_PER_SNAPSHOT_KEY, "2")
    writer = KeyedTable(session, str(tmp_path), SCHEMA, ["key"])
    for version, key in enumerate("abd", 1):
        writer.replace(
            version, create_literal_df(session, [(key, 10 * version)], SCHEMA)
        )
    assert_same_rows(table.read(), [("a", 10), ("b", 20), ("c", 3), ("d", 30)])
    assert not any(
        "version=0" in path or "version=1" in path for path in table.read().inputFiles()
    )


def test_snapshot_rewrites_only_changed_day_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(settings.CHANGES_PER_SNAPSHOT_KEY, "1")
    table = KeyedTable(session, str(tmp_path), SCHEMA, ["key"], day=F.ascii("key"))
    table.load(create_literal_df(session, [("a", 1), ("b", 2), ("c", 3)], SCHEMA))
    table.replace(
        1,
        create_literal_df(session, [("a", 5)], SCHEMA),
        cleared=create_literal_df(session, [("b", 0)], SCHEMA),
    )
    assert sorted(path.name for path in tmp_path.glob("snapshots/version=1/day=*")) == [
        "day=97",
        "day=98",
    ]
    assert_same_rows(table.read(), [("a", 5), ("c", 3)])
    assert_same_rows(table.read(days=[98, 99]), [("c", 3)])


def test_table_read_writes_no_scratch_files(spark, table):
    table.replace(1, create_literal_df(spark, [("a", 5)], SCHEMA))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    assert table.read().count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope(spark):
        assert all(
            str(checkpoint_dir) in path
            for path in scratch.materialize(spark.range(3)).inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=cluster_context, conf={}), "table"
        )
