"""Tests for the files written by batch jobs. IDs and malformed inputs are synthetic."""

import json
from random import Random
from types import SimpleNamespace

import pytest

from tests.bounds import CHECKS
from tests.brute_force.data import parse_valid_points
from tests.builders import make_gps_point, make_dataframe, timestamp_at, write_file
from tests.comparing import assert_same_rows
from tests.watching import count_column_scans, watching
from tripwright import cli
from tripwright.functions.polygon import Polygon, InvalidPolygonError
from tripwright.jobs import archive, journey_requests, requests, trip_files, zones
from tripwright.jobs.tiles import TileStore
from tripwright.jobs.trip_files import JobReport, RejectPolicy, InvalidRowsError
from tripwright.operators.archive import InvalidThresholdError
from tripwright.sources import csv_files
from tripwright.streaming.ingest import TripFilter

HEADER = "_1,_2,_3,_4"
NORTH_TRIP_CSV = (
    '"LINESTRING (10 50, 10 50.001, 10 50.002)",north,2023-11-05T23:00:05Z,222'
)
SOUTH_TRIP_CSV = '"LINESTRING (10 -50, 10 -50.0005)",south,2023-11-05T22:00:10Z,56'
NORTH_POLYGON = "POLYGON ((9 49, 11 49, 11 51, 9 51, 9 49))"
FILTERS = [
    (trip_files.filter_by_length, 100),
    (trip_files.filter_by_polygon, NORTH_POLYGON),
]

POINTS = [
    make_gps_point("south", 0, -50.0, 10.0),
    make_gps_point("south", 10, -50.0005, 10.0),
    make_gps_point("south", 20, None, 10.0),
    make_gps_point("north", 3585, 50.0, 10.0),
    make_gps_point("north", 3595, 50.001, 10.0, speed=None),
    make_gps_point("north", 3605, 50.002, 10.0, offset_h=-1),
]


def read_csv_files(directory):
    return [path.read_text().splitlines() for path in sorted(directory.glob("*.csv"))]


def read_csv_data_lines(directory):
    assert all(lines[0] == HEADER for lines in read_csv_files(directory))
    return sorted(line for lines in read_csv_files(directory) for line in lines[1:])


@pytest.fixture
def point_files(tmp_path):
    for hour in (22, 23):
        write_file(
            tmp_path / f"feed/hr={hour}/a.gz.parquet",
            "gps_points",
            [row for row in POINTS if row["hr"] == hour],
        )
    return f"{tmp_path}/feed/hr=*/*.gz.parquet"


@pytest.fixture
def trip_csv(tmp_path):
    (tmp_path / "trips").mkdir()
    (tmp_path / "trips/a.csv").write_text(
        f"{HEADER}\n{NORTH_TRIP_CSV}\nbroken,j,never,n/a\n"
    )
    (tmp_path / "trips/b.csv").write_text(
        f"{HEADER}\n{SOUTH_TRIP_CSV}\n{NORTH_TRIP_CSV}\n"
    )
    return f"{tmp_path}/trips/*.csv"


def test_trips_span_hourly_partitions_and_overwrite_existing_output(
    spark, point_files, tmp_path
):
    output_dir = tmp_path / "out"
    rejects_dir = f"{tmp_path}/rejects"
    assert trip_files.make_trips(
        spark, point_files, str(output_dir), rejects=RejectPolicy(rejects_dir)
    ) == JobReport(2, 1)
    assert read_csv_data_lines(output_dir) == [SOUTH_TRIP_CSV, NORTH_TRIP_CSV]
    assert_same_rows(
        spark.read.parquet(rejects_dir).select("dataPointId", "reason"),
        [("south@20", "no_position")],
    )

    assert trip_files.make_trips_in_polygon(
        spark, point_files, str(output_dir), NORTH_POLYGON
    ) == JobReport(1, 1)
    assert read_csv_data_lines(output_dir) == [NORTH_TRIP_CSV]


@pytest.mark.parametrize(
    ("session", "scans"),
    [("spark", 1), ("strained_spark", 2)],
    ids=["plain", "heavy journey"],
)
def test_make_trips_rescans_feed_only_for_skewed_journeys(
    request, tmp_path, session, scans
):
    spark = request.getfixturevalue(session)
    write_file(
        tmp_path / "feed/a.parquet",
        "gps_points",
        POINTS + [make_gps_point("long", s, s / 1e4, 1.0) for s in range(90)],
    )
    with watching(spark) as plans:
        assert trip_files.make_trips(
            spark, f"{tmp_path}/feed", f"{tmp_path}/out"
        ) == JobReport(3, 1)
    assert count_column_scans("capturedTimestamp", plans) == scans


def test_invalid_points_are_counted_when_output_is_empty(
    either_spark, point_files, tmp_path
):
    disjoint_polygon = "POLYGON ((0 0, 1 0, 1 1, 0 0))"
    assert trip_files.make_trips_in_polygon(
        either_spark, point_files, f"{tmp_path}/out", disjoint_polygon
    ) == JobReport(0, 1)


def test_length_filter_writes_single_file_with_header(spark, trip_csv, tmp_path):
    assert trip_files.filter_by_length(
        spark, trip_csv, f"{tmp_path}/out", "56"
    ) == JobReport(2, 1)
    assert read_csv_files(tmp_path / "out") == [
        [HEADER, NORTH_TRIP_CSV, NORTH_TRIP_CSV]
    ]
    assert trip_files.filter_by_length(
        spark, trip_csv, f"{tmp_path}/out", 222
    ) == JobReport(0, 1)
    assert read_csv_files(tmp_path / "out") == [[HEADER]]


def test_polygon_filter_writes_single_file_without_header(spark, trip_csv, tmp_path):
    report = trip_files.filter_by_polygon(
        spark,
        trip_csv,
        f"{tmp_path}/out",
        NORTH_POLYGON,
        rejects=RejectPolicy(f"{tmp_path}/bad"),
    )
    assert report == JobReport(2, 1)
    assert read_csv_files(tmp_path / "out") == [[NORTH_TRIP_CSV, NORTH_TRIP_CSV]]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bad"), [("broken", "j", "never", "n/a")]
    )


@pytest.mark.parametrize(
    "layout",
    [
        '{}\n{}\n"LINESTRING (1 1, 2\n{}\n{}\n',
        "{}\n{}\n{}\r\n{}\r\n",
        "{}\r\n{}\r\n{}\n{}",
    ],
    ids=["cut-off line", "LF then CRLF", "CRLF then LF"],
)
def test_preserves_valid_rows_in_malformed_csv(spark, tmp_path, layout):
    (tmp_path / "in").mkdir()
    text = layout.format(
        HEADER, *(NORTH_TRIP_CSV.replace("north", journey_id) for journey_id in "abc")
    )
    (tmp_path / "in/trips.csv").write_bytes(text.encode())
    for job, parameter in FILTERS:
        assert job(spark, f"{tmp_path}/in", f"{tmp_path}/out", parameter) == JobReport(
            3, layout.count("LINESTRING")
        )

    stream = TripFilter(spark, f"{tmp_path}/stream", Polygon(NORTH_POLYGON))
    stream.catch_up(csv_files.stream_trip_files(spark, f"{tmp_path}/in"))
    for trips_df in (
        stream.result(),
        archive.parse_trip_files(spark, f"{tmp_path}/in", f"{tmp_path}/quarantine"),
    ):
        assert_same_rows(
            trips_df.select("journey_id", "distance"),
            [(journey_id, "222") for journey_id in "abc"],
        )


def test_export_writes_single_file_sorted_by_timestamp_string_or_instant(
    spark, point_files, tmp_path
):
    assert trip_files.export_journey(
        spark, point_files, f"{tmp_path}/out", "north"
    ) == JobReport(2, 1)
    later_instant = "2023-11-05T22:00:05.250-0100,north,50.002,10.0,30.0"
    earlier_instant = "2023-11-05T22:59:45.250+0000,north,50.0,10.0,30.0"
    assert read_csv_files(tmp_path / "out") == [
        ["_1,_2,_3,_4,_5", later_instant, earlier_instant]
    ]

    trip_files.export_journey(
        spark, point_files, f"{tmp_path}/out", "north", by_instant=True
    )
    assert read_csv_files(tmp_path / "out") == [
        ["_1,_2,_3,_4,_5", earlier_instant, later_instant]
    ]


def test_strict_jobs_fail_before_writing_output(spark, point_files, trip_csv, tmp_path):
    cases = [
        (trip_files.make_trips, point_files),
        (trip_files.export_journey, point_files, "north"),
        (trip_files.filter_by_length, trip_csv, 100),
    ]
    for job, source, *parameters in cases:
        with pytest.raises(InvalidRowsError, match="1 input rows"):
            job(
                spark,
                source,
                f"{tmp_path}/out",
                *parameters,
                rejects=RejectPolicy(strict=True),
            )
    assert not (tmp_path / "out").exists()


def test_skewed_journey_is_exported_as_single_sorted_file(strained_spark, tmp_path):
    rows = [make_gps_point("long", second, 1.0, 1.0) for second in range(450, 0, -1)]
    rows += [make_gps_point("Short", 0, 1.0, 1.0), make_gps_point("short", 0, 1.0, 1.0)]
    feed_df = make_dataframe(strained_spark, "gps_points", rows)
    request_rows = [
        (request_id, journey_id, "export", timestamp_at(0))
        for request_id, journey_id in enumerate(["long", "short", "Short", "short"])
    ]
    trip_files.write_journey(feed_df, "long", f"{tmp_path}/one")
    journey_requests.export_requested(
        feed_df,
        make_dataframe(strained_spark, "journey_requests", request_rows),
        f"{tmp_path}/all",
    )

    for directory in (tmp_path / "one", tmp_path / "all/journey=long"):
        ((_, *lines),) = read_csv_files(directory)
        assert len(lines) == 450 and lines == sorted(lines)
    other_exports = [
        read_csv_files(directory)
        for directory in tmp_path.glob("all/journey=*")
        if directory.name != "journey=long"
    ]
    assert [[len(lines) for lines in files] for files in other_exports] == [[2], [2]]


@pytest.mark.parametrize(("job", "parameter"), FILTERS)
def test_single_file_option_controls_output_file_count(
    strained_spark, tmp_path, job, parameter
):
    for i in range(4):
        (tmp_path / f"{i}.csv").write_text("\n".join([HEADER] + [NORTH_TRIP_CSV] * 200))
    for single_file in (True, False):
        report = job(
            strained_spark,
            f"{tmp_path}/*.csv",
            f"{tmp_path}/out",
            parameter,
            single_file=single_file,
        )
        assert report == JobReport(800, 0)
        assert (len(read_csv_files(tmp_path / "out")) == 1) == single_file


def test_parameters_are_validated_before_reading_input():
    with pytest.raises(InvalidPolygonError, match="not closed"):
        trip_files.make_trips_in_polygon(
            None, "in", "out", "POLYGON ((0 0, 1 0, 1 1, 0 1))"
        )
    with pytest.raises(InvalidPolygonError):
        trip_files.filter_by_polygon(None, "in", "out", None)
    with pytest.raises(InvalidThresholdError):
        trip_files.filter_by_length(None, "in", "out", "4 km")


@pytest.mark.parametrize("pattern", ["trips", "trips/*.csv", "tri*/a.csv"])
def test_job_rejects_output_path_containing_input(spark, trip_csv, tmp_path, pattern):
    with pytest.raises(ValueError, match="holds the input"):
        trip_files.filter_by_length(
            spark, f"{tmp_path}/{pattern}", f"{tmp_path}/trips/", 100
        )
    assert len(read_csv_files(tmp_path / "trips")) == 2


@pytest.mark.parametrize(
    ("arguments", "status", "exit_code"),
    [
        (["-t", " FILTER_DISTANCE ", "-p", "-5"], "done", 0),
        (["-t", "filter_distance", "-p", "1.5"], "failed", 1),
        (["-t", "filter_distance", "-p", "1", "--strict"], "failed", 1),
        (["-t", "no_such_job"], "ignored", 0),
        ([], "rejected", 2),
    ],
)
def test_cli_reports_status_and_exit_code(
    spark, trip_csv, tmp_path, capsys, monkeypatch, arguments, status, exit_code
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert (
        cli.main(["-i", trip_csv, "--output", f"{tmp_path}/out", *arguments])
        == exit_code
    )
    assert json.loads(capsys.readouterr().out)["status"] == status
    assert (tmp_path / "out").exists() == (status == "done")


def test_queued_requests_write_only_under_output_root(
    spark, point_files, trip_csv, tmp_path
):
    request_rows = [
        (1, "in", str(tmp_path), "make_trips", None),
        (2, "in", "../..", "filter_distance", "60"),
        (3, "in", "x", "?", None),
    ]
    results = requests.run_queue(
        make_dataframe(spark, "job_requests", request_rows),
        point_files,
        trip_csv,
        f"{tmp_path}/runs",
    )
    assert_same_rows(results, [(1, "done", 2), (2, "done", 2), (3, "ignored", None)])
    assert sorted(path.name for path in (tmp_path / "runs").iterdir()) == [
        "run_id=1",
        "run_id=2",
    ]
    assert read_csv_data_lines(tmp_path / "runs/run_id=1") == [
        SOUTH_TRIP_CSV,
        NORTH_TRIP_CSV,
    ]


def test_failed_job_does_not_affect_other_queued_jobs(spark, trip_csv, tmp_path):
    request_rows = [
        (1, "in", "out", "make_trips", None),
        (2, "in", "out", "filter_distance", "60"),
    ]
    requests_df = make_dataframe(spark, "job_requests", request_rows)
    results = requests.run_queue(
        requests_df, f"{tmp_path}/missing", trip_csv, f"{tmp_path}/runs"
    )
    assert_same_rows(results, [(1, "failed", None), (2, "done", 2)])


def test_write_trips_per_zone_removes_stale_partitions(spark, tmp_path):
    feed_df = make_dataframe(spark, "gps_points", POINTS)
    for zone_code in ("old", "new"):
        zones_df = make_dataframe(
            spark,
            "zones",
            [(zone_code, None, NORTH_POLYGON), ("draft", None, "POLYGON EMPTY")],
        )
        zones.write_trips_per_zone(feed_df, zones_df, str(tmp_path))
    assert [path.name for path in tmp_path.glob("trips/zone=*")] == ["zone=new"]
    assert read_csv_data_lines(tmp_path / "trips/zone=new") == [NORTH_TRIP_CSV]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/unreadable_zones"),
        [("draft", None, "POLYGON EMPTY")],
    )


def test_erasure_leaves_other_rows_unchanged(either_spark, tmp_path):
    feed_df = make_dataframe(
        either_spark,
        "gps_points",
        [
            *POINTS,
            make_gps_point(None, 0, 0.0, 0.0),
            make_gps_point("South", 0, 0.0, 0.0),
        ],
    )
    trips_df = make_dataframe(
        either_spark,
        "trip_archive",
        [("x", "south", None, "1"), ("y", None, None, "2")],
    )
    requests_df = make_dataframe(
        either_spark,
        "journey_requests",
        [(1, "south", "erase", timestamp_at(0)), (2, None, "erase", timestamp_at(0))],
    )
    report = journey_requests.erase_requested(
        requests_df,
        feed_df,
        make_dataframe(either_spark, "gps_corrections", []),
        trips_df,
        str(tmp_path),
    )
    assert_same_rows(report, [("south", 1, 3, 0, 1)])
    assert_same_rows(
        either_spark.read.parquet(f"{tmp_path}/points"), feed_df.collect()[3:]
    )
    assert_same_rows(
        either_spark.read.parquet(f"{tmp_path}/trips"), [("y", None, None, "2")]
    )


def test_archive_jobs_write_results_and_rejected_rows(spark, trip_csv, tmp_path):
    assert (
        archive.parse_trip_files(spark, trip_csv, f"{tmp_path}/quarantine").count() == 3
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [("broken", "j", "never", "n/a", "wkt")],
    )

    raw_df = csv_files.read_trip_files(spark, trip_csv)
    for _ in range(2):
        compacted_df = archive.compact(
            raw_df, f"{tmp_path}/table", f"{tmp_path}/rejects"
        )
    assert_same_rows(
        compacted_df.select("journey_id", "copies"), [("north", 2), ("south", 1)]
    )
    assert (tmp_path / "table/end_date=2023-11-05").is_dir()

    archive.write_simplified(raw_df, f"{tmp_path}/simple")
    assert read_csv_data_lines(tmp_path / "simple") == [
        SOUTH_TRIP_CSV,
        NORTH_TRIP_CSV.replace(" 10 50.001,", ""),
    ]


def test_tiles_are_balanced_with_skewed_coordinates(spark, tmp_path):
    random = Random(3)
    rows = [
        make_gps_point(
            "j", 0, *(random.choice([1.0, random.uniform(0, 2)]) for _ in "xy")
        )
        for _ in range(30_000)
    ]
    store = TileStore(spark, str(tmp_path))
    store.write(make_dataframe(spark, "gps_points", rows))
    CHECKS["points_tile_store"](
        store.catalogue().collect(), SimpleNamespace(points=parse_valid_points(rows))
    )


def test_tile_store_overwrites_all_tiles_and_prunes_by_polygon(spark, tmp_path):
    store = TileStore(spark, str(tmp_path))
    feed_df = make_dataframe(spark, "gps_points", POINTS)
    store.write(
        make_dataframe(
            spark,
            "gps_points",
            [make_gps_point("earlier", 0, float(lat), 0.0) for lat in range(9)],
        )
    )
    assert store.write(feed_df) == JobReport(5, 1)
    assert_same_rows(store.read(), feed_df.where("location.latitude IS NOT NULL"))

    for path in tmp_path.glob("tiles/tile_no=[12]/*.parquet"):
        path.write_bytes(b"spoiled for the test")
    assert_same_rows(
        store.read(Polygon(NORTH_POLYGON)), feed_df.where("journeyId = 'north'")
    )
