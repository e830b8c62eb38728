"""Recovery tests for batch and streaming jobs that are interrupted and restarted."""

import os
from contextlib import contextmanager
from datetime import date
from itertools import product
from random import Random

import pytest

from tests.awkward import STUDY_AREA, ZONES, generate_journey_points
from tests.brute_force.data import (
    ReferenceDataset,
    parse_valid_points,
    group_by_key,
    build_trip_rows,
    format_utc_timestamp,
)
from tests.builders import (
    START_S,
    make_correction,
    make_gps_point,
    make_dataframe,
    write_file,
    write_dataset,
)
from tests.comparing import assert_same_rows
from tests.exact import assert_matches_reference
from tripwright.functions.polygon import Polygon
from tripwright.jobs.archive import TripArchive
from tripwright.jobs.backfill import backfill_by_day
from tripwright.jobs.concurrency import side_jobs
from tripwright.jobs.corrections import CorrectedTrips, PointStore
from tripwright.jobs.incremental import DailyTrips, TripStore
from tripwright.jobs.study import run_study
from tripwright.operators.points import normalize
from tripwright.queries.inputs import QueryInputs, with_numeric_distance
from tripwright.sources import folders as file_system
from tripwright.sources.csv_files import read_trip_files, stream_trip_files, write_csv
from tripwright.sources.feed import stream_feed
from tripwright.streaming.aggregates import CellSpeeds, LatestPositions, ZoneTraffic
from tripwright.streaming.ingest import PointIngest, TripFilter
from tripwright.streaming.revisions import LiveTrips, ReportingSessions, ZoneCrossings


@pytest.fixture
def stopped_at(tmp_path, monkeypatch):
    """Return a context manager that injects a failure just before or after a written folder is marked finished."""
    failure_points = {}
    mark_finished = file_system.mark_finished

    def mark_finished_with_failure(spark, folder):
        if failure_points.get(folder, True):
            mark_finished(spark, folder)
        if folder in failure_points:
            raise RuntimeError("stopped on purpose")

    @contextmanager
    def inject_failure(folder, after_commit=False):
        failure_points[f"{tmp_path}/{folder}"] = after_commit
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
        del failure_points[f"{tmp_path}/{folder}"]

    monkeypatch.setattr(file_system, "mark_finished", mark_finished_with_failure)
    return inject_failure


@pytest.fixture(scope="module")
def inputs(spark, folders):
    return QueryInputs(spark, folders["awkward"])


@pytest.fixture(scope="module")
def data(folders):
    return ReferenceDataset(folders["awkward"])


def test_backfill_reprocesses_only_incomplete_day(
    spark, inputs, data, tmp_path, stopped_at
):
    with stopped_at("dt=2023-11-06"):
        backfill_by_day(inputs.feed(), str(tmp_path))
    assert backfill_by_day(inputs.feed(), str(tmp_path)) == [date(2023, 11, 6)]
    output_df = read_trip_files(spark, str(tmp_path), partitions="dt date")
    assert_matches_reference(
        "trips_backfill_by_day", with_numeric_distance(output_df, "dt"), data
    )


def test_study_resumes_only_after_completed_stage(
    spark, inputs, data, tmp_path, stopped_at
):
    study_args = (spark, inputs.feed_path, str(tmp_path), STUDY_AREA, 100, ZONES[1][2])
    with stopped_at("long_trips"):
        run_study(*study_args)
    with pytest.raises(ValueError, match="has not finished"):
        run_study(*study_args, from_stage="meeting_trips")
    output_path = run_study(*study_args, from_stage="long_trips")
    assert_matches_reference(
        "study_trips_end_to_end",
        with_numeric_distance(read_trip_files(spark, output_path, header=False)),
        data,
    )


def test_daily_runs_are_resumable_and_idempotent(
    spark, inputs, data, tmp_path, stopped_at
):
    job = DailyTrips(spark, str(tmp_path))
    for folder in ("trips/changes/version=20231106", "ledger/version=20231106"):
        with stopped_at(folder):
            job.catch_up(inputs.feed())
    job.catch_up(inputs.feed())
    job.run_day(inputs.feed(), date(2023, 11, 6))
    assert_matches_reference("trips_daily_increment", job.ledger.read(), data)
    assert_matches_reference("make_trips", job.store.read(), data)
    with pytest.raises(ValueError, match="does not follow"):
        job.run_day(inputs.feed(), date(2023, 11, 1))


def test_refresh_resumes_after_points_are_merged(
    spark, inputs, data, tmp_path, stopped_at
):
    store = CorrectedTrips(spark, str(tmp_path))
    store.load(inputs.feed())
    with stopped_at("trips/changes/version=1"):
        store.refresh(1, inputs.corrections())
    assert_matches_reference("make_trips", store.trips.read(), data)
    assert_matches_reference(
        "trips_refresh_after_corrections", store.refresh(1, inputs.corrections()), data
    )


def test_late_arriving_stale_correction_is_ignored(spark, tmp_path):
    store = PointStore(spark, str(tmp_path))
    store.load(
        make_dataframe(
            spark,
            "gps_points",
            [make_gps_point("j", 0, 1.0, 1.0, point_id=point_id) for point_id in "abc"],
        )
    )
    newer = [
        make_correction(1, "delete", 20, "a"),
        make_correction(2, "upsert", 20, "b", make_gps_point("j", 0, 2.0, 1.0)),
    ]
    older = [
        make_correction(i, "upsert", 10, point_id, make_gps_point("j", 0, 3.0, 1.0))
        for i, point_id in enumerate("abc", 3)
    ]
    store.merge(1, make_dataframe(spark, "gps_corrections", newer))
    store.merge(
        2,
        make_dataframe(
            spark, "gps_corrections", [*older, make_correction(9, "hold", 30, "c")]
        ),
    )
    assert_same_rows(
        store.valid_points().select("data_point_id", "lat"), [("b", 2.0), ("c", 3.0)]
    )
    assert_same_rows(store.unknown_corrections.read().select("correction_id"), [(9,)])


def test_interrupted_upsert_leaves_archive_unchanged(
    spark, inputs, data, tmp_path, stopped_at
):
    archive = TripArchive(spark, str(tmp_path))
    archive.load(inputs.archive())
    with stopped_at("trips/changes/version=1"):
        archive.upsert(1, inputs.feed())
    assert (
        archive.table.read().where("source = 'archive'").count()
        == archive.table.read().count()
        == len(data.archived)
    )
    for version in (1, 2):
        archive.upsert(version, inputs.feed())
    assert_matches_reference("trip_archive_upsert", archive.table.read(), data)


STREAMS = {
    "stream_make_trips": lambda inputs, path: LiveTrips(inputs.spark, path),
    "stream_zone_crossings": lambda inputs, path: ZoneCrossings(
        inputs.spark, path, inputs.zone_index("toll")
    ),
    "stream_reporting_sessions": lambda inputs, path: ReportingSessions(
        inputs.spark, path
    ),
    "stream_points_ingest": lambda inputs, path: PointIngest(inputs.spark, path),
    "stream_zone_traffic": lambda inputs, path: ZoneTraffic(
        inputs.spark, path, inputs.zone_index()
    ),
    "stream_cell_speeds": lambda inputs, path: CellSpeeds(inputs.spark, path),
    "stream_journey_latest": lambda inputs, path: LatestPositions(inputs.spark, path),
    "stream_trip_filter": lambda inputs, path: TripFilter(
        inputs.spark, path, Polygon(STUDY_AREA)
    ),
}

# For each stream, the table write that fails in the second micro-batch and whether it commits before the failure.
FAILURE_POINTS = {
    "stream_make_trips": ("trips/changes", False),
    "stream_zone_crossings": ("history/spans", False),
    "stream_reporting_sessions": ("table/changes", True),
    "stream_points_ingest": ("points", True),
    "stream_zone_traffic": ("presence", True),
    "stream_cell_speeds": ("table/changes", False),
    "stream_journey_latest": ("table/changes", True),
    "stream_trip_filter": ("trips", True),
}


def test_streams_resume_without_data_loss_or_duplicates(
    spark, inputs, data, tmp_path, stopped_at
):
    write_csv(inputs.archive().repartition(3), f"{tmp_path}/trips")
    rows = sorted(
        map(vars, data.table("gps_points")), key=lambda row: (row["dt"], row["hr"])
    )
    for offset in range(0, len(rows), 600):
        batch_path = write_file(
            f"{tmp_path}/points/{offset}.parquet",
            "gps_points",
            rows[offset : offset + 600],
        )
        os.utime(batch_path, (offset, offset))

    def check_stream(name):
        read_stream, source_dir = (
            (stream_trip_files, "trips")
            if name == "stream_trip_filter"
            else (stream_feed, "points")
        )
        stream_df = read_stream(spark, f"{tmp_path}/{source_dir}", files_per_batch=1)
        job, (table, after_commit) = (
            STREAMS[name](inputs, f"{tmp_path}/{name}"),
            FAILURE_POINTS[name],
        )
        with stopped_at(f"{name}/{table}/version=1", after_commit):
            job.catch_up(stream_df)
        job.catch_up(stream_df)
        assert_matches_reference(name, job.result(), data)

    with side_jobs(spark, at_once=4) as submit:
        for name in STREAMS:
            submit(check_stream, name)


def test_late_point_recomputes_only_adjacent_trips(spark, tmp_path):
    def ingest_batch(version, rows):
        store.absorb(version, normalize(make_dataframe(spark, "gps_points", rows)))

    store = TripStore(spark, str(tmp_path))
    daily_points = [
        make_gps_point("j", day * 86400 + step, 50 + step / 1000, 10.0)
        for day in range(20)
        for step in range(4)
    ]
    late_points = [
        make_gps_point("j", -START_S, 0.0, 0.0),
        make_gps_point("j", 10 * 86400 + 4, 50.004, 10.0),
    ]
    ingest_batch(1, daily_points)
    ingest_batch(2, late_points)
    assert [df.count() for df in store.table.replaced_by(2)] == [3, 3]
    assert_same_rows(
        store.read(), build_trip_rows(parse_valid_points(daily_points + late_points))
    )


@contextmanager
def only_readable(folder, days):
    """Temporarily corrupt the Parquet files of all day partitions outside `days`, so reading them fails."""
    readable_partitions = {f"day={START_S // 86400 + day}" for day in days}
    backups = {
        path: path.read_bytes()
        for path in folder.glob("**/day=*/*.parquet")
        if path.parent.name not in readable_partitions
    }
    assert len(backups) > 10
    for path in backups:
        path.write_bytes(b"spoiled for the test")
    yield
    for path, content in backups.items():
        path.write_bytes(content)


def test_small_batch_prunes_unrelated_day_partitions(strained_spark, tmp_path):
    rng = Random(5)
    history = [
        row
        for day in range(20)
        for row in generate_journey_points(rng, "shuttle", 12, day * 86400 - 40_000)
    ]
    late_points = list(generate_journey_points(rng, "shuttle", 5, 10 * 86400 - 39_990))
    archived_trips = [
        (
            "LINESTRING (-1 -1, 1 1)",
            f"j{i}",
            format_utc_timestamp(START_S + day * 86400),
            "500",
        )
        for i, day in enumerate([*range(20), 10])
    ]
    folder = write_dataset(
        tmp_path / "data",
        gps_points=history + late_points,
        zones=ZONES,
        trip_archive=archived_trips,
    )
    batches = {
        "gps_points": (history, late_points),
        "trip_archive": (archived_trips[:20], archived_trips[10::10]),
    }

    def check_stream(name):
        job = STREAMS[name](QueryInputs(strained_spark, folder), f"{tmp_path}/{name}")
        table = "trip_archive" if name == "stream_trip_filter" else "gps_points"
        job.apply(make_dataframe(strained_spark, table, batches[table][0]), 0)
        with only_readable(tmp_path / name, days=range(8, 13)):
            job.apply(make_dataframe(strained_spark, table, batches[table][1]), 1)
        assert_matches_reference(name, job.result(), ReferenceDataset(folder))

    with side_jobs(strained_spark, at_once=4) as submit:
        for name in (
            "stream_make_trips",
            "stream_zone_crossings",
            "stream_reporting_sessions",
            "stream_trip_filter",
        ):
            submit(check_stream, name)


def test_multi_day_trips_and_sessions_continue_across_batches(spark, tmp_path):
    other_points = [
        make_gps_point(f"j{day}", day * 86400 + step, step / 1000, 10.0)
        for day in range(9)
        for step in range(2)
    ]
    parked_points = [
        make_gps_point("parked", -1, 1.0, 1.0),
        *(
            make_gps_point("parked", second, 1.001, 1.0)
            for second in range(0, 8 * 86400, 288)
        ),
    ]
    departure_points = [make_gps_point("parked", 8 * 86400, 1.002, 1.0)]
    folder = write_dataset(
        tmp_path / "data", gps_points=other_points + parked_points + departure_points
    )
    for name in ("stream_make_trips", "stream_reporting_sessions"):
        job = STREAMS[name](QueryInputs(spark, folder), f"{tmp_path}/{name}")
        for version, rows in enumerate(
            [other_points + parked_points, departure_points]
        ):
            job.apply(make_dataframe(spark, "gps_points", rows), version)
        assert_matches_reference(name, job.result(), ReferenceDataset(folder))


def test_live_trips_match_reference_after_each_out_of_order_batch(spark, tmp_path):
    def make_northbound_point(second, steps):
        return make_gps_point("j", second, 50 + steps / 1000, 10.0)

    batches = [
        [
            make_northbound_point(second, second // 100)
            for second in (
                0,
                100,
                200,
                600,
                700,
                800,
                2000,
                2100,
                2200,
                4000,
                4100,
                4200,
            )
        ],
        [make_northbound_point(400, 4), make_gps_point("j", 0, 91.0, 0.0)],
        [make_northbound_point(2150, 900)],
        [make_northbound_point(-100, -1), make_northbound_point(9000, 42)],
    ]
    job = LiveTrips(spark, f"{tmp_path}/job")
    ingested_rows = []
    for batch_id, rows in enumerate(batches):
        write_file(f"{tmp_path}/arrivals/{batch_id}.parquet", "gps_points", rows)
        ingested_rows += rows
        job.catch_up(stream_feed(spark, f"{tmp_path}/arrivals"))
        assert_same_rows(
            job.result(), build_trip_rows(parse_valid_points(ingested_rows))
        )
    assert_same_rows(job.quarantine.read().select("reason"), [("bad_position",)])


def test_streams_route_invalid_and_late_records_to_side_outputs(
    spark, inputs, tmp_path
):
    rows = [
        make_gps_point("j", 0, 0.001, 0.001),
        make_gps_point("late", 0, 0.001, 0.001, delay_s=3 * 3600),
        make_gps_point(None, 0, 0.0, 0.0),
    ]
    for name in ("first", "redelivered"):
        write_file(f"{tmp_path}/arrivals/{name}.parquet", "gps_points", rows)
    ingest_job = PointIngest(spark, f"{tmp_path}/ingest")
    traffic_job = ZoneTraffic(spark, f"{tmp_path}/traffic", inputs.zone_index())
    ingest_job.catch_up(stream_feed(spark, f"{tmp_path}/arrivals", files_per_batch=1))
    assert ingest_job.result().count() == 2
    assert {path.name for path in tmp_path.glob("ingest/points/*/day=*")} == {
        f"day={START_S // 86400}"
    }
    assert_same_rows(
        ingest_job.quarantine.read().select("reason"), [("no_journey",)] * 2
    )
    traffic_job.catch_up(stream_feed(spark, f"{tmp_path}/arrivals"))
    assert_same_rows(traffic_job.too_late.read().select("journey_id"), [("late",)] * 2)


def test_revised_stream_results_are_independent_of_arrival_order(spark, tmp_path):
    rng, rows = Random(4), []
    for journey, day in product(range(30), range(5)):
        rows += generate_journey_points(
            rng, f"j{journey}", 15, day * 86400 + rng.choice([0, 6500])
        )
    folder = write_dataset(tmp_path / "data", gps_points=rows, zones=ZONES)
    batches = group_by_key(
        rows, lambda _: rng.choices(range(4), weights=[30, 1, 6, 1])[0]
    )
    for batch_id, batch_rows in batches.items():
        os.utime(
            write_file(
                f"{tmp_path}/inbox/{batch_id}.parquet", "gps_points", batch_rows
            ),
            (batch_id, batch_id),
        )

    def check_stream(name):
        job = STREAMS[name](QueryInputs(spark, folder), f"{tmp_path}/{name}")
        job.catch_up(stream_feed(spark, f"{tmp_path}/inbox", files_per_batch=1))
        assert_matches_reference(name, job.result(), ReferenceDataset(folder))

    with side_jobs(spark, at_once=3) as submit:
        for name in (
            "stream_make_trips",
            "stream_zone_crossings",
            "stream_reporting_sessions",
        ):
            submit(check_stream, name)


def test_stream_limits_state_partitions_without_changing_session_config(
    spark, tmp_path
):
    write_file(
        f"{tmp_path}/inbox/a.parquet",
        "gps_points",
        [make_gps_point("j", 9, 1.0, 1.0), make_gps_point("j", 5, 2.0, 1.0)],
    )
    job = LatestPositions(spark, f"{tmp_path}/job", max_state_partitions=2)
    query = job.start(stream_feed(spark, f"{tmp_path}/inbox"), every="1 second")
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result().select("lat", "points"), [(1.0, 2)])
    assert sorted(
        path.name for path in tmp_path.glob("job/progress/state/0/[0-9]*")
    ) == ["0", "1"]
