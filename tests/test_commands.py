"""Tests for the scheduled job and single-query CLIs."""

import pytest

from tests.awkward import STUDY_AREA, ZONES
from tests.builders import make_correction, make_gps_point, timestamp_at, write_file
from tripwright.jobs import __main__ as job_command
from tripwright.jobs.concurrency import side_jobs
from tripwright.queries import __main__ as query_command

# Maps each job to its CLI options and a glob for a file expected in its output directory.
COMMAND_CASES = {
    "backfill": ("feed output", "dt=2023-11-05/*.csv"),
    "daily": ("feed store", "ledger/version=20231105/_FINISHED"),
    "live_trips": ("feed store", "trips/changes/version=0/_FINISHED"),
    "ingest": ("feed store", "points/version=0/day=19666/*.parquet"),
    "correct": ("feed corrections store version", "trip_changes/version=3/_FINISHED"),
    "upsert": ("trips feed store version", "trips/changes/version=3/_FINISHED"),
    "compact": ("trips output", "trips/end_date=2023-10-05/*.parquet"),
    "tiles": ("feed output", "tiles/tile_no=2/*.parquet"),
    "per_zone": ("feed zones output", "trips/zone=study_area/*.csv"),
    "study": ("feed output area metres corridor", "meeting_trips/*.csv"),
    "export": ("feed requests output", "journey=j/*.csv"),
    "erase": ("feed corrections trips requests output", "report/*.parquet"),
}


def test_every_scheduled_job_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(job_command, "build_session", lambda: spark)
    write_file(
        tmp_path / "feed/a.parquet",
        "gps_points",
        [make_gps_point("j", 0, 0.001, 0.001), make_gps_point("j", 5, 0.002, 0.001)],
    )
    (tmp_path / "trips.csv").write_text(
        '_1,_2,_3,_4\n"LINESTRING (0 0, 0 1)",j,2023-10-05T07:08:09Z,111202\n'
    )
    request_rows = [
        (request_id, "j", kind, timestamp_at(0))
        for request_id, kind in enumerate(["export", "erase"])
    ]
    option_values = {
        "feed": tmp_path / "feed",
        "trips": tmp_path / "trips.csv",
        "zones": write_file(tmp_path / "zones.parquet", "zones", ZONES[:1]),
        "requests": write_file(
            tmp_path / "requests.parquet", "journey_requests", request_rows
        ),
        "corrections": write_file(
            tmp_path / "changes.parquet",
            "gps_corrections",
            [make_correction(1, "delete", 9, "j@5")],
        ),
        "version": 3,
        "metres": 100,
        "area": STUDY_AREA,
        "corridor": STUDY_AREA,
    }

    assert list(COMMAND_CASES) == [job.__name__ for job in job_command.JOBS]
    with side_jobs(spark, at_once=6) as submit:
        for name, (options, _) in COMMAND_CASES.items():
            submit(
                job_command.main,
                [
                    name,
                    *(
                        f"--{key}={option_values.get(key, tmp_path / name)}"
                        for key in options.split()
                    ),
                ],
            )
    for name, (_, output_glob) in COMMAND_CASES.items():
        assert list((tmp_path / name).glob(output_glob)), name


def test_scheduled_job_rejects_output_path_containing_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(job_command, "build_session", lambda: spark)
    with pytest.raises(ValueError, match="holds the input"):
        job_command.main(
            ["compact", f"--trips={tmp_path}/trips/*.csv", f"--output={tmp_path}"]
        )


def test_query_output_is_readable_after_scratch_table_cleanup(
    spark, folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(query_command, "build_session", lambda: spark)
    query_command.main(
        [
            "trip_length_percentiles",
            folders["sf0.001"],
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").where("end_day = 'all'").count() == 1
    )
