"""Tests for how data is staged for the task that writes a single CSV file. All rows are synthetic."""

from tests.builders import make_gps_point, write_dataset
from tests.watching import watching
from tripwright.queries import trip_files

TRIPS = [
    ("LINESTRING (10 50, 10 50.002)", f"j{i}", "2023-10-05T07:08:09Z", "222")
    for i in range(30)
]


def assert_staged_and_not_shuffled(plans, files):
    nodes = [node for plan in plans for node in plan]
    assert (
        sum("InsertInto" in node.name and "zstd" in node.description for node in nodes)
        == files
    )
    assert not [
        node for node in nodes if "SinglePartition, REPARTITION" in node.description
    ]


def test_length_filter_stages_compressed_output_without_shuffle(spark, tmp_path):
    with watching(spark) as plans:
        trips_df = trip_files.filter_trips_by_length(
            spark, write_dataset(tmp_path, trip_archive=TRIPS)
        )
    assert sorted(trips_df.collect()) == sorted(TRIPS)
    assert_staged_and_not_shuffled(plans, files=1)


def test_all_single_file_requests_stage_output_without_shuffle(spark, tmp_path):
    area = "POLYGON ((9 49, 11 49, 11 51, 9 51, 9 49))"
    jobs = [("filter_distance", "100"), ("filter_bbox", area), ("filter_jouney", "j")]
    job_requests = [
        (request_id, "in", "out", *job) for request_id, job in enumerate(jobs)
    ]
    points = [make_gps_point("j", second, 1.0, 1.0) for second in range(5)]
    folder = write_dataset(
        tmp_path, trip_archive=TRIPS, gps_points=points, job_requests=job_requests
    )
    with watching(spark) as plans:
        results_df = trip_files.run_job_requests(spark, folder)
    assert sorted(results_df.collect()) == [
        (0, "done", 30),
        (1, "done", 30),
        (2, "done", 5),
    ]
    assert_staged_and_not_shuffled(plans, files=3)
