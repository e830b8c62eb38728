"""Tests for shuffle volume during point ingestion. All points are synthetic."""

from tests.brute_force.data import ReferenceDataset
from tests.builders import make_gps_point, make_dataframe, write_dataset
from tests.exact import assert_matches_reference
from tests.watching import count_join_output_rows, watching
from tripwright.streaming.ingest import PointIngest

HISTORY = [
    make_gps_point(f"j{journey}", second, 1.0, 1.0)
    for journey in range(40)
    for second in range(10)
]


def test_batch_is_shuffled_once_with_only_candidate_duplicates_from_history(
    spark, tmp_path
):
    batch = [
        make_gps_point("j0", 0, 1.0, 1.0, delay_s=7200),
        *(make_gps_point("new", second, 1.0, 1.0) for second in range(50)),
    ]
    ingest = PointIngest(spark, f"{tmp_path}/ingest")
    ingest.apply(make_dataframe(spark, "gps_points", HISTORY), 0)
    with watching(spark) as plans:
        ingest.apply(make_dataframe(spark, "gps_points", batch), 1)
    shuffles = [
        node.description for plan in plans for node in plan if node.name == "Exchange"
    ]
    assert sum("_bundle" not in shuffle for shuffle in shuffles) == 1
    # The join runs twice because range partitioning samples its input to compute bounds.
    assert count_join_output_rows(plans) <= 2 * 10
    assert_matches_reference(
        "stream_points_ingest",
        ingest.result(),
        ReferenceDataset(write_dataset(tmp_path, gps_points=HISTORY + batch)),
    )


def test_deduplicates_many_copies_of_new_and_stored_points(small_task_spark, tmp_path):
    batch = [
        make_gps_point(journey_id, 0, 1.0, 1.0, delay_s=hours * 3600)
        for journey_id in ("j0", "new")
        for hours in (3, 1, 2)
    ] * 60
    ingest = PointIngest(small_task_spark, f"{tmp_path}/ingest")
    for version, rows in enumerate([HISTORY, batch]):
        ingest.apply(make_dataframe(small_task_spark, "gps_points", rows), version)
    assert_matches_reference(
        "stream_points_ingest",
        ingest.result(),
        ReferenceDataset(write_dataset(tmp_path, gps_points=HISTORY + batch)),
    )
