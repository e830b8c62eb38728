"""Tests for the number of stored point scans per incremental batch. All points are synthetic."""

from tests.brute_force.data import parse_valid_points, build_trip_rows
from tests.builders import make_gps_point, make_dataframe
from tests.comparing import assert_same_rows
from tests.watching import watching
from tripwright.jobs.incremental import TripStore
from tripwright.operators.points import normalize


def test_incremental_batch_scans_stored_points_once(spark, tmp_path):
    rows = [
        make_gps_point("j", second, 50 + second / 1000, 10.0) for second in range(20)
    ]
    store = TripStore(spark, str(tmp_path))
    store.absorb(1, normalize(make_dataframe(spark, "gps_points", rows[::2])))
    with watching(spark) as plans:
        store.absorb(2, normalize(make_dataframe(spark, "gps_points", rows[1::2])))
    scans = [
        node.description
        for plan in plans
        for node in plan
        if node.name.startswith("Scan")
    ]
    assert sum("data_point_id#" in scan and "version#" in scan for scan in scans) == 1
    assert_same_rows(store.read(), build_trip_rows(parse_valid_points(rows)))
