"""Validate each query against its expected schema, brute-force reference or error bounds, and SQL equivalent, if any."""

from concurrent.futures import ThreadPoolExecutor
from configparser import ConfigParser
from functools import cache
from itertools import product
from pathlib import Path

import duckdb
import pytest

from tests.bounds import CHECKS
from tests.brute_force.data import ReferenceDataset
from tests.comparing import assert_same_rows
from tests.exact import EXACT_QUERIES, assert_matches_reference
from tripwright.queries import plain_sql
from tripwright.queries.catalog import get_all_queries

QUERIES = get_all_queries()

SQL_STATEMENTS = {
    "make_trips": plain_sql.TRIPS,
    "make_trips_in_polygon": plain_sql.TRIPS_IN_STUDY_AREA,
    "make_trips_per_zone": plain_sql.TRIPS_PER_ZONE,
    "trips_backfill_by_day": plain_sql.TRIPS_PER_DAY,
    "filter_trips_by_length": plain_sql.LONG_TRIP_ROWS,
    "export_journey": plain_sql.SHUTTLE_EXPORT,
    "export_requested_journeys": plain_sql.REQUESTED_EXPORTS,
    "points_normalize": plain_sql.VALID_POINTS,
    "points_quarantine": plain_sql.REJECTED_POINTS,
    "points_in_polygon": plain_sql.POINTS_IN_STUDY_AREA,
    "points_by_zone": plain_sql.POINT_COUNTS_PER_ZONE,
    "points_deduplicate": plain_sql.CURRENT_POINTS,
    "points_apply_corrections": plain_sql.CORRECTED_POINTS,
    "point_trip_roles": plain_sql.POINT_ROLES,
    "trips_parse": plain_sql.TRIP_EXTENTS,
    "trips_length_audit": plain_sql.LENGTH_MISMATCHES,
    "trip_archive_compact": plain_sql.COMPACTED_TRIPS,
    "trip_archive_upsert": plain_sql.UPSERTED_ARCHIVE,
    "stream_make_trips": plain_sql.TRIPS,
    "stream_points_ingest": plain_sql.FIRST_DELIVERIES,
    "stream_reporting_sessions": plain_sql.REPORTING_SESSIONS,
}

# These queries have tighter accuracy bounds on larger datasets.
ML_QUERIES = [
    "trip_duration_model",
    "trip_destination_model",
    "region_demand_forecast",
    "expected_speed_model",
    "road_limit_model",
]

COLUMNS = ConfigParser()
COLUMNS.read(Path(__file__).with_name("columns.ini"))

load_reference_dataset = cache(ReferenceDataset)


@pytest.fixture(scope="module")
def results(request, spark, strained_spark, folders):
    """Run the selected cases concurrently, since query planning dominates Spark's runtime at this data size."""

    def run_query(name, folder):
        df = QUERIES[name](
            strained_spark if folder == "awkward" else spark, folders[folder]
        )
        assert df.dtypes == [
            tuple(column.split()) for column in COLUMNS["columns"][name].split(",")
        ]
        return df.collect()

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_params = [
        item.callspec.params for item in module_items if "results" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (params["name"], params["folder"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_every_query_has_a_check():
    assert sorted(QUERIES) == sorted([*EXACT_QUERIES, *CHECKS])


@pytest.mark.parametrize(
    ("folder", "name"),
    [
        *product(["sf0.01", "awkward", "empty", "odd"], QUERIES),
        *product(["sf0.1"], ML_QUERIES),
    ],
)
def test_query_matches_brute_force_reference(results, folders, name, folder):
    if folder == "odd" and not Path(folders[folder]).is_dir():
        pytest.skip("there is no folder with nulls and repeated rows")
    rows = results[name, folder].result()
    reference_data = load_reference_dataset(folders[folder])
    if name in CHECKS:
        CHECKS[name](rows, reference_data)
    else:
        assert_matches_reference(name, rows, reference_data)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("folder", ["sf0.01", "awkward"])
def test_query_matches_sql_reference(results, folders, name, folder):
    with duckdb.connect() as connection:
        for path in Path(folders[folder]).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(SQL_STATEMENTS[name])
        rows = results[name, folder].result()
        assert list(rows[0].asDict()) == expected.columns
        assert_same_rows(rows, expected.fetchall())
