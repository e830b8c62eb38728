import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get_json_object,
    lit,
    lpad,
    timestamp_diff,
    to_timestamp_ntz,
)

from tests.brute_force import data as brute_force
from tests.builders import START_S, make_gps_point, make_dataframe
from tests.comparing import assert_same_rows
from tripwright.operators import points, trips
from tripwright.operators.trips import GapLimits

# (lat, lon) positions spaced 111 m apart along a meridian, plus one 11 km away.
A, B, C, D, E, FAR = (
    (lat, -121.9) for lat in (37.3, 37.301, 37.302, 37.303, 37.304, 37.4)
)

# Each case pairs a journey, as {second: position}, with its expected trips, as (vertex count, end second, distance in metres).
CASES = {
    "a step extends the line": ({0: A, 10: B}, [(2, 10, 111)]),
    "just under the time limit": ({0: A, 299: B}, [(2, 299, 111)]),
    "the time limit is strict": ({0: A, 300: B}, []),
    "the breaking point is dropped": (
        {0: A, 10: B, 400: C, 410: D, 420: E},
        [(2, 10, 111), (2, 420, 111)],
    ),
    "the point after a dropped one starts a line": (
        {0: A, 10: FAR, 20: A, 30: B},
        [(2, 30, 111)],
    ),
    "a third gap drops again": ({0: A, 10: FAR, 20: A, 400: B, 410: C}, []),
    "a stop never breaks": ({0: A, 10: B, 36000: B, 36010: C}, [(3, 36010, 222)]),
    "a stop moves the end time": ({0: A, 10: B, 5000: B}, [(2, 5000, 111)]),
    "a trailing break does not": ({0: A, 10: B, 20: FAR}, [(2, 10, 111)]),
    "one vertex is no trip": ({0: A, 10: A, 20: A}, []),
    "one point is no trip": ({0: A}, []),
    "the length rounds to nothing": ({0: A, 10: (37.3, -121.899999)}, []),
    "the length rounds to a metre": ({0: A, 10: (37.3, -121.899995)}, [(2, 10, 1)]),
    "input order plays no part": ({20: C, 0: A, 10: B}, [(3, 20, 222)]),
    "longitude 180 is no gap": (
        {0: (0.0, 179.9995), 10: (0.0, -179.9995)},
        [(2, 10, 40032532)],
    ),
    "999.96 m apart": ({0: A, 10: (37.30901, -121.9)}, [(2, 10, 1002)]),
    "1001.07 m apart": ({0: A, 10: (37.30902, -121.9)}, []),
    "length ignores latitude": ({0: (60.0, 10.0), 10: (60.0, 10.01)}, [(2, 10, 1112)]),
}


def valid_points(spark, rows):
    return points.normalize(make_dataframe(spark, "gps_points", rows))


@pytest.fixture(scope="module")
def case_trips(spark):
    rows = [
        make_gps_point(name, second, *position)
        for name, (journey, _) in CASES.items()
        for second, position in journey.items()
    ]
    return (
        trips.segment_trips(valid_points(spark, rows), numbered=True)
        .orderBy("trip_no")
        .collect()
    )


@pytest.mark.parametrize("name", CASES)
def test_segments_journey_into_expected_trips(case_trips, name):
    actual = [
        (len(trip.path), trip.end_s - START_S, trip.distance_m)
        for trip in case_trips
        if trip.journey_id == name
    ]
    assert actual == CASES[name][1]


@pytest.mark.parametrize(("limit_m", "count"), [(110_574, 0), (110_575, 1)])
def test_large_distance_threshold_is_exact(spark, limit_m, count):
    one_degree_apart_df = valid_points(
        spark, [make_gps_point("j", 0, 0.0, 0.0), make_gps_point("j", 10, 1.0, 0.0)]
    )
    assert (
        trips.segment_trips(one_degree_apart_df, GapLimits(max_gap_m=limit_m)).count()
        == count
    )


_JOURNEY = st.lists(
    st.tuples(
        st.sampled_from([0, 1, 2, 301, 302, 601, 901]), st.sampled_from([A, B, C, FAR])
    ),
    max_size=14,
)


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_JOURNEY, min_size=60, max_size=60))
def test_windowed_segmentation_matches_sequential_reference(either_spark, journeys):
    rows = [
        make_gps_point(f"j{i}", second, *position)
        for i, journey in enumerate(journeys)
        for second, position in journey
    ]
    rows += [
        make_gps_point("long", 1000 * i + second, *position)
        for i, journey in enumerate(journeys)
        for second, position in journey
    ]
    expected = brute_force.build_trip_rows(brute_force.parse_valid_points(rows))
    assert_same_rows(
        trips.as_trip_rows(trips.segment_trips(valid_points(either_spark, rows))),
        expected,
    )


def test_consecutive_gap_parity_is_preserved_across_slices(strained_spark):
    def make_journey_with_gaps(journey_id, num_gaps):
        gap_points = [
            make_gps_point(journey_id, second, *(FAR if (num_gaps - second) % 2 else A))
            for second in range(num_gaps + 1)
        ]
        return [
            *gap_points,
            make_gps_point(journey_id, num_gaps + 1, *B),
            make_gps_point(journey_id, num_gaps + 2, *C),
        ]

    trips_df = trips.segment_trips(
        valid_points(
            strained_spark,
            make_journey_with_gaps("even", 200) + make_journey_with_gaps("odd", 201),
        )
    )
    assert_same_rows(
        trips_df.select("journey_id", "vertices"), [("even", 3), ("odd", 2)]
    )


def test_strict_normalization_error_identifies_invalid_point(spark):
    assert (
        points.normalize(
            make_dataframe(spark, "gps_points", [make_gps_point("j", 0, *A)]),
            strict=True,
        ).count()
        == 1
    )
    feed_df = make_dataframe(
        spark,
        "gps_points",
        [make_gps_point("j", 0, *A), make_gps_point("j", 1, None, 0.0, point_id="p7")],
    )
    with pytest.raises(Exception, match="invalid point p7: no_position"):
        points.normalize(feed_df, strict=True).collect()


@pytest.mark.parametrize(
    ("scale", "totals"),
    [("sf0.001", (141, 758, 355_812)), ("sf0.1", (14_780, 74_265, 34_410_712))],
)
def test_events_mapped_to_grid_produce_expected_trip_totals(
    spark, folders, scale, totals
):
    events_df = spark.read.parquet(f"{folders[scale]}/events.parquet")
    k = get_json_object("props", "$.k").cast("int")
    elapsed_s = timestamp_diff("SECOND", to_timestamp_ntz(lit("2024-01-01")), col("ts"))
    grid_points_df = events_df.select(
        lpad("event_id", 12, "0").alias("data_point_id"),
        col("user_id").cast("string").alias("journey_id"),
        floor(elapsed_s / 200).alias("epoch_s"),
        (37.3 + k % 7 * 0.0015).alias("lat"),
        (-121.9 + k % 5 * 0.002).alias("lon"),
    )
    assert (
        trips.segment_trips(grid_points_df)
        .agg(F.count("*"), F.sum("vertices"), F.sum("distance_m"))
        .first()
        == totals
    )
