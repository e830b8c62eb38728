"""Validating, filtering and cleaning the raw rows of trip files."""

import re
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    element_at,
    get,
    lit,
    reverse,
    sequence,
    size,
    spark_partition_id,
    struct,
    substring,
    try_element_at,
    when,
)

from tripwright.functions import geodesy, planar, timestamps, wkt
from tripwright.functions.expressions import (
    let,
    matches_fully,
    row_digest,
    with_columns_evaluated_once,
)
from tripwright.functions.polygon import Polygon
from tripwright.plans.percentiles import count_agg, compute_percentiles
from tripwright.sources.csv_files import TRIP_FIELDS

TRIP_KEY = ("journey_id", "end_time")

_INTEGER_PATTERN = "[+-]?[0-9]{1,18}"


class InvalidThresholdError(ValueError):
    """Raised when a threshold is not an integer number of metres."""


def read_threshold(text: str | int | None) -> int:
    """Parse a length threshold given as an optional sign and 1 to 18 digits."""
    if not re.fullmatch(_INTEGER_PATTERN, str(text)):
        raise InvalidThresholdError(f"expected a whole number of metres, got {text!r}")
    return int(text)


def stored_distance() -> Column:
    """Parse ``distance`` as a bigint; null unless it is an optional sign and 1 to 18 digits."""
    return when(
        matches_fully(col("distance"), _INTEGER_PATTERN),
        col("distance").try_cast("bigint"),
    )


def origin() -> Column:
    """Return the first vertex of ``path``."""
    return get("path", 0)


def destination() -> Column:
    """Return the last vertex of ``path``."""
    return try_element_at("path", lit(-1))


def is_longer_than(threshold_m: int) -> Column:
    """Check whether a raw row's stored distance exceeds the threshold; null if it cannot be parsed."""
    return stored_distance() > threshold_m


def line_intersects(polygon: Polygon) -> Column:
    """Check whether a raw row's linestring intersects the polygon; null if it cannot be parsed."""
    return let(
        _parse_fields()["path"],
        lambda path: when(path.isNotNull(), polygon.meets_line(path)),
    )


@cache
def _parse_fields() -> dict[str, Column]:
    """Return expressions that parse the raw fields into typed columns, with null for malformed values."""
    return {
        "path": wkt.parse_line(col("wkt")),
        "end_s": timestamps.parse_utc_epoch_s(col("end_time")),
        "distance_m": stored_distance(),
    }


def _validate_rows(raw_trips: DataFrame) -> DataFrame:
    failing_field = (
        when(col("path").isNull(), "wkt")
        .when(col("journey_id").isNull(), "journey_id")
        .when(col("end_s").isNull(), "end_time")
        .when(col("distance_m").isNull(), "distance")
    )
    return with_columns_evaluated_once(raw_trips, **_parse_fields()).withColumn(
        "failing_field", failing_field
    )


def get_valid_trips(raw_trips: DataFrame) -> DataFrame:
    """Return the rows whose four fields are all valid, with parsed ``path``, ``end_s`` and ``distance_m``."""
    return (
        _validate_rows(raw_trips)
        .where(col("failing_field").isNull())
        .drop("failing_field")
    )


def get_invalid_rows(raw_trips: DataFrame) -> DataFrame:
    """Return the rows rejected by `get_valid_trips`, unchanged and with their first ``failing_field``."""
    return (
        _validate_rows(raw_trips)
        .where(col("failing_field").isNotNull())
        .drop(*_parse_fields())
    )


def keyed_trips(raw_trips: DataFrame) -> DataFrame:
    """Return the `get_valid_trips` rows with a unique ``trip_key``, counting merged duplicates in ``copies``.

    The result is partitioned by that key, so a trip can be exploded into its vertices or segments
    and regrouped without another shuffle. Rows are deduplicated within an input partition only, which
    spreads a heavily duplicated trip over many tasks and avoids skew.
    """
    with_partition_id = raw_trips.withColumn("source", spark_partition_id())
    deduplicated = with_partition_id.groupBy(
        row_digest(*TRIP_FIELDS, "source").alias("trip_key")
    ).agg(
        *(any_value(name).alias(name) for name in TRIP_FIELDS),
        count("*").alias("copies"),
    )
    return get_valid_trips(deduplicated)


def compacted_trips(raw_trips: DataFrame) -> DataFrame:
    """Deduplicate trips by journey and end time, counting the valid versions of each in ``copies``.

    Overlapping runs can segment the same trip from different numbers of points, so the longest version is kept.
    """
    sort_key = struct(
        (-col("distance_m")).alias("shortfall"), "wkt", "distance_m", "end_s"
    )
    deduplicated = (
        get_valid_trips(raw_trips)
        .groupBy(*TRIP_KEY)
        .agg(F.min(sort_key).alias("winner"), count("*").alias("copies"))
    )
    end_date = timestamps.extract_local_date(col("end_time")).alias("end_date")
    return deduplicated.select(
        *TRIP_KEY, end_date, "winner.end_s", "winner.distance_m", "winner.wkt", "copies"
    )


def with_paths(trips: DataFrame) -> DataFrame:
    """Add ``path`` to trips whose ``wkt`` is known to be valid, such as the output of `compacted_trips`."""
    return with_columns_evaluated_once(trips, path=wkt.path_of(col("wkt")))


def compute_trip_extents(trips: DataFrame) -> DataFrame:
    """Compute the endpoints, bounding box and vertex count of each parsed trip."""
    endpoints = {"start": origin(), "end": destination()}
    bound_funcs = {"min": array_min, "max": array_max}
    axes = ("lon", "lat")
    return trips.select(
        "journey_id",
        "end_s",
        "distance_m",
        size("path").alias("vertices"),
        *(
            vertex[axis].alias(f"{name}_{axis}")
            for name, vertex in endpoints.items()
            for axis in axes
        ),
        *(
            func(f"path.{axis}").alias(f"{name}_{axis}")
            for name, func in bound_funcs.items()
            for axis in axes
        ),
    )


def find_length_mismatches(trips: DataFrame, tolerance_m: int = 1) -> DataFrame:
    """Return the trips whose stored and computed lengths differ by more than the tolerance."""
    with_length = with_columns_evaluated_once(
        trips, computed_m=planar.path_length_m(col("path"))
    )
    mismatches = with_length.where(
        F.abs(col("distance_m") - col("computed_m")) > tolerance_m
    )
    return mismatches.select(
        *TRIP_KEY, col("distance_m").alias("stored_m"), "computed_m"
    )


def filter_within_polygon(trips: DataFrame, polygon: Polygon) -> DataFrame:
    """Return the parsed trips that lie entirely within a polygon."""
    return trips.where(polygon.contains_line(col("path")))


def trim_ends(trips: DataFrame, radius_m: float = 200) -> DataFrame:
    """Trim the leading and trailing vertices within ``radius_m`` of the origin and destination, respectively.

    Trips with fewer than two remaining vertices are dropped.
    """

    def find_first_outside_radius(endpoint: Column, indices: Column) -> Column:
        def keep_first_match(acc: Column, index: Column) -> Column:
            distance_m = let(
                element_at("path", index),
                lambda vertex: geodesy.short_distance_m(endpoint, vertex),
            )
            return coalesce(acc, when(distance_m >= radius_m, index))

        return aggregate(indices, lit(None).cast("int"), keep_first_match)

    first = col("first")
    last = col("last")
    trimmed_path = col("middle")
    vertex_indices = sequence(lit(1), size("path"))
    bounds = {
        "first": find_first_outside_radius(origin(), vertex_indices),
        "last": find_first_outside_radius(destination(), reverse(vertex_indices)),
    }
    eligible_trips = with_columns_evaluated_once(trips, **bounds).where(first < last)
    return with_columns_evaluated_once(
        eligible_trips, middle=F.slice("path", first, last - first + 1)
    ).select(
        wkt.format_linestring(trimmed_path).alias("wkt"),
        *TRIP_KEY,
        planar.path_length_m(trimmed_path).alias("distance_m"),
    )


def compute_length_percentiles(trips: DataFrame, threshold_m: int = 100) -> DataFrame:
    """Compute exact percentiles of stored length for each UTC day and for ``all`` days."""
    percentiles = {"p10_m": 10, "p50_m": 50, "p90_m": 90, "p99_m": 99}
    over_threshold_col = f"over_{threshold_m}"
    length_stats = compute_percentiles(
        trips.select(substring("end_time", 1, 10).alias("end_day"), "distance_m"),
        ["end_day"],
        "distance_m",
        percentiles,
        {
            "trips": count_agg(),
            over_threshold_col: count_agg(col("distance_m") > threshold_m),
            "max_m": F.max("distance_m"),
        },
        overall=("end_day", "all"),
    )
    return length_stats.select(
        "end_day", "trips", over_threshold_col, *percentiles, "max_m"
    )
