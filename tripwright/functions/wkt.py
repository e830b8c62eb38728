"""Parse and format lines and polygons as well-known text (WKT).

A *path* is an ``array<struct<lon, lat>>``. A polygon is an array of rings, which are closed paths.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    arrays_zip,
    call_function,
    concat,
    element_at,
    flatten,
    forall,
    lit,
    regexp_extract_all,
    rint,
    split,
    transform,
    when,
)

from tripwright.functions.expressions import let, matches_fully

PATH_TYPE = "array<struct<lon:double,lat:double>>"


def _list_pattern(item: str, min_items: int) -> str:
    # Possessive quantifiers keep the regex engine from recursing on lines with thousands of vertices.
    return rf"\(\s*+{item}(?:\s*+,\s*+{item}){{{min_items - 1},}}+\s*+\)"


_NUMBER = r"[+-]?+[0-9]++(?:\.[0-9]++)?+"
_PAIR = rf"{_NUMBER}\s++{_NUMBER}"
_RINGS = _list_pattern(_list_pattern(_PAIR, 4), 1)

LINE_PATTERN = rf"\s*+(?i:LINESTRING)\s*+{_list_pattern(_PAIR, 2)}\s*+"
POLYGONS_PATTERN = rf"\s*+(?:(?i:POLYGON)\s*+{_RINGS}|(?i:MULTIPOLYGON)\s*+{_list_pattern(_RINGS, 1)})\s*+"
PAIR_PATTERN = rf"({_NUMBER})\s++({_NUMBER})"
RING_SEPARATOR_PATTERN = r"\)\s*,"
POLYGON_SEPARATOR_PATTERN = r"\)\s*\)\s*,"


def path_of(text: Column) -> Column:
    """Extract the coordinate pairs of a line or ring. The text must be well-formed."""
    lons, lats = (
        regexp_extract_all(text, lit(PAIR_PATTERN), group) for group in (1, 2)
    )
    return arrays_zip(lons, lats).cast(PATH_TYPE)


def _in_range(path: Column) -> Column:
    return (
        (array_min(path["lon"]) >= -180)
        & (array_max(path["lon"]) <= 180)
        & (array_min(path["lat"]) >= -90)
        & (array_max(path["lat"]) <= 90)
    )


def parse_line(text: Column) -> Column:
    """Parse a LINESTRING of two or more in-range, plain decimal pairs into a path. Return null if invalid."""
    validated_path = let(path_of(text), lambda path: when(_in_range(path), path))
    return when(matches_fully(text, LINE_PATTERN), validated_path)


def parse_polygons(text: Column) -> Column:
    """Parse a POLYGON or MULTIPOLYGON with closed, in-range rings into a polygon array. Return null if invalid."""

    def is_valid_ring(path: Column) -> Column:
        return _in_range(path) & (path[0] == element_at(path, -1))

    def validate_rings(polygons: Column) -> Column:
        return when(forall(flatten(polygons), is_valid_ring), polygons)

    parsed = transform(
        split(text, POLYGON_SEPARATOR_PATTERN),
        lambda polygon: transform(split(polygon, RING_SEPARATOR_PATTERN), path_of),
    )
    return when(matches_fully(text, POLYGONS_PATTERN), let(parsed, validate_rings))


def format_coordinate(value: Column) -> Column:
    """Format a coordinate as the shortest plain decimal of at most 16 places: ``37``, ``0.00001``, ``-121.85583``."""
    # Casting is much faster than format_number, and differs only for whole numbers and magnitudes below 1.
    return (
        when((F.abs(value) > 1) & (value != rint(value)), value.cast("string"))
        .when(F.abs(value) <= 5e-17, "0")
        .otherwise(call_function("format_number", value, lit("0." + "#" * 16)))
    )


def pair_text(place: Column) -> Column:
    """Format a position as ``lon lat``."""
    return concat(
        format_coordinate(place["lon"]), lit(" "), format_coordinate(place["lat"])
    )


def pairs_to_linestring(formatted_pairs: Column) -> Column:
    """Join an array of `pair_text` strings into ``LINESTRING (lon lat, lon lat)``."""
    return concat(lit("LINESTRING ("), array_join(formatted_pairs, ", "), lit(")"))


def format_linestring(path: Column) -> Column:
    """Format a path as ``LINESTRING (lon lat, lon lat)``."""
    return pairs_to_linestring(transform(path, pair_text))
