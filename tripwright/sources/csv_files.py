"""CSV I/O for trip files and journey exports, with column headers ``_1``, ``_2`` and so on.

Each line is one row, regardless of its line ending. Files of any size are therefore splittable,
and a line truncated inside a quoted field does not corrupt other rows.

Strings round-trip unchanged: whitespace is preserved, and empty strings stay distinct from nulls.
Line breaks inside a field are escaped with `_ESCAPES` on write and restored on read.
"""

import uuid
from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, when

from tripwright.sources.folders import create_overwrite_writer

TRIP_FIELDS = ("wkt", "journey_id", "end_time", "distance")
TRIP_TEXT_SCHEMA = ", ".join(f"{name} string" for name in TRIP_FIELDS)

# Compresses coordinate text about twice as well as the default shuffle and Parquet codecs.
STAGING_CODEC = "zstd"

_HEADER_TO_FIELD = {f"_{i}": name for i, name in enumerate(TRIP_FIELDS, 1)}
_FILE_SCHEMA = ", ".join(f"{header} string" for header in _HEADER_TO_FIELD)

_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}

# Use a null sentinel absent from the data, so unquoted empty fields read as null and quoted ones as empty strings.
_READ_OPTIONS = {"nullValue": uuid.uuid4().hex}

# Unlike a backslash, this character has no special meaning in files from other writers.
_ESCAPE = "\N{SYMBOL FOR ESCAPE}"
_ESCAPES = ((_ESCAPE, f"{_ESCAPE}e"), ("\n", f"{_ESCAPE}n"), ("\r", f"{_ESCAPE}r"))


def _replace_substrings(
    name: str, replacements: Sequence[tuple[str, str]], condition: Column
) -> Column:
    replaced = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), replacements, col(name)
    )
    return when(condition, replaced).otherwise(col(name))


@cache
def _escape_newlines(name: str) -> Column:
    return _replace_substrings(name, _ESCAPES, col(name).rlike(f"[{_ESCAPE}\n\r]"))


@cache
def _unescape_newlines(name: str) -> Column:
    return _replace_substrings(
        name, [pair[::-1] for pair in reversed(_ESCAPES)], col(name).contains(_ESCAPE)
    )


def _select_trip_fields(raw_df: DataFrame) -> DataFrame:
    fields = (
        _unescape_newlines(header).alias(name)
        for header, name in _HEADER_TO_FIELD.items()
    )
    return raw_df.select(*fields, *raw_df.columns[len(TRIP_FIELDS) :])


def read_trip_files(
    spark: SparkSession, path: str, header: bool = True, partitions: str = ""
) -> DataFrame:
    """Read trip CSV files from a path or glob as the string columns `TRIP_FIELDS`.

    ``partitions`` is the DDL schema of the partition columns, e.g. ``"dt date"``.
    """
    schema = f"{_FILE_SCHEMA}, {partitions}" if partitions else _FILE_SCHEMA
    return _select_trip_fields(
        spark.read.schema(schema).options(header=header, **_READ_OPTIONS).csv(path)
    )


def stream_trip_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read trip CSV files with a header as a stream, in arrival order."""
    reader = spark.readStream.schema(_FILE_SCHEMA).options(header=True, **_READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_trip_fields(reader.csv(path))


def write_csv(
    df: DataFrame, path: str, header: bool = True, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite ``path`` with the DataFrame as CSV, one file per task and partition directory."""
    dtypes = [(name, dtype) for name, dtype in df.dtypes if name not in partition_by]
    fields = [
        _escape_newlines(name) if dtype == "string" else col(name)
        for name, dtype in dtypes
    ]
    output_df = df.select(
        *(field.alias(f"_{i}") for i, field in enumerate(fields, 1)), *partition_by
    )
    create_overwrite_writer(output_df, *partition_by).options(
        header=header, **_WRITE_OPTIONS
    ).csv(path)


def to_single_sorted_partition(
    staged_df: DataFrame, order: str | None = None
) -> DataFrame:
    """Coalesce staged rows into one partition for single-file output, sorted by ``order`` if given.

    A single task fetches all rows and runs any pending transformations. Compute the rows in parallel
    and materialize them with `STAGING_CODEC` first.
    """
    coalesced_df = staged_df.coalesce(1)
    return coalesced_df.sortWithinPartitions(order) if order else coalesced_df
