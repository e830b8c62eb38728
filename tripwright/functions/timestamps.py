"""Conversions between timestamp strings and epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    substring,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

from tripwright.functions.expressions import matches_fully

HOUR_S = 3600
DAY_S = 86_400

# Capture times look like 2023-11-02T07:08:09.123-0400, trip end times like 2023-10-05T07:08:09Z.
_DATETIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_CAPTURE_TIME_PATTERN = (
    _DATETIME_PATTERN + r"\.[0-9]{3}[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)"
)
_UTC_TIME_PATTERN = _DATETIME_PATTERN + "Z"


def _parse_timestamp(text: Column, pattern: str) -> Column:
    # The regex validates the format and the cast validates the date; casting is faster than parsing with a format.
    return when(matches_fully(text, pattern), text.try_cast("timestamp_ltz"))


def parse_capture_time(text: Column) -> Column:
    """Parse a local timestamp with milliseconds and a four-digit UTC offset. Return null if invalid."""
    return _parse_timestamp(text, _CAPTURE_TIME_PATTERN)


def parse_capture_epoch_s(text: Column) -> Column:
    """Return the result of `parse_capture_time` in epoch seconds, dropping fractional seconds."""
    return unix_seconds(parse_capture_time(text))


def parse_utc_epoch_s(text: Column) -> Column:
    """Parse a second-precision timestamp ending in ``Z`` to epoch seconds. Return null if invalid."""
    return unix_seconds(_parse_timestamp(text, _UTC_TIME_PATTERN))


def extract_local_date(text: Column) -> Column:
    """Extract the local date from a timestamp string, without time zone conversion."""
    return substring(text, 1, 10).try_cast("date")


def extract_local_hour(text: Column) -> Column:
    """Extract the local hour from a timestamp string, without time zone conversion."""
    return substring(text, 12, 2).try_cast("int")


def hour_start_s(date: Column, hour: Column) -> Column:
    """Return the start of an hour on a UTC date in epoch seconds."""
    return unix_date(date).cast("bigint") * DAY_S + hour.cast("bigint") * HOUR_S


def floor_to(epoch_s: Column, step: int) -> Column:
    """Round epoch seconds down to a multiple of ``step``."""
    return epoch_s - pmod(epoch_s, lit(step))


def utc_day(epoch_s: Column) -> Column:
    """Convert epoch seconds to UTC days since 1970-01-01."""
    return floor(epoch_s / DAY_S).cast("int")


def utc_date(epoch_s: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(utc_day(epoch_s))


def is_weekend(date: Column) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(date) >= 5


def format_utc_timestamp(epoch_s: Column) -> Column:
    """An epoch second written like ``2023-10-05T07:08:09Z``."""
    second_of_day = pmod(epoch_s, lit(DAY_S))
    return format_string(
        "%sT%02d:%02d:%02dZ",
        utc_date(epoch_s).cast("string"),
        floor(second_of_day / HOUR_S),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
