"""Builders for test input rows and datasets. All IDs, coordinates and malformed strings are synthetic."""

from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START_S = int(datetime(2023, 11, 5, 22, tzinfo=UTC).timestamp())

_TEXT = pa.string()
_DOUBLE = pa.float64()
_LONG = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
_GPS_POINT_FIELDS = {
    "dataPointId": _TEXT,
    "journeyId": _TEXT,
    "capturedTimestamp": _TEXT,
    "location": pa.struct({"latitude": _DOUBLE, "longitude": _DOUBLE}),
    "metrics": pa.struct({"speed": _DOUBLE, "heading": _DOUBLE}),
}
SCHEMAS = {
    "gps_points": {**_GPS_POINT_FIELDS, "dt": pa.date32(), "hr": pa.int32()},
    "gps_corrections": {
        "correction_id": _LONG,
        "op": _TEXT,
        "issued_at": _INSTANT,
        **_GPS_POINT_FIELDS,
    },
    "trip_archive": {
        "wkt": _TEXT,
        "journey_id": _TEXT,
        "end_time": _TEXT,
        "distance": _TEXT,
    },
    "journey_requests": {
        "request_id": _LONG,
        "journey_id": _TEXT,
        "kind": _TEXT,
        "requested_at": _INSTANT,
    },
    "zones": {"zone_code": _TEXT, "kind": _TEXT, "wkt": _TEXT},
    "roads": {"road_id": _LONG, "speed_limit": pa.int32(), "wkt": _TEXT},
    "job_requests": {
        "run_id": _LONG,
        "input_path": _TEXT,
        "output_path": _TEXT,
        "target": _TEXT,
        "param": _TEXT,
    },
}


def timestamp_at(elapsed_s):
    return datetime.fromtimestamp(START_S + elapsed_s, UTC)


def make_gps_point(
    journey,
    elapsed_s,
    lat,
    lon,
    *,
    point_id=None,
    speed=30.0,
    offset_h=0,
    delay_s=0,
    **overrides,
):
    """Build a raw GPS row captured ``elapsed_s`` seconds after `START_S` and delivered ``delay_s`` seconds later."""
    captured_at = timestamp_at(elapsed_s).astimezone(
        timezone(timedelta(hours=offset_h))
    )
    delivered_at = timestamp_at(elapsed_s + delay_s)
    return {
        "dataPointId": f"{journey}@{elapsed_s}" if point_id is None else point_id,
        "journeyId": journey,
        "capturedTimestamp": captured_at.strftime("%Y-%m-%dT%H:%M:%S.250%z"),
        "location": {"latitude": lat, "longitude": lon},
        "metrics": {"speed": speed, "heading": 90.0},
        "dt": delivered_at.date(),
        "hr": delivered_at.hour,
        **overrides,
    }


def make_correction(correction_id, op, issued_after_s, point_id, values=None):
    metadata = {
        "correction_id": correction_id,
        "op": op,
        "issued_at": timestamp_at(issued_after_s),
        "dataPointId": point_id,
    }
    return {**(values or {}), **metadata}


def to_arrow_table(table_name, rows):
    """Build an Arrow table with the named table's schema from dicts or from tuples in column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(SCHEMAS[table_name], row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name]))


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def write_file(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table_name, rows), path)
    return str(path)


def write_dataset(data_dir, **tables):
    """Write one Parquet file per table and return the directory path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_file(
            f"{data_dir}/{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(data_dir)
