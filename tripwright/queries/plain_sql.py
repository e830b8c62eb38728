"""Reference DuckDB SQL for the core queries, run against views named after the tables.

The library never runs these. They provide an independent implementation for tests to compare
against, and a way to inspect a small extract without Spark.
"""

from tripwright.queries.inputs import LENGTH_THRESHOLD_M, SHUTTLE_JOURNEY, STUDY_ZONE

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_COORD_PAIR_PATTERN = r"[+-]?\d+(?:\.\d+)?\s+[+-]?\d+(?:\.\d+)?"
_RING_PATTERN = (
    rf"\(\s*{_COORD_PAIR_PATTERN}(?:\s*,\s*{_COORD_PAIR_PATTERN}){{3,}}\s*\)"
)
_POLYGON_PATTERN = rf"\(\s*{_RING_PATTERN}(?:\s*,\s*{_RING_PATTERN})*\s*\)"


def _build_with_clause(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _build_coordinates_expr(wkt_column: str, axis: int) -> str:
    return rf"[regexp_split_to_array(pair, '\s+')[{axis}]::DOUBLE FOR pair IN regexp_extract_all({wkt_column}, '{_COORD_PAIR_PATTERN}')]"


def _points(source: str = "gps_points") -> str:
    """Build the ``flat`` (all raw rows) and ``points`` (valid rows) CTEs."""
    return rf"""
    flat AS (
        SELECT *, dataPointId AS data_point_id, journeyId AS journey_id, capturedTimestamp AS captured_ts,
            location.latitude AS lat, location.longitude AS lon, metrics.speed AS speed, metrics.heading AS heading,
            CASE WHEN regexp_full_match(captured_ts, '{_TIMESTAMP_PATTERN}\.\d{{3}}[+-]((0\d|1[0-7])[0-5]\d|1800)')
                THEN epoch(try_strptime(captured_ts[:19] || captured_ts[24:], '%Y-%m-%dT%H:%M:%S%z'))::BIGINT
            END AS epoch_s,
            coalesce(journey_id IS NOT NULL AND epoch_s IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180, false)
                AS is_valid
        FROM {source}
    ),
    points AS (SELECT * FROM flat WHERE is_valid)"""


def _build_trips_cte(source: str = "points", journey: str = "journey_id") -> str:
    """Build the ``roles`` (points labelled with their trip segmentation role) and ``trips`` CTEs."""
    return f"""
    placed AS (
        SELECT *, 6378137 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(lat)), 2)) AS radius,
            [radius * cos(radians(lat)) * cos(radians(lon)), radius * cos(radians(lat)) * sin(radians(lon)),
                radius * (1 - 0.0066943799901413165) * sin(radians(lat))] AS xyz,
            row_number() OVER (PARTITION BY {journey} ORDER BY epoch_s, data_point_id, lat, lon) AS seq
        FROM {source}
    ),
    steps AS (
        SELECT *, lat = lag(lat) OVER w AND lon = lag(lon) OVER w AS same_place,
            sqrt(pow(lat - lag(lat) OVER w, 2) + pow(lon - lag(lon) OVER w, 2)) AS step,
            12742000 * asin(least(1, list_distance(xyz, lag(xyz, 1, xyz) OVER w) / 12742000)) AS metres,
            coalesce(NOT same_place AND (epoch_s - lag(epoch_s) OVER w >= 300 OR metres >= 1000), false) AS is_gap
        FROM placed WINDOW w AS (PARTITION BY {journey} ORDER BY seq)
    ),
    breaks AS (
        SELECT *, (seq - max(seq) FILTER (NOT is_gap) OVER (PARTITION BY {journey} ORDER BY seq)) % 2 AS dropped
        FROM steps
    ),
    roles AS (
        SELECT *, sum(dropped) OVER w AS line,
            CASE WHEN dropped = 1 THEN 'dropped' WHEN lag(dropped, 1, 1) OVER w = 1 THEN 'start'
                WHEN same_place THEN 'still' ELSE 'vertex' END AS role
        FROM breaks WINDOW w AS (PARTITION BY {journey} ORDER BY seq)
    ),
    trips AS (
        SELECT {journey}, line, row_number() OVER (PARTITION BY {journey} ORDER BY line) AS trip_no,
            'LINESTRING (' || string_agg(
                array_to_string(
                    [rtrim(rtrim(x::VARCHAR::DECIMAL(20, 16)::VARCHAR, '0'), '.') FOR x IN [lon, lat]], ' '
                ), ', ' ORDER BY seq
            ) FILTER (role <> 'still') || ')' AS wkt,
            strftime(make_timestamp(max(epoch_s) * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS end_time,
            floor(sum(step) FILTER (role = 'vertex') / 180 * pi() * 6371393 + 0.5)::BIGINT AS distance_m
        FROM roles WHERE role <> 'dropped' GROUP BY {journey}, line HAVING distance_m > 0
    )"""


# Defines the ``archived`` CTE (valid trip rows).
_ARCHIVED_CTE = rf"""
    typed AS (
        SELECT *, {_build_coordinates_expr("wkt", 1)} AS lons, {_build_coordinates_expr("wkt", 2)} AS lats,
            epoch(try_strptime(end_time, '%Y-%m-%dT%H:%M:%SZ'))::BIGINT AS end_s,
            try_cast(distance AS BIGINT) AS distance_m
        FROM trip_archive
        WHERE regexp_full_match(wkt, '(?i)\s*LINESTRING\s*\(\s*{_COORD_PAIR_PATTERN}(?:\s*,\s*{_COORD_PAIR_PATTERN})+\s*\)\s*')
            AND regexp_full_match(end_time, '{_TIMESTAMP_PATTERN}Z') AND regexp_full_match(distance, '[+-]?\d{{1,18}}')
    ),
    archived AS (
        SELECT * FROM typed
        WHERE journey_id IS NOT NULL AND end_s IS NOT NULL
            AND list_max([abs(x) FOR x IN lons]) <= 180 AND list_max([abs(y) FOR y IN lats]) <= 90
    )"""

# Defines the ``readable`` (valid zones) and ``located`` (points joined to each containing zone) CTEs.
_LOCATED_CTE = rf"""
    polygons AS (
        SELECT zone_code, unnest(regexp_extract_all(wkt, '{_POLYGON_PATTERN}')) AS polygon FROM zones
        WHERE regexp_full_match(
            wkt, '(?i)\s*(POLYGON\s*{_POLYGON_PATTERN}|MULTIPOLYGON\s*\(\s*{_POLYGON_PATTERN}(\s*,\s*{_POLYGON_PATTERN})*\s*\))\s*'
        )
    ),
    rings AS (
        SELECT zone_code, part, {_build_coordinates_expr("ring", 1)} AS xs, {_build_coordinates_expr("ring", 2)} AS ys
        FROM (SELECT *, row_number() OVER () AS part FROM polygons),
            unnest(regexp_extract_all(polygon, '{_RING_PATTERN}')) AS each_ring(ring)
    ),
    readable AS (
        SELECT zone_code FROM rings GROUP BY zone_code
        HAVING bool_and(xs[1] = xs[-1] AND ys[1] = ys[-1]
            AND list_max([abs(x) FOR x IN xs]) <= 180 AND list_max([abs(y) FOR y IN ys]) <= 90)
    ),
    edges AS (
        SELECT zone_code, part, xs[i] AS x0, ys[i] AS y0, xs[i + 1] AS x1, ys[i + 1] AS y1
        FROM rings JOIN readable USING (zone_code), unnest(range(1, len(xs))) AS each_edge(i)
    ),
    level AS (
        SELECT *, (x1 - x0) * (lat - y0) - (y1 - y0) * (lon - x0) AS side
        FROM (SELECT DISTINCT lon, lat FROM points) JOIN edges ON lat BETWEEN least(y0, y1) AND greatest(y0, y1)
    ),
    inside AS (
        SELECT DISTINCT zone_code, lon, lat FROM level GROUP BY zone_code, part, lon, lat
        HAVING NOT bool_or(side = 0 AND lon BETWEEN least(x0, x1) AND greatest(x0, x1))
            AND count(*) FILTER ((y0 > lat) <> (y1 > lat) AND (side > 0) = (y1 > y0)) % 2 = 1
    ),
    located AS (SELECT * FROM points JOIN inside USING (lon, lat))"""

_EXPORT_LINES_CTE = """
    lines AS (
        SELECT *, row_number() OVER (PARTITION BY journey_id ORDER BY captured_ts NULLS FIRST, lat, lon, speed)
            AS line_no
        FROM flat WHERE lat IS NOT NULL AND lon IS NOT NULL AND speed IS NOT NULL
    )"""

_MERGED_CTE = """
    deciding AS (
        SELECT * FROM gps_corrections WHERE op IN ('upsert', 'delete')
        QUALIFY row_number() OVER (PARTITION BY dataPointId ORDER BY issued_at DESC, correction_id DESC) = 1
    ),
    merged AS (
        SELECT *, false AS corrected FROM gps_points ANTI JOIN deciding USING (dataPointId)
        UNION ALL BY NAME
        SELECT *, true AS corrected FROM deciding WHERE op = 'upsert'
    )"""

TRIPS = f"{_build_with_clause(_points(), _build_trips_cte())} SELECT wkt, journey_id, end_time, distance_m FROM trips"

TRIPS_PER_DAY = f"""{_build_with_clause(_points(), _build_trips_cte(journey="dt, journey_id"))}
    SELECT dt, wkt, journey_id, end_time, distance_m FROM trips"""

TRIPS_PER_ZONE = f"""{_build_with_clause(_points(), _LOCATED_CTE, _build_trips_cte("located", "zone_code, journey_id"))}
    SELECT zone_code, wkt, journey_id, end_time, distance_m FROM trips"""

TRIPS_IN_STUDY_AREA = f"SELECT * EXCLUDE (zone_code) FROM ({TRIPS_PER_ZONE}) WHERE zone_code = '{STUDY_ZONE}'"

POINT_ROLES = f"""{_build_with_clause(_points(), _build_trips_cte())}
    SELECT journey_id, seq, data_point_id, role, CASE WHEN role <> 'dropped' THEN trip_no END AS trip_no
    FROM roles LEFT JOIN trips USING (journey_id, line)"""

REJECTED_POINTS = f"""{_build_with_clause(_points())}
    SELECT data_point_id, journey_id, captured_ts, dt, hr,
        CASE WHEN journey_id IS NULL THEN 'no_journey' WHEN captured_ts IS NULL THEN 'no_time'
            WHEN epoch_s IS NULL THEN 'bad_time' WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
            ELSE 'bad_position' END AS reason
    FROM flat WHERE NOT is_valid"""

VALID_POINTS = f"""{_build_with_clause(_points())}
    SELECT data_point_id, journey_id, captured_ts, epoch_s, lat, lon, speed, heading FROM points"""

POINTS_IN_STUDY_AREA = f"""{_build_with_clause(_points(), _LOCATED_CTE)}
    SELECT data_point_id, journey_id, epoch_s, lat, lon FROM located WHERE zone_code = '{STUDY_ZONE}'"""

POINT_COUNTS_PER_ZONE = f"""{_build_with_clause(_points(), _LOCATED_CTE)}
    SELECT zone_code, count(epoch_s) AS points, count(DISTINCT journey_id) AS journeys,
        min(epoch_s) AS first_s, max(epoch_s) AS last_s
    FROM readable LEFT JOIN located USING (zone_code) GROUP BY zone_code"""

CURRENT_POINTS = f"""{_build_with_clause(_points())}
    SELECT data_point_id, journey_id, epoch_s, lat, lon, speed, count(*) OVER (PARTITION BY data_point_id) AS copies
    FROM points
    QUALIFY row_number() OVER (PARTITION BY data_point_id
        ORDER BY dt DESC, hr DESC, journey_id DESC, epoch_s DESC, lat DESC, lon DESC, speed DESC NULLS LAST) = 1"""

CORRECTED_POINTS = f"""{_build_with_clause(_MERGED_CTE, _points("merged"))}
    SELECT data_point_id, journey_id, epoch_s, lat, lon, speed, corrected FROM points"""

FIRST_DELIVERIES = f"""{_build_with_clause(_points())}
    SELECT data_point_id, journey_id, epoch_s, lat, lon, min(dt) AS first_dt, first(hr ORDER BY dt, hr) AS first_hr
    FROM points GROUP BY ALL"""

REPORTING_SESSIONS = f"""{_build_with_clause(_points())},
    marked AS (
        SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY journey_id ORDER BY epoch_s) >= 300 AS opens FROM points
    )
    SELECT journey_id, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS points
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY journey_id ORDER BY epoch_s) AS silences FROM marked)
    GROUP BY journey_id, silences"""

SHUTTLE_EXPORT = f"""{_build_with_clause(_points(), _EXPORT_LINES_CTE)}
    SELECT line_no, captured_ts, journey_id, lat, lon, speed FROM lines WHERE journey_id = '{SHUTTLE_JOURNEY}'"""

REQUESTED_EXPORTS = f"""{_build_with_clause(_points(), _EXPORT_LINES_CTE)}
    SELECT journey_id, line_no, captured_ts, lat, lon, speed FROM lines
    WHERE journey_id IN (SELECT journey_id FROM journey_requests WHERE kind = 'export')"""

LONG_TRIP_ROWS = rf"""
    SELECT wkt, journey_id, end_time, distance FROM trip_archive
    WHERE regexp_full_match(distance, '[+-]?\d{{1,18}}') AND try_cast(distance AS BIGINT) > {LENGTH_THRESHOLD_M}"""

TRIP_EXTENTS = f"""{_build_with_clause(_ARCHIVED_CTE)}
    SELECT journey_id, end_s, distance_m, len(lons)::INT AS vertices,
        lons[1] AS start_lon, lats[1] AS start_lat, lons[-1] AS end_lon, lats[-1] AS end_lat,
        list_min(lons) AS min_lon, list_min(lats) AS min_lat, list_max(lons) AS max_lon, list_max(lats) AS max_lat
    FROM archived"""

LENGTH_MISMATCHES = f"""{_build_with_clause(_ARCHIVED_CTE)}
    SELECT journey_id, end_time, distance_m AS stored_m,
        floor(list_sum([sqrt(pow(lons[i + 1] - lons[i], 2) + pow(lats[i + 1] - lats[i], 2))
            FOR i IN range(1, len(lons))]) / 180 * pi() * 6371393 + 0.5)::BIGINT AS computed_m
    FROM archived WHERE abs(stored_m - computed_m) > 1"""

COMPACTED_TRIPS = f"""{_build_with_clause(_ARCHIVED_CTE)}
    SELECT journey_id, end_time, end_time[:10]::DATE AS end_date, max(distance_m) AS distance_m,
        first(wkt ORDER BY distance_m DESC, wkt) AS wkt, count(*) AS copies
    FROM archived GROUP BY journey_id, end_time"""

UPSERTED_ARCHIVE = f"""{_build_with_clause(_points(), _build_trips_cte(), _ARCHIVED_CTE)}
    SELECT wkt, journey_id, end_time, distance_m, 'archive' AS source FROM archived ANTI JOIN points USING (journey_id)
    UNION ALL
    SELECT wkt, journey_id, end_time, distance_m, 'feed' FROM trips"""
