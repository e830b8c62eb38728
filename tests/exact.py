"""Checks of queries with exact expected results against their brute-force reference implementations."""

from tests.brute_force import of_archive, of_maps, of_points, of_zones
from tests.comparing import assert_same_rows
from tripwright.queries.catalog import get_all_queries

_REFERENCE_IMPLEMENTATIONS = {
    **vars(of_points),
    **vars(of_archive),
    **vars(of_zones),
    **vars(of_maps),
}

EXACT_QUERIES = [
    name for name in get_all_queries() if name in _REFERENCE_IMPLEMENTATIONS
]

# Pass-through doubles must match exactly. Computed doubles use a (relative, absolute) tolerance.
_SUM_TOLERANCE = (1e-11, 1e-12)
_GEODESIC_TOLERANCE = (1e-9, 1e-6)
_DEGREE_TOLERANCE = (0.0, 1e-12)
TOLERANCES = {
    "point_gaps": _GEODESIC_TOLERANCE,
    "trip_details": _GEODESIC_TOLERANCE,
    "zone_distance_driven": _GEODESIC_TOLERANCE,
    "journeys_resample": _DEGREE_TOLERANCE,
    "journeys_smooth": _DEGREE_TOLERANCE,
    "journey_summary": _SUM_TOLERANCE,
    "zone_speed_profile": _SUM_TOLERANCE,
    "speed_grid_tiles": _SUM_TOLERANCE,
    "road_speeds": _SUM_TOLERANCE,
    "stream_cell_speeds": _SUM_TOLERANCE,
    "trip_end_hotspots": _SUM_TOLERANCE,
    "cell_flow_rank": _SUM_TOLERANCE,
}


def assert_matches_reference(query_name, rows, data):
    assert_same_rows(
        rows,
        _REFERENCE_IMPLEMENTATIONS[query_name](data),
        *TOLERANCES.get(query_name, ())
    )
