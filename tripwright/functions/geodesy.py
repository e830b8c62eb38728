"""Distances on the WGS84 ellipsoid between positions, which are structs with ``lon`` and ``lat``.

Nearly all distances in the jobs are short and use a closed-form approximation. Only longer ones are
solved iteratively. Both methods run in the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan,
    atan2,
    col,
    cos,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sin,
    sinh,
    sqrt,
    struct,
    tan,
    when,
)

from tripwright.functions.expressions import let, alias_columns

# The WGS84 ellipsoid.
EQUATOR_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563
POLE_RADIUS_M = EQUATOR_RADIUS_M * (1 - FLATTENING)
ECCENTRICITY_SQ = FLATTENING * (2 - FLATTENING)
MEAN_RADIUS_M = (2 * EQUATOR_RADIUS_M + POLE_RADIUS_M) / 3

# Up to this distance the closed form is within a few micrometres of the geodesic.
SHORT_RANGE_M = 5000.0


def position(lon: str = "lon", lat: str = "lat") -> Column:
    """Build a position struct from two coordinate columns."""
    return struct(col(lon).alias("lon"), col(lat).alias("lat"))


def _curvature_term(latitude: Column) -> Column:
    return 1 - ECCENTRICITY_SQ * F.pow(sin(latitude), 2)


def _axis_distance_m(latitude: Column) -> Column:
    return EQUATOR_RADIUS_M * cos(latitude) / sqrt(_curvature_term(latitude))


def short_distance_m(a: Column, b: Column) -> Column:
    """Return the geodesic distance, accurate up to `SHORT_RANGE_M` and approximate beyond it.

    Converts the chord between the positions to an arc length. The chord is computed from
    coordinate differences to preserve precision at centimetre scale.
    """
    term = _curvature_term(radians(a["lat"] + b["lat"]) / 2)
    meridian_radius = EQUATOR_RADIUS_M * (1 - ECCENTRICITY_SQ) / (term * sqrt(term))
    north = meridian_radius * sin(radians(b["lat"] - a["lat"]) / 2)
    radius_product = _axis_distance_m(radians(a["lat"])) * _axis_distance_m(
        radians(b["lat"])
    )
    east_sq = radius_product * F.pow(sin(radians(b["lon"] - a["lon"]) / 2), 2)
    half_chord = sqrt(F.pow(north, 2) + east_sq)
    # sinh matches asin, the exact chord-to-arc conversion, to third order and is defined for every chord.
    return 2 * MEAN_RADIUS_M * sinh(half_chord / MEAN_RADIUS_M)


def distance_m(a: Column, b: Column, exact_up_to_m: float = float("inf")) -> Column:
    """Return the geodesic distance. Pass ``exact_up_to_m`` if the result is only compared with that threshold."""
    approx_m = short_distance_m(a, b)
    if exact_up_to_m <= SHORT_RANGE_M:
        return approx_m
    return when(
        approx_m > SHORT_RANGE_M, let(_normalize_endpoints(a, b), _solve_geodesic)
    ).otherwise(approx_m)


def _let_many(values: dict[str, Column], body: Callable[..., Column]) -> Column:
    """Bind several values with `let` and pass them to ``body`` as keyword arguments."""
    return let(
        struct(*alias_columns(values)),
        lambda bound: body(**{name: bound[name] for name in values}),
    )


def _normalize_endpoints(a: Column, b: Column) -> Column:
    """Map two positions to the auxiliary sphere, starting at the one farther from the equator, mirrored south."""
    swap = F.abs(a["lat"]) < F.abs(b["lat"])
    lon_diff = F.abs(b["lon"] - a["lon"])
    start_lat = when(swap, b["lat"]).otherwise(a["lat"])
    end_lat = when(swap, a["lat"]).otherwise(b["lat"])
    # Keep the start slightly off the equator, where azimuths degenerate.
    mirrored = {
        "start": -greatest(F.abs(start_lat), lit(1e-13)),
        "end": when(start_lat > 0, -end_lat).otherwise(end_lat),
    }
    return _let_many(
        {
            name: atan((1 - FLATTENING) * tan(radians(lat)))
            for name, lat in mirrored.items()
        },
        lambda start, end: struct(
            radians(least(lon_diff, 360 - lon_diff)).alias("lon_step"),
            sin(start).alias("sin_start"),
            cos(start).alias("cos_start"),
            sin(end).alias("sin_end"),
            greatest(sin(start - end) * sin(start + end), lit(0.0)).alias("widening"),
        ),
    )


def _solve_geodesic(ends: Column) -> Column:
    """Compute the geodesic length with Vincenty's series (1975), finding the initial azimuth by bisection.

    Starting from the position farther from the equator, the longitude difference at which a geodesic
    reaches the other latitude is monotonic in its azimuth (Karney 2013). Bisection therefore also
    converges for nearly antipodal positions, where Vincenty's own iteration does not.
    """

    def overshoots(
        sin_crossing: Column, arc: Column, mid: Column, on_sphere: Column
    ) -> Column:
        cos_sq = 1 - sin_crossing**2
        c = FLATTENING / 16 * cos_sq * (4 + FLATTENING * (4 - 3 * cos_sq))
        periodic_term = cos(arc) * (2 * mid**2 - 1)
        lon_correction = (
            (1 - c)
            * FLATTENING
            * sin_crossing
            * (arc + c * sin(arc) * (mid + c * periodic_term))
        )
        return on_sphere - lon_correction > ends["lon_step"]

    def compute_length_m(
        sin_crossing: Column, arc: Column, mid: Column, on_sphere: Column
    ) -> Column:
        u_sq = (1 - sin_crossing**2) * (ECCENTRICITY_SQ / (1 - ECCENTRICITY_SQ))
        a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        periodic_term = cos(arc) * (2 * mid**2 - 1) - b / 6 * mid * (
            4 * sin(arc) ** 2 - 3
        ) * (4 * mid**2 - 3)
        return POLE_RADIUS_M * a * (arc - b * sin(arc) * (mid + b / 4 * periodic_term))

    def bisect(azimuth_param: Column, step: Column) -> Column:
        return azimuth_param + when(
            _trace_geodesic(ends, azimuth_param, overshoots), step
        ).otherwise(-step)

    steps = lit([45 / 2**iteration for iteration in range(55)])
    return aggregate(
        steps,
        lit(0.0),
        bisect,
        lambda solution: _trace_geodesic(ends, solution, compute_length_m),
    )


def _trace_geodesic(
    ends: Column, azimuth_param: Column, body: Callable[..., Column]
) -> Column:
    """Trace a geodesic from the start position to the end latitude and pass the series terms to ``body``.

    The azimuth's cotangent is ``1e-20 * sinh(azimuth_param)``, which resolves azimuths very close to due east.
    """
    sin_start = ends["sin_start"]
    sin_end = ends["sin_end"]
    cotangent = 1e-20 * sinh(azimuth_param)

    def bind_series_terms(sin_crossing: Column, north_start: Column) -> Column:
        north_end = sqrt(north_start**2 + ends["widening"])
        sin_arc = F.abs(north_start * sin_end - sin_start * north_end)
        arc = atan2(sin_arc, north_start * north_end + sin_start * sin_end)
        on_sphere = atan2(
            sin_crossing * sin_arc,
            north_start * north_end + sin_crossing**2 * sin_start * sin_end,
        )
        mid = cos(2 * atan2(sin_start, north_start) + arc)
        return _let_many(
            {
                "sin_crossing": sin_crossing,
                "arc": arc,
                "mid": mid,
                "on_sphere": on_sphere,
            },
            body,
        )

    sin_crossing = ends["cos_start"] / hypot(1.0, cotangent)
    return _let_many(
        {"sin_crossing": sin_crossing, "north_start": cotangent * sin_crossing},
        bind_series_terms,
    )
