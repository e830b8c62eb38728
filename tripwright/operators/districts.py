"""Traffic flows between districts. Unlike general zones, each position is assigned to exactly one district."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    get,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from tripwright.functions.expressions import with_columns_evaluated_once
from tripwright.functions.geodesy import position
from tripwright.operators.archive import TRIP_KEY, destination, origin
from tripwright.operators.zone_index import ZoneIndex
from tripwright.plans.percentiles import count_agg, compute_percentiles
from tripwright.plans.sequences import OrderedGroups

OUTSIDE = "outside"
OD_COLUMNS = ("origin", "destination")


def with_district(
    df: DataFrame, districts: ZoneIndex, point: Column, output_col: str
) -> DataFrame:
    """Add the district containing a point: the smallest code if districts overlap, or `OUTSIDE` if none matches."""
    return districts.with_zones(df, point, output_col).withColumn(
        output_col, coalesce(array_min(output_col), lit(OUTSIDE))
    )


def with_origin_and_destination(trips: DataFrame, districts: ZoneIndex) -> DataFrame:
    """Add the districts of each typed trip's first and last vertices."""
    return with_district(
        with_district(trips, districts, origin(), "origin"),
        districts,
        destination(),
        "destination",
    )


def _top_n_per_group(
    df: DataFrame, group_cols: list[str], order_by: list[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group. Spark applies the limit in every task before the shuffle."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= n)


def build_od_matrix(trips: DataFrame, districts: ZoneIndex) -> DataFrame:
    """Compute trip and journey counts, median distance and share of the origin's trips per origin-destination pair."""
    od_stats = compute_percentiles(
        with_origin_and_destination(trips, districts),
        OD_COLUMNS,
        "distance_m",
        {"median_m": 50},
        {"trips": count_agg()},
        distinct=("journeys", "journey_id"),
    )
    share = col("trips") / F.sum("trips").over(Window.partitionBy("origin"))
    return od_stats.select(
        *OD_COLUMNS, "trips", "journeys", "median_m", share.alias("origin_share")
    )


def find_popular_routes(
    trips: DataFrame, districts: ZoneIndex, top_n: int = 3
) -> DataFrame:
    """Return the most frequent district sequences per origin-destination pair, from `archive.keyed_trips`."""
    vertices = trips.select(
        "trip_key", "copies", posexplode("path").alias("place", "vertex")
    )
    vertices_with_district = with_district(
        vertices, districts, col("vertex"), "district"
    )
    ordered_codes = sort_array(collect_list(struct("place", "district")))["district"]
    district_sequences = vertices_with_district.groupBy("trip_key", "copies").agg(
        ordered_codes.alias("codes")
    )
    collapsed_codes = F.filter(
        "codes", lambda code, i: ~code.eqNullSafe(get("codes", i - 1))
    )
    routes = (
        with_columns_evaluated_once(
            district_sequences, route=array_join(collapsed_codes, ">")
        )
        .groupBy(
            col("codes")[0].alias("origin"),
            element_at("codes", -1).alias("destination"),
            "route",
        )
        .agg(F.sum("copies").alias("trips"))
    )
    top_routes = _top_n_per_group(
        routes, list(OD_COLUMNS), [desc("trips"), asc("route")], top_n, "route_rank"
    )
    return top_routes.select(*OD_COLUMNS, "route_rank", "route", "trips")


def find_longest_trips(
    trips: DataFrame, districts: ZoneIndex, top_n: int = 5
) -> DataFrame:
    """Return the longest trips per origin district, ranked by stored distance."""
    trips_with_origin = with_district(trips, districts, origin(), "origin")
    order_by = [desc("distance_m"), asc("end_time"), asc("journey_id")]
    return _top_n_per_group(
        trips_with_origin, ["origin"], order_by, top_n, "trip_rank"
    ).select("origin", "trip_rank", *TRIP_KEY, "distance_m")


def compute_travel_times(vertices: OrderedGroups, districts: ZoneIndex) -> DataFrame:
    """Compute median and p90 travel seconds between districts, measured between a trip's first arrivals in each.

    Expects the output of `trips.trip_vertices`. A trip yields one sample per pair of districts it visits,
    so the number of pairs is bounded by the district count rather than the point count.
    """
    vertices_with_district = vertices.transform(
        lambda df: with_district(df, districts, position(), "district")
    )
    visits = vertices_with_district.where(col("district") != OUTSIDE).grouped_by(
        *vertices.keys, "district"
    )
    arrivals = visits.aggregate(seq=F.min("seq"), second=F.min("epoch_s"))
    ordered_arrivals = sort_array(collect_list(struct("seq", "district", "second")))
    itineraries = arrivals.groupBy(*vertices.keys).agg(ordered_arrivals.alias("stops"))
    origins = itineraries.select("stops", posexplode("stops").alias("passed", "from"))
    district_pairs = origins.select(
        "from", explode(F.slice("stops", col("passed") + 2, size("stops"))).alias("to")
    )
    travel_times = district_pairs.select(
        col("from.district").alias("from_zone"),
        col("to.district").alias("to_zone"),
        (col("to.second") - col("from.second")).alias("seconds"),
    )
    percentiles = {"median_s": 50, "p90_s": 90}
    return compute_percentiles(
        travel_times,
        ["from_zone", "to_zone"],
        "seconds",
        percentiles,
        {"trips": count_agg()},
    )
