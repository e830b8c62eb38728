"""Find trips with near-duplicate routes using MinHash LSH banding (Broder 1997)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_intersect,
    array_min,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tripwright.functions import grid
from tripwright.functions.expressions import row_digest, with_columns_evaluated_once
from tripwright.operators.archive import TRIP_KEY
from tripwright.plans.heavy_keys import find_heavy_keys
from tripwright.plans.lookup import LookupTable, salted_join
from tripwright.sources.scratch import materialize

# Two footprints of similarity 0.85 share at least one band with a probability of 99.9 percent.
_BANDS = 14
_HASHES_PER_BAND = 6


def find_similar_trips(
    trips: DataFrame, zoom: int = 8, min_similarity: float = 0.7
) -> DataFrame:
    """Match each trip from `archive.compacted_trips` to a trip of another journey with a similar footprint.

    A footprint is the set of cells containing a trip's vertices; footprints are compared by exact Jaccard
    similarity. Only one match is needed, which keeps the cost linear on busy routes: identical footprints
    are deduplicated first, and the rest are compared with two representatives per LSH bucket. Only routes
    still unmatched are joined to all routes of other journeys in their buckets, never to their own journey's.
    """
    cells = sort_array(
        array_distinct(
            transform("path", lambda vertex: grid.position_to_cell_id(vertex, zoom))
        )
    )
    footprints = with_columns_evaluated_once(trips, footprint=cells).select(
        *TRIP_KEY, "footprint"
    )
    footprints = materialize(footprints.withColumn("route", row_digest("footprint")))

    # If several journeys share a route, its minimum and maximum trip keys belong to different journeys.
    trip_key = struct(*TRIP_KEY)
    routes = footprints.groupBy("route").agg(
        any_value("footprint").alias("footprint"),
        F.min(trip_key).alias("least"),
        F.max(trip_key).alias("greatest"),
    )
    routes = materialize(_with_lsh_buckets(routes))
    is_shared = col("least.journey_id") != col("greatest.journey_id")
    journey_ids = struct(
        col("least.journey_id").alias("least"),
        col("greatest.journey_id").alias("greatest"),
    )
    route_summary = struct(
        journey_ids.alias("owners"), size("footprint").alias("cells"), "route"
    )
    members = routes.select(
        explode("buckets").alias("bucket"),
        route_summary.alias("other"),
        journey_ids.alias("owners"),
    )
    probes = routes.where(~is_shared).select(
        explode("buckets").alias("bucket"), route_summary.alias("own"), "route"
    )

    bucket_bounds = members.groupBy("bucket").agg(
        array(F.min("other"), F.max("other")).alias("pair")
    )
    representatives = bucket_bounds.select("bucket", explode("pair").alias("other"))
    heavy_keys = find_heavy_keys(probes, ["bucket"])
    initial_matches = materialize(
        _find_best_matches(
            salted_join(probes, representatives, ["bucket"], heavy=heavy_keys),
            routes,
            min_similarity,
        )
    )

    unmatched = probes.join(initial_matches, "route", "anti")
    bucket_journeys = salted_join(
        unmatched,
        members.select("bucket", "owners").distinct(),
        ["bucket"],
        heavy=heavy_keys,
    )
    other_journeys = bucket_journeys.where(col("owners") != col("own.owners"))
    fallback_pairs = salted_join(
        other_journeys, members, ["bucket", "owners"], heavy=heavy_keys
    )
    exact_matches = routes.where(is_shared).select(
        "route", struct(lit(1.0).alias("similarity"), "least", "greatest")
    )
    matches = LookupTable(
        initial_matches.union(
            _find_best_matches(fallback_pairs, routes, min_similarity)
        ).union(exact_matches)
    )

    min_trip = col("match.least")
    max_trip = col("match.greatest")
    matched_trip = when(
        min_trip["journey_id"] != col("journey_id"), min_trip
    ).otherwise(max_trip)
    return matches.join(footprints, ["route"], "left").select(
        *TRIP_KEY,
        size("footprint").alias("cells"),
        matched_trip["journey_id"].alias("match_journey_id"),
        matched_trip["end_time"].alias("match_end_time"),
        "match.similarity",
    )


def _with_lsh_buckets(routes: DataFrame) -> DataFrame:
    """Add each route's LSH ``buckets``, one per band of its MinHash signature."""

    def hash_band(band: Column) -> Column:
        seeds = [band * _HASHES_PER_BAND + row for row in range(_HASHES_PER_BAND)]
        return xxhash64(*(min_hash(seed) for seed in seeds))

    def min_hash(seed: Column) -> Column:
        return array_min(transform("footprint", lambda cell: xxhash64(cell, seed)))

    return routes.withColumn(
        "buckets", transform(sequence(lit(1), lit(_BANDS)), hash_band)
    )


def _find_best_matches(
    pairs: DataFrame, routes: DataFrame, min_similarity: float
) -> DataFrame:
    """For each ``own`` route in the candidate pairs, find the most similar ``other`` route of another journey.

    Footprints are joined once per distinct pair, and only if their size ratio meets ``min_similarity``.
    """
    own, other = col("own"), col("other")
    has_similar_size = (
        least(own["cells"], other["cells"]) / greatest(own["cells"], other["cells"])
        >= min_similarity
    )
    candidates = pairs.where((own["owners"] != other["owners"]) & has_similar_size)
    other_routes = routes.select(
        col("route").alias("partner"),
        col("footprint").alias("theirs"),
        "least",
        "greatest",
    )
    joined = (
        candidates.select("route", other["route"].alias("partner"))
        .distinct()
        .join(other_routes, "partner")
    )

    intersection_size = size(array_intersect("footprint", "theirs"))
    similarity = intersection_size / (
        size("footprint") + size("theirs") - intersection_size
    )
    scored = with_columns_evaluated_once(
        joined.join(routes.select("route", "footprint"), "route"), similarity=similarity
    )
    best_match = F.max(struct("similarity", "least", "greatest")).alias("match")
    return (
        scored.where(col("similarity") >= min_similarity)
        .groupBy("route")
        .agg(best_match)
    )
