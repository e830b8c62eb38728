"""Inferring speed limits from observed vehicle speeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from tripwright.operators.points import has_valid_speed
from tripwright.operators.roads import RoadIndex, snap_to_roads
from tripwright.plans.lookup import LookupTable
from tripwright.plans.percentiles import count_agg, compute_percentiles
from tripwright.sources.scratch import materialize


def predict_speed_limits(
    points: DataFrame, index: RoadIndex, percentile: int = 80, bandwidth_kmh: int = 8
) -> DataFrame:
    """Return each valid road with its ``points`` count, known ``speed_limit`` and ``predicted`` limit.

    A road's ``pace`` is the given ``percentile`` of its observed speeds. Every road with a known limit
    votes for that limit at paces within ``bandwidth_kmh`` of its own, weighted by a triangular kernel.
    Predictions are leave-one-out: votes are integers, so a road's own votes subtract exactly and its limit
    cannot leak. A road with no points or no votes falls back to the most frequent limit of the other roads.
    """
    pace, limit = col("pace"), col("limit")
    snapped = snap_to_roads(
        points.where(has_valid_speed()).select("lon", "lat", "speed"), index
    ).dropna()
    speed_stats = compute_percentiles(
        snapped, ["road_id"], "speed", {"pace": percentile}, {"points": count_agg()}
    )
    roads = index.roads.select("road_id", "speed_limit").join(
        speed_stats, "road_id", "left"
    )
    roads = materialize(roads.fillna(0, ["points"]).withColumn("pace", floor(pace)))

    labelled_roads = roads.where(col("speed_limit").isNotNull()).withColumnRenamed(
        "speed_limit", "limit"
    )
    with_offsets = labelled_roads.dropna().withColumn(
        "apart", explode(sequence(lit(1 - bandwidth_kmh), lit(bandwidth_kmh - 1)))
    )
    votes_by_pace = with_offsets.groupBy(
        (pace + col("apart")).alias("pace"), limit
    ).agg(
        F.sum(bandwidth_kmh - F.abs("apart")).alias("votes"),
        lit(bandwidth_kmh).alias("own_votes"),
    )
    # Fallback limits use a sentinel pace that no vote can have. The top two suffice for leave-one-out.
    sentinel_pace = lit(-bandwidth_kmh).cast("bigint")
    fallback_limits = (
        labelled_roads.groupBy(limit).count().orderBy(desc("count"), limit).limit(2)
    )
    vote_lookup = LookupTable(
        votes_by_pace.union(
            fallback_limits.select(sentinel_pace, limit, "count", lit(1))
        )
    )

    votes = col("votes") - when(
        limit == col("speed_limit"), col("own_votes")
    ).otherwise(0)
    sort_key = when(
        votes > 0, struct(pace != sentinel_pace, votes, -limit.cast("bigint"))
    )
    candidates = vote_lookup.join(
        roads.withColumn("pace", explode(array(pace, sentinel_pace))), ["pace"], "left"
    )
    return candidates.groupBy("road_id", "points", "speed_limit").agg(
        max_by(limit, sort_key).alias("predicted")
    )
