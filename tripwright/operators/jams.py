"""Traffic jam detection: clusters of slowdowns that are adjacent in the road network and in time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
)

from tripwright.functions import timestamps
from tripwright.operators.points import has_valid_speed
from tripwright.operators.roads import RoadIndex, find_junctions, snap_to_roads
from tripwright.plans.graphs import connected_components
from tripwright.plans.lookup import LookupTable
from tripwright.plans.percentiles import compute_percentiles
from tripwright.sources.scratch import materialize

_SLOT_KEY = ["window_s", "road_id"]


def detect_traffic_jams(
    points: DataFrame, index: RoadIndex, window_s: int = 900
) -> DataFrame:
    """Return one row per jam with its start and end times, first road, and slot, road and journey counts.

    A *slot* is a (time window, road) pair. It is slow if it has at least two journeys and its median
    speed is below half the road's overall 85th percentile speed. A jam is a connected component of
    slow slots, linked when they are on the same or adjacent roads in the same or consecutive windows.
    """
    window_start = timestamps.floor_to(col("epoch_s"), window_s).alias("window_s")
    snapped = snap_to_roads(
        points.where(has_valid_speed()).select(
            "journey_id", "lon", "lat", "speed", window_start
        ),
        index,
    )
    observations = materialize(
        snapped.select(*_SLOT_KEY, "journey_id", "speed").dropna()
    )
    slow_slots = materialize(_find_slow_slots(observations))

    # A component's id is its minimum slot key, which gives the jam's start time and first road.
    components = connected_components(
        _link_adjacent_slots(slow_slots, index, window_s)
    ).select("node.*", "component")
    jam_id = coalesce("component", struct(*_SLOT_KEY)).alias("jam")
    jam_lookup = LookupTable(
        slow_slots.join(components, _SLOT_KEY, "left").select(*_SLOT_KEY, jam_id)
    )
    return (
        jam_lookup.join(observations, _SLOT_KEY)
        .groupBy(
            col("jam.window_s").alias("start_s"), col("jam.road_id").alias("first_road")
        )
        .agg(
            (F.max("window_s") + window_s).alias("end_s"),
            count_distinct(*_SLOT_KEY).alias("slots"),
            count_distinct("road_id").alias("roads"),
            count_distinct("journey_id").alias("journeys"),
        )
        .withColumnRenamed("first_road", "road_id")
    )


def _find_slow_slots(observations: DataFrame) -> DataFrame:
    """Find slow slots without a per-slot sort: the median is below a threshold iff at least half the speeds are."""
    free_flow_speeds = LookupTable(
        compute_percentiles(observations, ["road_id"], "speed", {"p85_speed": 85}, {})
    )
    has_low_median = 2 * count_if(col("speed") < col("p85_speed") / 2) >= count("*")
    is_slow = has_low_median & (F.min("journey_id") != F.max("journey_id"))
    slots = (
        free_flow_speeds.join(observations, ["road_id"])
        .groupBy(*_SLOT_KEY)
        .agg(is_slow.alias("is_slow"))
    )
    return slots.where("is_slow").select(*_SLOT_KEY)


def _link_adjacent_slots(
    slow_slots: DataFrame, index: RoadIndex, window_s: int
) -> DataFrame:
    """Build (``src``, ``dst``) edges between slow slots on the same or adjacent roads, in the same or the next window."""
    adjacent_roads = (
        find_junctions(index.roads)
        .select("road_id", "other")
        .union(index.roads.select("road_id", "road_id"))
    )
    neighbours = (
        LookupTable(adjacent_roads.distinct())
        .join(slow_slots, ["road_id"])
        .withColumn("wait_s", explode(lit([0, window_s])))
    )
    candidate_edges = neighbours.select(
        struct(*_SLOT_KEY).alias("src"),
        (col("window_s") + col("wait_s")).alias("window_s"),
        col("other").alias("road_id"),
    )
    return candidate_edges.join(slow_slots, _SLOT_KEY, "semi").select(
        "src", struct(*_SLOT_KEY).alias("dst")
    )
