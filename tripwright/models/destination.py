"""Predicting a trip's destination from its first few vertices.

The prediction is a weighted vote among historical trips with the same origin cell and initial direction.
Trips are matched at several resolutions, and contexts with few training trips are down-weighted.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    col,
    collect_list,
    cos,
    desc,
    explode,
    floor,
    get,
    inline,
    lit,
    pmod,
    radians,
    struct,
    try_element_at,
    xxhash64,
)

from tripwright.functions import grid
from tripwright.operators.archive import TRIP_KEY
from tripwright.operators.districts import OUTSIDE
from tripwright.plans.lookup import LookupTable

PREFIX_VERTICES = 5

# Zoom level of the origin cell and number of compass sectors, from town scale down to kerb scale.
_RESOLUTIONS = ((0, 1), (5, 4), (7, 4), (9, 8), (12, 8))

# Smoothing constant: a context with this many trips gets a weight of 0.5.
_HALF_WEIGHT_TRIPS = 10


def path_prefix() -> Column:
    """Return the prefix of ``path`` used as model input, aliased as ``opening``."""
    return F.slice("path", 1, PREFIX_VERTICES).alias("opening")


def _explode_contexts() -> Column:
    start = get("opening", 0)
    end = try_element_at("opening", lit(-1))
    east_offset = (end["lon"] - start["lon"]) * cos(radians(start["lat"]))
    angle_turns = atan2(end["lat"] - start["lat"], east_offset) / math.tau
    keys = [
        xxhash64(
            lit(zoom),
            grid.position_to_cell_id(start, zoom),
            pmod(floor(angle_turns * sectors + 0.5), lit(sectors)),
        )
        for zoom, sectors in _RESOLUTIONS
    ]
    return explode(array(*keys)).alias("context")


@dataclass(frozen=True)
class DestinationModel:
    """Destination votes per context, with the most frequent destination as the fallback for unmatched trips."""

    votes: LookupTable
    fallback: str

    @classmethod
    def fit(cls, trips: DataFrame) -> "DestinationModel":
        """Fit on trips with the `path_prefix` column and ``destination``."""
        counts = (
            trips.select("destination", _explode_contexts())
            .groupBy("context", "destination")
            .count()
        )
        votes = counts.groupBy("context").agg(
            collect_list(struct(col("destination").alias("predicted"), "count")).alias(
                "ballots"
            ),
            (F.sum("count") + _HALF_WEIGHT_TRIPS).alias("electorate"),
        )
        most_frequent = (
            trips.groupBy("destination")
            .count()
            .orderBy(desc("count"), "destination")
            .first()
        )
        return cls(
            LookupTable(votes), most_frequent.destination if most_frequent else OUTSIDE
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted`` to trips that have the `path_prefix` column and are unique by journey and end time."""
        candidates = self.votes.join(
            trips.select(*TRIP_KEY, _explode_contexts()), ["context"]
        ).select("*", inline("ballots"))
        # Integer weights sum to the same total in any order, which keeps tie-breaking deterministic.
        vote_weight = floor(col("count") / col("electorate") * 1e9)
        scores = candidates.groupBy(*TRIP_KEY, "predicted").agg(
            (-F.sum(vote_weight)).alias("against")
        )
        predictions = scores.groupBy(*TRIP_KEY).agg(
            F.min(struct("against", "predicted"))["predicted"].alias("predicted")
        )
        return trips.join(predictions, list(TRIP_KEY), "left").fillna(
            {"predicted": self.fallback}
        )
