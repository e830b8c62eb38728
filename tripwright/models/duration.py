"""Predicting a trip's duration from its geometry alone.

Devices report at a fixed sampling rate, so the time per segment is nearly constant within a trip, and
the rate can be inferred from the typical segment length. The model is the median time per segment for
each bucket of typical segment length; using the median makes it robust to long stops.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log2,
    map_from_arrays,
    try_element_at,
)

from tripwright.plans.percentiles import count_agg, compute_percentiles

# The `trips.segment_trips` columns used as features. Both are derived from the coordinates alone.
LINE_FEATURES = ("vertices", "typical_step_m")

_ANY_CLASS = -1
_MIN_TRIPS_PER_CLASS = 5


def _segment_count() -> Column:
    return col("vertices") - 1


def _spacing_class() -> Column:
    """Bucket the typical segment length, with two buckets per doubling. Distances on Earth span about 50."""
    return floor(2 * log2(1 + col("typical_step_m")))


@dataclass(frozen=True)
class DurationModel:
    """Seconds per segment by spacing class, with a default for rare or unseen classes."""

    paces: dict[int, float]
    default_pace: float

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel":
        """Fit on trips with the `LINE_FEATURES`, ``start_s`` and ``end_s``. With no trips, all predictions are 0."""
        pace = F.round((col("end_s") - col("start_s")) / _segment_count(), 2)
        medians = compute_percentiles(
            trips.select(_spacing_class().alias("spacing"), pace.alias("pace")),
            ["spacing"],
            "pace",
            {"median": 50},
            {"trips": count_agg()},
            overall=("spacing", _ANY_CLASS),
        )
        reliable_medians = medians.where(
            (col("trips") >= _MIN_TRIPS_PER_CLASS) | (col("spacing") == _ANY_CLASS)
        )
        paces = {row.spacing: row.median for row in reliable_medians.collect()}
        return cls(paces, paces.pop(_ANY_CLASS, 0.0))

    def predicted_s(self) -> Column:
        """Return the predicted duration in seconds for rows with the `LINE_FEATURES`."""
        pace_by_class = map_from_arrays(
            lit(list(self.paces)).cast("array<bigint>"),
            lit(list(self.paces.values())).cast("array<double>"),
        )
        return (
            coalesce(
                try_element_at(pace_by_class, _spacing_class()), lit(self.default_pace)
            )
            * _segment_count()
        )
