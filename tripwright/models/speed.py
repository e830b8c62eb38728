"""Predicting the expected speed for a location, heading and time.

The model adds three effects to the mean speed, each fitted on the residuals of the previous ones:
the street, the position and direction on it, and the local hour. A journey counts once per context
regardless of its number of points, and effects supported by few journeys are shrunk towards zero.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from tripwright.functions import grid, timestamps
from tripwright.functions.geodesy import position
from tripwright.operators.points import MAX_SPEED_KMH
from tripwright.plans.lookup import LookupTable

MIN_MOVING_KMH = 5

_CONTEXTS = ("street", "spot", "hour")

# Shrinkage constant: an effect estimated from this many journeys gets a weight of 0.5.
_HALF_WEIGHT_JOURNEYS = 5


def context_columns() -> list[Column]:
    """Return the model's feature columns, derived from position, heading and capture time only."""
    heading = col("heading")
    captured_ts = col("captured_ts")

    def bucket_heading(width_deg: int, n_sectors: int) -> Column:
        return when(
            heading.between(0, 360), floor(heading / width_deg + 0.5) % n_sectors
        ).otherwise(-1)

    keys = (
        xxhash64(grid.position_to_cell_id(position(), 9), bucket_heading(90, 2)),
        xxhash64(grid.position_to_cell_id(position(), 11), bucket_heading(45, 8)),
        xxhash64(
            timestamps.extract_local_hour(captured_ts),
            timestamps.is_weekend(timestamps.extract_local_date(captured_ts)),
        ),
    )
    return [key.alias(name) for name, key in zip(_CONTEXTS, keys)]


@dataclass(frozen=True)
class SpeedModel:
    """The mean speed and a lookup table of effects for each context."""

    mean: float
    effects: tuple[LookupTable, ...] = ()

    @classmethod
    def fit(cls, points: DataFrame) -> "SpeedModel":
        """Fit on rows with ``journey_id``, ``speed`` and the `context_columns`."""
        model = cls(points.agg(avg("speed")).first()[0] or float(MIN_MOVING_KMH))
        for context in _CONTEXTS:
            by_journey = model.predict(points).groupBy(context, "journey_id")
            residuals = by_journey.agg(
                avg(col("speed") - col("predicted")).alias("miss")
            )
            effect = F.sum("miss") / (count("*") + _HALF_WEIGHT_JOURNEYS)
            effect_lookup = LookupTable(
                residuals.groupBy(context).agg(effect.alias("effect"))
            )
            model = replace(model, effects=(*model.effects, effect_lookup))
        return model

    def predict(self, points: DataFrame) -> DataFrame:
        """Add the ``predicted`` speed to rows with the `context_columns`; an unseen context has no effect."""
        predicted = col("predicted")
        predictions = points.withColumn("predicted", lit(self.mean))
        for context, effect_lookup in zip(_CONTEXTS, self.effects):
            joined = effect_lookup.join(predictions, [context], "left")
            predictions = joined.withColumn(
                "predicted", predicted + coalesce("effect", lit(0.0))
            ).drop("effect")
        return predictions.withColumn(
            "predicted",
            least(greatest(predicted, lit(MIN_MOVING_KMH)), lit(MAX_SPEED_KMH)),
        )
