"""Smooth GPS noise with a random-walk Kalman filter.

The filter uses the associative form of Sarkka and Garcia-Fernandez (2021): any sequence of points
reduces to a seven-value state, and two adjacent states combine into one. This lets a task filter a whole
Arrow batch with a few vectorized operations, and lets a skewed journey be filtered slice by slice.

The estimate is stored as an offset from the raw point, which is small and so avoids precision loss.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, when

from tripwright.functions.expressions import register_pickle_by_value
from tripwright.operators.points import POINT_COLUMNS
from tripwright.operators.trips import (
    GapLimits,
    order_by_journey,
    compute_journey_steps,
)
from tripwright.plans.heavy_keys import HeavyKeys
from tripwright.plans.sequences import SLICE_COL, repartition_by_slice

register_pickle_by_value(__name__)

# The effect of a sequence of points on the estimate: it scales the prior offset by a transition coefficient
# (memory) and adds its own offset and variance. Its likelihood for the prior offset is held in information
# form, as a precision (certainty) and an information vector (pull). A reset sets memory to zero.
_FILTER_STATE_COLUMNS = [
    "memory",
    "variance",
    "certainty",
    "offset_lat",
    "offset_lon",
    "pull_lat",
    "pull_lon",
]


def smooth(
    points: DataFrame,
    measurement_variance: float = 25,
    process_variance_per_s: float = 9,
    limits: GapLimits = GapLimits(),
    *,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Return each point's filtered position and variance, resetting the filter wherever a gap limit is reached."""
    delta_lat = col("lat") - col("before.lat")
    delta_lon = col("lon") - col("before.lon")
    is_continuous = ~limits.exceeded() & (F.abs(delta_lon) <= 180)
    process_variance = col("gap_s") * float(process_variance_per_s)
    precision = 1 / (process_variance + measurement_variance)
    transition = measurement_variance * precision
    step_state = (
        transition,
        transition * process_variance,
        precision,
        -transition * delta_lat,
        -transition * delta_lon,
    )
    step_state += (precision * delta_lat, precision * delta_lon)
    initial_state = (0, measurement_variance, 0, 0, 0, 0, 0)
    state_exprs = {
        name: when(is_continuous, value).otherwise(float(initial))
        for name, value, initial in zip(
            _FILTER_STATE_COLUMNS, step_state, initial_state
        )
    }

    journeys = order_by_journey(points.select(*POINT_COLUMNS), heavy)
    steps = compute_journey_steps(journeys, limits.max_gap_m).with_columns(
        **state_exprs
    )
    columns = ["journey_id", "seq", "lat", "lon", *_FILTER_STATE_COLUMNS]
    filtered = _prefix_scan(
        steps.whole.select(*columns).repartition("journey_id"), "seq"
    )
    if steps.sliced is not None:
        filtered = filtered.unionByName(
            _prefix_scan_in_slices(
                steps.sliced.select(SLICE_COL, *columns), steps.slices
            )
        )
    return filtered.select(
        "journey_id",
        "seq",
        (col("lat") + col("offset_lat")).alias("lat"),
        (col("lon") + col("offset_lon")).alias("lon"),
        "variance",
    )


def _prefix_scan(partitioned: DataFrame, order_column: str) -> DataFrame:
    """Prefix-scan each partition's states. Every journey starts with a reset, so no state leaks between journeys."""
    return partitioned.sortWithinPartitions("journey_id", order_column).mapInPandas(
        _scan_partition, partitioned.schema
    )


def _prefix_scan_in_slices(df: DataFrame, n_slices: int) -> DataFrame:
    """Prefix-scan each slice, seeded with an extra row holding the combined state of its journey's earlier slices."""
    ordered = (
        repartition_by_slice(df, n_slices)
        .sortWithinPartitions("journey_id", "seq")
        .select("journey_id", SLICE_COL, *_FILTER_STATE_COLUMNS)
    )
    cumulative = _prefix_scan(
        ordered.mapInPandas(_reduce_slices, ordered.schema).repartition("journey_id"),
        SLICE_COL,
    )
    seed_rows = cumulative.withColumn(
        SLICE_COL,
        lead(SLICE_COL).over(Window.partitionBy("journey_id").orderBy(SLICE_COL)),
    )
    seeded = df.unionByName(
        seed_rows.dropna(subset=[SLICE_COL]).withColumn("seq", lit(0)),
        allowMissingColumns=True,
    )
    return (
        _prefix_scan(repartition_by_slice(seeded, n_slices), "seq")
        .where(col("seq") > 0)
        .drop(SLICE_COL)
    )


def _combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    transition = left[0]
    variance = left[1]
    precision = left[2]
    offset = left[3:5]
    information = left[5:]
    next_transition = right[0]
    next_variance = right[1]
    next_precision = right[2]
    next_offset = right[3:5]
    next_information = right[5:]
    damping = 1 / (1 + variance * next_precision)
    return np.vstack(
        [
            next_transition * transition * damping,
            next_transition**2 * variance * damping + next_variance,
            transition**2 * next_precision * damping + precision,
            next_transition * (offset + variance * next_information) * damping
            + next_offset,
            transition * (next_information - next_precision * offset) * damping
            + information,
        ]
    )


def _scan_batch(batch: pd.DataFrame, previous_state: np.ndarray | None) -> np.ndarray:
    states = np.array(batch[_FILTER_STATE_COLUMNS].to_numpy().T, order="C")
    if previous_state is not None:
        states[:, :1] = _combine(previous_state, states[:, :1])
    stride = 1
    while stride < states.shape[1]:
        states[:, stride:] = _combine(states[:, :-stride], states[:, stride:])
        stride *= 2
    return states


def _scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    previous_state = None
    for batch in batches:
        states = _scan_batch(batch, previous_state)
        previous_state = states[:, -1:]
        yield batch.assign(**dict(zip(_FILTER_STATE_COLUMNS, states)))


def _reduce_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    slice_states = {}
    for batch in batches:
        for key, rows in batch.groupby(["journey_id", SLICE_COL], sort=False):
            slice_states[key] = _scan_batch(rows, slice_states.get(key))[:, -1:].copy()
    if slice_states:
        rows = [(*key, *state[:, 0]) for key, state in slice_states.items()]
        yield pd.DataFrame(
            rows, columns=["journey_id", SLICE_COL, *_FILTER_STATE_COLUMNS]
        )
