"""Weighted 2D k-means for a small number of clusters and any number of rows.

A single random initialisation, as in MLlib, can converge to a poor local optimum, and every restart
costs more passes over the data. In two dimensions a grid of a few thousand cells approximates the data
well enough to run many restarts on it instead. Only the best result is then refined on all rows.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, struct

from tripwright.sources.scratch import materialize_with_metrics

# The coarsest grid always fits within the cell limit.
_GRID_SIDES = (1 << 24, 1 << 10, 1 << 6)
_MAX_CELLS = (_GRID_SIDES[-1] + 1) ** 2
_NUM_INITIALIZATIONS = 24


def _nearest_centre_struct(centres: np.ndarray) -> Column:
    x, y = col("x"), col("y")
    candidates = [
        struct(
            ((x - cx) * (x - cx) + (y - cy) * (y - cy)).alias("distance_sq"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, (cx, cy) in enumerate(centres.tolist())
    ]
    return least(*candidates) if len(candidates) > 1 else candidates[0]


def nearest_centre(centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to a row's ``x`` and ``y``, breaking ties by lowest index."""
    return (
        _nearest_centre_struct(centres)["cluster"]
        if len(centres)
        else lit(None).cast("int")
    )


def fit_centres(df: DataFrame, n_clusters: int, tolerance: float) -> np.ndarray:
    """Fit cluster centres to rows of ``x``, ``y`` and ``weight``, and return them sorted by x, then y.

    Returns ``n_clusters`` centres, or one per distinct position if there are fewer. Each centre is
    assigned at least one row and lies within ``tolerance`` of the weighted mean of its rows.
    """
    extent = greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
    df, (min_x, min_y, side_length) = materialize_with_metrics(
        df.select("x", "y", "weight"), F.min("x"), F.min("y"), extent
    )
    if side_length is None:
        return np.empty((0, 2))

    centres = _choose_initial_centres(
        _aggregate_to_grid(df, min_x, min_y, side_length or 1.0), n_clusters
    )
    while True:
        centres = np.unique(centres, axis=0)
        closest = _nearest_centre_struct(centres)
        farthest = F.max(
            struct(closest["distance_sq"].alias("distance_sq"), "x", "y")
        ).alias("farthest")
        clusters = sorted(
            df.groupBy(closest["cluster"]).agg(*_weighted_mean(), farthest).collect()
        )
        means = np.array([(cluster.x, cluster.y) for cluster in clusters])
        outlier = max(cluster.farthest for cluster in clusters)
        if len(clusters) < n_clusters and outlier.distance_sq > 0:
            assigned_centres = centres[[cluster[0] for cluster in clusters]]
            centres = np.vstack([assigned_centres, (outlier.x, outlier.y)])
        elif (
            len(means) == len(centres)
            and np.hypot(*(means - centres).T).max() <= tolerance
        ):
            return centres
        elif outlier.distance_sq == 0:
            return centres[[cluster[0] for cluster in clusters]]
        else:
            centres = means


def _weighted_mean() -> list[Column]:
    return [
        (F.sum(col(axis) * col("weight")) / F.sum("weight")).alias(axis)
        for axis in ("x", "y")
    ]


def _aggregate_to_grid(
    df: DataFrame, min_x: float, min_y: float, side_length: float
) -> np.ndarray:
    """Return the centroid and total weight of each non-empty cell in the finest grid within the cell limit."""
    for cells_per_side in _GRID_SIDES:
        cell_keys = [
            floor((col(axis) - axis_min) / side_length * cells_per_side)
            for axis, axis_min in (("x", min_x), ("y", min_y))
        ]
        cell_stats = df.groupBy(*cell_keys).agg(
            *_weighted_mean(), F.sum("weight").alias("weight")
        )
        summary = (
            cell_stats.select("x", "y", "weight").orderBy("x", "y").take(_MAX_CELLS + 1)
        )
        if len(summary) <= _MAX_CELLS:
            break
    return np.array(summary, dtype=float)


def _choose_initial_centres(summary: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the best centres from several k-means++ runs (Arthur and Vassilvitskii 2007) on the grid summary."""
    points = summary[:, 0] + 1j * summary[:, 1]
    weights = summary[:, 2]
    rng = np.random.default_rng(0)

    def seed_centres() -> np.ndarray:
        centres = rng.choice(points, 1, p=weights / weights.sum())
        while (
            len(centres) < n_clusters
            and (
                sampling_weights := weights
                * np.abs(points - centres[:, None]).min(0) ** 2
            ).any()
        ):
            centres = np.append(
                centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())
            )
        return centres

    def run_lloyd(
        centres: np.ndarray, rel_tolerance: float
    ) -> tuple[float, np.ndarray]:
        cost = np.inf
        while True:
            distances = np.abs(points - centres[:, None])
            cost, previous_cost = weights @ distances.min(0) ** 2, cost
            if cost >= (1 - rel_tolerance) * previous_cost:
                return cost, centres
            labels = distances.argmin(0)
            centres = np.array(
                [
                    np.average(points[labels == c], weights=weights[labels == c])
                    for c in np.unique(labels)
                ]
            )

    _, best_centres = min(
        (run_lloyd(seed_centres(), 1e-3) for _ in range(_NUM_INITIALIZATIONS)),
        key=lambda result: result[0],
    )
    _, refined_centres = run_lloyd(best_centres, 0)
    return np.column_stack([refined_centres.real, refined_centres.imag])
