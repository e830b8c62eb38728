"""Clustering of trip destinations and driving behaviour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)

from tripwright.functions.polygon import Polygon
from tripwright.models.kmeans import fit_centres, nearest_centre
from tripwright.operators.archive import destination
from tripwright.operators.journeys import keep_last_per_second
from tripwright.operators.points import has_valid_speed, filter_inside_polygon
from tripwright.plans.heavy_keys import HeavyKeys
from tripwright.plans.sequences import OrderedGroups, lag
from tripwright.sources.scratch import materialize, materialize_with_metrics


def cluster_trip_ends(
    trips: DataFrame, area: Polygon, n_clusters: int = 8
) -> DataFrame:
    """Cluster the destinations of parsed trips within an area and return the centres, numbered west to east."""
    destinations = filter_inside_polygon(
        trips.select(inline(array(destination()))), area
    )
    weighted_points = materialize(
        destinations.groupBy("lon", "lat").count().toDF("x", "y", "weight")
    )
    centres = fit_centres(weighted_points, n_clusters, tolerance=2e-5)
    cluster_sizes = weighted_points.groupBy(
        nearest_centre(centres).alias("centre")
    ).agg(F.sum("weight").alias("trip_ends"))
    lon, lat = (
        get(lit(axis.tolist()).cast("array<double>"), "centre") for axis in centres.T
    )
    return cluster_sizes.select(
        (col("centre") + 1).alias("centre_no"),
        lon.alias("lon"),
        lat.alias("lat"),
        "trip_ends",
    )


def compute_driving_features(
    points: DataFrame,
    max_step_s: int = 15,
    min_pairs: int = 10,
    *,
    heavy: HeavyKeys | None = None
) -> DataFrame:
    """Compute ``mean_speed`` and ``mean_change`` (km/h per second) for journeys with enough speed readings."""
    readings = points.where(has_valid_speed()).select("journey_id", "epoch_s", "speed")
    deduplicated = keep_last_per_second(
        OrderedGroups.of(readings, ["journey_id"], ["epoch_s", "speed"], heavy)
    )
    step_s = col("epoch_s") - col("before.epoch_s")
    abs_acceleration = when(
        step_s <= max_step_s, F.abs(col("speed") - col("before.speed")) / step_s
    )
    journeys = deduplicated.scan(before=lag("epoch_s", "speed")).aggregate(
        mean_speed=avg("speed"),
        mean_change=avg(abs_acceleration),
        pairs=count(abs_acceleration),
    )
    return journeys.where(col("pairs") >= min_pairs).drop("pairs")


def cluster_driving_styles(journeys: DataFrame, n_clusters: int = 3) -> DataFrame:
    """Add a ``style`` cluster to the output of `compute_driving_features`, numbered from 0 by ascending speed."""
    axes = {"x": "mean_speed", "y": "mean_change"}
    moments = [
        struct(avg(name).alias("mean"), stddev_pop(name).alias("spread"))
        for name in axes.values()
    ]
    features, feature_stats = materialize_with_metrics(journeys, *moments)
    for (axis, name), (mean, stddev) in zip(axes.items(), feature_stats):
        has_variance = stddev is not None and stddev > 1e-12 * abs(mean)
        features = features.withColumn(
            axis, (col(name) - mean) / stddev if has_variance else lit(0.0)
        )
    centres = fit_centres(
        features.withColumn("weight", lit(1)), n_clusters, tolerance=1e-3
    )
    return features.select(
        "journey_id", *axes.values(), nearest_centre(centres).alias("style")
    )
