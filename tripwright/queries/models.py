"""Queries for clustering and for predictive models with a time-based train/test split."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tripwright.functions.expressions import create_literal_df
from tripwright.functions.timestamps import HOUR_S
from tripwright.models import clusters, demand, limits
from tripwright.models.destination import PREFIX_VERTICES, DestinationModel, path_prefix
from tripwright.models.duration import LINE_FEATURES, DurationModel
from tripwright.models.speed import MIN_MOVING_KMH, SpeedModel, context_columns
from tripwright.operators import anomalies, points
from tripwright.operators.archive import TRIP_KEY, destination
from tripwright.operators.districts import with_district
from tripwright.operators.roads import RoadIndex
from tripwright.operators.trips import segment_trips
from tripwright.queries.inputs import STUDY_ZONE, QueryInputs
from tripwright.sources.scratch import materialize

# Train/test cutoffs for the feed and archive models; earlier records are used for training.
FEED_CUTOFF_S = int(datetime(2023, 11, 7, tzinfo=UTC).timestamp())
ARCHIVE_CUTOFF_S = int(datetime(2023, 10, 26, tzinfo=UTC).timestamp())

_HOURS_PER_WEEK = 168


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff_s: int = FEED_CUTOFF_S
) -> DataFrame:
    """Return the actual and predicted durations of trips ending at or after the cutoff."""
    inputs = QueryInputs(spark, data_dir)
    trips_df = segment_trips(
        inputs.points(), numbered=True, heavy=inputs.heavy_journeys()
    )
    features_df = materialize(
        trips_df.select("journey_id", "trip_no", "start_s", "end_s", *LINE_FEATURES)
    )
    model = DurationModel.fit(features_df.where(col("end_s") < cutoff_s))
    actual_s = col("end_s") - col("start_s")
    test_df = features_df.where(col("end_s") >= cutoff_s)
    return test_df.select(
        "journey_id",
        "trip_no",
        actual_s.alias("actual_s"),
        model.predicted_s().alias("predicted_s"),
    )


def trip_destination_model(
    spark: SparkSession, data_dir: str, cutoff_s: int = ARCHIVE_CUTOFF_S
) -> DataFrame:
    """Return the actual and predicted destination districts of archived trips ending at or after the cutoff."""
    inputs = QueryInputs(spark, data_dir)
    eligible_df = inputs.compacted_trips().where(size("path") >= 2 * PREFIX_VERTICES)
    labelled_df = with_district(
        eligible_df, inputs.zone_index("district"), destination(), "destination"
    )
    features_df = materialize(
        labelled_df.select(*TRIP_KEY, "end_s", path_prefix(), "destination")
    )
    model = DestinationModel.fit(features_df.where(col("end_s") < cutoff_s))
    predictions_df = model.predict(features_df.where(col("end_s") >= cutoff_s))
    return predictions_df.select(
        *TRIP_KEY, col("destination").alias("actual"), "predicted"
    )


def region_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff_s: int = ARCHIVE_CUTOFF_S,
    history_weeks: int = 3,
) -> DataFrame:
    """Return the actual and forecast hourly arrivals per region for the week after the cutoff."""
    inputs = QueryInputs(spark, data_dir)
    start_s = cutoff_s - history_weeks * _HOURS_PER_WEEK * HOUR_S
    hours = (history_weeks + 1) * _HOURS_PER_WEEK
    arrivals_df = demand.count_hourly_arrivals(
        inputs.compacted_trips(), inputs.zone_index("region"), start_s, hours
    )
    return demand.forecast_arrivals(arrivals_df, cutoff_s)


def expected_speed_model(
    spark: SparkSession, data_dir: str, cutoff_s: int = FEED_CUTOFF_S
) -> DataFrame:
    """Return the actual and predicted speeds of moving points captured at or after the cutoff."""
    moving_df = points.get_latest_revisions(
        QueryInputs(spark, data_dir).points()
    ).where(points.has_valid_speed(MIN_MOVING_KMH))
    features_df = materialize(
        moving_df.select(
            "data_point_id", "journey_id", "epoch_s", "speed", *context_columns()
        )
    )
    model = SpeedModel.fit(features_df.where(col("epoch_s") < cutoff_s))
    predictions_df = model.predict(features_df.where(col("epoch_s") >= cutoff_s))
    return predictions_df.select(
        "data_point_id", col("speed").alias("actual"), "predicted"
    )


def road_limit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's posted speed limit and the limit predicted from its traffic."""
    inputs = QueryInputs(spark, data_dir)
    return limits.predict_speed_limits(inputs.points(), RoadIndex(inputs.roads()))


def trip_end_centres(
    spark: SparkSession, data_dir: str, zone_code: str = STUDY_ZONE, count: int = 8
) -> DataFrame:
    """Cluster archived trip ends within a zone to suggest sites, such as for charging stations."""
    inputs = QueryInputs(spark, data_dir)
    polygon = inputs.polygon(zone_code)
    if polygon is None:
        return create_literal_df(
            spark, [], "centre_no int, lon double, lat double, trip_ends bigint"
        )
    return clusters.cluster_trip_ends(inputs.archived_trips(), polygon, count)


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster journeys into three driving styles using speed and acceleration features."""
    inputs = QueryInputs(spark, data_dir)
    return clusters.cluster_driving_styles(
        clusters.compute_driving_features(
            inputs.points(), heavy=inputs.heavy_journeys()
        )
    )


def unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score archived trips by deviation from the typical route between their origin and destination districts."""
    inputs = QueryInputs(spark, data_dir)
    return anomalies.detect_anomalous_trips(
        inputs.compacted_trips(), inputs.zone_index("district")
    )
