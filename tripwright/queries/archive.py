"""Queries that validate, profile and transform archived trips."""

from pyspark.sql import DataFrame, SparkSession

from tripwright.jobs.archive import parse_trip_files, write_simplified
from tripwright.operators import archive, similarity
from tripwright.queries.inputs import STUDY_ZONE, QueryInputs, with_numeric_distance
from tripwright.sources import csv_files


def trips_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trip files and return the valid rows with their endpoints and bounding boxes."""
    inputs = QueryInputs(spark, data_dir)
    return archive.compute_trip_extents(
        parse_trip_files(spark, inputs.archive_files(), inputs.output("quarantine"))
    )


def trips_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived trips whose stored length does not match their geometry."""
    return archive.find_length_mismatches(QueryInputs(spark, data_dir).archived_trips())


def trips_inside_polygon(
    spark: SparkSession, data_dir: str, zone_code: str = STUDY_ZONE
) -> DataFrame:
    """Return the archived trips fully contained in a zone."""
    inputs = QueryInputs(spark, data_dir)
    polygon = inputs.polygon(zone_code)
    trips_df = inputs.archived_trips()
    contained_df = (
        trips_df.limit(0)
        if polygon is None
        else archive.filter_within_polygon(trips_df, polygon)
    )
    return contained_df.select(*archive.TRIP_KEY, "distance_m")


def trips_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trip's geometry to a tolerance of about ten metres and report the retained vertices."""
    inputs = QueryInputs(spark, data_dir)
    return write_simplified(inputs.archive(), inputs.output("simplified"))


def trips_trim_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim 200 metres from both ends of each archived trip and return the rows exported for sharing."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = inputs.output("trimmed")
    csv_files.write_csv(archive.trim_ends(inputs.archived_trips()), output_dir)
    return with_numeric_distance(csv_files.read_trip_files(spark, output_dir))


def trip_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trip length percentiles per day and overall."""
    return archive.compute_length_percentiles(
        QueryInputs(spark, data_dir).archived_trips()
    )


def approx_similar_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip to a trip from another journey with a nearly identical route."""
    return similarity.find_similar_trips(QueryInputs(spark, data_dir).compacted_trips())
