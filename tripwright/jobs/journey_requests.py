"""Process export and erasure requests for individual journeys."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripwright import settings
from tripwright.operators import journeys
from tripwright.plans.lookup import LookupTable
from tripwright.sources import csv_files, folders
from tripwright.sources.scratch import materialize, scratch_scope


def _filter_by_journeys(
    df: DataFrame, key_col: str, journey_ids: LookupTable, how: str
) -> DataFrame:
    """Return the rows whose ``key_col`` is (``semi``) or is not (``anti``) in ``journey_ids``."""
    joined_df = journey_ids.join(
        df.withColumnRenamed(key_col, "journey_id"), ["journey_id"], how
    )
    return joined_df.withColumnRenamed("journey_id", key_col).select(*df.columns)


def export_requested(
    feed: DataFrame, requests: DataFrame, output_path: str
) -> DataFrame:
    """Write each requested journey to a single sorted CSV file in ``journey=<label>``.

    Returns the exported lines. They are numbered in parallel, but each file is written by one task.
    See `folders.to_safe_folder_name` for the label format.
    """
    spark = feed.sparkSession
    requested_ids = LookupTable(journeys.get_requested_journeys(requests, "export"))
    lines_df = materialize(
        journeys.build_export_lines(
            _filter_by_journeys(feed, "journeyId", requested_ids, "semi")
        )
    )
    labelled_df = lines_df.withColumn(
        "journey", folders.to_safe_folder_name(col("journey_id"))
    )
    # Set the partition count to prevent size-based coalescing: most files are tiny and cost more to open than to write.
    repartitioned_df = labelled_df.repartition(
        2 * settings.get_parallelism(spark), "journey"
    )
    sorted_df = repartitioned_df.sortWithinPartitions("journey", "line_no")
    csv_files.write_csv(
        sorted_df.select(*journeys.EXPORT_FIELDS, "journey"),
        output_path,
        partition_by=["journey"],
    )
    return lines_df


def erase_requested(
    requests: DataFrame,
    feed: DataFrame,
    corrections: DataFrame,
    trip_rows: DataFrame,
    output_root: str,
) -> DataFrame:
    """Copy the three tables without the journeys to erase, and return removed row counts per journey and table.

    The copies are written to ``points``, ``corrections`` and ``trips``, and the counts to ``report``.
    """
    tables = {
        "points": (feed, "journeyId"),
        "corrections": (corrections, "journeyId"),
        "trips": (trip_rows, "journey_id"),
    }
    with scratch_scope(requests.sparkSession):
        ids_to_erase = LookupTable(journeys.get_requested_journeys(requests, "erase"))
        count_dfs = [ids_to_erase.table]
        for name, (df, key_col) in tables.items():
            folders.write_table(
                _filter_by_journeys(df, key_col, ids_to_erase, "anti"),
                f"{output_root}/{name}",
            )
            removed_df = _filter_by_journeys(df, key_col, ids_to_erase, "semi")
            count_dfs.append(
                removed_df.select(
                    col(key_col).alias("journey_id"), lit(1).alias(f"{name}_removed")
                )
            )

        combined_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), count_dfs
        ).fillna(0)
        report = combined_df.groupBy("journey_id").agg(
            *(F.sum(name).alias(name) for name in combined_df.columns[1:])
        )
        return folders.write_and_read_table(report, f"{output_root}/report")
