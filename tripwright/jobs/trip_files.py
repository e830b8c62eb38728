"""Five file-to-CSV jobs for segmenting trips, filtering trips and exporting a journey.

Each job validates its arguments before reading and overwrites its output folder, so rerunning an
interrupted job leaves no stale or duplicate rows.
"""

import logging
from collections.abc import Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tripwright.functions.expressions import with_columns_evaluated_once
from tripwright.functions.polygon import Polygon
from tripwright.jobs.concurrency import side_jobs
from tripwright.operators import archive, journeys, points, trips
from tripwright.operators.trips import GapLimits
from tripwright.sources import csv_files, folders
from tripwright.sources.feed import read_feed
from tripwright.sources.scratch import materialize_with_metrics, scratch_scope

log = logging.getLogger(__name__)


class InvalidRowsError(ValueError):
    """Raised when a job in strict mode encounters invalid input rows."""


@dataclass(frozen=True)
class RejectPolicy:
    """Policy for handling invalid input rows.

    Rejected rows are always counted, and are written as Parquet if ``path`` is set. If ``strict``,
    they fail the job before its output is modified.
    """

    path: str | None = None
    strict: bool = False

    def take(self, rejected_df: DataFrame, count: int | None = None) -> int:
        """Apply the policy to rejected rows and return their count. Pass ``count`` if it is already known."""
        if self.path:
            rejected_df = folders.write_and_read_table(rejected_df, self.path)
        count = rejected_df.count() if count is None else count
        log.info("set %d unusable rows aside", count)
        if count and self.strict:
            raise InvalidRowsError(
                f"{count} input rows are unusable, among them {str(rejected_df.first()):.500}"
            )
        return count

    @contextmanager
    def taking(
        self, rejected_df: DataFrame, count: int | None = None
    ) -> Iterator[Future[int]]:
        """Run `take` concurrently with the ``with`` block, or before it if ``strict``."""
        with side_jobs(rejected_df.sparkSession, at_once=1) as submit:
            future = submit(self.take, rejected_df, count)
            if self.strict:
                future.result()
            yield future


@dataclass(frozen=True)
class JobReport:
    """Counts of output rows written and input rows rejected by a job."""

    rows_written: int
    rows_set_aside: int


def make_trips(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    limits: GapLimits = GapLimits(),
    rejects: RejectPolicy = RejectPolicy(),
) -> JobReport:
    """Segment points from Parquet files into trips and write them as CSV with a header."""
    with _job_scope(spark, input_path, output_path, rejects.path):
        return _write_trips(
            read_feed(spark, input_path), None, limits, output_path, rejects
        )


def make_trips_in_polygon(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    polygon: str | None,
    *,
    limits: GapLimits = GapLimits(),
    rejects: RejectPolicy = RejectPolicy(),
) -> JobReport:
    """Like `make_trips`, but use only the points strictly inside a WKT polygon.

    Lines are not clipped: the last point before an exit and the first after re-entry become consecutive.
    """
    area = Polygon(polygon)
    with _job_scope(spark, input_path, output_path, rejects.path):
        return _write_trips(
            read_feed(spark, input_path), area, limits, output_path, rejects
        )


def filter_by_length(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    threshold_m: str | int | None,
    *,
    input_header: bool = True,
    single_file: bool = True,
    rejects: RejectPolicy = RejectPolicy(),
) -> JobReport:
    """Write the trip rows whose stored length exceeds the threshold as CSV with a header.

    With ``single_file``, one task writes all output. Otherwise, each task writes its own file.
    """
    threshold = archive.read_threshold(threshold_m)
    with _job_scope(spark, input_path, output_path, rejects.path):
        trips_df = csv_files.read_trip_files(spark, input_path, input_header)
        return _filter_and_write(
            trips_df,
            archive.is_longer_than(threshold),
            output_path,
            rejects,
            True,
            single_file,
        )


def filter_by_polygon(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    polygon: str | None,
    *,
    input_header: bool = True,
    header: bool = False,
    single_file: bool = True,
    rejects: RejectPolicy = RejectPolicy(),
) -> JobReport:
    """Write the trip rows whose line intersects a polygon as CSV, by default without a header.

    With ``single_file``, one task writes all output. Otherwise, each task writes its own file.
    """
    area = Polygon(polygon)
    with _job_scope(spark, input_path, output_path, rejects.path):
        trips_df = csv_files.read_trip_files(spark, input_path, input_header)
        return _filter_and_write(
            trips_df,
            archive.line_intersects(area),
            output_path,
            rejects,
            header,
            single_file,
        )


def export_journey(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    journey_id: str | None,
    *,
    by_instant: bool = False,
    rejects: RejectPolicy = RejectPolicy(),
) -> JobReport:
    """Write a journey's points to one CSV file with a header; see `journeys.build_export_lines` for the sort order."""
    with _job_scope(spark, input_path, output_path, rejects.path):
        _, report = write_journey(
            read_feed(spark, input_path), journey_id, output_path, by_instant, rejects
        )
        return report


def write_journey(
    feed: DataFrame,
    journey_id: str | None,
    output_path: str,
    by_instant: bool = False,
    rejects: RejectPolicy = RejectPolicy(),
) -> tuple[DataFrame, JobReport]:
    """Like `export_journey`, but take a DataFrame and also return the numbered output lines."""
    journey_df = feed.where(col("journeyId") == lit(journey_id))
    with rejects.taking(journey_df.where(~journeys.is_exportable())) as rejects_future:
        lines_df, (line_count,) = materialize_with_metrics(
            journeys.build_export_lines(journey_df, by_instant),
            F.count("*"),
            compression=csv_files.STAGING_CODEC,
        )
        sorted_df = csv_files.to_single_sorted_partition(lines_df, order="line_no")
        csv_files.write_csv(sorted_df.select(*journeys.EXPORT_FIELDS), output_path)
    return lines_df, JobReport(line_count, rejects_future.result())


@contextmanager
def _job_scope(
    spark: SparkSession, input_path: str, *output_paths: str | None
) -> Iterator[None]:
    for path in filter(None, output_paths):
        folders.require_input_outside_output(spark, input_path, path)
    with scratch_scope(spark):
        yield


def _write_trips(
    feed: DataFrame,
    area: Polygon | None,
    limits: GapLimits,
    output_path: str,
    rejects: RejectPolicy,
) -> JobReport:
    """Write trips from the feed's valid points, optionally limited to ``area``, and reject invalid rows.

    Invalid rows need a separate scan only if they are stored or must fail the job up front. Otherwise
    they are counted from observed metrics during segmentation, which may overcount if a stage is retried.
    """

    def segment_and_write(valid_df: DataFrame) -> int:
        filtered_df = (
            valid_df if area is None else points.filter_inside_polygon(valid_df, area)
        )
        trips_df = trips.as_trip_rows(
            trips.segment_trips(filtered_df, limits, heavy=trips.heavy_journeys(feed))
        )
        output_metrics = Observation()
        csv_files.write_csv(_observe_row_count(trips_df, output_metrics), output_path)
        return output_metrics.get["rows"]

    if rejects.path or rejects.strict:
        with rejects.taking(points.get_rejected_rows(feed)) as rejects_future:
            rows_written = segment_and_write(points.normalize(feed))
        return JobReport(rows_written, rejects_future.result())

    input_metrics = Observation()
    valid_metrics = Observation()
    rows_written = segment_and_write(
        _observe_row_count(
            points.normalize(_observe_row_count(feed, input_metrics)), valid_metrics
        )
    )
    # Adaptive query execution prunes the stages upstream of an empty result, discarding their metrics.
    rejected_count = (
        input_metrics.get["rows"] - valid_metrics.get["rows"] if rows_written else None
    )
    return JobReport(
        rows_written, rejects.take(points.get_rejected_rows(feed), rejected_count)
    )


def _observe_row_count(df: DataFrame, observation: Observation) -> DataFrame:
    return df.observe(observation, F.count("*").alias("rows"))


def _filter_and_write(
    df: DataFrame,
    predicate: Column,
    output_path: str,
    rejects: RejectPolicy,
    header: bool,
    single_file: bool,
) -> JobReport:
    """Write the rows that match ``predicate`` and reject those for which it evaluates to null."""
    passes = col("passes")
    candidates_df = with_columns_evaluated_once(df, passes=predicate).where(
        passes | passes.isNull()
    )
    staged_df, (matched_count, rejected_count) = materialize_with_metrics(
        candidates_df,
        F.count(passes),
        count_if(passes.isNull()),
        compression=csv_files.STAGING_CODEC,
    )
    matched_df, rejected_df = (
        staged_df.where(condition).drop("passes")
        for condition in (passes, passes.isNull())
    )
    with rejects.taking(rejected_df, rejected_count):
        csv_files.write_csv(
            (
                csv_files.to_single_sorted_partition(matched_df)
                if single_file
                else matched_df
            ),
            output_path,
            header,
        )
    return JobReport(matched_count, rejected_count)
