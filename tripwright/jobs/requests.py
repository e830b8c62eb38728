"""Validate and run job requests, each with an input path, output path, target and parameter."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from tripwright.functions.expressions import create_literal_df
from tripwright.functions.polygon import Polygon, InvalidPolygonError
from tripwright.jobs import trip_files
from tripwright.jobs.concurrency import side_jobs
from tripwright.jobs.trip_files import JobReport, RejectPolicy, InvalidRowsError
from tripwright.operators.archive import InvalidThresholdError, read_threshold

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = "run_id bigint, status string, rows_written bigint"

_TRIM_CHARS = "".join(map(chr, range(0x21)))


class Status(StrEnum):
    """The final status of a request."""

    DONE = "done"
    REJECTED = "rejected"
    IGNORED = "ignored"
    FAILED = "failed"


@dataclass(frozen=True)
class JobSpec:
    """A job that requests can target, with an optional validator for its parameter."""

    run: Callable[..., JobReport]
    reads_points: bool
    check: Callable[[str | None], object] | None = None
    takes_parameter: bool = True


# Target names must match existing command lines, including misspellings.
JOB_SPECS = {
    "make_trips": JobSpec(
        trip_files.make_trips, reads_points=True, takes_parameter=False
    ),
    "filter_raw_bbox_make_trips": JobSpec(
        trip_files.make_trips_in_polygon, reads_points=True, check=Polygon
    ),
    "filter_distance": JobSpec(
        trip_files.filter_by_length, reads_points=False, check=read_threshold
    ),
    "filter_bbox": JobSpec(
        trip_files.filter_by_polygon, reads_points=False, check=Polygon
    ),
    "filter_jouney": JobSpec(trip_files.export_journey, reads_points=True),
}


@dataclass(frozen=True)
class Outcome:
    """The status of a request, with the job report on success or a reason otherwise."""

    status: Status
    report: JobReport | None = None
    reason: str | None = None


@dataclass(frozen=True)
class Request:
    """The arguments for a single job run."""

    input_path: str | None
    output_path: str | None
    target: str | None
    param: str | None = None

    @property
    def job(self) -> JobSpec | None:
        """The job spec for the trimmed, lowercased target, or None if the target is unknown."""
        return JOB_SPECS.get((self.target or "").strip(_TRIM_CHARS).lower())

    def objection(self) -> Outcome | None:
        """Validate the request without Spark or data access. Return an `Outcome` if invalid, otherwise None."""
        if not (self.input_path and self.output_path and self.target):
            return Outcome(
                Status.REJECTED, reason="input, output and target are all required"
            )
        if self.job is None:
            return Outcome(Status.IGNORED, reason=f"there is no target {self.target!r}")
        try:
            if self.job.check:
                self.job.check(self.param)
        except (InvalidPolygonError, InvalidThresholdError) as error:
            return Outcome(Status.FAILED, reason=str(error))
        return None


def run_request(
    spark: SparkSession, request: Request, rejects: RejectPolicy = RejectPolicy()
) -> Outcome:
    """Run a single request. A request that fails validation reads and writes nothing."""
    if validation_failure := request.objection():
        return validation_failure
    job_args = [request.param] if request.job.takes_parameter else []
    try:
        report = request.job.run(
            spark, request.input_path, request.output_path, *job_args, rejects=rejects
        )
    except InvalidRowsError as error:
        return Outcome(Status.FAILED, reason=str(error))
    return Outcome(Status.DONE, report)


def run_queue(
    queue: DataFrame,
    points_path: str,
    trips_path: str,
    output_root: str,
    max_workers: int = 4,
) -> DataFrame:
    """Run each queued request in its own Spark jobs and return one outcome row per request.

    Paths in the queue are not trusted to exist: every job reads the given point or trip files and
    writes to ``<output_root>/run_id=<id>``, which isolates requests from one another. A job that
    raises is logged and reported as failed without stopping the others.
    """
    spark = queue.sparkSession

    def process_request(row) -> tuple[int, str, int | None]:
        request = Request(row.input_path, row.output_path, row.target, row.param)
        if validation_failure := request.objection():
            log.info(
                "request %d %s: %s",
                row.run_id,
                validation_failure.status,
                validation_failure.reason,
            )
            return row.run_id, validation_failure.status, None
        resolved_request = replace(
            request,
            input_path=points_path if request.job.reads_points else trips_path,
            output_path=f"{output_root}/run_id={row.run_id}",
        )
        try:
            outcome = run_request(spark, resolved_request)
        except Exception:
            log.exception("request %d failed", row.run_id)
            return row.run_id, Status.FAILED, None
        return row.run_id, outcome.status, outcome.report.rows_written

    with side_jobs(spark, max_workers) as submit:
        futures = [submit(process_request, row) for row in queue.toLocalIterator()]
    return create_literal_df(
        spark, [future.result() for future in futures], OUTCOME_SCHEMA
    )
