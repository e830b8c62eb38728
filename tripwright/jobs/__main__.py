"""Entry point for scheduled jobs: ``python -m tripwright.jobs JOB --option VALUE ...``.

Each job is a function whose parameters are its CLI options. ``feed`` is the root directory of the
day and hour partitions, ``trips`` is a path or glob of trip CSV files, and other tables are Parquet.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripwright.jobs import archive, journey_requests
from tripwright.jobs.backfill import backfill_by_day
from tripwright.jobs.corrections import CorrectedTrips
from tripwright.jobs.incremental import DailyTrips
from tripwright.jobs.study import STAGES, run_study
from tripwright.jobs.tiles import TileStore
from tripwright.jobs.zones import write_trips_per_zone
from tripwright.session import build_session
from tripwright.sources.csv_files import read_trip_files
from tripwright.sources.feed import read_feed, stream_feed
from tripwright.sources.folders import require_input_outside_output
from tripwright.sources.scratch import scratch_scope
from tripwright.streaming.ingest import PointIngest
from tripwright.streaming.revisions import LiveTrips


def backfill(spark: SparkSession, feed: str, output: str) -> None:
    """Segment each pending delivery day into trips, writing one CSV directory per day."""
    backfill_by_day(read_feed(spark, feed), output)


def daily(spark: SparkSession, feed: str, store: str) -> None:
    """Incrementally load pending delivery days into a trip table."""
    DailyTrips(spark, store).catch_up(read_feed(spark, feed))


def live_trips(spark: SparkSession, feed: str, store: str) -> None:
    """Update a trip table from the point files that have arrived since the last run."""
    LiveTrips(spark, store).catch_up(stream_feed(spark, feed))


def ingest(spark: SparkSession, feed: str, store: str) -> None:
    """Ingest the point files that have arrived since the last run into a cleaned point table."""
    PointIngest(spark, store).catch_up(stream_feed(spark, feed))


def correct(
    spark: SparkSession, feed: str, corrections: str, store: str, version: int
) -> None:
    """Apply corrections to stored points and trips. The first run loads them from the feed."""
    corrected_trips = CorrectedTrips(spark, store)
    corrected_trips.load(read_feed(spark, feed))
    corrected_trips.refresh(version, spark.read.parquet(corrections))


def upsert(
    spark: SparkSession, trips: str, feed: str, store: str, version: int
) -> None:
    """Upsert the feed's journeys into the trip archive. The first run loads the archive from trip files."""
    trip_archive = archive.TripArchive(spark, store)
    trip_archive.load(read_trip_files(spark, trips))
    trip_archive.upsert(version, read_feed(spark, feed))


def compact(spark: SparkSession, trips: str, output: str) -> None:
    """Deduplicate overlapping trip files into a typed table with one row per trip."""
    archive.compact(
        read_trip_files(spark, trips), f"{output}/trips", f"{output}/rejects"
    )


def tiles(spark: SparkSession, feed: str, output: str) -> None:
    """Partition the feed into balanced map tiles with a catalogue of their bounding boxes."""
    TileStore(spark, output).write(read_feed(spark, feed))


def per_zone(spark: SparkSession, feed: str, zones: str, output: str) -> None:
    """Segment the points in each zone into trips, writing one CSV directory per zone."""
    write_trips_per_zone(read_feed(spark, feed), spark.read.parquet(zones), output)


def study(
    spark: SparkSession,
    feed: str,
    output: str,
    area: str,
    metres: str,
    corridor: str,
    from_stage: str = STAGES[0],
) -> None:
    """Segment the points in an area into trips, and keep the long trips that intersect a corridor."""
    run_study(spark, feed, output, area, metres, corridor, from_stage)


def export(spark: SparkSession, feed: str, requests: str, output: str) -> None:
    """Write one sorted CSV file for each journey with an export request."""
    journey_requests.export_requested(
        read_feed(spark, feed), spark.read.parquet(requests), output
    )


def erase(
    spark: SparkSession,
    feed: str,
    corrections: str,
    trips: str,
    requests: str,
    output: str,
) -> None:
    """Copy points, corrections and trips with all their columns, excluding journeys with an erasure request."""
    requests_df, points_df, corrections_df = (
        spark.read.parquet(path) for path in (requests, feed, corrections)
    )
    journey_requests.erase_requested(
        requests_df, points_df, corrections_df, read_trip_files(spark, trips), output
    )


JOBS = (
    backfill,
    daily,
    live_trips,
    ingest,
    correct,
    upsert,
    compact,
    tiles,
    per_zone,
    study,
    export,
    erase,
)

_INPUTS = ("feed", "trips", "corrections", "requests", "zones")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="tripwright.jobs")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for param in list(inspect.signature(job).parameters.values())[1:]:
            required = param.default is param.empty
            subparser.add_argument(
                f"--{param.name}",
                type=param.annotation,
                required=required,
                default=param.default,
            )
    options = vars(parser.parse_args(arguments))

    spark, job = build_session(), options.pop("job")
    for name in options.keys() & _INPUTS:
        require_input_outside_output(
            spark, options[name], options.get("output") or options["store"]
        )
    with scratch_scope(spark):
        job(spark, **options)


if __name__ == "__main__":
    logging.basicConfig()
    logging.getLogger("tripwright").setLevel(logging.INFO)
    main()
