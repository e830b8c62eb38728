"""Command-line interface: ``python -m tripwright -i INPUT -o OUTPUT -t TARGET [-p PARAMETER]``."""

import argparse
import json
from collections.abc import Sequence
from dataclasses import asdict

from tripwright.jobs.requests import JOB_SPECS, Request, Status, run_request
from tripwright.jobs.trip_files import RejectPolicy
from tripwright.session import build_session

# An unknown target is reported but exits with 0, so schedules that still reference one keep running.
EXIT_CODES = {Status.DONE: 0, Status.IGNORED: 0, Status.FAILED: 1, Status.REJECTED: 2}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its outcome as a line of JSON and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="tripwright", description="Cut, filter and export GPS trips."
    )
    parser.add_argument(
        "-i",
        "--input",
        help="path or glob of the Parquet point files or the trip CSV files",
    )
    parser.add_argument(
        "-o", "--output", help="folder for the CSV output; it is replaced"
    )
    parser.add_argument(
        "-t", "--target", help=f"the job to run: {', '.join(JOB_SPECS)}"
    )
    parser.add_argument(
        "-p", "--parameter", help="a polygon as WKT, a length in metres or a journey id"
    )
    parser.add_argument(
        "--rejects",
        help="folder for the input rows that the job cannot use; it is replaced",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail instead of setting such rows aside"
    )
    args = parser.parse_args(argv)

    request = Request(args.input, args.output, args.target, args.parameter)
    outcome = request.objection() or run_request(
        build_session(), request, RejectPolicy(args.rejects, args.strict)
    )
    details = asdict(outcome.report) if outcome.report else {"reason": outcome.reason}
    print(json.dumps({"status": outcome.status, **details}))
    return EXIT_CODES[outcome.status]
