"""A three-stage area study pipeline that stores intermediate results as CSV."""

from pyspark.sql import SparkSession

from tripwright.functions.polygon import Polygon
from tripwright.jobs import trip_files
from tripwright.operators.archive import read_threshold
from tripwright.sources import folders

STAGES = ("trips", "long_trips", "meeting_trips")


def run_study(
    spark: SparkSession,
    input_path: str,
    work_dir: str,
    area: str | None,
    threshold_m: str | int,
    corridor: str | None,
    from_stage: str = STAGES[0],
) -> str:
    """Build trips inside ``area``, then keep those longer than ``threshold_m`` that intersect ``corridor``.

    Each stage writes to its own folder in ``work_dir``. Returns the last folder, which contains one file
    without a header. Use ``from_stage`` to resume an interrupted run at any stage whose input is complete.
    """
    for polygon in (area, corridor):
        Polygon(polygon)
    jobs = (
        trip_files.make_trips_in_polygon,
        trip_files.filter_by_length,
        trip_files.filter_by_polygon,
    )
    parameters = (area, read_threshold(threshold_m), corridor)
    outputs = [f"{work_dir}/{stage}" for stage in STAGES]
    inputs = [input_path, *outputs[:-1]]

    start_index = STAGES.index(from_stage)
    if start_index > 0 and not folders.is_finished(spark, inputs[start_index]):
        raise ValueError(
            f"cannot resume at {from_stage}: the stage {STAGES[start_index - 1]} has not finished"
        )
    for job, source, output, parameter in list(zip(jobs, inputs, outputs, parameters))[
        start_index:
    ]:
        job(spark, source, output, parameter)
        folders.mark_finished(spark, output)
    return outputs[-1]
