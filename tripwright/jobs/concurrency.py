"""Run independent Spark jobs concurrently to improve executor utilization."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def side_jobs(spark: SparkSession, at_once: int) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(job, *args)``, which runs a job in the caller's job group and scratch scope.

    On exit, waits for all jobs to finish and re-raises the exception if one failed.
    """
    futures = []

    def submit(job: Callable, *args: object) -> Future:
        futures.append(
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), *args
            )
        )
        return futures[-1]

    with ThreadPoolExecutor(at_once) as pool:
        yield submit
    for future in futures:
        future.result()
