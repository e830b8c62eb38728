"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripwright.queries import (
    archive,
    feed,
    journeys,
    maps,
    models,
    streams,
    trip_files,
    upkeep,
    zones,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            trip_files,
            feed,
            journeys,
            upkeep,
            archive,
            zones,
            maps,
            streams,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
