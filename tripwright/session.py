"""SparkSession factory with defaults tuned for tripwright jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "tripwright",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Geometry operations are CPU-intensive per byte, so even small shuffles benefit from parallelism.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.session.timeZone": "UTC",
        # Iterative and streaming jobs reuse more generated classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording a Python call site for every operator makes large expressions slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map={**defaults, **(conf or {})}).getOrCreate()
