"""File system helpers for operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage the session can write to.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat, lit, sha2, when

from tripwright.functions.expressions import matches_fully

FINISHED_MARKER = "_FINISHED"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path string."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to a directory. Overwriting the directory removes the marker."""
    file_system, marker_path = resolve_hadoop_path(spark, f"{folder}/{FINISHED_MARKER}")
    file_system.create(marker_path, True).close()


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains the completion marker written by `mark_finished`."""
    file_system, marker_path = resolve_hadoop_path(spark, f"{folder}/{FINISHED_MARKER}")
    return file_system.exists(marker_path)


def require_input_outside_output(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Refuse an output folder that holds the input, because replacing it would destroy the input."""
    output = resolve_hadoop_path(spark, output_path)[1]
    ancestor = resolve_hadoop_path(spark, input_path)[1]
    while ancestor.depth() > output.depth():
        ancestor = ancestor.getParent()
    if ancestor.depth() == output.depth() and output.toString() in glob(
        spark, ancestor.toString()
    ):
        raise ValueError(
            f"the output folder {output_path} holds the input {input_path}"
        )


def create_overwrite_writer(rows: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Create a writer that overwrites all existing output, regardless of the session's partition overwrite mode."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_table(
    rows: DataFrame, path: str, *partition_by: str, rebalance: bool = True
) -> None:
    """Overwrite a Parquet table.

    Rows are rebalanced by the partition columns, so small partitions produce one file and large ones
    are split across tasks. With ``rebalance=False``, rows are written without an extra shuffle.
    """
    output_df = (
        rows.hint("rebalance", *partition_by) if partition_by and rebalance else rows
    )
    create_overwrite_writer(output_df, *partition_by).parquet(path)


def write_and_read_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a table with `write_table` and read it back."""
    write_table(rows, path, *partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def to_safe_folder_name(id_column: Column) -> Column:
    """Return a directory name for an ID: the ID itself if path-safe, otherwise ``~`` plus its SHA-256 hash.

    This gives empty, very long and non-ASCII IDs, and IDs that differ only in case, a unique
    directory on every file system.
    """
    is_safe = matches_fully(id_column, "[0-9a-z][0-9a-z_-]{0,99}")
    return when(is_safe, id_column).otherwise(concat(lit("~"), sha2(id_column, 256)))
