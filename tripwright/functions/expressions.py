"""General helpers for building expressions.

Every operator on a Column is a call into the JVM, and a large expression takes tenths of a second to
build. Columns are immutable, so the library caches expressions that use fixed column names.
"""

import json
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    from_json,
    get,
    inline,
    least,
    lit,
    sequence,
    sha2,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, StructType


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Spark inlines a plain projection into every filter and lambda that references it. Passing the
    values through a single-row generator prevents this.
    """
    staged = {f"_{name}_value": column for name, column in columns.items()}
    fields = [col(source).alias(name) for source, name in zip(staged, columns)]
    return (
        rows.withColumns(staged)
        .select("*", inline(array(F.struct(*fields))))
        .drop(*staged)
    )


def transform_unrolled(
    items: Column, func: Callable[[Column], Column], unroll_size: int
) -> Column:
    """Apply ``transform``, unrolled for arrays of up to ``unroll_size`` elements.

    Spark interprets lambdas but compiles the unrolled expressions, which helps when most arrays are short.
    """
    size = F.size(items)
    unrolled = array(
        *(when(size > index, func(get(items, index))) for index in range(unroll_size))
    )
    return when(size <= unroll_size, F.slice(unrolled, 1, size)).otherwise(
        transform(items, func)
    )


def repeat_rows(rows: DataFrame, times: Column) -> DataFrame:
    """Repeat each row the given number of times, exploding in chunks to avoid large arrays."""
    chunk_size = 4096
    chunks_df = rows.where(times > 0).withColumn(
        "_done", explode(sequence(lit(0), times - 1, lit(chunk_size)))
    )
    copies = sequence(lit(1), least(times - col("_done"), lit(chunk_size)))
    return chunks_df.withColumn("_done", explode(copies)).drop("_done")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(struct.names, row, strict=True)) for row in rows], default=str
    )
    df = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct)))
    )
    return df if rows else df.limit(0)


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def round_half_up(value: Column) -> Column:
    """Round to the nearest bigint, with ties towards positive infinity."""
    return floor(value + 0.5)


def row_digest(*columns: str) -> Column:
    """Hash the column values into a 32-byte SHA-256 key that is deterministic across runs and retries."""
    return unhex(sha2(to_json(F.struct(*columns)), 256))


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
