"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    nullif,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripwright.functions.expressions import alias_columns
from tripwright.llm.texts import Texts
from tripwright.plans.heavy_keys import find_heavy_keys
from tripwright.plans.lookup import salted_join
from tripwright.plans.sequences import OrderedGroups
from tripwright.sources import folders
from tripwright.sources.scratch import materialize, new_scratch_path, scratch_scope

Columns = Mapping[str, np.ndarray | pa.Array | list]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NULL_ID = -(1 << 63)


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name]).cast(field.type) for field in schema],
        schema=schema,
    )


def _parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing all columns except ``text`` into ``others`` to avoid name collisions."""
    return docs.select(
        "doc_id",
        col("text").cast("string"),
        F.struct("*").dropFields("text").alias("others"),
    )


def restore_passthrough_columns(
    rows: DataFrame, columns: Sequence[str], **new_columns: Column
) -> DataFrame:
    """Restore the columns packed by `pack_passthrough_columns` and append ``new_columns``."""
    original_columns = {
        name: col("text") if name.lower() == "text" else col("others")[name]
        for name in columns
    }
    return rows.select(
        *alias_columns(
            {
                name: original_columns[name]
                for name in original_columns
                if name.lower() not in new_columns
            }
            | new_columns
        )
    )


def _with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_column = f"_{uuid.uuid4().hex}"
    df = rows.withColumn(temp_column, struct)
    return df.withColumns(
        {name: df[temp_column][name] for name in df.schema[temp_column].dataType.names}
    ).drop(temp_column)


def unpack_struct_columns(
    rows: DataFrame, struct_column: str, *new_columns: str
) -> DataFrame:
    """Unpack the passthrough columns stored in a struct to avoid name collisions, and append ``new_columns``."""
    original_columns = [
        name
        for name in rows.schema[struct_column].dataType.names
        if name.lower() not in new_columns
    ]
    return rows.select(
        *(col(struct_column)[name].alias(name) for name in original_columns),
        *new_columns,
    )


def with_text_columns(
    docs: DataFrame, func: Callable[[Texts], Columns], schema: str
) -> DataFrame:
    """Add the columns computed by ``func``, one value per text. Only ``text`` is sent to the Python workers."""
    arrow_schema = _parse_arrow_schema(schema)

    def compute_text_columns(column: pa.Array) -> pa.Array:
        chunks = [
            _to_batch(func(texts), arrow_schema).to_struct_array()
            for _, texts in Texts.runs(column)
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not inline it into downstream filters and evaluate it twice.
    return _with_struct_fields(
        docs,
        arrow_udf(compute_text_columns, schema).asNondeterministic()(
            col("text").cast("string")
        ),
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    arrow_schema = _parse_arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (_to_batch(columns, arrow_schema) for columns in func(batches)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns columns by name. Group sizes must be bounded."""
    arrow_schema = _parse_arrow_schema(schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(_to_batch(func(group), arrow_schema)), schema
    )


@contextmanager
def _shuffle_cleanup_scope(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each query's shuffle files as soon as the query finishes."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.unset(_SHUFFLE_CLEANUP)


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate tables and shuffle files.

    Peak disk usage is roughly that of the largest step, and only the result remains for the next operator.
    """
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark), _shuffle_cleanup_scope(spark):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def load_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the table at ``path``, computing it first unless a previous run completed it.

    Output is written to a sibling staging path and renamed on completion, so an interrupted run does not
    block the next one. If anything else exists at ``path``, it is left untouched and `FileExistsError` is raised.
    """
    file_system, target_path = folders.resolve_hadoop_path(spark, path)
    if not folders.is_finished(spark, path):
        if file_system.exists(target_path):
            raise FileExistsError(f"{path} exists and is no finished table")
        staging_path = target_path.suffix(f".draft-{uuid.uuid4().hex}")
        with scratch_scope(spark):
            compute().write.parquet(staging_path.toString())
        if not file_system.rename(staging_path, target_path):
            raise OSError(f"could not move {staging_path.toString()} to {path}")
        folders.mark_finished(spark, path)
    return spark.read.parquet(path)


class KeyedDocuments:
    """Documents with a join key for attaching per-document results.

    ``rows`` contains the key and the columns from `pack_passthrough_columns`. The key is never null and
    distinguishes any two rows that differ in id or text.
    """

    KEY = ("id", "text_hash")

    def __init__(self, docs: DataFrame):
        key_exprs = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID)), xxhash64(
            "text"
        )
        self.rows = pack_passthrough_columns(docs).withColumns(
            dict(zip(self.KEY, key_exprs))
        )
        self._heavy_ids = find_heavy_keys(self.rows, ["id"])

    @staticmethod
    def doc_id() -> Column:
        """Recover the nullable ``doc_id`` from the join key."""
        return nullif(col("id"), lit(_NULL_ID))

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to a materialized table that is unique on the key, or on ``id`` if it has no ``text_hash``.

        Such tables grow with the corpus, so they are never broadcast and the plan is the same at any scale.
        """
        join_keys = [name for name in self.KEY if name in other.columns]
        return salted_join(
            self.rows, other, join_keys, how, self._heavy_ids, strategy="merge"
        )


def join_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    having: Column | None = None,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Join per-group aggregates onto materialized rows. Groups may be any size and are filtered by ``having``."""
    groups = rows.groupBy(*keys).agg(*alias_columns(aggregates))
    return salted_join(
        rows, materialize(groups if having is None else groups.where(having)), keys
    )


def with_group_row_number(
    rows: DataFrame,
    group_column: str,
    n_groups: int,
    order_by: Sequence[str],
    output_column: str,
    max_buckets: int = 1 << 15,
) -> DataFrame:
    """Add a zero-based row number within a few very large groups, without shuffling a group to a single task.

    The first ``order_by`` column must be a 64-bit hash. Its leading bits split each group into buckets, which
    are numbered independently and offset by the row count of the preceding buckets. The offset table has at
    most ``max_buckets`` rows, or two per group, so it is broadcast. The input is scanned more than once.
    """
    bucket_bits = max(1, (max_buckets // n_groups).bit_length() - 1)
    bucket_keys = [group_column, "_cell"]
    bucketed = rows.withColumn("_cell", shiftright(order_by[0], 64 - bucket_bits))
    running_count = F.sum("count").over(
        Window.partitionBy(group_column).orderBy("_cell")
    )
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, (running_count - col("count") - 1).alias("_shift"))
    )
    numbered = (
        OrderedGroups.of(bucketed, bucket_keys, order_by)
        .numbered(output_column)
        .rows()
        .join(broadcast(offsets), bucket_keys)
    )
    return numbered.withColumn(output_column, col(output_column) + col("_shift")).drop(
        "_cell", "_shift"
    )
