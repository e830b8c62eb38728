"""Join a large, possibly skewed table to a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from tripwright import settings
from tripwright.plans.heavy_keys import HeavyKeys, find_heavy_keys
from tripwright.sources.scratch import materialize_with_metrics

_SALT = "_salt"
_ROW_OVERHEAD_BYTES = 32


class LookupTable:
    """The smaller side of a join, materialized and sized once for reuse across joins.

    Up to `settings.get_broadcast_threshold_bytes` it is broadcast, which avoids shuffling the large side.
    Above that, a sort-merge join is used, with the heavy keys of the large side salted.
    Optional ``metrics`` aggregates are computed in the same pass as the size and stored in ``facts``.
    """

    def __init__(self, lookup_df: DataFrame, *metrics: Column):
        row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
        self.table, (size_bytes, *self.facts) = materialize_with_metrics(
            lookup_df, F.sum(row_bytes), *metrics
        )
        self.is_small = (size_bytes or 0) <= settings.get_broadcast_threshold_bytes(
            lookup_df.sparkSession
        )

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is ``inner``, ``left``, ``semi`` or ``anti``."""
        if self.is_small:
            return df.join(broadcast(self.table), list(on), how)
        return salted_join(df, self.table, on, how, strategy="merge")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    heavy: HeavyKeys | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Join ``df`` to a table with few rows per key, salting heavy keys to spread them across tasks.

    Heavy keys are detected by sampling ``df`` unless ``heavy`` supplies them for some or all of the
    join columns. Without a ``strategy`` hint, Spark picks a join strategy from the size of ``lookup_df``.
    """
    join_keys = list(on)
    if heavy is None:
        heavy = find_heavy_keys(df, on)
    if heavy:
        # Salt by input partition ID, which is stable across retries and also spreads identical rows.
        num_salts = when(heavy.holds_row(), heavy.slices).otherwise(1)
        df = df.withColumn(_SALT, spark_partition_id() % num_salts)
        lookup_df = lookup_df.withColumn(
            _SALT, explode(sequence(lit(0), num_salts - 1))
        )
        join_keys.append(_SALT)
    return df.join(
        lookup_df.hint(strategy) if strategy else lookup_df, join_keys, how
    ).drop(_SALT)
