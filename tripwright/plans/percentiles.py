"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from tripwright.plans.sequences import OrderedGroups, group_sum, running_sum
from tripwright.sources.scratch import materialize

_FREQUENCY_COL = "_frequency"


def count_agg(condition: Column | None = None) -> Column:
    """Build a row count aggregate for `compute_percentiles`, optionally filtered by a condition on the value."""
    return F.sum(
        _FREQUENCY_COL
        if condition is None
        else when(condition, col(_FREQUENCY_COL)).otherwise(0)
    )


def mean_agg(value_col: str) -> Column:
    """Build an arithmetic mean aggregate for `compute_percentiles`."""
    return F.sum(col(value_col) * col(_FREQUENCY_COL)) / F.sum(_FREQUENCY_COL)


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    aggregates: Mapping[str, Column],
    distinct: tuple[str, str] | None = None,
    overall: tuple[str, object] | None = None,
) -> DataFrame:
    """Return one row per group with the named nearest-rank percentiles of a non-null column.

    The p-th percentile of n rows is the value at position ``ceil(p * n / 100)``. Rows are reduced
    to a histogram before the shuffle and percentiles are derived from its cumulative count, so no
    group is ever held in memory.

    ``aggregates`` are evaluated over that histogram; see `count_agg` and `mean_agg`. ``distinct``
    adds a distinct count, given as (output name, non-null column). ``overall`` adds a rollup group
    across all values of one key, given as (key, group label).
    """
    if distinct:
        output_col, distinct_col = distinct
        grouped = df.groupingSets(
            [[*keys, value_col], [*keys, distinct_col]], *keys, value_col, distinct_col
        )
    else:
        grouped = df.groupBy(*keys, value_col)
    counts_df = grouped.agg(count("*").alias(_FREQUENCY_COL))
    if overall:
        rollup_key, rollup_label = overall
        exploded_df = counts_df.withColumn(
            rollup_key, explode(array(col(rollup_key), lit(rollup_label)))
        )
        counts_df = exploded_df.groupBy(*counts_df.columns[:-1]).agg(
            F.sum(_FREQUENCY_COL).alias(_FREQUENCY_COL)
        )
    counts_df = materialize(counts_df)

    cumulative_counts = OrderedGroups.of(
        counts_df.where(col(value_col).isNotNull()), keys, [value_col]
    ).scan(
        _reached=running_sum(col(_FREQUENCY_COL)), _total=group_sum(col(_FREQUENCY_COL))
    )
    percentile_aggs = {
        name: F.min(
            when(col("_reached") * 100 >= col("_total") * percentile, col(value_col))
        )
        for name, percentile in percentiles.items()
    }
    result_df = cumulative_counts.aggregate(**aggregates, **percentile_aggs)
    if not distinct:
        return result_df
    return result_df.join(
        counts_df.groupBy(*keys).agg(count(distinct_col).alias(output_col)), list(keys)
    )
