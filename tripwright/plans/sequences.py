"""Skew-tolerant window functions for arbitrarily large groups.

A window sends all rows of a key to one task, and adaptive execution cannot split it. Non-skewed keys
use such a standard window. Rows with heavy (skewed) keys are instead range-partitioned in sort order
into *slices*. Each window runs within a slice, and one summary row per slice supplies the state it
needs from the other slices, such as the preceding row or the running count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tripwright.functions.expressions import alias_columns
from tripwright.plans.heavy_keys import HeavyKeys, find_heavy_keys
from tripwright.plans.lookup import LookupTable
from tripwright.sources.scratch import materialize

SLICE_COL = "_slice"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed so that it can be computed per slice."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the function over an ordered window."""
    summary: Callable[[Column], Column]
    """Builds a slice's partial aggregate, given the sort key of its rows."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the state carried into a slice from the summaries, using a window over the group's slices."""
    combine: Callable[[Column, Column], Column]
    """Merges the within-slice value and the carry into the final value; either may be null."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(within: Column, carry: Column) -> Column:
    return coalesce(within + carry, within, carry)


def _shift_struct(
    shift_func: Callable[[str], Column], columns: Sequence[str], window: WindowSpec
) -> Column:
    # Applying lag/lead to a struct would make Spark build it before the shuffle and add it to the shuffle data.
    shifted_cols = [shift_func(name).over(window).alias(name) for name in columns]
    return when(shifted_cols[0].isNotNull(), struct(*shifted_cols))


def lag(*columns: str) -> Scan:
    """Get the previous row's columns as a struct, null on a group's first row. The first column must be non-null."""
    return Scan(
        within=lambda window: _shift_struct(F.lag, columns, window),
        summary=lambda sort_key: max_by(struct(*columns), sort_key),
        carry=lambda summary, slice_window: F.lag(summary).over(slice_window),
        combine=coalesce,
    )


def lead(*columns: str) -> Scan:
    """Get the next row's columns as a struct, null on a group's last row. The first column must be non-null."""
    return Scan(
        within=lambda window: _shift_struct(F.lead, columns, window),
        summary=lambda sort_key: min_by(struct(*columns), sort_key),
        carry=lambda summary, slice_window: F.lead(summary).over(slice_window),
        combine=coalesce,
    )


def row_number() -> Scan:
    """Compute the 1-based row number within each group as a bigint."""
    return replace(
        running_sum(lit(1)),
        within=lambda window: F.row_number().over(window).cast("bigint"),
    )


def running_sum(value: Column) -> Scan:
    """Compute the sum of ``value`` up to and including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, slice_window: F.sum(summary).over(
            _preceding_frame(slice_window)
        ),
        combine=_null_safe_add,
    )


def preceding_max(value: Column) -> Scan:
    """Compute the maximum of ``value`` over the preceding rows; null if they have no non-null value."""
    return Scan(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda sort_key: F.max(value),
        carry=lambda summary, slice_window: F.max(summary).over(
            _preceding_frame(slice_window)
        ),
        combine=greatest,
    )


def group_sum(value: Column) -> Scan:
    """Compute the sum of ``value`` over the row's entire group."""
    return Scan(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, slice_window: F.sum(summary).over(
            _unbounded_frame(slice_window)
        ),
        combine=lambda within, carry: coalesce(carry, within),
    )


def repartition_by_slice(df: DataFrame, num_slices: int) -> DataFrame:
    """Repartition to one task per slice. Adaptive execution would otherwise coalesce slices that compress well."""
    return df.repartitionById(num_slices, SLICE_COL)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows, with non-skewed groups in ``whole`` and skewed groups in ``sliced``.

    The keys must not be null. Without heavy keys, ``sliced`` is None and every method is a
    standard, lazy window or aggregation on top of a single shuffle.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    sliced: DataFrame | None = None
    slices: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        heavy_keys: HeavyKeys | None = None,
    ) -> OrderedGroups:
        """Group rows by ``keys`` and order each group by ``order_cols``.

        Pass ``heavy_keys``, covering some or all of the keys, if it can be computed from a cheaper table.
        """
        if heavy_keys is None:
            heavy_keys = find_heavy_keys(df, keys)
        if not heavy_keys:
            return cls(tuple(keys), tuple(order_cols), df)

        # The input partition id is a tiebreaker, so even a large number of identical rows is split.
        # Every query resamples the range bounds. Materializing the skewed rows avoids that extra
        # scan of the input, and materializing the slices keeps the bounds stable.
        sliced_df = (
            materialize(df.where(heavy_keys.holds_row()))
            .withColumn(SLICE_COL, spark_partition_id())
            .repartitionByRange(heavy_keys.slices, *keys, *order_cols, SLICE_COL)
            .withColumn(SLICE_COL, spark_partition_id())
        )
        partitioned_df = repartition_by_slice(materialize(sliced_df), heavy_keys.slices)
        return cls(
            tuple(keys),
            tuple(order_cols),
            df.where(~heavy_keys.holds_row()),
            partitioned_df,
            heavy_keys.slices,
        )

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(SLICE_COL))
        )

    def aggregate(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per group. Non-skewed groups reuse their existing partitioning."""
        return self.transform(
            lambda df: df.groupBy(*self.keys).agg(*alias_columns(aggregates))
        ).rows()

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a row-wise transformation, which must pass through any unknown columns."""
        return replace(
            self,
            whole=func(self.whole),
            sliced=None if self.sliced is None else func(self.sliced),
        )

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add or replace columns."""
        return self.transform(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> OrderedGroups:
        """Keep the rows that satisfy the condition."""
        return self.transform(lambda df: df.where(condition))

    def grouped_by(self, *keys: str) -> OrderedGroups:
        """Regroup by new keys, which must include those passed to `of`."""
        return replace(self, keys=keys)

    def numbered(self, output_col: str, **scans: Scan) -> OrderedGroups:
        """Add a row number alongside the other scans, and order by it so that ties resolve consistently."""
        return replace(
            self.scan(**{output_col: row_number()}, **scans), order=(output_col,)
        )

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column for each window function."""

        def with_window_columns(
            df: DataFrame, partition_cols: Sequence[str]
        ) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            return df.withColumns(
                {name: scan.within(window) for name, scan in scans.items()}
            )

        whole_df = with_window_columns(self.whole, self.keys)
        if self.sliced is None:
            return replace(self, whole=whole_df)

        join_keys = [*self.keys, SLICE_COL]
        joined_df = LookupTable(self._carries(scans)).join(
            with_window_columns(self.sliced, join_keys), join_keys, "left"
        )
        combined_cols = {
            name: scan.combine(col(name), col("_carry")[name])
            for name, scan in scans.items()
        }
        return replace(
            self,
            whole=whole_df,
            sliced=joined_df.withColumns(combined_cols).drop("_carry"),
        )

    def collapse(self, run: str, **aggregates: Column) -> OrderedGroups:
        """Aggregate each group by the ``run`` column, which must be non-decreasing within the group."""
        agg_exprs = alias_columns(aggregates)
        whole_df = self.whole.groupBy(*self.keys, run).agg(*agg_exprs)
        if self.sliced is None:
            return replace(self, order=(run,), whole=whole_df)
        sliced_df = self.sliced.groupBy(*self.keys, run).agg(
            *agg_exprs, F.min(SLICE_COL).alias(SLICE_COL)
        )
        return replace(self, order=(run,), whole=whole_df, sliced=sliced_df)

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Return one row of carried state per slice, for groups that span multiple slices."""
        sort_key = struct(*self.order)
        summaries_df = self.sliced.groupBy(*self.keys, SLICE_COL).agg(
            *(scan.summary(sort_key).alias(name) for name, scan in scans.items())
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(SLICE_COL)
        carry = struct(
            *(
                scan.carry(col(name), slice_window).alias(name)
                for name, scan in scans.items()
            )
        )
        has_multiple_slices = count("*").over(_unbounded_frame(slice_window)) > 1
        carries_df = summaries_df.select(
            *self.keys, SLICE_COL, when(has_multiple_slices, carry).alias("_carry")
        )
        return carries_df.where(col("_carry").isNotNull())
