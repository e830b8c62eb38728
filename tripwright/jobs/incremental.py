"""Incrementally maintain a trip table that matches a full recompute, however late points arrive."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tripwright.functions.expressions import alias_columns
from tripwright.functions.timestamps import utc_day
from tripwright.operators import points, trips
from tripwright.operators.points import POINT_COLUMNS, POINT_SCHEMA
from tripwright.operators.trips import (
    JOURNEY_ORDER,
    TRIP_ROW_COLUMNS,
    TRIP_ROW_SCHEMA,
    GapLimits,
)
from tripwright.plans.lookup import LookupTable
from tripwright.sources.feed import list_delivery_days
from tripwright.sources.scratch import materialize, scratch_scope
from tripwright.sources.versioned import (
    DAY_COL,
    VERSION_COL,
    AppendTable,
    KeyedTable,
    PartitionsByVersion,
)

_JOURNEY_KEY = ["journey_id"]


def find_recompute_ranges(bounds: DataFrame) -> LookupTable:
    """Return the ranges to recompute for each journey, numbered by the ``stretch`` column.

    ``bounds`` has one row per journey and day with new points: their ``first_s``, and the sort keys
    ``low`` and ``high`` that bound the affected range (null if unbounded). Sort keys are structs
    whose first field is ``epoch_s``. Overlapping ranges are merged.
    """

    def is_boundary_after(index: Column) -> Column:
        is_edge = (index < 0) | (index == size("days") - 1)
        return is_edge | (get("days", index)["high"] < get("days", index + 1)["low"])

    sorted_bounds = sort_array(collect_list(struct("first_s", "low", "high")))
    journey_bounds = bounds.groupBy(*_JOURNEY_KEY).agg(sorted_bounds.alias("days"))
    lows = F.filter("days", lambda _, index: is_boundary_after(index - 1))["low"].alias(
        "low"
    )
    highs = F.filter("days", lambda _, index: is_boundary_after(index))["high"].alias(
        "high"
    )
    ranges_df = journey_bounds.select(
        *_JOURNEY_KEY, posexplode(arrays_zip(lows, highs)).alias("stretch", "range")
    )
    return LookupTable(ranges_df.select(*_JOURNEY_KEY, "stretch", "range.*"))


def overlaps_recompute_range(start_col: str, end_col: str) -> Column:
    """Return whether a closed interval of epoch seconds overlaps the row's recompute range."""
    return _is_not_true(
        (col(end_col) < col("low.epoch_s")) | (col(start_col) > col("high.epoch_s"))
    )


def _within_recompute_range(sort_key: Column) -> Column:
    return _is_not_true((sort_key < col("low")) | (sort_key > col("high")))


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


@dataclass(frozen=True)
class BatchBounds:
    """A batch's time spans (``first_s`` to ``last_s``) per journey and day, and the ``days`` it covers."""

    spans: LookupTable
    days: set[int]

    def stretches(
        self, existing_df: DataFrame, epoch_s: Column, low: Column, high: Column
    ) -> LookupTable:
        """Return the batch's recompute ranges; see `find_recompute_ranges`.

        Each span is extended to the ``low`` of the preceding existing row and the ``high`` of the following one.
        """
        joined_df = self.spans.join(existing_df, _JOURNEY_KEY).unionByName(
            self.spans.table, allowMissingColumns=True
        )
        return find_recompute_ranges(
            joined_df.groupBy(*_JOURNEY_KEY, "first_s").agg(
                F.max(when(epoch_s < col("first_s"), low)).alias("low"),
                F.min(when(epoch_s > col("last_s"), high)).alias("high"),
            )
        )


class PointHistory:
    """All ingested points, partitioned by batch version and capture day, with a ``spans`` index.

    The index records each batch's time span per journey and day. An incremental run scans only the
    index in full, and reads just the point partitions that overlap its recompute ranges.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str = POINT_SCHEMA):
        self._points = AppendTable(spark, f"{path}/points", schema, by_day=True)
        self.spans = AppendTable(
            spark, f"{path}/spans", "journey_id string, first_s bigint, last_s bigint"
        )

    def append(self, version: int, new_points: DataFrame) -> BatchBounds:
        """Append a batch of points and return its time spans."""
        self._points.append(
            version, new_points.withColumn(DAY_COL, utc_day(col("epoch_s")))
        )
        daily_groups = self._points.read_versions([version]).groupBy(
            *_JOURNEY_KEY, DAY_COL
        )
        self.spans.append(
            version,
            daily_groups.agg(
                F.min("epoch_s").alias("first_s"), F.max("epoch_s").alias("last_s")
            ),
        )
        spans = LookupTable(
            self.spans.read_version(version), collect_set(utc_day(col("first_s")))
        )
        return BatchBounds(spans, set(spans.facts[0]))

    def reached_by(self, version: int, ranges: LookupTable) -> PartitionsByVersion:
        """Return the day partitions, up to ``version``, whose spans overlap a recompute range."""
        spans = ranges.join(
            self.spans.read_versions(self.spans.versions(version)), _JOURNEY_KEY
        )
        spans_by_version = spans.where(
            overlaps_recompute_range("first_s", "last_s")
        ).groupBy(VERSION_COL)
        return dict(
            spans_by_version.agg(collect_set(utc_day(col("first_s")))).collect()
        )

    def within(self, partitions: PartitionsByVersion, ranges: LookupTable) -> DataFrame:
        """Return the points in ``partitions`` whose ``epoch_s`` falls in a recompute range, joined to that range."""
        candidates = ranges.join(
            self._points.read_pieces(partitions).drop(VERSION_COL, DAY_COL),
            _JOURNEY_KEY,
        )
        return candidates.where(overlaps_recompute_range("epoch_s", "epoch_s"))


def _nearest_days(
    target_days: set[int], candidate_days: set[int], radius: int
) -> set[int]:
    """Return the target days plus the nearest ``radius`` candidate days on either side of each."""
    sorted_days = sorted(target_days | candidate_days)
    target_indices = (
        index for index, day in enumerate(sorted_days) if day in target_days
    )
    return {
        day
        for index in target_indices
        for day in sorted_days[max(0, index - radius) : index + radius + 1]
    }


class TripStore:
    """Trips built from all ingested points, partitioned by start day.

    A new point can affect only the trip that starts before it and the one that starts after it.
    Only that range is recomputed and only nearby day partitions are read, so the cost of a
    late-arriving point does not grow with the age of its journey or of the table.
    """

    def __init__(self, spark: SparkSession, path: str, limits: GapLimits = GapLimits()):
        self._spark = spark
        self._limits = limits
        self._history = PointHistory(spark, f"{path}/history")
        sort_key_type = (
            "struct<epoch_s: bigint, data_point_id: string, lat: double, lon: double>"
        )
        schema = f"first_point {sort_key_type}, last_point {sort_key_type}, {TRIP_ROW_SCHEMA}"
        start_day = utc_day(col("first_point.epoch_s"))
        self.table = KeyedTable(
            spark,
            f"{path}/trips",
            schema,
            ["journey_id", "first_point"],
            start_day,
            unique=True,
        )

    def absorb(self, version: int, new_points: DataFrame) -> None:
        """Ingest a batch of valid points. Versions must increase; replaying a version is a no-op."""
        if self.table.has(version):
            return
        self.table.require_next(version)
        with scratch_scope(self._spark):
            stored_trips, ranges, partitions = self._reopen(
                version, self._history.append(version, new_points)
            )
            affected_points = self._history.within(partitions, ranges).where(
                _within_recompute_range(struct(*JOURNEY_ORDER))
            )
            # Materialize because segmentation scans its input up to three times, and the partitions
            # contain far more points than are affected.
            affected_points = materialize(
                affected_points.select("stretch", *POINT_COLUMNS)
            )
            new_trips = trips.segment_trips(
                affected_points, self._limits, by=["stretch"]
            )
            stale_trips = ranges.join(stored_trips, _JOURNEY_KEY).where(
                _within_recompute_range(col("first_point"))
            )
            self.table.replace(
                version,
                trips.as_trip_rows(new_trips, "first_point", "last_point"),
                cleared=stale_trips,
            )

    def _reopen(
        self, version: int, batch_bounds: BatchBounds
    ) -> tuple[DataFrame, LookupTable, PartitionsByVersion]:
        """Return the stored trips near a batch, the ranges to recompute, and the point partitions to read.

        Adjacent trips are nearly always in the same or the next stored day partition. If a journey has
        none there, its range is unbounded and the search expands over the days that range overlaps.
        """
        first_point = col("first_point")
        last_point = col("last_point")
        stored_days = self.table.days(version - 1)
        search_days = set()
        unread_days = stored_days
        radius = 1
        while True:
            search_days |= _nearest_days(batch_bounds.days, unread_days, radius)
            stored_trips = self.table.read(version - 1, search_days).select(
                *_JOURNEY_KEY, first_point, last_point
            )
            ranges = batch_bounds.stretches(
                stored_trips, first_point["epoch_s"], first_point, last_point
            )
            partitions = self._history.reached_by(version, ranges)
            unread_days = stored_days & set().union(*partitions.values()) - search_days
            radius = 4 * radius
            if not unread_days:
                return stored_trips, ranges, partitions

    def read(self) -> DataFrame:
        """Return the current trip rows."""
        return self.table.read().select(*TRIP_ROW_COLUMNS)

    def changes(self, version: int) -> DataFrame:
        """Return the trip rows ``added`` and ``removed`` in ``version``."""
        return trips.diff_trips(*self.table.replaced_by(version))


class DailyTrips:
    """A `TripStore` that ingests one delivery day per run and records completed days in a ledger table."""

    def __init__(self, spark: SparkSession, path: str, limits: GapLimits = GapLimits()):
        self._spark = spark
        self.store = TripStore(spark, path, limits)
        schema = (
            "dt date, trips bigint, distance_m bigint, added bigint, removed bigint"
        )
        self.ledger = AppendTable(spark, f"{path}/ledger", schema)

    def run_day(self, feed: DataFrame, day: date) -> None:
        """Ingest one delivery day of the feed. Days must run in order; rerunning a completed day is a no-op."""
        version = day.year * 10_000 + day.month * 100 + day.day
        if self.ledger.has(version):
            return
        self.store.absorb(version, points.normalize(feed.where(col("dt") == day)))

        added = (col("change") == "added").cast("bigint")
        sign = 2 * added - 1
        deltas = {
            "trips": sign,
            "distance_m": sign * col("distance_m"),
            "added": added,
            "removed": 1 - added,
        }
        previous_totals = self.ledger.read_versions(
            self.ledger.versions(version)[-1:]
        ).select("trips", "distance_m")
        with scratch_scope(self._spark):
            entries = (
                self.store.changes(version)
                .select(*alias_columns(deltas))
                .unionByName(previous_totals, allowMissingColumns=True)
            )
            new_totals = entries.agg(
                *(coalesce(F.sum(name), lit(0)).alias(name) for name in deltas)
            )
            self.ledger.append(version, new_totals.withColumn("dt", lit(day)))

    def catch_up(self, feed: DataFrame) -> None:
        """Process all pending delivery days in the feed."""
        for day in list_delivery_days(feed):
            self.run_day(feed, day)
