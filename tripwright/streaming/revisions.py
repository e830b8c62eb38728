"""Streaming jobs that update or retract earlier output when points arrive late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    greatest,
    struct,
    when,
)

from tripwright.functions.geodesy import position
from tripwright.functions.timestamps import DAY_S, utc_day
from tripwright.jobs.incremental import (
    PointHistory,
    TripStore,
    overlaps_recompute_range,
)
from tripwright.operators import journeys, points, zones
from tripwright.operators.points import POINT_COLUMNS, POINT_SCHEMA
from tripwright.operators.trips import GapLimits
from tripwright.operators.zone_index import ZoneIndex
from tripwright.plans.lookup import LookupTable
from tripwright.sources.scratch import materialize
from tripwright.sources.versioned import KeyedTable
from tripwright.streaming.base import StreamJob
from tripwright.streaming.ingest import get_quarantine_table

# Sentinel day partition for sessions longer than a day. They are rare, and every batch reads this partition.
_LONG_SESSIONS = -(10**9)


class LiveTrips(StreamJob):
    """Maintains trips built from all points received so far, including trips still in progress."""

    def __init__(self, spark: SparkSession, path: str, limits: GapLimits = GapLimits()):
        super().__init__(spark, path)
        self.store = TripStore(spark, path, limits)
        self.quarantine = get_quarantine_table(spark, path)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.quarantine.append(version, points.get_rejected_rows(batch_df))
        self.store.absorb(version, points.normalize(batch_df))

    def result(self) -> DataFrame:
        return self.store.read()


class ZoneCrossings(StreamJob):
    """Records an event each time a journey enters or exits a zone."""

    def __init__(self, spark: SparkSession, path: str, index: ZoneIndex):
        super().__init__(spark, path)
        self._index = index
        self._history = PointHistory(
            spark, f"{path}/history", f"{POINT_SCHEMA}, zones array<string>"
        )
        schema = "zone_code string, journey_id string, epoch_s bigint, crossing string, data_point_id string"
        keys = ["journey_id", "epoch_s", "zone_code"]
        self.table = KeyedTable(
            spark, f"{path}/table", schema, keys, utc_day(col("epoch_s")), unique=True
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        enriched_df = self._index.with_zones(
            points.normalize(batch_df).select(*POINT_COLUMNS), position()
        )
        batch_ranges = self._history.append(version, enriched_df)

        # A crossing depends only on two consecutive timestamps, so any stored timestamp can bound the recompute range.
        span_endpoints = explode(array("first_s", "last_s")).alias("epoch_s")
        boundaries_df = self._history.spans.read(version - 1).select(
            "journey_id", span_endpoints
        )
        epoch_s = col("epoch_s")
        recompute_ranges = batch_ranges.stretches(
            boundaries_df, epoch_s, struct(epoch_s), struct(epoch_s)
        )
        partitions = self._history.reached_by(version, recompute_ranges)

        recomputed_df = zones.detect_crossings(
            self._history.within(partitions, recompute_ranges), by=["stretch"]
        )
        existing_df = recompute_ranges.join(
            self.table.read(version - 1, set().union(*partitions.values())),
            ["journey_id"],
        )
        stale_df = existing_df.where(
            overlaps_recompute_range("epoch_s", "epoch_s")
            & ~epoch_s.eqNullSafe(col("low.epoch_s"))
        )
        self.table.replace(version, recomputed_df, cleared=stale_df)

    def result(self) -> DataFrame:
        return self.table.read()


class ReportingSessions(StreamJob):
    """Sessionizes each journey's points, starting a new session after a gap of ``silence_s`` or longer.

    New points can only extend or merge existing sessions, so the stored sessions are the only state needed.
    They are partitioned by start day, and a batch reads only its own and neighbouring days.
    """

    def __init__(self, spark: SparkSession, path: str, silence_s: int = 300):
        super().__init__(spark, path)
        self._silence_s = silence_s
        schema = "journey_id string, start_s bigint, end_s bigint, points bigint"
        day = when(col("end_s") - col("start_s") > DAY_S, _LONG_SESSIONS).otherwise(
            utc_day(col("start_s"))
        )
        self.table = KeyedTable(
            spark,
            f"{path}/table",
            schema,
            ["journey_id", "start_s", "end_s"],
            day,
            unique=True,
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        first_s = col("first_s")
        last_s = col("last_s")
        spans_df = materialize(
            journeys.build_reporting_spans(points.normalize(batch_df), self._silence_s)
        )
        by_journey_day = spans_df.groupBy(
            "journey_id", utc_day(col("start_s")).alias("day")
        )
        scan_day_range = array(
            utc_day(first_s - self._silence_s - DAY_S),
            utc_day(last_s + self._silence_s),
        )
        time_bounds = F.min("start_s").alias("first_s"), F.max("end_s").alias("last_s")
        batch_ranges = LookupTable(
            by_journey_day.agg(*time_bounds), collect_set(scan_day_range)
        )
        days = {
            day
            for first_day, last_day in batch_ranges.facts[0]
            for day in range(first_day, last_day + 1)
        }

        existing_df = batch_ranges.join(
            self.table.read(version - 1, days | {_LONG_SESSIONS}), ["journey_id"]
        )
        gap_s = greatest(first_s - col("end_s"), col("start_s") - last_s)
        affected_df = materialize(
            existing_df.where(gap_s < self._silence_s)
            .select(*spans_df.columns)
            .distinct()
        )
        sessions_df = journeys.merge_spans(
            affected_df.unionByName(spans_df), self._silence_s
        )
        self.table.replace(version, sessions_df, cleared=affected_df)

    def result(self) -> DataFrame:
        return self.table.read()
