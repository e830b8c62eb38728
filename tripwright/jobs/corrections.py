"""Merge supplier corrections into the stored points and recompute the affected trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when

from tripwright.operators import points, trips
from tripwright.operators.trips import TRIP_ROW_SCHEMA, GapLimits
from tripwright.plans.lookup import LookupTable
from tripwright.sources.feed import FIX_COLUMNS, FIX_SCHEMA
from tripwright.sources.scratch import materialize, scratch_scope
from tripwright.sources.tables import CORRECTION_SCHEMA
from tripwright.sources.versioned import AppendTable, KeyedTable

_VALUE_COLUMNS = FIX_COLUMNS[1:]
_PRECEDENCE = ("issued_at", "correction_id")


def _has_known_op() -> Column:
    return col("op").isin("upsert", "delete").eqNullSafe(True)


class PointStore:
    """Raw points that corrections can upsert or delete by ``dataPointId``.

    Each corrected point records its latest correction, and deleted points are kept as tombstones,
    so an older correction that arrives out of order has no effect.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        schema = f"{FIX_SCHEMA}, issued_at timestamp, correction_id bigint"
        self._table = KeyedTable(spark, f"{path}/points", schema, ["dataPointId"])
        self.unknown_corrections = AppendTable(
            spark, f"{path}/unknown_corrections", CORRECTION_SCHEMA
        )

    def load(self, feed: DataFrame) -> None:
        """Store the feed as version 0."""
        null_correction_cols = {
            "issued_at": lit(None).cast("timestamp"),
            "correction_id": lit(None).cast("bigint"),
        }
        self._table.load(feed.withColumns(null_correction_cols))

    def merge(self, version: int, corrections: DataFrame) -> None:
        """Apply a batch of corrections as ``version`` (1 or higher). Idempotent per version."""
        if self._table.has(version):
            return
        value_cols = [
            when(col("op") == "upsert", col(name)).alias(name)
            for name in _VALUE_COLUMNS
        ]
        incoming_df = corrections.where(_has_known_op()).select(
            "dataPointId", *value_cols, *_PRECEDENCE
        )
        with scratch_scope(self._spark):
            self.unknown_corrections.append(
                version, corrections.where(~_has_known_op())
            )
            corrected_df = self._table.read(version - 1).where(
                col("correction_id").isNotNull()
            )
            matched_df = corrected_df.join(
                incoming_df.select("dataPointId").distinct(), "dataPointId", "semi"
            )
            latest_correction = max_by(
                struct(*_VALUE_COLUMNS, *_PRECEDENCE), struct(*_PRECEDENCE)
            ).alias("deciding")
            latest_df = (
                incoming_df.unionByName(matched_df)
                .groupBy("dataPointId")
                .agg(latest_correction)
            )
            self._table.replace(version, latest_df.select("dataPointId", "deciding.*"))

    def valid_points(self, max_version: int | None = None) -> DataFrame:
        """Return the flattened valid points, with ``corrected`` set to true for upserted points."""
        normalized_df = points.normalize(self._table.read(max_version))
        return normalized_df.withColumn(
            "corrected", col("correction_id").isNotNull()
        ).drop(*_PRECEDENCE)

    def touched_journeys(self, version: int) -> DataFrame:
        """Return the IDs of journeys that had a valid point added or removed in ``version``."""
        old_df, new_df = self._table.replaced_by(version)
        return (
            points.normalize(old_df.unionByName(new_df)).select("journey_id").distinct()
        )


class CorrectedTrips:
    """A `PointStore` and its derived trips, which are recomputed only for corrected journeys."""

    def __init__(self, spark: SparkSession, path: str, limits: GapLimits = GapLimits()):
        self._spark = spark
        self._limits = limits
        self.points = PointStore(spark, path)
        self.trips = KeyedTable(spark, f"{path}/trips", TRIP_ROW_SCHEMA, ["journey_id"])
        self.changes = AppendTable(
            spark, f"{path}/trip_changes", f"change string, {TRIP_ROW_SCHEMA}"
        )

    def load(self, feed: DataFrame) -> None:
        """Store the feed and its trips as version 0, unless already loaded."""
        if self.trips.is_loaded():
            return
        self.points.load(feed)
        with scratch_scope(self._spark):
            self.trips.load(self._cut(self.points.valid_points(0)))

    def refresh(self, version: int, corrections: DataFrame) -> DataFrame:
        """Apply corrections as ``version`` (1 or higher) and return the ``added`` and ``removed`` trips."""
        self.points.merge(version, corrections)
        with scratch_scope(self._spark):
            if not self.trips.has(version):
                affected_journeys = LookupTable(self.points.touched_journeys(version))
                affected_points = affected_journeys.join(
                    self.points.valid_points(version), ["journey_id"], "semi"
                )
                recomputed_trips = self._cut(
                    materialize(affected_points.select(*points.POINT_COLUMNS))
                )
                self.trips.replace(
                    version, recomputed_trips, cleared=affected_journeys.table
                )
            self.changes.append(
                version, trips.diff_trips(*self.trips.replaced_by(version))
            )
        return self.changes.read_version(version)

    def _cut(self, valid_points: DataFrame) -> DataFrame:
        return trips.as_trip_rows(trips.segment_trips(valid_points, self._limits))
