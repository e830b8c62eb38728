"""Streaming jobs that maintain running aggregates per key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from tripwright import settings
from tripwright.functions import grid, timestamps
from tripwright.functions.geodesy import position
from tripwright.operators import journeys, points
from tripwright.operators.points import POINT_COLUMNS, POINT_SCHEMA
from tripwright.operators.zone_index import ZoneIndex
from tripwright.plans.lookup import LookupTable
from tripwright.sources.versioned import DAY_COL, AppendTable, KeyedTable
from tripwright.streaming.base import StreamJob


def _window_day() -> Column:
    return timestamps.utc_day(col("window_s"))


class _UpsertAggregateJob(StreamJob):
    """A streaming aggregation that upserts its updated rows into a table.

    The aggregates are a few numbers per key and are partially aggregated before the shuffle, so they
    suit Spark's state store. Use the RocksDB provider when key cardinality is high.

    The number of state partitions is fixed to the shuffle partition count when the stream first starts,
    and each writes files in every batch. ``max_state_partitions`` limits that overhead for small feeds.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: list[str],
        max_state_partitions: int | None,
        day: Column | None = None,
    ):
        super().__init__(spark, path)
        self.table = KeyedTable(spark, f"{path}/table", schema, keys, day, unique=True)
        self._max_state_partitions = max_state_partitions

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        with settings.shuffle_partitions_at_most(
            self.spark, self._max_state_partitions
        ):
            return super().start(stream_df, every)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        if self.table.has(version):
            # The state store commits only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.replace(version, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class LatestPositions(_UpsertAggregateJob):
    """Tracks each journey's latest point by capture time, along with its point count."""

    def __init__(
        self, spark: SparkSession, path: str, max_state_partitions: int | None = None
    ):
        point_fields = (
            "data_point_id string, epoch_s bigint, lat double, lon double, speed double"
        )
        schema = f"journey_id string, {point_fields}, points bigint"
        super().__init__(spark, path, schema, ["journey_id"], max_state_partitions)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return journeys.get_latest_positions(points.normalize(stream_df))


class CellSpeeds(_UpsertAggregateJob):
    """Computes point count, slow point count and mean speed per grid cell over sliding capture-time windows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zoom: int = 7,
        window_s: int = 900,
        slide_s: int = 300,
        slow_kmh: float = 10,
        max_state_partitions: int | None = None,
    ):
        schema = "cell_x int, cell_y int, window_s bigint, points bigint, slow_points bigint, mean_speed double"
        super().__init__(
            spark,
            path,
            schema,
            [*grid.CELL_COLUMNS, "window_s"],
            max_state_partitions,
            _window_day(),
        )
        self._zoom = zoom
        self._durations = (f"{window_s} seconds", f"{slide_s} seconds")
        self._slow_kmh = slow_kmh

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = points.normalize(stream_df).where(points.has_valid_speed())
        window = F.window(timestamp_seconds("epoch_s"), *self._durations)
        stats_df = valid_df.groupBy(
            *grid.cell_columns(position(), self._zoom), window
        ).agg(
            count("*").alias("points"),
            count_if(col("speed") < self._slow_kmh).alias("slow_points"),
            avg("speed").alias("mean_speed"),
        )
        return stats_df.withColumn("window_s", unix_seconds("window.start"))


class ZoneTraffic(StreamJob):
    """Counts points and distinct journeys per zone over tumbling capture-time windows.

    Lateness is measured against each point's own delivery partition, so the result does not depend on
    how files are grouped into batches. Points that exceed the allowed lateness go to ``too_late``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        index: ZoneIndex,
        window_s: int = 900,
        max_delay_s: int = 7200,
    ):
        super().__init__(spark, path)
        self._index = index
        self._window_s = window_s
        self._max_delay_s = max_delay_s
        common_fields = "zone_code string, window_s bigint, points bigint"
        self._presence = AppendTable(
            spark,
            f"{path}/presence",
            f"{common_fields}, journey_id string",
            by_day=True,
        )
        keys = ["zone_code", "window_s"]
        self.table = KeyedTable(
            spark,
            f"{path}/table",
            f"{common_fields}, journeys bigint",
            keys,
            _window_day(),
            unique=True,
        )
        self.too_late = AppendTable(
            spark, f"{path}/too_late", f"{POINT_SCHEMA}, dt date, hr int"
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        valid_df = points.normalize(batch_df)
        is_late = (
            col("epoch_s")
            < timestamps.hour_start_s(col("dt"), col("hr")) - self._max_delay_s
        )
        self.too_late.append(version, valid_df.where(is_late))

        zone_points_df = self._index.per_zone(
            valid_df.where(~is_late).select(*POINT_COLUMNS), position()
        )
        window_s = timestamps.floor_to(col("epoch_s"), self._window_s).alias("window_s")
        presence_df = zone_points_df.groupBy("zone_code", window_s, "journey_id").agg(
            count("*").alias("points")
        )
        self._presence.append(version, presence_df.withColumn(DAY_COL, _window_day()))

        # Distinct counts are not additive, so recompute the windows affected by this batch.
        keys = self.table.keys
        affected_windows = LookupTable(
            self._presence.read_version(version).select(*keys).distinct(),
            collect_set(_window_day()),
        )
        history_df = self._presence.read(version, days=affected_windows.facts[0])
        count_exprs = F.sum("points").alias("points"), count_distinct(
            "journey_id"
        ).alias("journeys")
        self.table.replace(
            version,
            affected_windows.join(history_df, keys, "semi")
            .groupBy(*keys)
            .agg(*count_exprs),
        )

    def result(self) -> DataFrame:
        return self.table.read()
