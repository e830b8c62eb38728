"""Partition the feed into balanced spatial tiles so that polygon jobs can use partition pruning."""

import json
import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    from_json,
    lit,
    percentile_approx,
    shiftleft,
    zeroifnull,
)

from tripwright.functions.expressions import (
    create_literal_df,
    with_columns_evaluated_once,
)
from tripwright.functions.polygon import Polygon
from tripwright.jobs.trip_files import JobReport, RejectPolicy
from tripwright.operators import points
from tripwright.sources import folders
from tripwright.sources.feed import FEED_SCHEMA
from tripwright.sources.scratch import materialize_with_metrics, scratch_scope

CATALOGUE_SCHEMA = "tile_no int, min_lon double, min_lat double, max_lon double, max_lat double, points bigint"

_LON = "location.longitude"
_LAT = "location.latitude"

# Scale the target partition size by this factor to allow for approximate quantile error.
_MARGIN = 0.98
_QUANTILES_PER_TILE = 16

Splits = tuple[str, dict[int, list[float]]]
"""An axis and a mapping from partition ID to split points (inclusive upper bounds) along that axis."""


class TileStore:
    """Stores raw valid points in ``tiles/tile_no=N``, tile metadata in ``catalogue`` and invalid rows in ``rejects``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._tiles, self._catalogue, self._rejects = (
            f"{path}/{name}" for name in ("tiles", "catalogue", "rejects")
        )

    def write(self, feed: DataFrame, target_tiles: int = 64) -> JobReport:
        """Overwrite the store with the feed, partitioned into tiles with disjoint bounding boxes.

        No tile exceeds twice the target point count, unless all its points have the same coordinates.
        Tiles are numbered from 1, from west to east and then from south to north.
        """
        valid_df = feed.where(points.is_valid_point())
        with scratch_scope(self._spark), RejectPolicy(self._rejects).taking(
            points.get_rejected_rows(feed)
        ) as rejects_future:
            locations_df, (total_points,) = materialize_with_metrics(
                valid_df.select("location"), F.count("*")
            )
            split_plan = _plan_balanced_splits(locations_df, total_points, target_tiles)
            bbox_aggs = [
                agg_fn(axis) for agg_fn in (F.min, F.max) for axis in (_LON, _LAT)
            ]
            partition_stats = (
                _assign_partitions(locations_df, split_plan)
                .groupBy("part")
                .agg(*bbox_aggs, F.count("*"))
                .collect()
            )
            tiles = list(enumerate(sorted(partition_stats, key=lambda row: row[1:]), 1))

            tile_no = _lookup_by_partition(
                {row.part: number for number, row in tiles}, "int"
            )
            tiled_df = (
                _assign_partitions(valid_df, split_plan)
                .withColumn("tile_no", tile_no)
                .drop("part")
            )
            folders.write_table(tiled_df, self._tiles, "tile_no")
            catalogue = [(number, *row[1:]) for number, row in tiles]
            folders.write_table(
                create_literal_df(self._spark, catalogue, CATALOGUE_SCHEMA),
                self._catalogue,
            )
        folders.mark_finished(self._spark, self._tiles)
        return JobReport(total_points, rejects_future.result())

    def catalogue(self) -> DataFrame:
        """Return each tile's bounding box and point count. Raises ValueError if the last write is incomplete."""
        if not folders.is_finished(self._spark, self._tiles):
            raise ValueError(f"{self._tiles} has not been written completely")
        return self._spark.read.schema(CATALOGUE_SCHEMA).parquet(self._catalogue)

    def read(self, area: Polygon | None = None) -> DataFrame:
        """Read all raw rows, or only those strictly inside ``area``, pruning tiles outside its bounding box."""
        catalogue = self.catalogue()
        df = self._spark.read.schema(f"{FEED_SCHEMA}, tile_no int").parquet(self._tiles)
        if area is not None:
            overlaps_lon = (col("max_lon") >= area.west) & (col("min_lon") <= area.east)
            overlaps_lat = (col("max_lat") >= area.south) & (
                col("min_lat") <= area.north
            )
            candidate_tiles = [
                tile.tile_no
                for tile in catalogue.where(overlaps_lon & overlaps_lat).collect()
            ]
            df = df.where(
                col("tile_no").isin(candidate_tiles)
                & area.contains_point(col(_LON), col(_LAT))
            )
        return df.drop("tile_no")


def _plan_balanced_splits(
    locations_df: DataFrame, total_points: int, target_tiles: int
) -> list[Splits]:
    """Plan splits by longitude, then latitude, then longitude again for tiles skewed by a single latitude."""
    split_plan = []
    num_quantiles = _QUANTILES_PER_TILE * target_tiles
    probabilities = from_json(
        lit(json.dumps([i / num_quantiles for i in range(num_quantiles)])),
        "array<double>",
    )
    for axis, target_partitions in (
        (_LON, math.isqrt(target_tiles)),
        (_LAT, target_tiles),
        (_LON, target_tiles),
    ):
        quantiles = percentile_approx(axis, probabilities, 10 * num_quantiles).alias(
            "quantiles"
        )
        stats_df = (
            _assign_partitions(locations_df, split_plan)
            .groupBy("part")
            .agg(F.count("*").alias("points"), quantiles)
        )
        oversized = stats_df.where(
            col("points") > math.ceil(2 * total_points / target_tiles)
        ).collect()
        bucket_counts = {
            row.part: math.ceil(
                row.points * target_partitions / (_MARGIN * total_points)
            )
            for row in oversized
        }
        split_plan.append(
            (
                axis,
                {
                    row.part: _select_split_points(
                        row.quantiles, bucket_counts[row.part]
                    )
                    for row in oversized
                },
            )
        )
    return split_plan


def _select_split_points(quantiles: Sequence[float], num_buckets: int) -> list[float]:
    """Return split points at evenly spaced ranks. A value selected more than once gets its own bucket."""
    split_counts = Counter(
        quantiles[i * len(quantiles) // num_buckets] for i in range(1, num_buckets)
    )
    return [
        *split_counts,
        *(
            math.nextafter(value, -math.inf)
            for value, count in split_counts.items()
            if count > 1
        ),
    ]


def _lookup_by_partition(
    values_by_partition: dict[int, object], value_type: str
) -> Column:
    """Look up each row's ``part`` in a small literal map."""
    lookup_map = from_json(
        lit(json.dumps(values_by_partition)), f"map<string, {value_type}>"
    )
    return lookup_map.cast(f"map<bigint, {value_type}>")[col("part")]


def _assign_partitions(df: DataFrame, split_plan: Sequence[Splits]) -> DataFrame:
    """Add a ``part`` column with each row's spatial partition ID under the split plan."""
    df = df.withColumn("part", lit(0).cast("bigint"))
    for axis, splits in split_plan:
        bucket_index = array_size(
            F.filter(
                _lookup_by_partition(splits, "array<double>"),
                lambda split: split < col(axis),
            )
        )
        df = with_columns_evaluated_once(
            df, finer=shiftleft("part", 20) + zeroifnull(bucket_index)
        ).drop("part")
        df = df.withColumnRenamed("finer", "part")
    return df
