"""Compute approximate aggregates using sketches whose size does not grow with the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tripwright.functions import grid, timestamps
from tripwright.functions.geodesy import position
from tripwright.operators.points import POINT_COLUMNS, has_valid_speed
from tripwright.operators.zone_index import ZoneIndex

ALL_DAYS = "all"


def build_daily_zone_sketches(
    points: DataFrame, index: ZoneIndex, precision_bits: int = 14
) -> DataFrame:
    """Return the exact ``points`` count and a HyperLogLog ``sketch`` of journey ids per zone and UTC day.

    At 14 bits a sketch takes at most 16 kB and has a standard error of 0.8 percent.
    """
    zone_points = index.per_zone(points.select(*POINT_COLUMNS), position())
    day = timestamps.utc_date(col("epoch_s")).alias("day")
    # Hash the ids first because the sketch ignores empty strings.
    sketches = zone_points.groupBy("zone_code", day).agg(
        count("*").alias("points"),
        hll_sketch_agg(xxhash64("journey_id"), precision_bits).alias("sketch"),
    )
    return sketches.select(
        "zone_code", col("day").cast("string").alias("capture_day"), "points", "sketch"
    )


def estimate_distinct_journeys(sketches: DataFrame) -> DataFrame:
    """Estimate distinct journeys from `build_daily_zone_sketches` per zone and day, plus an `ALL_DAYS` rollup."""
    periods = sketches.withColumn(
        "capture_day", explode(array("capture_day", lit(ALL_DAYS)))
    )
    return periods.groupBy("zone_code", "capture_day").agg(
        F.sum("points").alias("points"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("journeys"),
    )


def compute_speed_quantiles(
    points: DataFrame, zoom: int = 6, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the p15 (slow), p50 (typical) and p85 (free-flow) speeds of moving points per grid cell."""
    quantiles = {"p15": 0.15, "p50": 0.5, "p85": 0.85}
    moving = points.where(has_valid_speed() & (col("speed") > 0))
    cells = moving.groupBy(*grid.cell_columns(position(), zoom)).agg(
        count("*").alias("points"),
        percentile_approx(
            "speed", list(quantiles.values()), round(1 / rank_error)
        ).alias("speeds"),
    )
    estimates = [col("speeds")[i].alias(name) for i, name in enumerate(quantiles)]
    return cells.select(*grid.CELL_COLUMNS, "points", *estimates)


def find_heavy_hitter_journeys(feed: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the journey ids with at least ``min_share`` of the raw rows, and their exact counts.

    A frequent-items sketch yields at most ``1 / min_share`` candidates with no false negatives. A second
    pass counts those and puts all other ids in one group, so no per-id table is ever built or shuffled.
    """
    journey_id = col("journey_id")
    ids = feed.select(col("journeyId").alias("journey_id")).where(
        journey_id.isNotNull()
    )
    candidates = ids.freqItems(["journey_id"], min_share).first()[0]
    counts = ids.groupBy(
        when(journey_id.isin(candidates), journey_id).alias("journey_id")
    ).agg(count("*").alias("n_rows"))
    summary = counts.agg(
        collect_list(struct("*")).alias("counts"), F.sum("n_rows").alias("total_rows")
    )
    counts_with_total = summary.select(inline("counts"), "total_rows")
    return counts_with_total.where(
        journey_id.isNotNull() & (col("n_rows") >= min_share * col("total_rows"))
    )
