"""Forecasting hourly arrivals per zone from daily and weekly seasonality.

A forecast is a zone's mean daily arrivals, times a global workday or weekend factor, times the zone's
share of arrivals in that hour of the day. The share for a day type is smoothed towards the zone's share
over all days, which is smoothed towards a uniform prior. The sparser the history, the stronger the smoothing.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from tripwright.functions.timestamps import (
    DAY_S,
    HOUR_S,
    floor_to,
    is_weekend,
    utc_date,
)
from tripwright.operators.archive import destination
from tripwright.operators.zone_index import ZoneIndex
from tripwright.sources.scratch import materialize_with_metrics

# Weights of the uniform and all-days priors, as pseudo-counts of arrivals.
_UNIFORM_PRIOR = 24
_ALL_DAYS_PRIOR = 96


def count_hourly_arrivals(
    trips: DataFrame, index: ZoneIndex, from_s: int, hours: int
) -> DataFrame:
    """Count the parsed trips ending in each zone and hour of a period as ``actual``, including zero counts."""
    until_s = from_s + hours * HOUR_S
    arrivals = index.per_zone(
        trips.where((col("end_s") >= from_s) & (col("end_s") < until_s)), destination()
    )
    hour_s = floor_to(col("end_s"), HOUR_S).alias("hour_s")
    counts = arrivals.groupBy("zone_code", hour_s).agg(count("*").alias("actual"))
    hour_starts = sequence(lit(from_s).cast("bigint"), lit(until_s - 1), lit(HOUR_S))
    time_spine = index.codes.withColumn("hour_s", explode(hour_starts))
    return time_spine.join(counts, ["zone_code", "hour_s"], "left").fillna(
        0, ["actual"]
    )


def forecast_arrivals(arrivals: DataFrame, from_s: int) -> DataFrame:
    """Return the `count_hourly_arrivals` rows from ``from_s`` onwards, with a ``forecast`` based on earlier rows."""
    hour_s = col("hour_s")
    weekend = col("weekend")
    history = col("history")
    features = arrivals.withColumns(
        {
            "history": when(hour_s < from_s, col("actual")),
            "weekend": is_weekend(utc_date(hour_s)),
            "time_of_day": pmod(hour_s, lit(DAY_S)),
        }
    )
    ratios = [
        try_divide(avg(when(day_filter, history)), avg(history))
        for day_filter in (weekend, ~weekend)
    ]
    factors = [coalesce(ratio, lit(1.0)) for ratio in ratios]
    hourly_arrivals, (weekend_factor, workday_factor) = materialize_with_metrics(
        features, *factors
    )

    def sum_history(*partition_cols: str) -> Column:
        return coalesce(
            F.sum(history).over(Window.partitionBy("zone_code", *partition_cols)),
            lit(0),
        )

    daily_mean = 24 * coalesce(
        avg(history).over(Window.partitionBy("zone_code")), lit(0)
    )
    all_days_share = (sum_history("time_of_day") + _UNIFORM_PRIOR / 24) / (
        sum_history() + _UNIFORM_PRIOR
    )
    share = (
        sum_history("weekend", "time_of_day") + _ALL_DAYS_PRIOR * all_days_share
    ) / (sum_history("weekend") + _ALL_DAYS_PRIOR)
    forecast = (
        daily_mean * when(weekend, weekend_factor).otherwise(workday_factor) * share
    )
    by_zone = hourly_arrivals.repartition("zone_code")
    return by_zone.select(
        "zone_code", "hour_s", "actual", forecast.alias("forecast")
    ).where(hour_s >= from_s)
