"""Forecast a week of hourly pickups per zone from historical weekly seasonality.

Each zone's baseline is its recent mean pickup rate. This is adjusted for citywide seasonality and
then for the zone's own, to the extent that the zone has enough trips to estimate it.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareledger.functions.clock import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    hour_start,
    is_weekend,
    timestamp_ntz_lit,
)
from fareledger.functions.columns import alias_columns, all_not_null
from fareledger.schemas import PICKUP
from fareledger.workspace import checkpoint

CUT_OFF = datetime(2016, 3, 25)

_ZONE = "PULocationID"
_HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY
_HALF_LIFE_DAYS = 28
# Prevents the weights of the oldest days from underflowing to zero, in case there is no newer data.
_MAX_HALVINGS = 200

# Seasonal corrections from coarse to fine, as (partition keys, prior). The prior is the trip count
# at which the correction gets half weight.
_CORRECTIONS = (
    (("weekend", "hour"), 5),
    (("weekday",), 20),
    (("weekday", "hour"), 200),
    ((_ZONE, "weekend", "hour"), 30),
    ((_ZONE, "weekday", "hour"), 200),
)


def _recency_weight(day: Column, cut_off: datetime) -> Column:
    half_lives = F.datediff(F.lit(cut_off.date()), day) / _HALF_LIFE_DAYS
    return F.pow(0.5, F.least(half_lives, F.lit(_MAX_HALVINGS)))


def _count_effective_days(history: DataFrame, cut_off: datetime) -> DataFrame:
    """Return the effective number of typical `days` per weekday in the recency-weighted history.

    Days are weighted by trip count, so outages and days with only outlier timestamps are not
    mistaken for low demand.
    """
    day = F.col("hour_start").cast("date").alias("day")
    daily_counts = history.groupBy(day).agg(F.sum("count").alias("n"))
    weighted_count = _recency_weight(F.col("day"), cut_off) * F.col("n")
    typical_daily_count = F.sum(weighted_count * F.col("n")) / F.sum(weighted_count)
    return daily_counts.groupBy(F.weekday("day").alias("weekday")).agg(
        (F.sum(weighted_count) / typical_daily_count).alias("days")
    )


def forecast_week(trips: DataFrame, cut_off: datetime = CUT_OFF) -> DataFrame:
    """Return `forecast` and `actual` pickups for the 168 hours starting at `cut_off`.

    `cut_off` must be on the hour. Covers every zone with an earlier pickup, and trains on those
    pickups only. The trips are scanned once; all later steps use their counts per zone and hour.
    """
    hourly_counts = checkpoint(
        trips.filter(
            all_not_null(_ZONE)
            & (F.col(PICKUP) < timestamp_ntz_lit(cut_off + timedelta(weeks=1)))
        )
        .groupBy(_ZONE, hour_start(PICKUP).alias("hour_start"))
        .count()
    )
    history = hourly_counts.filter(F.col("hour_start") < timestamp_ntz_lit(cut_off))
    time_features = {"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")}
    weighted_count = _recency_weight(F.col("hour_start").cast("date"), cut_off) * F.col(
        "count"
    )
    observed_counts = history.groupBy(_ZONE, *alias_columns(time_features)).agg(
        F.sum(weighted_count).alias("seen")
    )
    forecast_df = (
        history.select(_ZONE)
        .distinct()
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1)))
        )
        .withColumn(
            "hour_start", F.timestamp_add("HOUR", "offset", timestamp_ntz_lit(cut_off))
        )
        .withColumns({**time_features, "weekend": is_weekend("hour_start")})
        .join(
            hourly_counts.withColumnRenamed("count", "actual"),
            [_ZONE, "hour_start"],
            "left",
        )
        .join(observed_counts, [_ZONE, *time_features], "left")
        .join(_count_effective_days(history, cut_off), "weekday", "left")
        .fillna(0, ["actual", "seen", "days"])
    )
    zone_window = Window.partitionBy(_ZONE)
    forecast_df = forecast_df.withColumn(
        "forecast", F.sum("seen").over(zone_window) / F.sum("days").over(zone_window)
    )
    for keys, prior in _CORRECTIONS:
        window = Window.partitionBy(*keys)
        expected = F.sum(F.col("forecast") * F.col("days")).over(window)
        correction = (F.sum("seen").over(window) + prior) / (expected + prior)
        forecast_df = forecast_df.withColumn("forecast", F.col("forecast") * correction)
    return forecast_df.select(_ZONE, "hour_start", "actual", "forecast")
