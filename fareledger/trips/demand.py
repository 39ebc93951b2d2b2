"""Time series of trip demand, per zone and fleet-wide."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareledger.functions.clock import (
    DAYS_PER_WEEK,
    SECONDS_PER_HOUR,
    epoch_seconds,
    from_epoch_seconds,
    hour_start,
    within_month,
)
from fareledger.functions.columns import alias_columns, all_not_null
from fareledger.functions.numbers import is_positive, sum_where
from fareledger.functions.trips import is_metered, is_zero_distance_paid
from fareledger.schemas import DROPOFF, PICKUP
from fareledger.trips.analysis import COMPARED_YEARS
from fareledger.trips.cleaning import is_clean


def _change_pct(before: str, after: str) -> Column:
    return F.try_divide((F.col(after) - F.col(before)) * 100.0, before)


def zone_year_over_year(
    trips: DataFrame,
    zones: DataFrame,
    month: int = 1,
    years: tuple[int, int] = COMPARED_YEARS,
) -> DataFrame:
    """Compare metered trips and revenue per pickup zone for the same month in two years."""
    base_year, comparison_year = years
    year_filters = {year: within_month(PICKUP, year, month) for year in years}
    aggregates = {
        f"trips_{year}": F.count_if(cond) for year, cond in year_filters.items()
    } | {
        f"revenue_{year}": sum_where(cond, "total_amount")
        for year, cond in year_filters.items()
    }
    totals = (
        trips.filter(
            is_metered() & (year_filters[base_year] | year_filters[comparison_year])
        )
        .groupBy("PULocationID")
        .agg(*alias_columns(aggregates))
    )
    return totals.join(
        zones, F.col("PULocationID") == F.col("LocationID"), "left"
    ).select(
        "PULocationID",
        "borough",
        "zone_name",
        *aggregates,
        _change_pct(f"trips_{base_year}", f"trips_{comparison_year}").alias(
            "growth_pct"
        ),
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Return daily metered trips per zone, with a 7-day moving average and week-over-week change.

    The window frames range over calendar days, so a day without trips counts as 0 even though it
    has no row.
    """
    daily_counts = (
        trips.filter(is_metered() & all_not_null(PICKUP))
        .groupBy("PULocationID", F.col(PICKUP).cast("date").alias("pickup_date"))
        .agg(F.count("*").alias("trips"))
    )
    zone_window = Window.partitionBy("PULocationID").orderBy(F.unix_date("pickup_date"))
    rolling_sum = F.sum("trips").over(zone_window.rangeBetween(1 - DAYS_PER_WEEK, 0))
    week_before = F.sum("trips").over(
        zone_window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    return daily_counts.withColumns(
        {
            "avg_7d": rolling_sum / DAYS_PER_WEEK,
            "week_before": F.coalesce(week_before, F.lit(0)),
        }
    ).withColumn("change_pct", _change_pct("week_before", "trips"))


def zone_hourly_demand(trips: DataFrame) -> DataFrame:
    """Aggregate raw trips, revenue and paid zero-distance trips by hour and pickup zone.

    Supports both batch and streaming DataFrames.
    """
    return (
        trips.filter(all_not_null(PICKUP))
        .groupBy(hour_start(PICKUP).alias("hour_start"), "PULocationID")
        .agg(
            F.count("*").alias("trips"),
            sum_where(is_positive("total_amount"), "total_amount").alias("revenue"),
            F.count_if(is_zero_distance_paid()).alias("zero_distance_paid"),
        )
    )


def peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return each hour's peak number of concurrent clean trips, peak time and total trip seconds.

    Trips are split at hour boundaries, so the sweep line runs independently for each hour, over at
    most one net change per second.
    """

    def floor_to_hour(seconds: Column) -> Column:
        return F.floor(seconds / SECONDS_PER_HOUR) * SECONDS_PER_HOUR

    start = F.col("start")
    end = F.col("end")
    hour = F.col("hour")
    intervals = trips.filter(is_clean()).select(
        epoch_seconds(PICKUP).alias("start"), epoch_seconds(DROPOFF).alias("end")
    )
    hourly_segments = intervals.withColumn(
        "hour",
        F.explode(
            F.sequence(
                floor_to_hour(start), floor_to_hour(end - 1), F.lit(SECONDS_PER_HOUR)
            )
        ),
    )
    next_hour = hour + SECONDS_PER_HOUR
    start_event = F.struct(
        F.greatest(start, hour).alias("second"), F.lit(1).alias("change")
    )
    end_event = F.struct(
        F.least(end, next_hour).alias("second"), F.lit(-1).alias("change")
    )
    deltas = (
        hourly_segments.select(hour, F.inline(F.array(start_event, end_event)))
        .groupBy("hour", "second")
        .agg(F.sum("change").alias("change"))
    )
    concurrent_trips = F.sum("change").over(
        Window.partitionBy("hour").orderBy("second")
    )
    return (
        deltas.withColumn("under_way", concurrent_trips)
        .groupBy("hour")
        .agg(
            F.max("under_way").alias("peak_trips"),
            F.min_by("second", F.struct(-F.col("under_way"), "second")).alias(
                "peak_second"
            ),
            F.sum(F.col("change") * (hour - F.col("second"))).alias("busy_seconds"),
        )
        .select(
            from_epoch_seconds("hour").alias("hour_start"),
            "peak_trips",
            from_epoch_seconds("peak_second").alias("peak_at"),
            "busy_seconds",
        )
    )
