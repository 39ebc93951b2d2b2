"""Price and demand metrics for raw trips.

Each analysis applies its own filter and keeps outliers, so results differ on cleaned trips.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareledger.functions.clock import within_month, within_year
from fareledger.functions.columns import any_of, sum_columns
from fareledger.functions.numbers import round_aggregate
from fareledger.functions.trips import is_metered, is_paid_distance
from fareledger.operators import profiling
from fareledger.operators.ranks import quantile, running_totals
from fareledger.operators.sketches import approx_quantiles
from fareledger.schemas import PICKUP

SUMMARY_COLUMNS = (
    "fare_amount",
    "trip_distance",
    "passenger_count",
    "tip_amount",
    "total_amount",
)
QUANTILE_COLUMNS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
COMPARED_MONTH, COMPARED_YEARS = 1, (2015, 2016)
TREND_YEAR = 2016
TOP_HOURS = 5


def _mean_fare() -> Column:
    return round_aggregate(F.avg("fare_amount")).alias("avg_fare_usd")


def _mean_distance() -> Column:
    return round_aggregate(F.avg("trip_distance")).alias("avg_distance_miles")


def trip_summary(trips: DataFrame) -> DataFrame:
    """Compute summary statistics for the five main numeric columns."""
    return profiling.numeric_summary(trips, SUMMARY_COLUMNS)


def monthly_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quantiles per `file_month`, which are robust to outlier meter readings."""
    return approx_quantiles(trips, ["file_month"], QUANTILE_COLUMNS, percentiles)


def fare_per_mile_by_vendor(trips: DataFrame) -> DataFrame:
    """Compute each vendor's revenue per mile as a ratio of sums, not a mean of ratios."""
    fare_per_mile = round_aggregate(F.sum("total_amount") / F.sum("trip_distance"))
    return (
        trips.filter(is_paid_distance())
        .groupBy("VendorID")
        .agg(fare_per_mile.alias("fare_per_mile"))
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Return the trip count and percentage per payment code, most frequent first."""
    return profiling.value_frequencies(trips, "payment_type")


def trips_by_vendor(trips: DataFrame) -> DataFrame:
    """Count trips per vendor code."""
    return trips.groupBy("VendorID").count()


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Count trips per pickup hour of day, sorted by hour. Hours with no trips are omitted."""
    return (
        trips.groupBy(F.hour(PICKUP).alias("hour"))
        .count()
        .orderBy(F.asc_nulls_last("hour"))
    )


def year_over_year(
    trips: DataFrame, month: int = COMPARED_MONTH, years: Sequence[int] = COMPARED_YEARS
) -> DataFrame:
    """Compare metered trip counts, distance, fares, tips and revenue for one month across years.

    The tip percentage is the mean of per-trip tip-to-fare ratios. Cash tips are not recorded, so
    cash trips bias it downward.
    """
    in_comparison_period = any_of(within_month(PICKUP, year, month) for year in years)
    tip_rate = F.try_divide("tip_amount", "fare_amount")
    return (
        trips.filter(is_metered() & in_comparison_period)
        .groupBy(F.year(PICKUP).alias("year"))
        .agg(
            F.count("*").alias("total_trips"),
            _mean_distance(),
            _mean_fare(),
            round_aggregate(F.avg(tip_rate) * 100).alias("avg_tip_pct"),
            round_aggregate(F.sum("total_amount")).alias("total_revenue_usd"),
        )
        .orderBy("year")
    )


def monthly_trend(trips: DataFrame, year: int = TREND_YEAR) -> DataFrame:
    """Compute the metered trip count, mean fare and mean distance for each month of `year`."""
    return (
        trips.filter(is_metered() & within_year(PICKUP, year))
        .groupBy(F.month(PICKUP).alias("month"))
        .agg(F.count("*").alias("total_trips"), _mean_fare(), _mean_distance())
        .orderBy("month")
    )


def top_hours_by_fare(hourly_df: DataFrame, k: int = TOP_HOURS) -> DataFrame:
    """Return the top `k` rows by `avg_fare_usd`, breaking ties by earliest `hour_of_day`."""
    return hourly_df.orderBy(
        F.desc("avg_fare_usd"), F.asc_nulls_last("hour_of_day")
    ).limit(k)


def top_fare_hours(trips: DataFrame, k: int = TOP_HOURS) -> DataFrame:
    """Return the top `k` hours of day by rounded mean fare, breaking ties by earliest hour."""
    by_hour = trips.filter(is_metered()).groupBy(F.hour(PICKUP).alias("hour_of_day"))
    return top_hours_by_fare(
        by_hour.agg(F.count("*").alias("trips"), _mean_fare(), _mean_distance()), k
    )


def vendor_price_comparison(
    trips: DataFrame, band_edges: Sequence[int] = (1, 3, 10, 100)
) -> DataFrame:
    """Compute price per mile by vendor and distance band, as a ratio of sums and an exact median.

    Vendors with the same price in every band differ only in trip mix. A high `mile_share` in the
    top band suggests inflated odometer readings.
    """
    distance = F.col("trip_distance")
    band_start = F.greatest(
        F.lit(0), *(F.when(distance >= edge, edge) for edge in band_edges)
    )
    group_cols = ["VendorID", "band_from"]
    prices_df = (
        trips.filter(is_paid_distance())
        .withColumns(
            {"band_from": band_start, "price": F.try_divide("total_amount", distance)}
        )
        .groupBy(*group_cols, "price")
        .agg(
            F.count("*").alias("trips"),
            F.sum(distance).alias("miles"),
            F.sum("total_amount").alias("takings"),
        )
    )
    bands_df = (
        running_totals(prices_df, group_cols, "price", ["trips"])
        .groupBy(*group_cols)
        .agg(
            *sum_columns(["trips", "miles", "takings"]),
            quantile("price", "trips", 0.5).alias("median_price_per_mile"),
        )
    )
    return bands_df.select(
        *group_cols,
        "trips",
        (F.col("miles") / F.sum("miles").over(Window.partitionBy("VendorID"))).alias(
            "mile_share"
        ),
        (F.col("takings") / F.col("miles")).alias("price_per_mile"),
        "median_price_per_mile",
    )
