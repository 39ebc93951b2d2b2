"""Pricing and volume queries on the raw trips."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from fareledger.queries.sql_parts import (
    IS_CLEAN_TRIP,
    IS_METERED,
    DURATION_SECONDS,
    round_aggregate,
    union_all,
)
from fareledger.sources import tables
from fareledger.trips import analysis, distributions

FARE_PER_MILE_BY_VENDOR_SQL = f"""
    SELECT VendorID, {round_aggregate("sum(total_amount) / sum(trip_distance)")} AS fare_per_mile
    FROM taxi_trips WHERE trip_distance > 0 AND total_amount > 0 GROUP BY ALL
"""


def fare_per_mile_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per mile for each vendor."""
    return analysis.fare_per_mile_by_vendor(tables.trips(spark, data_dir))


PAYMENT_MIX_SQL = """
    SELECT payment_type, count(*) AS count,
        round(100 * count(*) / (SELECT count(*) FROM taxi_trips), 2) AS pct
    FROM taxi_trips GROUP BY payment_type
"""


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of trips by payment type."""
    return analysis.payment_mix(tables.trips(spark, data_dir))


TRIPS_BY_VENDOR_SQL = "SELECT VendorID, count(*) AS count FROM taxi_trips GROUP BY ALL"


def trips_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by vendor."""
    return analysis.trips_by_vendor(tables.trips(spark, data_dir))


TRIPS_BY_HOUR_SQL = """
    SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS count
    FROM taxi_trips GROUP BY ALL
"""


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup hour of day."""
    return analysis.trips_by_hour(tables.trips(spark, data_dir))


YEAR_OVER_YEAR_SQL = f"""
    SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, count(*) AS total_trips,
        {round_aggregate("avg(trip_distance)")} AS avg_distance_miles,
        {round_aggregate("avg(fare_amount)")} AS avg_fare_usd,
        {round_aggregate("100 * avg(tip_amount / fare_amount)")} AS avg_tip_pct,
        {round_aggregate("sum(total_amount)")} AS total_revenue_usd
    FROM taxi_trips
    WHERE {IS_METERED} AND strftime(tpep_pickup_datetime, '%Y-%m') IN ('2015-01', '2016-01')
    GROUP BY ALL
"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip count, distance, fare, tip rate and revenue for January 2015 and 2016."""
    return analysis.year_over_year(tables.trips(spark, data_dir))


MONTHLY_TREND_SQL = f"""
    SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, count(*) AS total_trips,
        {round_aggregate("avg(fare_amount)")} AS avg_fare_usd,
        {round_aggregate("avg(trip_distance)")} AS avg_distance_miles
    FROM taxi_trips WHERE {IS_METERED} AND year(tpep_pickup_datetime) = 2016 GROUP BY ALL
"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, average fare and average distance by month for 2016."""
    return analysis.monthly_trend(tables.trips(spark, data_dir))


TOP_FARE_HOURS_SQL = f"""
    SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips,
        {round_aggregate("avg(fare_amount)")} AS avg_fare_usd,
        {round_aggregate("avg(trip_distance)")} AS avg_distance_miles
    FROM taxi_trips WHERE {IS_METERED} GROUP BY ALL
    ORDER BY avg_fare_usd DESC, hour_of_day NULLS LAST LIMIT 5
"""


def top_fare_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hours of the day with the highest average fare."""
    return analysis.top_fare_hours(tables.trips(spark, data_dir))


VENDOR_PRICE_COMPARISON_SQL = """
    SELECT VendorID, band_from, count(*) AS trips,
        sum(trip_distance) / sum(sum(trip_distance)) OVER (PARTITION BY VendorID) AS mile_share,
        sum(total_amount) / sum(trip_distance) AS price_per_mile,
        median(total_amount / trip_distance) AS median_price_per_mile
    FROM (
        SELECT *, list_max([e FOR e IN [0, 1, 3, 10, 100] IF e <= trip_distance]) AS band_from
        FROM taxi_trips WHERE trip_distance > 0 AND total_amount > 0
    )
    GROUP BY VendorID, band_from
"""


def vendor_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vendor price per mile by distance bucket to control for trip length and outliers."""
    return analysis.vendor_price_comparison(tables.trips(spark, data_dir))


_MEASURES = ("duration_seconds", *sorted(analysis.SUMMARY_COLUMNS))
_RANKS = ", ".join(
    f"rank() OVER (ORDER BY {name}) + count(*) OVER (ORDER BY {name}) AS {name}_rank"
    for name in _MEASURES
)

TRIP_CORRELATIONS_SQL = f"""
    WITH ranked AS MATERIALIZED (
        SELECT *, {_RANKS} FROM (
            SELECT *, {DURATION_SECONDS} AS duration_seconds FROM taxi_trips
            WHERE {IS_CLEAN_TRIP} AND tip_amount IS NOT NULL
        )
    )
""" + union_all(
    f"""SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS n,
        nullif(corr({col_a}, {col_b}), 'NaN') AS pearson,
        nullif(corr({col_a}_rank, {col_b}_rank), 'NaN') AS spearman FROM ranked"""
    for col_a, col_b in combinations(_MEASURES, 2)
)


def trip_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations for six measures of the clean trips."""
    return distributions.trip_correlations(tables.trips(spark, data_dir))


_MONTHLY_VALUES = union_all(
    f"SELECT file_month AS month, '{name}' AS column_name, {name}::DOUBLE AS x FROM taxi_trips"
    for name in analysis.SUMMARY_COLUMNS
)

TRIP_DISTRIBUTION_DRIFT_SQL = f"""
    WITH cells AS ({_MONTHLY_VALUES}), pairs AS (
        SELECT month AS file_month, column_name,
            lag(month) OVER (PARTITION BY column_name ORDER BY month) AS previous_month
        FROM cells GROUP BY month, column_name QUALIFY previous_month IS NOT NULL
    ), shares AS (
        SELECT file_month, column_name, previous_month, x,
            count(x) FILTER (month = file_month) OVER whole AS n,
            count(x) FILTER (month < file_month) OVER whole AS m,
            abs(count(x) FILTER (month = file_month) OVER (whole ORDER BY x) * m
                - count(x) FILTER (month < file_month) OVER (whole ORDER BY x) * n) AS gap
        FROM pairs JOIN cells USING (column_name) WHERE month IN (file_month, previous_month)
        WINDOW whole AS (PARTITION BY file_month, column_name)
    )
    SELECT file_month, column_name, previous_month, n, m AS n_previous,
        max(gap) / nullif(n * m, 0) AS distance,
        first(x ORDER BY gap DESC, x) FILTER (n * m > 0) AS at_value
    FROM shares GROUP BY 1, 2, 3, 4, 5
"""


def trip_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's Kolmogorov-Smirnov statistic and location vs. the prior file month."""
    return distributions.distribution_drift(
        tables.trips_with_file_month(spark, data_dir)
    )
