"""Queries that write a multi-table report and return its summary."""

from pyspark.sql import DataFrame, SparkSession

from fareledger.plans import reports
from fareledger.queries.sql_parts import (
    BALANCE_DISCREPANCY,
    IS_METERED,
    DURATION_SECONDS,
    columns_with_nulls,
    union_all,
)
from fareledger.schemas import TRIP_COLUMNS, WALLET_COLUMNS
from fareledger.sources import tables
from fareledger.workspace import new_scratch_path

TRIPS_QUALITY_REPORT_SQL = union_all(
    f"""SELECT '{name}' AS check_name, count(*) FILTER ({predicate}) AS matched, count(*) AS total,
        round(100 * matched / nullif(total, 0), 2) AS pct FROM taxi_trips"""
    for name, predicate in {
        "zero_distance_paid": "trip_distance = 0 AND total_amount > 0",
        "zero_fare_moving": "fare_amount = 0 AND trip_distance > 0",
        "zero_passengers": "passenger_count = 0",
        "under_a_minute": f"{DURATION_SECONDS} BETWEEN 0 AND 59",
        "stationary_occupied": "trip_distance = 0 AND total_amount > 0 AND passenger_count > 0",
        "no_surcharge": "extra = 0 AND mta_tax = 0",
    }.items()
)


def trips_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the frequency of the six known trip anomalies, with sample rows and breakdowns."""
    report_dir = out_dir or new_scratch_path(spark, "trips_quality_report")
    return reports.trip_quality_report(tables.trips(spark, data_dir), report_dir)


TRIPS_ANALYSIS_REPORT_SQL = f"""
    SELECT count(*) AS trips, {columns_with_nulls(TRIP_COLUMNS)} AS columns_with_nulls,
        (SELECT sum(total_amount) / sum(trip_distance) FROM taxi_trips
            WHERE total_amount > 0 AND trip_distance > 0) AS fare_per_mile,
        (SELECT payment_type FROM taxi_trips WHERE payment_type IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_payment_type,
        (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) FROM taxi_trips
            WHERE tpep_pickup_datetime IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS busiest_hour,
        count(*) FILTER ({IS_METERED} AND strftime(tpep_pickup_datetime, '%Y-%m') = '2015-01')
            AS trips_jan_2015,
        count(*) FILTER ({IS_METERED} AND strftime(tpep_pickup_datetime, '%Y-%m') = '2016-01')
            AS trips_jan_2016
    FROM taxi_trips
"""


def trips_analysis_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The whole trip analysis, from profile to trends, and its headline figures."""
    report_dir = out_dir or new_scratch_path(spark, "trips_analysis_report")
    return reports.trip_analysis_report(tables.trips(spark, data_dir), report_dir)


WALLET_QUALITY_REPORT_SQL = union_all(
    f"""SELECT '{name}' AS measure, CAST(figure AS BIGINT) AS value
        FROM (SELECT count(*), {metric_expr} AS figure FROM wallet_log)"""
    for name, metric_expr in {
        "n_rows": "count(*)",
        "n_cols": "11",
        "columns_with_nulls": columns_with_nulls(WALLET_COLUMNS),
        "odd_flags": "count(*) FILTER (isFraud NOT IN (0, 1) OR isFlaggedFraud NOT IN (0, 1))",
        "sender_not_customer": "count(*) FILTER (nameOrig NOT LIKE 'C%')",
        "merchant_recipient": "count(*) FILTER (nameDest LIKE 'M%')",
        "name_under_5": "count(*) FILTER (least(length(nameOrig), length(nameDest)) < 5)",
        "name_under_4": "count(*) FILTER (least(length(nameOrig), length(nameDest)) < 4)",
        "zero_amount": "count(*) FILTER (amount = 0)",
        "balance_inconsistent": f"count(*) FILTER ({BALANCE_DISCREPANCY} >= 0.01)",
    }.items()
)


def wallet_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit the raw wallet log's shape, nulls, flags, account names, zero amounts and balances."""
    report_dir = out_dir or new_scratch_path(spark, "wallet_quality_report")
    return reports.wallet_quality_report(tables.wallet_log(spark, data_dir), report_dir)


FRAUD_REPORT_SQL = """
    SELECT (SELECT count(*) FROM wallet_log) AS transactions, count(*) AS fraud_count,
        count(*) FILTER (isFlaggedFraud = 1) AS flagged_fraud,
        (SELECT count(*) FROM wallet_log WHERE isFlaggedFraud = 1 AND isFraud = 0) AS false_flags,
        coalesce(sum(amount), 0) AS stolen,
        coalesce(sum(amount) FILTER (amount > 1e6), 0) AS high_impact_stolen,
        (SELECT count(nameDest) FROM (
            SELECT nameDest FROM wallet_log WHERE isFraud = 1 GROUP BY 1 HAVING count(*) >= 2
        )) AS repeat_recipients,
        count(*) FILTER (oldbalanceOrg > 0 AND amount >= oldbalanceOrg) AS emptied
    FROM wallet_log WHERE isFraud = 1
"""


def fraud_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full fraud analysis, loading the wallet log once, and return its key metrics."""
    report_dir = out_dir or new_scratch_path(spark, "fraud_report")
    return reports.fraud_report(tables.wallet_log(spark, data_dir), report_dir)
