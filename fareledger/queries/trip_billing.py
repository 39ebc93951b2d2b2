"""Trip billing and revenue queries."""

from pyspark.sql import DataFrame, SparkSession

from fareledger.queries.sql_parts import IS_CLEAN_TRIP, TRIP_KEY_LIST, round_to_decimal
from fareledger.schemas import TRIP_CHARGE_COLUMNS
from fareledger.sources import tables
from fareledger.trips import billing

_CHARGES_SUM = " + ".join(
    f"coalesce({round_to_decimal(charge)}, 0)" for charge in TRIP_CHARGE_COLUMNS
)

FARE_TOTAL_RECONCILIATION_SQL = f"""
    SELECT file_month, VendorID, count(*) AS trips,
        count(*) FILTER (total_amount IS NULL) AS unchecked,
        count(*) FILTER (gap > 0) AS overcharged, count(*) FILTER (gap < 0) AS undercharged,
        CAST(coalesce(sum(gap), 0) * 100 AS BIGINT) AS net_gap_cents
    FROM (SELECT *, {round_to_decimal("total_amount")} - ({_CHARGES_SUM}) AS gap FROM taxi_trips)
    GROUP BY ALL
"""


def fare_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals against the sum of their charges, by file month and vendor."""
    return billing.reconcile_totals(tables.trips_with_file_month(spark, data_dir))


BILLING_REVERSAL_MATCHING_SQL = f"""
    SELECT *, least(charges, reversals) AS matched, greatest(reversals - charges, 0) AS unmatched
    FROM (
        SELECT {TRIP_KEY_LIST}, abs(total_amount) AS amount,
            count(*) FILTER (total_amount > 0) AS charges,
            count(*) FILTER (total_amount < 0) AS reversals
        FROM taxi_trips GROUP BY ALL
    )
    WHERE reversals > 0
"""


def billing_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals to their original charges and count unmatched reversals."""
    return billing.match_reversals(tables.trips(spark, data_dir))


REVENUE_ROLLUP_SQL = f"""
    SELECT CAST(grouping(month_start, VendorID, payment_type) AS INTEGER) AS rolled_up,
        month_start, VendorID, payment_type, count(*) AS trips, sum(trip_distance) AS miles,
        sum(total_amount) AS revenue, sum(coalesce(tip_amount, 0)) AS tips
    FROM (
        SELECT *, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month_start
        FROM taxi_trips WHERE {IS_CLEAN_TRIP}
    )
    GROUP BY CUBE (month_start, VendorID, payment_type) HAVING count(*) > 0
"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of clean trips, miles, revenue and tips by month, vendor and payment type."""
    return billing.revenue_rollup(tables.trips(spark, data_dir))


CASH_TIP_ESTIMATE_SQL = f"""
    WITH paid AS (
        SELECT *, payment_type = 1 AS card FROM taxi_trips
        WHERE {IS_CLEAN_TRIP} AND (payment_type = 1 AND tip_amount IS NOT NULL OR payment_type = 2)
    ), months AS (
        SELECT file_month, sum(tip_amount) / sum(fare_amount) AS rate
        FROM paid WHERE card GROUP BY 1
    )
    SELECT *, cash_fares * tip_rate AS estimated_cash_tips FROM (
        SELECT file_month, PULocationID, count(*) FILTER (card) AS card_trips,
            count(*) FILTER (card AND tip_amount > 0) AS tipped_trips,
            count(*) FILTER (NOT card) AS cash_trips,
            coalesce(sum(tip_amount) FILTER (card) / sum(fare_amount) FILTER (card), max(rate))
                AS tip_rate,
            coalesce(sum(fare_amount) FILTER (NOT card), 0) AS cash_fares
        FROM paid LEFT JOIN months USING (file_month) GROUP BY 1, 2
    )
"""


def cash_tip_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unrecorded cash tips from card tip rates, by file month and pickup zone."""
    return billing.cash_tip_estimate(tables.trips_with_file_month(spark, data_dir))
