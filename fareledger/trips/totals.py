"""Aggregate tables for the trip reports, computed in a single pass over the trips.

Trips are pre-aggregated by vendor, payment type, and pickup year, month and hour. Each table here
matches the analysis of the same name, but is rolled up from that small table of totals.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareledger.functions.columns import alias_columns
from fareledger.functions.numbers import percentage, round_aggregate, sum_or_zero
from fareledger.functions.trips import is_metered, is_paid_distance
from fareledger.operators import profiling
from fareledger.schemas import PICKUP
from fareledger.trips import analysis, cleaning, quality
from fareledger.workspace import checkpoint


def sum_up(trips: DataFrame, measures: Iterable[Column]) -> DataFrame:
    """Eagerly aggregate the trip `count` and the additive `measures` at the finest report grain."""
    date_parts = {
        "year": F.year(PICKUP),
        "month": F.month(PICKUP),
        "hour": F.hour(PICKUP),
    }
    grouped = trips.groupBy("VendorID", "payment_type", *alias_columns(date_parts))
    # Group cardinality is bounded by the code lists and date parts. Coalescing to one partition
    # lets downstream rollups run without another shuffle.
    return checkpoint(grouped.agg(F.count("*").alias("count"), *measures)).coalesce(1)


def price_aggregates() -> list[Column]:
    """Return the aggregate expressions required by `price_tables` and `revenue_per_mile`."""
    paid, metered = is_paid_distance(), is_metered()
    tip_ratio = F.when(metered, F.try_divide("tip_amount", "fare_amount"))
    return alias_columns(
        {
            "paid": F.count_if(paid),
            "paid_takings": F.sum(F.when(paid, F.col("total_amount"))),
            "paid_miles": F.sum(F.when(paid, F.col("trip_distance"))),
            "metered": F.count_if(metered),
            "fares": F.sum(F.when(metered, F.col("fare_amount"))),
            "miles": F.sum(F.when(metered, F.col("trip_distance"))),
            "revenue": F.sum(F.when(metered, F.col("total_amount"))),
            "tip_shares": F.sum(tip_ratio),
            "with_tip_share": F.count(tip_ratio),
        }
    )


def anomaly_aggregates() -> list[Column]:
    """Return the aggregate expressions required by `anomaly_tables`."""
    return [
        F.count_if(check).alias(name)
        for name, check in quality.anomaly_checks().items()
    ]


def revenue_per_mile() -> Column:
    """Return an aggregate over the totals: paid revenue divided by paid miles, unrounded."""
    return F.sum("paid_takings") / F.sum("paid_miles")


def _counts(totals: DataFrame, measure: str, key: str) -> DataFrame:
    counts = (
        totals.filter(F.col(measure) > 0)
        .groupBy(key)
        .agg(F.sum(measure).alias("count"))
    )
    return counts.orderBy(F.asc_nulls_last(key))


def price_tables(totals: DataFrame) -> dict[str, DataFrame]:
    """Build the price and volume tables, keyed by analysis name."""
    metered = totals.filter(F.col("metered") > 0)
    n_trips = F.sum("metered")
    mean_fare = round_aggregate(F.sum("fares") / n_trips).alias("avg_fare_usd")
    mean_distance = round_aggregate(F.sum("miles") / n_trips).alias(
        "avg_distance_miles"
    )
    mean_tip_ratio = F.try_divide(F.sum("tip_shares"), F.sum("with_tip_share"))
    in_comparison_period = F.col("year").isin(*analysis.COMPARED_YEARS)
    in_comparison_period &= F.col("month") == analysis.COMPARED_MONTH
    by_hour = metered.groupBy(F.col("hour").alias("hour_of_day"))
    return {
        "fare_per_mile_by_vendor": totals.filter(F.col("paid") > 0)
        .groupBy("VendorID")
        .agg(round_aggregate(revenue_per_mile()).alias("fare_per_mile")),
        "payment_mix": profiling.with_percentages(
            _counts(totals, "count", "payment_type"), "payment_type"
        ),
        "trips_by_vendor": _counts(totals, "count", "VendorID"),
        "trips_by_hour": _counts(totals, "count", "hour"),
        "year_over_year": metered.filter(in_comparison_period)
        .groupBy("year")
        .agg(
            n_trips.alias("total_trips"),
            mean_distance,
            mean_fare,
            round_aggregate(mean_tip_ratio * 100).alias("avg_tip_pct"),
            round_aggregate(F.sum("revenue")).alias("total_revenue_usd"),
        )
        .orderBy("year"),
        "monthly_trend": metered.filter(F.col("year") == analysis.TREND_YEAR)
        .groupBy("month")
        .agg(n_trips.alias("total_trips"), mean_fare, mean_distance)
        .orderBy("month"),
        "top_fare_hours": analysis.top_hours_by_fare(
            by_hour.agg(n_trips.alias("trips"), mean_fare, mean_distance)
        ),
    }


def anomaly_rates(totals: DataFrame) -> DataFrame:
    """Compute the rate of each known anomaly. A trip can match more than one."""

    def rate_aggregates(name: str) -> dict[str, Column]:
        matched = sum_or_zero(name)
        total = sum_or_zero("count")
        return {"matched": matched, "total": total, "pct": percentage(matched, total)}

    checks = {name: rate_aggregates(name) for name in quality.anomaly_checks()}
    return profiling.aggregate_to_rows(totals, "check_name", checks)


def anomaly_tables(totals: DataFrame) -> dict[str, DataFrame]:
    """Build the two anomaly breakdown tables, keyed by audit name."""
    return {
        "zero_passenger_by_vendor": _counts(totals, "zero_passengers", "VendorID"),
        "no_surcharge_by_hour": _counts(totals, "no_surcharge", "hour"),
    }


def cleaning_audit(totals: DataFrame) -> DataFrame:
    """Build the cleaning audit from totals that include `cleaning.audit_aggregates`."""
    audit_columns = "rows_before", *cleaning.cleaning_rules(), "rows_after"
    return totals.agg(*(sum_or_zero(name).alias(name) for name in audit_columns))
