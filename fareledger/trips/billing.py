"""Billing reconciliation and revenue aggregations for trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareledger.functions.clock import month_start
from fareledger.functions.columns import alias_columns, all_not_null, sum_columns
from fareledger.functions.numbers import sum_of_cents, sum_or_zero, sum_where
from fareledger.operators.joins import Lookup
from fareledger.schemas import PICKUP, TRIP_CHARGE_COLUMNS, TRIP_KEY_COLUMNS
from fareledger.trips.cleaning import is_clean

# Payment codes.
_CARD, _CASH = 1, 2


def reconcile_totals(trips: DataFrame) -> DataFrame:
    """Reconcile trip totals against itemized charges, per `file_month` and vendor.

    Amounts are compared in whole cents. Null charges count as 0, so only trips with a null total
    are unchecked. If a net gap in cents overflows bigint, the job fails and reports the group.
    """
    exact_cents, overflow_cents = sum_of_cents(
        [F.col("total_amount"), *(-F.col(name) for name in TRIP_CHARGE_COLUMNS)]
    )
    gap = F.when(
        all_not_null("total_amount"), F.col("exact").cast("double") + F.col("beyond")
    )
    net_exact, net_overflow = (
        sum_where(all_not_null("total_amount"), name) for name in ("exact", "beyond")
    )
    overflow_message = F.format_string(
        "the net gap of month %s and vendor %s does not fit in a bigint of cents",
        F.col("file_month").cast("string"),
        "VendorID",
    )
    net_gap = F.coalesce(
        F.when(net_overflow == 0, net_exact.try_cast("long")),
        F.raise_error(overflow_message),
    )
    return (
        trips.withColumns({"exact": exact_cents, "beyond": overflow_cents})
        .groupBy("file_month", "VendorID")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(~all_not_null("total_amount")).alias("unchecked"),
            F.count_if(gap > 0).alias("overcharged"),
            F.count_if(gap < 0).alias("undercharged"),
            net_gap.alias("net_gap_cents"),
        )
    )


def match_reversals(trips: DataFrame) -> DataFrame:
    """Count matched and unmatched reversals (negative totals) per trip key and amount.

    A reversal cancels one charge with the same trip key and exactly the opposite total. Reversals
    are rare, so they are aggregated first and only candidate charges are shuffled. Counting both
    in a single aggregation avoids a many-to-many join.
    """
    total = F.col("total_amount")
    keys = [*TRIP_KEY_COLUMNS, "amount"]
    keyed_df = trips.withColumn("amount", F.abs(total))
    reversal_lookup = Lookup.of(
        keyed_df.filter(total < 0).groupBy(*keys).agg(F.count("*").alias("reversals"))
    )
    charges_df = reversal_lookup.narrow(keyed_df.filter(total > 0).select(*keys), keys)
    matched_count = F.least("charges", "reversals")
    return (
        charges_df.unionByName(reversal_lookup.table, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count_if(~all_not_null("reversals")).alias("charges"),
            *sum_columns(["reversals"])
        )
        .filter(all_not_null("reversals"))
        .withColumns(
            {"matched": matched_count, "unmatched": F.col("reversals") - matched_count}
        )
    )


def cash_tip_estimate(trips: DataFrame) -> DataFrame:
    """Estimate cash tips from the tip rate of clean card trips, per `file_month` and pickup zone.

    Only card payments record tips. Zones with no card trips fall back to the overall monthly rate.
    """
    is_card = (F.col("payment_type") == _CARD) & all_not_null("tip_amount")
    is_cash = F.col("payment_type") == _CASH
    zone_totals_df = (
        trips.filter(is_clean() & (is_card | is_cash))
        .groupBy("file_month", "PULocationID")
        .agg(
            F.count_if(is_card).alias("card_trips"),
            F.count_if(is_card & (F.col("tip_amount") > 0)).alias("tipped_trips"),
            F.count_if(is_cash).alias("cash_trips"),
            sum_where(is_card, "tip_amount").alias("tips"),
            sum_where(is_card, "fare_amount").alias("fares"),
            sum_where(is_cash, "fare_amount").alias("cash_fares"),
        )
    )
    month_window = Window.partitionBy("file_month")
    monthly_rate = F.try_divide(
        F.sum("tips").over(month_window), F.sum("fares").over(month_window)
    )
    tip_rate = F.coalesce(F.try_divide("tips", "fares"), monthly_rate).alias("tip_rate")
    count_cols = "card_trips", "tipped_trips", "cash_trips"
    return zone_totals_df.select(
        "file_month", "PULocationID", *count_cols, tip_rate, "cash_fares"
    ).withColumn("estimated_cash_tips", F.col("cash_fares") * F.col("tip_rate"))


def revenue_rollup(trips: DataFrame) -> DataFrame:
    """Build a cube of clean trip counts, miles, revenue and tips by month, vendor and payment type.

    `rolled_up` is the grouping ID bitmask (month = 4, vendor = 2, payment type = 1), which
    distinguishes subtotals from groups with null codes. The cube runs on pre-aggregated groups
    rather than individual trips.
    """
    dimensions = ["month_start", "VendorID", "payment_type"]
    measures = {
        "trips": F.count("*"),
        "miles": F.sum("trip_distance"),
        "revenue": F.sum("total_amount"),
        "tips": sum_or_zero("tip_amount"),
    }
    preaggregated_df = (
        trips.filter(is_clean())
        .withColumn("month_start", month_start(PICKUP))
        .groupBy(*dimensions)
        .agg(*alias_columns(measures))
    )
    return (
        preaggregated_df.cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *sum_columns(measures))
        .select("rolled_up", *dimensions, *measures)
    )
