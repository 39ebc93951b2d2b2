"""Account activity: profiles, active account counts and the most frequent recipients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareledger.functions.clock import DAYS_PER_WEEK
from fareledger.functions.columns import all_not_null
from fareledger.functions.numbers import sum_where
from fareledger.functions.wallet import (
    day_of_step,
    has_both_names,
    is_fraud,
    is_merchant,
)
from fareledger.operators.sketches import approx_heavy_hitters, approx_rolling_distinct
from fareledger.schemas import ACCOUNT_NAME_COLUMNS


def account_profiles(log: DataFrame) -> DataFrame:
    """Compute each account's sent and received totals, counterparty counts and fraud counts.

    The log is pre-aggregated by sender-recipient pair. Each pair adds one counterparty to either
    side, so the exact distinct counts are plain sums and need no per-account set.
    """
    pairs = log.groupBy(*ACCOUNT_NAME_COLUMNS).agg(
        F.count("*").alias("transactions"),
        F.sum("amount").alias("amount"),
        F.count_if(is_fraud()).alias("frauds"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )
    exploded = pairs.select(
        "*", F.posexplode(F.array(*ACCOUNT_NAME_COLUMNS)).alias("side", "account")
    )

    def side_aggregates(
        account_col: str, direction: str, counterparty_alias: str
    ) -> list[Column]:
        on_side = F.col("side") == ACCOUNT_NAME_COLUMNS.index(account_col)
        return [
            sum_where(on_side, "transactions").alias(f"{direction}_count"),
            sum_where(on_side, "amount").alias(f"{direction}_amount"),
            F.count_if(on_side & has_both_names()).alias(counterparty_alias),
            sum_where(on_side, "frauds").alias(f"fraud_{direction}"),
        ]

    return (
        exploded.filter(all_not_null("account"))
        .groupBy("account")
        .agg(
            is_merchant("account").alias("is_merchant"),
            *side_aggregates("nameOrig", "sent", "recipients"),
            *side_aggregates("nameDest", "received", "senders"),
            F.min("first_step").alias("first_step"),
            F.max("last_step").alias("last_step"),
        )
    )


def active_accounts(log: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct active accounts for each day."""
    with_day = log.filter(all_not_null("step")).withColumn("day", day_of_step())
    estimates = approx_rolling_distinct(
        with_day, "day", ACCOUNT_NAME_COLUMNS, span=DAYS_PER_WEEK
    )
    return estimates.toDF(
        "day", "transactions", "active_day", "active_7d", "active_to_date"
    )


def heavy_hitter_recipients(log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return recipients of more than `min_share` of all transactions, with approximate counts."""
    return approx_heavy_hitters(log, "nameDest", min_share)
