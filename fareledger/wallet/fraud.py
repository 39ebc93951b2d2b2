"""Fraud prevalence, with breakdowns by transaction type, impact and recipient."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareledger.functions.numbers import percentage, sum_where
from fareledger.functions.wallet import (
    depletion,
    depletion_band,
    is_flagged,
    is_fraud,
    is_legitimate,
)
from fareledger.operators.profiling import match_rate, value_frequencies

# Amount thresholds above which fraud is classified as medium and high impact.
IMPACT_BOUNDS = (100_000, 1_000_000)


def transaction_mix(log: DataFrame) -> DataFrame:
    """Return the transaction count and percentage per type, most frequent first."""
    return value_frequencies(log, "type", share_name="percentage")


def fraud_prevalence(log: DataFrame) -> DataFrame:
    """Return one row with the fraud count, total transaction count and fraud percentage."""
    return match_rate(log, is_fraud(), places=4).withColumnRenamed(
        "matched", "fraud_count"
    )


def fraud_amount_by_type(log: DataFrame) -> DataFrame:
    """Sum the fraud amount per transaction type. Types without fraud are omitted."""
    return log.filter(is_fraud()).groupBy("type").agg(F.sum("amount").alias("total"))


def fraud_rate_by_type(log: DataFrame) -> DataFrame:
    """Return the fraud percentage per transaction type, highest first."""
    counts = log.groupBy("type").agg(
        F.count("*").alias("total_transactions"),
        F.count_if(is_fraud()).alias("fraud_count"),
    )
    rates = counts.withColumn(
        "fraud_rate_pct", percentage("fraud_count", "total_transactions")
    )
    return rates.orderBy(F.desc("fraud_rate_pct"), F.asc_nulls_last("type"))


def fraud_by_recipient(log: DataFrame) -> DataFrame:
    """Return the count and total amount of fraudulent transactions per recipient."""
    return (
        log.filter(is_fraud())
        .groupBy("nameDest")
        .agg(F.count("*").alias("fraud_count"), F.sum("amount").alias("total_stolen"))
    )


def mule_accounts(log: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` recipients by fraud count, breaking ties by descending total amount.

    A victim is usually defrauded once, so an account that receives fraudulent transactions
    repeatedly is likely a money mule.
    """
    sort_order = (
        F.desc("fraud_count"),
        F.desc_nulls_last("total_stolen"),
        F.asc_nulls_last("nameDest"),
    )
    return fraud_by_recipient(log).orderBy(*sort_order).limit(k)


def fraud_impact_tiers(
    log: DataFrame, bounds: tuple[float, float] = IMPACT_BOUNDS
) -> DataFrame:
    """Return the fraud count and total amount per impact level, largest total first.

    Null amounts are classified as low impact.
    """
    medium_threshold, high_threshold = bounds
    impact_level = (
        F.when(F.col("amount") > high_threshold, "High Impact")
        .when(F.col("amount") > medium_threshold, "Medium Impact")
        .otherwise("Low Impact")
    )
    return (
        log.filter(is_fraud())
        .groupBy(impact_level.alias("impact_level"))
        .agg(F.count("*").alias("count"), F.sum("amount").alias("total"))
        .orderBy(F.desc_nulls_last("total"), "impact_level")
    )


def depletion_ratio(log: DataFrame) -> DataFrame:
    """Add the uncapped ratio of each transaction's amount to the sender's balance."""
    return log.withColumn("depletion_ratio", depletion())


def fraud_rate_by_depletion(log: DataFrame) -> DataFrame:
    """Compute the fraud rate per type and depletion band, and its lift over the overall rate."""
    counts = log.groupBy("type", depletion_band().alias("band")).agg(
        F.count("*").alias("transactions"), F.count_if(is_fraud()).alias("fraud_count")
    )
    overall_rate = counts.agg(
        F.try_divide(F.sum("fraud_count"), F.sum("transactions"))
    ).scalar()
    rate = F.col("fraud_count") / F.col("transactions")
    return counts.withColumns(
        {"fraud_rate": rate, "lift": F.try_divide(rate, overall_rate)}
    )


def headline_figures(log: DataFrame) -> DataFrame:
    """Return a one-row summary of the key fraud metrics."""
    amount = F.col("amount")
    balance = F.col("oldbalanceOrg")
    repeat_recipients = fraud_by_recipient(log).filter(F.col("fraud_count") >= 2)
    totals = log.agg(
        F.count("*").alias("transactions"),
        F.count_if(is_fraud()).alias("fraud_count"),
        F.count_if(is_flagged() & is_fraud()).alias("flagged_fraud"),
        F.count_if(is_flagged() & is_legitimate()).alias("false_flags"),
        sum_where(is_fraud(), amount).alias("stolen"),
        sum_where(is_fraud() & (amount > IMPACT_BOUNDS[1]), amount).alias(
            "high_impact_stolen"
        ),
        F.count_if(is_fraud() & (balance > 0) & (amount >= balance)).alias("emptied"),
    )
    return totals.select(
        *totals.drop("emptied").columns,
        repeat_recipients.agg(F.count("nameDest")).scalar().alias("repeat_recipients"),
        "emptied",
    )
