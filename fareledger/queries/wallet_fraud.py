"""Queries for fraud prevalence and fraud detection performance."""

from pyspark.sql import DataFrame, SparkSession

from fareledger.queries.sql_parts import DAY, DEPLETION_RATIO
from fareledger.sources import tables
from fareledger.wallet import detection, fraud

TRANSACTION_MIX_SQL = """
    SELECT type, count(*) AS count,
        round(100 * count(*) / (SELECT count(*) FROM wallet_log), 2) AS percentage
    FROM wallet_log GROUP BY type
"""


def transaction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of transactions by type."""
    return fraud.transaction_mix(tables.wallet_log(spark, data_dir))


FRAUD_PREVALENCE_SQL = """
    SELECT count(*) FILTER (isFraud = 1) AS fraud_count, count(*) AS total,
        round(100 * fraud_count / nullif(total, 0), 4) AS pct
    FROM wallet_log
"""


def fraud_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of all transactions that are fraudulent."""
    return fraud.fraud_prevalence(tables.wallet_log(spark, data_dir))


FRAUD_AMOUNT_BY_TYPE_SQL = """
    SELECT type, sum(amount) AS total FROM wallet_log WHERE isFraud = 1 GROUP BY ALL
"""


def fraud_amount_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total fraud amount by transaction type."""
    return fraud.fraud_amount_by_type(tables.wallet_log(spark, data_dir))


FRAUD_RATE_BY_TYPE_SQL = """
    SELECT type, count(*) AS total_transactions, count(*) FILTER (isFraud = 1) AS fraud_count,
        round(100 * fraud_count / total_transactions, 2) AS fraud_rate_pct
    FROM wallet_log GROUP BY type
"""


def fraud_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate by transaction type."""
    return fraud.fraud_rate_by_type(tables.wallet_log(spark, data_dir))


MULE_ACCOUNTS_SQL = """
    SELECT nameDest, count(*) AS fraud_count, sum(amount) AS total_stolen
    FROM wallet_log WHERE isFraud = 1 GROUP BY ALL
    ORDER BY fraud_count DESC, total_stolen DESC NULLS LAST, nameDest NULLS LAST LIMIT 10
"""


def mule_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten accounts that received the most fraudulent transactions."""
    return fraud.mule_accounts(tables.wallet_log(spark, data_dir))


FRAUD_IMPACT_TIERS_SQL = """
    SELECT if(amount > 1e6, 'High Impact', if(amount > 1e5, 'Medium Impact', 'Low Impact'))
        AS impact_level, count(*) AS count, sum(amount) AS total
    FROM wallet_log WHERE isFraud = 1 GROUP BY ALL
"""


def fraud_impact_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud count and total amount by impact tier (high, medium or low)."""
    return fraud.fraud_impact_tiers(tables.wallet_log(spark, data_dir))


DEPLETION_RATIO_SQL = f"SELECT *, {DEPLETION_RATIO} AS depletion_ratio FROM wallet_log"


def depletion_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the ratio of its amount to the sender's balance."""
    return fraud.depletion_ratio(tables.wallet_log(spark, data_dir))


FRAUD_RATE_BY_DEPLETION_SQL = f"""
    SELECT type, band, count(*) AS transactions, count(*) FILTER (isFraud = 1) AS fraud_count,
        fraud_count / transactions AS fraud_rate,
        fraud_rate / (SELECT nullif(count(*) FILTER (isFraud = 1), 0) / count(*) FROM wallet_log)
            AS lift
    FROM (
        SELECT *, {DEPLETION_RATIO} AS ratio,
            CASE WHEN ratio IS NULL THEN 'unknown' WHEN ratio > 1 THEN 'over'
                WHEN ratio = 1 THEN 'all' WHEN ratio >= 0.5 THEN 'most'
                WHEN ratio > 0 THEN 'under_half' ELSE 'none' END AS band
        FROM wallet_log
    )
    GROUP BY type, band
"""


def fraud_rate_by_depletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate and lift by transaction type and balance depletion band."""
    return fraud.fraud_rate_by_depletion(tables.wallet_log(spark, data_dir))


DETECTOR_METRICS_SQL = f"""
    SELECT unnest({[detection.PRECISION, detection.MISS_RATE, detection.RECALL]}) AS metric,
        round(100 * unnest([caught, missed, caught])
            / nullif(unnest([flagged, fraud, fraud]), 0), 2) AS percentage
    FROM (
        SELECT count(*) FILTER (isFraud = 1) AS fraud,
            count(*) FILTER (isFlaggedFraud = 1) AS flagged,
            count(*) FILTER (isFraud = 1 AND isFlaggedFraud = 1) AS caught,
            count(*) FILTER (isFraud = 1 AND isFlaggedFraud = 0) AS missed
        FROM wallet_log
    )
"""


def detector_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precision, miss rate and recall of the upstream fraud flag."""
    return detection.detector_metrics(tables.wallet_log(spark, data_dir))


FLAG_THRESHOLD_CURVE_SQL = """
    WITH transfers AS (
        FROM wallet_log WHERE type = 'TRANSFER' AND amount IS NOT NULL AND isFraud IN (0, 1)
    )
    SELECT threshold, count(amount) AS flagged, count(*) FILTER (isFraud = 1) AS caught,
        caught / nullif(flagged, 0) AS precision,
        caught / (SELECT nullif(count(*), 0) FROM transfers WHERE isFraud = 1) AS recall
    FROM (SELECT amount AS threshold FROM transfers UNION SELECT 200000)
    LEFT JOIN transfers ON amount > threshold
    GROUP BY threshold
"""


def flag_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision and recall at each transfer amount threshold, including 200,000."""
    return detection.threshold_curve(tables.wallet_log(spark, data_dir))


KNOWN_MULE_BACKTEST_SQL = f"""
    WITH transfers AS (
        FROM wallet_log WHERE type = 'TRANSFER' AND step IS NOT NULL AND nameDest IS NOT NULL
    )
    SELECT {DAY} AS day, count(*) AS transfers, count(*) FILTER (isFraud = 1) AS fraud_transfers,
        count(*) FILTER (known) AS blocked,
        count(*) FILTER (known AND isFraud = 1) AS blocked_fraud,
        count(*) FILTER (known AND isFraud = 0) AS blocked_legitimate,
        coalesce(sum(amount) FILTER (known AND isFraud = 1), 0) AS amount_saved
    FROM (
        SELECT *, EXISTS (
            FROM transfers AS past
            WHERE past.nameDest = this.nameDest AND past.isFraud = 1 AND past.step < this.step
        ) AS known
        FROM transfers AS this
    )
    GROUP BY ALL
"""


def known_mule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest blocking transfers to known mules, reporting daily true and false positives."""
    return detection.known_mule_backtest(tables.wallet_log(spark, data_dir))
