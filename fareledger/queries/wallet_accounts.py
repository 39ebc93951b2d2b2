"""Queries on wallet account activity over time."""

from pyspark.sql import DataFrame, SparkSession

from fareledger.sources import tables
from fareledger.wallet import accounts, exposure, patterns

CUMULATIVE_EXPOSURE_SQL = """
    SELECT *, sum(amount) OVER (PARTITION BY nameOrig ORDER BY step NULLS FIRST)
        AS cumulative_amount
    FROM wallet_log
"""


def cumulative_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sender's cumulative amount to each transaction."""
    return exposure.cumulative_exposure(tables.wallet_log(spark, data_dir))


TOP_FRAUD_EXPOSURE_SQL = f"""
    SELECT nameOrig, step, amount, cumulative_amount
    FROM ({CUMULATIVE_EXPOSURE_SQL}) WHERE isFraud = 1
    ORDER BY cumulative_amount DESC NULLS LAST, nameOrig NULLS LAST, step NULLS LAST,
        amount NULLS LAST
    LIMIT 10
"""


def top_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten fraudulent transactions by the sender's cumulative amount."""
    return exposure.top_fraud_exposure(tables.wallet_log(spark, data_dir))


SENDER_VELOCITY_SQL = """
    WITH active AS (
        SELECT nameOrig, CAST(step AS BIGINT) AS hour,
            hour - lag(step) OVER (PARTITION BY nameOrig ORDER BY step) AS idle
        FROM (SELECT DISTINCT nameOrig, step FROM wallet_log WHERE step IS NOT NULL)
    )
    SELECT active.nameOrig, CAST(hour AS INTEGER) AS step, count(*) AS count_24h,
        coalesce(sum(amount), 0) AS amount_24h, count(DISTINCT nameDest) AS recipients_24h,
        TRY_CAST(idle AS INTEGER) AS idle_steps
    FROM active JOIN wallet_log AS sent
        ON sent.nameOrig = active.nameOrig AND sent.step BETWEEN hour - 23 AND hour
    GROUP BY active.nameOrig, hour, idle
"""


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's rolling 24-hour transaction count, amount and distinct recipients."""
    return exposure.sender_velocity(tables.wallet_log(spark, data_dir))


TRANSFER_CASHOUT_MATCHES_SQL = """
    SELECT step, nameOrig, nameDest, amount, isFraud, cashouts, first_cashout_step
    FROM wallet_log AS sent JOIN LATERAL (
        SELECT count(*) AS cashouts, min(taken.step) AS first_cashout_step
        FROM wallet_log AS taken
        WHERE taken.type = 'CASH_OUT' AND taken.nameOrig = sent.nameDest
            AND taken.amount = sent.amount
            AND CAST(taken.step AS BIGINT) - sent.step BETWEEN 0 AND 24
    ) ON cashouts > 0
    WHERE type = 'TRANSFER' AND amount > 0
"""


def transfer_cashout_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers whose recipient cashes out the same amount within 24 hours."""
    return patterns.transfer_cashout_matches(tables.wallet_log(spark, data_dir))


PROGRESSIVE_DRAIN_EPISODES_SQL = """
    WITH outflows AS (
        FROM wallet_log
        WHERE type IN ('TRANSFER', 'CASH_OUT') AND amount > 0
            AND nameOrig IS NOT NULL AND step IS NOT NULL
    ), beginnings AS (
        SELECT DISTINCT nameOrig AS sender, step AS first_step FROM outflows AS this
        WHERE NOT EXISTS (
            FROM outflows AS past
            WHERE past.nameOrig = this.nameOrig
                AND CAST(this.step AS BIGINT) - past.step BETWEEN 1 AND 12
        )
    )
    SELECT nameOrig, first_step, max(step) AS last_step, count(*) AS transactions,
        sum(amount) AS total_amount, count(*) FILTER (isFraud = 1) AS fraud_rows
    FROM outflows ASOF JOIN beginnings ON sender = nameOrig AND step >= first_step
    GROUP BY nameOrig, first_step
    HAVING count(DISTINCT step) >= 3
        AND max(step) = max(step) FILTER (oldbalanceOrg > 0 AND newbalanceOrig = 0)
"""


def progressive_drain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions of transfers and cash-outs that gradually drain an account to zero."""
    return patterns.drain_episodes(tables.wallet_log(spark, data_dir))


_ACCOUNT_TOTALS_TEMPLATE = """
    SELECT {own} AS account, count(*) AS n, sum(amount) AS amount,
        count(DISTINCT {other}) AS partners, count(*) FILTER (isFraud = 1) AS frauds,
        min(step) AS earliest, max(step) AS latest
    FROM wallet_log WHERE {own} IS NOT NULL GROUP BY ALL
"""

ACCOUNT_PROFILES_SQL = f"""
    SELECT account, account LIKE 'M%' AS is_merchant,
        coalesce(sent.n, 0) AS sent_count, coalesce(sent.amount, 0) AS sent_amount,
        coalesce(sent.partners, 0) AS recipients, coalesce(sent.frauds, 0) AS fraud_sent,
        coalesce(got.n, 0) AS received_count, coalesce(got.amount, 0) AS received_amount,
        coalesce(got.partners, 0) AS senders, coalesce(got.frauds, 0) AS fraud_received,
        least(sent.earliest, got.earliest) AS first_step,
        greatest(sent.latest, got.latest) AS last_step
    FROM ({_ACCOUNT_TOTALS_TEMPLATE.format(own="nameOrig", other="nameDest")}) AS sent
    FULL JOIN ({_ACCOUNT_TOTALS_TEMPLATE.format(own="nameDest", other="nameOrig")}) AS got USING (account)
"""


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sent and received totals, counterparty counts and fraud counts per account."""
    return accounts.account_profiles(tables.wallet_log(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily, weekly and cumulative distinct counts of active accounts."""
    return accounts.active_accounts(tables.wallet_log(spark, data_dir))


def approx_heavy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter accounts that receive more than 0.2% of all transactions."""
    return accounts.heavy_hitter_recipients(tables.wallet_log(spark, data_dir))
