"""Graph queries on the account network."""

from pyspark.sql import DataFrame, SparkSession

from fareledger.queries.sql_parts import HAS_BOTH_NAMES
from fareledger.sources import tables
from fareledger.wallet import network

FRAUD_RINGS_SQL = f"""
    WITH RECURSIVE frauds AS (FROM wallet_log WHERE isFraud = 1 AND {HAS_BOTH_NAMES}),
    links(one, other) AS (
        SELECT nameOrig, nameDest FROM frauds UNION SELECT nameDest, nameOrig FROM frauds
    ), connected(account, member) AS (
        SELECT one, one FROM links
        UNION
        SELECT other, member FROM connected JOIN links ON one = account WHERE member < other
    ), members AS (
        SELECT account, min(member) AS ring FROM connected GROUP BY account
    )
    SELECT account, ring, count(*) OVER (PARTITION BY ring) AS ring_size, ring_frauds, ring_amount
    FROM members JOIN (
        SELECT ring, count(*) AS ring_frauds, coalesce(sum(amount), 0) AS ring_amount
        FROM frauds JOIN members ON account = nameOrig GROUP BY ring
    ) USING (ring)
"""


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group victims, mules and cash agents into connected components of the fraud graph."""
    return network.fraud_rings(tables.wallet_log(spark, data_dir))


STOLEN_FUNDS_TRACE_SQL = f"""
    WITH RECURSIVE carried AS (
        FROM wallet_log
        WHERE type = 'TRANSFER' AND amount > 0 AND step IS NOT NULL AND {HAS_BOTH_NAMES}
            AND isFlaggedFraud IS DISTINCT FROM 1
    ), trails(account, arrival) AS (
        SELECT nameDest, step FROM carried WHERE isFraud = 1
        UNION
        SELECT nameDest, step FROM trails JOIN carried ON nameOrig = account AND step >= arrival
    )
    SELECT account, first_step,
        account IN (SELECT nameDest FROM carried WHERE isFraud = 1) AS direct,
        (SELECT count(*) FROM carried WHERE nameOrig = account AND step >= first_step)
            AS onward_transfers
    FROM (SELECT account, min(arrival) AS first_step FROM trails GROUP BY account)
"""


def stolen_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account that stolen funds could have reached through subsequent transfers."""
    return network.stolen_funds_trace(tables.wallet_log(spark, data_dir))


ACCOUNT_RISK_RANK_SQL = f"""
    WITH RECURSIVE transfers AS (
        SELECT *, amount / sum(amount) OVER (PARTITION BY nameOrig) AS portion
        FROM wallet_log WHERE type = 'TRANSFER' AND amount > 0 AND {HAS_BOTH_NAMES}
    ), mules AS (
        SELECT DISTINCT nameDest FROM transfers WHERE isFraud = 1
    ), accounts AS (
        SELECT account, account IN (FROM mules) AS known_mule,
            if(account IN (FROM mules), 1 / (SELECT count(*) FROM mules), 0) AS base
        FROM (SELECT nameOrig AS account FROM transfers UNION SELECT nameDest FROM transfers)
    ), ranks(iteration, holder, risk) AS (
        SELECT 0, account, base FROM accounts
        UNION ALL
        SELECT iteration + 1, holder, 0.15 * base + 0.85 * (coalesce(received, 0) + base * (
            SELECT coalesce(sum(risk), 0) FROM ranks
            WHERE holder NOT IN (SELECT nameOrig FROM transfers)
        ))
        FROM ranks JOIN accounts ON account = holder
        LEFT JOIN (
            SELECT nameDest, sum(risk * portion) AS received
            FROM ranks JOIN transfers ON nameOrig = holder GROUP BY nameDest
        ) ON nameDest = holder
        WHERE iteration < 20
    )
    SELECT account, known_mule, risk FROM ranks JOIN accounts ON account = holder
    WHERE iteration = 20
"""


def account_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run personalized PageRank from known mules so nearby unlabelled accounts rank high."""
    return network.risk_rank(tables.wallet_log(spark, data_dir))


TRANSFER_LOOPS_SQL = """
    WITH RECURSIVE transfers AS (
        SELECT DISTINCT nameOrig, nameDest, step FROM wallet_log
        WHERE type = 'TRANSFER' AND amount > 0 AND step IS NOT NULL AND nameOrig <> nameDest
    ), walks(senders, holder, start_step, latest) AS (
        SELECT [nameOrig], nameDest, step, step FROM transfers
        UNION ALL
        SELECT list_append(senders, holder), nameDest, start_step, step
        FROM walks JOIN transfers
            ON nameOrig = holder AND step BETWEEN latest AND CAST(start_step AS BIGINT) + 24
        WHERE len(senders) < 4 AND NOT list_contains(senders, holder)
    )
    SELECT holder AS account, start_step, CAST(min(len(senders)) AS INTEGER) AS hops,
        min(latest) AS end_step
    FROM walks WHERE holder = senders[1] GROUP BY ALL
"""


def transfer_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfer cycles that complete within a day through up to three intermediate accounts."""
    return network.transfer_loops(tables.wallet_log(spark, data_dir))


ACCOUNT_COMMUNITIES_SQL = """
    WITH RECURSIVE transfers AS (FROM wallet_log WHERE type = 'TRANSFER'),
    neighbours(one, other) AS (
        SELECT nameOrig, nameDest FROM transfers WHERE nameOrig <> nameDest
        UNION SELECT nameDest, nameOrig FROM transfers WHERE nameOrig <> nameDest
    ), voters AS (
        FROM neighbours UNION SELECT one, one FROM neighbours
    ), labels(iteration, account, community) AS (
        SELECT DISTINCT 0, one, one FROM neighbours
        UNION ALL
        SELECT iteration + 1, other, community FROM labels JOIN voters ON one = account
        WHERE iteration < 10 GROUP BY iteration, other, community
        QUALIFY row_number() OVER (PARTITION BY other ORDER BY count(*) DESC, community) = 1
    )
    SELECT account, community, count(*) OVER members AS community_size,
        count(nameDest) OVER members AS community_mules
    FROM labels
    LEFT JOIN (SELECT DISTINCT nameDest FROM transfers WHERE isFraud = 1) ON nameDest = account
    WHERE iteration = 10
    WINDOW members AS (PARTITION BY community)
"""


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect account communities with label propagation and count the known mules in each."""
    return network.detect_communities(tables.wallet_log(spark, data_dir))
