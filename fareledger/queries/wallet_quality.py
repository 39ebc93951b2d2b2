"""Data quality and cleaning queries for wallet transactions."""

from pyspark.sql import DataFrame, SparkSession

from fareledger.queries.sql_parts import (
    BALANCE_DISCREPANCY,
    CSV_FIELDS,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    round_to_decimal,
    round_to_cents,
)
from fareledger.schemas import WALLET_COLUMNS, WALLET_MONEY_COLUMNS
from fareledger.sources import csv, tables
from fareledger.wallet import cleaning, quality

SHORT_ACCOUNT_NAMES_SQL = """
    SELECT *, least(length(nameOrig), length(nameDest)) < 4 AS under_4
    FROM wallet_log WHERE least(length(nameOrig), length(nameDest)) < 5
"""


def short_account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose sender or recipient has a suspiciously short name."""
    return quality.find_short_account_names(tables.wallet_log(spark, data_dir))


ZERO_AMOUNT_TRANSACTIONS_SQL = "SELECT * FROM wallet_log WHERE amount = 0"


def zero_amount_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with an amount of zero."""
    return quality.zero_amount_transactions(tables.wallet_log(spark, data_dir))


UNMOVED_BALANCES_SQL = """
    SELECT *, (oldbalanceOrg = newbalanceOrig) IS TRUE AS sender_unmoved,
        (oldbalanceDest = newbalanceDest) IS TRUE AND (nameDest LIKE 'M%') IS NOT TRUE
            AS recipient_unmoved
    FROM wallet_log
    WHERE amount <> 0 AND isFlaggedFraud IS DISTINCT FROM 1
        AND (sender_unmoved OR recipient_unmoved)
"""


def unmoved_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed transactions that left a customer's balance unchanged."""
    return quality.unmoved_balances(tables.wallet_log(spark, data_dir))


BALANCE_CONSISTENCY_SQL = f"""
    SELECT count(*) FILTER (isFraud = 1 AND {BALANCE_DISCREPANCY} >= 0.01) AS fraud_inconsistent,
        count(*) FILTER (isFraud = 0 AND {BALANCE_DISCREPANCY} >= 0.01) AS nonfraud_inconsistent,
        count(*) FILTER (isFraud = 1 AND {BALANCE_DISCREPANCY} < 0.01) AS fraud_consistent
    FROM wallet_log
"""


def balance_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions whose sender balance did not decrease by the amount, by fraud label."""
    return quality.balance_consistency(tables.wallet_log(spark, data_dir))


_DECIMAL_MONEY_COLUMNS = ", ".join(
    f"{round_to_decimal(name)} AS {name}" for name in WALLET_MONEY_COLUMNS
)

BALANCE_AUDIT_BY_TYPE_SQL = f"""
    SELECT type, isFraud, count(*) AS transactions,
        count(sender_right) AS sender_checked, count(*) FILTER (NOT sender_right) AS sender_wrong,
        count(recipient_right) AS recipient_checked,
        count(*) FILTER (NOT recipient_right) AS recipient_wrong
    FROM (
        SELECT type, isFraud,
            CASE WHEN isFlaggedFraud = 1 THEN amount - amount
                WHEN type = 'CASH_IN' THEN -amount ELSE amount END AS moved,
            oldbalanceOrg - newbalanceOrig = moved AS sender_right,
            CASE WHEN nameDest LIKE 'M%' THEN NULL
                ELSE newbalanceDest - oldbalanceDest = moved END AS recipient_right
        FROM (SELECT * REPLACE ({_DECIMAL_MONEY_COLUMNS}) FROM wallet_log)
    )
    GROUP BY ALL
"""


def balance_audit_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile both parties' balances, allowing for deposits, merchants and blocked transfers."""
    return quality.audit_balances(tables.wallet_log(spark, data_dir))


WALLET_CSV_INFER_TYPES_SQL = f"""
    WITH header AS (
        SELECT unnest({list(WALLET_COLUMNS)}) AS column_name, unnest(range(1, 12)) AS place
    ), kinds AS (
        SELECT place, TRY_CAST(field AS INTEGER) IS NULL AS is_wide,
            CASE WHEN field = '' THEN 'empty'
                WHEN regexp_full_match(field, '{INTEGER_PATTERN}')
                    AND TRY_CAST(field AS BIGINT) IS NOT NULL THEN 'integer'
                WHEN regexp_full_match(field, '{DECIMAL_PATTERN}')
                    AND isfinite(TRY_CAST(field AS DOUBLE)) THEN 'decimal'
                ELSE 'text' END AS kind
        FROM (
            SELECT unnest(fields) AS field, generate_subscripts(fields, 1) AS place
            FROM ({CSV_FIELDS})
        )
    )
    SELECT column_name, CAST(place AS INTEGER) AS position,
        CASE WHEN bool_or(kind = 'text') THEN 'string'
            WHEN bool_or(kind = 'decimal') THEN 'double'
            WHEN bool_or(kind = 'integer' AND is_wide) THEN 'bigint'
            WHEN bool_or(kind = 'integer') THEN 'int' ELSE 'string' END AS inferred_type,
        count(*) FILTER (kind = 'empty') AS n_empty,
        count(*) FILTER (kind = 'integer') AS n_integer,
        count(*) FILTER (kind = 'decimal') AS n_decimal,
        count(*) FILTER (kind = 'text') AS n_text
    FROM header LEFT JOIN kinds USING (place) GROUP BY column_name, place
"""


def wallet_csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all records and count its values by type."""
    return csv.infer_types(tables.wallet_lines(spark, data_dir), WALLET_COLUMNS)


FLAGS_TO_BOOLEAN_SQL = """
    SELECT * REPLACE (isFraud <> 0 AS isFraud, isFlaggedFraud <> 0 AS isFlaggedFraud)
    FROM wallet_log
"""


def flags_to_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions with both fraud flags cast to boolean."""
    return cleaning.flags_to_boolean(tables.wallet_log(spark, data_dir))


ROUNDED_MONEY_COLUMNS = ", ".join(
    f"{round_to_cents(name)} AS {name}" for name in WALLET_MONEY_COLUMNS
)

ROUND_MONEY_SQL = f"SELECT * REPLACE ({ROUNDED_MONEY_COLUMNS}) FROM wallet_log"


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions with the amount and balances rounded to two decimal places."""
    return cleaning.round_money(tables.wallet_log(spark, data_dir))


LEDGER_GAPS_SQL = """
    WITH entries AS (
        SELECT DISTINCT * FROM (
            SELECT nameOrig AS account, step, oldbalanceOrg AS opening, newbalanceOrig AS closing,
                isFraud IS NOT DISTINCT FROM 1 AS fraud
            FROM wallet_log
            UNION ALL
            SELECT nameDest, step, oldbalanceDest, newbalanceDest, isFraud IS NOT DISTINCT FROM 1
            FROM wallet_log
        )
        WHERE account NOT LIKE 'M%' AND step + opening + closing IS NOT NULL
    ), steps AS (
        SELECT account, step, lag(step) OVER (PARTITION BY account ORDER BY step) AS previous_step
        FROM entries GROUP BY account, step
    )
    SELECT s.account, s.step, previous_step, min(abs(a.opening - b.closing)) AS gap,
        bool_or(a.fraud OR b.fraud) AS near_fraud
    FROM steps s JOIN entries a ON (a.account, a.step) = (s.account, s.step)
        JOIN entries b ON (b.account, b.step) = (s.account, previous_step)
    GROUP BY 1, 2, 3 HAVING gap >= 0.01
"""


def ledger_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose opening balance differs from their previous closing balance."""
    return quality.ledger_gaps(tables.wallet_log(spark, data_dir))
