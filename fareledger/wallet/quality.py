"""Data quality checks on the raw transaction log: names, flags, amounts and balances."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareledger.functions.columns import alias_columns, is_true, all_not_null
from fareledger.functions.numbers import sum_of_cents
from fareledger.functions.wallet import (
    has_name_shorter_than,
    has_zero_amount,
    is_cash_in,
    is_customer,
    is_flagged,
    is_fraud,
    is_legitimate,
    is_merchant,
    is_sender_balance_consistent,
    is_not_blocked,
)
from fareledger.operators.joins import Lookup
from fareledger.operators.profiling import (
    count_columns_with_nulls,
    value_counts_by_column,
    aggregate_to_rows,
)
from fareledger.operators.ranks import min_gaps_between_sides
from fareledger.operators.skew import Salting
from fareledger.schemas import WALLET_FLAG_COLUMNS
from fareledger.session import shuffle_partitions
from fareledger.workspace import stage

# The (account, opening balance, closing balance) columns for the sender and the recipient.
_ACCOUNT_BALANCE_COLUMNS = (
    ("nameOrig", "oldbalanceOrg", "newbalanceOrig"),
    ("nameDest", "oldbalanceDest", "newbalanceDest"),
)
# `turn` is the dense rank of a step within its account.
_ACCOUNT_SEQUENCE_KEYS = ("account", "turn")


def _is_invalid_flag(column_name: str) -> Column:
    return ~F.col(column_name).cast("int").isin(0, 1)


def _has_invalid_flag() -> Column:
    return _is_invalid_flag("isFraud") | _is_invalid_flag("isFlaggedFraud")


def _has_recipient_balance() -> Column:
    return ~is_true(is_merchant("nameDest"))


def find_invalid_flag_values(log: DataFrame) -> DataFrame:
    """Count flag values other than 0 and 1, which a cast to boolean would hide."""
    flags = {flag: F.col(flag).cast("int") for flag in WALLET_FLAG_COLUMNS}
    counts_df = value_counts_by_column(
        log.filter(_has_invalid_flag()), flags, "column_name", "value"
    )
    return counts_df.filter(_is_invalid_flag("value"))


def find_short_account_names(log: DataFrame, below: int = 5) -> DataFrame:
    """Return transactions in which either account name has fewer than `below` code points.

    An added column, `under_4` by default, flags rows with a name shorter than `below - 1`.
    """
    has_shorter_name = is_true(has_name_shorter_than(below - 1))
    return log.filter(has_name_shorter_than(below)).withColumn(
        f"under_{below - 1}", has_shorter_name
    )


def zero_amount_transactions(log: DataFrame) -> DataFrame:
    """Return transactions with a zero amount."""
    return log.filter(has_zero_amount())


def unmoved_balances(log: DataFrame) -> DataFrame:
    """Return non-zero, non-blocked transactions that left a customer's balance unchanged.

    `sender_unmoved` and `recipient_unmoved` flag the affected side. Merchant recipients have no
    recorded balance and are not checked.
    """
    sender_unchanged = F.col("oldbalanceOrg") == F.col("newbalanceOrig")
    recipient_unchanged = (
        F.col("oldbalanceDest") == F.col("newbalanceDest")
    ) & _has_recipient_balance()
    is_suspect = (
        (F.col("amount") != 0)
        & is_not_blocked()
        & (sender_unchanged | recipient_unchanged)
    )
    return log.filter(is_suspect).withColumns(
        {
            "sender_unmoved": is_true(sender_unchanged),
            "recipient_unmoved": is_true(recipient_unchanged),
        }
    )


def balance_consistency(log: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return one row of counts of consistent and inconsistent sender balances by fraud label.

    A balance is consistent if it fell by the amount. The rule is the same for every transaction
    type, so deposits count as inconsistent. `audit_balances` accounts for them.
    """
    is_consistent = is_sender_balance_consistent(tolerance)
    return log.agg(
        F.count_if(is_fraud() & ~is_consistent).alias("fraud_inconsistent"),
        F.count_if(is_legitimate() & ~is_consistent).alias("nonfraud_inconsistent"),
        F.count_if(is_fraud() & is_consistent).alias("fraud_consistent"),
    )


def audit_balances(log: DataFrame) -> DataFrame:
    """Count sender and recipient balance mismatches of a cent or more, by type and fraud label.

    The sender is debited, except that a deposit credits it and a blocked transaction has no
    effect. A side with a null amount or balance is not checked, nor is a merchant recipient.
    """
    net_sent = F.col("amount") * F.when(is_flagged(), 0).when(
        is_cash_in(), -1
    ).otherwise(1)

    def has_mismatch(opening_col: str, delta: Column, closing_col: str) -> Column:
        exact_cents, overflow = sum_of_cents(
            [F.col(opening_col), delta, -F.col(closing_col)]
        )
        return F.when(
            all_not_null("amount", opening_col, closing_col),
            exact_cents.cast("double") + overflow != 0,
        )

    recipient_mismatch = F.when(
        _has_recipient_balance(),
        has_mismatch("oldbalanceDest", net_sent, "newbalanceDest"),
    )
    mismatch_flags = {
        "sender": has_mismatch("oldbalanceOrg", -net_sent, "newbalanceOrig"),
        "recipient": recipient_mismatch,
    }
    return (
        log.withColumns(mismatch_flags)
        .groupBy("type", "isFraud")
        .agg(
            F.count("*").alias("transactions"),
            F.count("sender").alias("sender_checked"),
            F.count_if("sender").alias("sender_wrong"),
            F.count("recipient").alias("recipient_checked"),
            F.count_if("recipient").alias("recipient_wrong"),
        )
    )


def _compute_step_balance_gaps(
    entries_df: DataFrame, salting: Salting | None = None
) -> DataFrame:
    """Return the minimum gap between opening and previous closing balances per account and step."""
    balance_structs = [
        F.struct(step_rank.alias("turn"), F.col(balance_col).alias("balance"))
        for step_rank, balance_col in (
            (F.col("turn"), "opening"),
            (F.col("turn") + 1, "closing"),
        )
    ]
    balances_df = entries_df.select(
        "account", "step", "fraud", F.inline(F.array(*balance_structs))
    )
    balances_df = balances_df.filter(F.col("turn") > 1)
    return min_gaps_between_sides(
        balances_df, _ACCOUNT_SEQUENCE_KEYS, "step", "balance", ["fraud"], salting
    ).select(
        "account",
        F.col("max_step").alias("step"),
        F.col("min_step").alias("previous_step"),
        "gap",
        F.col("max_fraud").alias("near_fraud"),
    )


def ledger_gaps(log: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find balance gaps of at least `tolerance` between an account's consecutive recorded steps.

    Entries within a step are unordered, so `gap` is the minimum difference between any opening
    balance and any closing balance of `previous_step`. Merchants have no balance and are excluded.
    """
    entry_fields = "account", "opening", "closing"
    entry_structs = [
        F.struct(*alias_columns(dict(zip(entry_fields, map(F.col, columns)))))
        for columns in _ACCOUNT_BALANCE_COLUMNS
    ]
    entries_df = log.select(
        "step", is_true(is_fraud()).alias("fraud"), F.inline(F.array(*entry_structs))
    )
    entries_df = entries_df.filter(
        all_not_null("step", *entry_fields) & ~is_merchant("account")
    )

    step_rank = F.dense_rank().over(Window.partitionBy("account").orderBy("step"))
    is_hot_key = Salting.measure(entries_df, ["account"]).is_hot()
    # Non-skewed accounts are shuffled once and need no salting. Each task sorts two balances per
    # entry, so use twice the usual partitions, set explicitly so that AQE does not coalesce them.
    non_skewed_df = entries_df.filter(~is_hot_key).repartition(
        2 * shuffle_partitions(log.sparkSession), "account"
    )
    # For a skewed account, rank only the distinct steps to avoid sending all its rows to one task.
    skewed_df = stage(entries_df.filter(is_hot_key), "entries")
    rank_lookup = Lookup.of(
        skewed_df.select("account", "step").distinct().withColumn("turn", step_rank)
    )
    return (
        _compute_step_balance_gaps(
            non_skewed_df.withColumn("turn", step_rank), Salting(_ACCOUNT_SEQUENCE_KEYS)
        )
        .union(
            _compute_step_balance_gaps(rank_lookup.join(skewed_df, ["account", "step"]))
        )
        .filter(F.col("gap") >= tolerance)
    )


def quality_measures(log: DataFrame) -> DataFrame:
    """Compute the log's row count, column count and data quality metrics in a single pass."""
    metrics = {
        "n_rows": F.count("*"),
        "n_cols": F.lit(len(log.columns)),
        "columns_with_nulls": count_columns_with_nulls(log.columns),
        "odd_flags": F.count_if(_has_invalid_flag()),
        "sender_not_customer": F.count_if(~is_customer("nameOrig")),
        "merchant_recipient": F.count_if(is_merchant("nameDest")),
        "name_under_5": F.count_if(has_name_shorter_than(5)),
        "name_under_4": F.count_if(has_name_shorter_than(4)),
        "zero_amount": F.count_if(has_zero_amount()),
        "balance_inconsistent": F.count_if(~is_sender_balance_consistent()),
    }
    aggregations = {
        name: {"value": metric.cast("long")} for name, metric in metrics.items()
    }
    return aggregate_to_rows(log, "measure", aggregations)
