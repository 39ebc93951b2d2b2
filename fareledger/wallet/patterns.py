"""Rule-based detection of known fraud patterns, independent of the fraud labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareledger.functions.columns import alias_columns, all_not_null, sum_columns
from fareledger.functions.numbers import is_positive
from fareledger.functions.wallet import is_cash_out, is_fraud, is_transfer, step_as_long
from fareledger.operators.joins import Lookup

CASHOUT_HOURS = 24


def cashout_legs(log: DataFrame) -> DataFrame:
    """Return transactions that could be either leg of a transfer-then-cash-out fraud.

    `account` is the intermediary: a transfer's recipient, or a cash-out's sender.
    """
    account = F.when(is_transfer(), F.col("nameDest")).otherwise(F.col("nameOrig"))
    return (
        log.filter((is_transfer() | is_cash_out()) & is_positive("amount"))
        .withColumn("account", account)
        .filter(all_not_null("account", "step"))
    )


def transfer_cashout_matches(
    log: DataFrame, window_hours: int = CASHOUT_HOURS
) -> DataFrame:
    """Return transfers whose recipient cashes out exactly the same amount within `window_hours`.

    To avoid a pairwise join of transfers and cash-outs, rows are aggregated by account, amount and
    step, and a forward-looking range window runs over the counts.
    """
    join_keys = ["account", "amount", "step"]
    legs_df = cashout_legs(log)
    counts_df = legs_df.groupBy(*join_keys).agg(
        F.bool_or(is_transfer()).alias("has_transfer"),
        F.count_if(is_cash_out()).alias("cashouts"),
    )
    lookahead_window = (
        Window.partitionBy("account", "amount")
        .orderBy(step_as_long())
        .rangeBetween(0, window_hours)
    )
    metrics = {
        "cashouts": F.sum("cashouts").over(lookahead_window),
        "first_cashout_step": F.min(F.when(F.col("cashouts") > 0, F.col("step"))).over(
            lookahead_window
        ),
    }
    matched_df = (
        counts_df.withColumns(metrics)
        .filter(F.col("has_transfer") & (F.col("cashouts") > 0))
        .drop("has_transfer")
    )
    output_columns = ["step", "nameOrig", "nameDest", "amount", "isFraud"]
    transfers_df = legs_df.filter(is_transfer()).select("account", *output_columns)
    return (
        Lookup.of(matched_df)
        .join(transfers_df, join_keys)
        .select(*output_columns, *metrics)
    )


def drain_episodes(log: DataFrame, max_gap: int = 12, min_steps: int = 3) -> DataFrame:
    """Sessionize transfers and cash-outs by sender and return episodes that end with a zero balance.

    A gap of more than `max_gap` steps ends an episode, which needs at least `min_steps` distinct
    steps. Rows are pre-aggregated by sender and step, so the window holds one row per hour.
    """
    empties_account = (F.col("oldbalanceOrg") > 0) & (F.col("newbalanceOrig") == 0)
    metrics = {
        "transactions": F.count("*"),
        "total_amount": F.sum("amount"),
        "fraud_rows": F.count_if(is_fraud()),
    }
    hourly_df = (
        log.filter((is_transfer() | is_cash_out()) & is_positive("amount"))
        .filter(all_not_null("nameOrig", "step"))
        .groupBy("nameOrig", "step")
        .agg(F.bool_or(empties_account).alias("emptied"), *alias_columns(metrics))
    )
    sender_window = Window.partitionBy("nameOrig").orderBy("step")
    episodes_df = (
        hourly_df.withColumn(
            "after_pause", step_as_long() - F.lag("step").over(sender_window) > max_gap
        )
        .withColumn("episode", F.count_if("after_pause").over(sender_window))
        .groupBy("nameOrig", "episode")
        .agg(
            F.count("*").alias("steps"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
            F.max_by("emptied", "step").alias("ends_empty"),
            *sum_columns(metrics),
        )
    )
    return episodes_df.filter(
        (F.col("steps") >= min_steps) & F.col("ends_empty")
    ).select("nameOrig", "first_step", "last_step", *metrics)
