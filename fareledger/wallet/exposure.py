"""Cumulative exposure and transaction velocity per sender.

A window over raw transactions partitioned by sender would put all of a high-volume sender's rows in
one task. To avoid this skew, the rows are either split into buckets or pre-aggregated by hour.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareledger.functions.columns import all_not_null, sum_columns
from fareledger.functions.wallet import is_fraud, step_as_long
from fareledger.operators.joins import Lookup, null_safe_join
from fareledger.operators.skew import apply_per_key, running_sum

_SENDER_HOUR_KEYS = ("nameOrig", "step")


def cumulative_exposure(log: DataFrame) -> DataFrame:
    """Add `cumulative_amount`, the sender's running total up to and including the row's step.

    Rows within a step are unordered, so they share one value. Null steps sort first, and null
    senders are treated as a single sender.
    """
    return running_sum(log, ["nameOrig"], "step", "amount", "cumulative_amount")


def top_fraud_exposure(log: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` fraudulent transactions with the highest `cumulative_exposure`.

    Only senders with at least one fraudulent transaction are aggregated. The result falls within
    the top `k` sender-hours that contain fraud, so only those `k` rows are joined back.
    """
    fraud_df = log.filter(is_fraud())
    fraud_senders = Lookup.of(fraud_df.select("nameOrig").distinct())
    sort_order = [
        F.desc_nulls_last("cumulative_amount"),
        *map(F.asc_nulls_last, _SENDER_HOUR_KEYS),
    ]
    sender_window = Window.partitionBy("nameOrig").orderBy(F.asc_nulls_first("step"))
    top_sender_hours = (
        fraud_senders.join(
            log.select(*_SENDER_HOUR_KEYS, "amount", "isFraud"),
            ["nameOrig"],
            "left_semi",
        )
        .groupBy(*_SENDER_HOUR_KEYS)
        .agg(F.sum("amount").alias("moved"), F.bool_or(is_fraud()).alias("has_fraud"))
        .withColumn("cumulative_amount", F.sum("moved").over(sender_window))
        .filter("has_fraud")
        .orderBy(*sort_order)
        .limit(k)
    )
    return (
        null_safe_join(fraud_df, F.broadcast(top_sender_hours), _SENDER_HOUR_KEYS)
        .select(*_SENDER_HOUR_KEYS, "amount", "cumulative_amount")
        .orderBy(*sort_order, F.asc_nulls_last("amount"))
        .limit(k)
    )


def sender_velocity(log: DataFrame, hours: int = 24) -> DataFrame:
    """Compute the rolling transaction count, amount and distinct recipients per sender and step.

    The window covers the last `hours` hours. Distinct recipients are counted exactly without
    collecting a set: each payment emits +1 at its step and -1 when it leaves the window or the same
    recipient is paid again. The running sum of those deltas is the distinct count.
    """
    return apply_per_key(
        log.filter(all_not_null(*_SENDER_HOUR_KEYS)),
        ["nameOrig"],
        partial(_velocity, hours),
    )


def _velocity(hours: int, log: DataFrame) -> DataFrame:
    payments = log.groupBy("nameOrig", "nameDest", step_as_long().alias("step")).agg(
        F.count("*").alias("sent"), F.sum("amount").alias("amount")
    )
    next_payment = F.lead("step").over(
        Window.partitionBy("nameOrig", "nameDest").orderBy("step")
    )
    recipient_delta = F.col("nameDest").isNotNull().cast("int")
    start_event = F.struct(
        "step", "sent", "amount", recipient_delta.alias("recipients")
    )
    end_event = F.struct(
        F.col("until").alias("step"),
        F.lit(0).alias("sent"),
        F.lit(None).alias("amount"),
        (-recipient_delta).alias("recipients"),
    )
    deltas = (
        payments.withColumn("until", F.least(F.col("step") + hours, next_payment))
        .select("nameOrig", F.inline(F.array(start_event, end_event)))
        .groupBy(*_SENDER_HOUR_KEYS)
        .agg(*sum_columns(["sent", "amount", "recipients"]))
    )
    sender_window = Window.partitionBy("nameOrig").orderBy("step")
    rolling_window = sender_window.rangeBetween(1 - hours, 0)
    return (
        deltas.withColumn("recipients", F.sum("recipients").over(sender_window))
        .filter(F.col("sent") > 0)
        .withColumns(
            {
                "sent": F.sum("sent").over(rolling_window),
                "amount": F.coalesce(F.sum("amount").over(rolling_window), F.lit(0.0)),
                "idle": F.col("step") - F.lag("step").over(sender_window),
            }
        )
        .select(
            "nameOrig",
            F.col("step").cast("int"),
            F.col("sent").alias(f"count_{hours}h"),
            F.col("amount").alias(f"amount_{hours}h"),
            F.col("recipients").alias(f"recipients_{hours}h"),
            F.col("idle").try_cast("int").alias("idle_steps"),
        )
    )
