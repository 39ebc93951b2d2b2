"""How well the upstream flag detects fraud, and how simple rules would have done instead."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareledger.functions.columns import alias_columns, all_not_null
from fareledger.functions.numbers import percentage, sum_where
from fareledger.functions.wallet import (
    day_of_step,
    is_flagged,
    is_fraud,
    is_labelled,
    is_legitimate,
    is_transfer,
    is_unflagged,
)
from fareledger.operators.profiling import aggregate_to_rows
from fareledger.operators.ranks import running_totals

# Display names of the three detector metrics.
PRECISION = "Flagged and actually fraud (Precision)"
MISS_RATE = "Fraud but not flagged (Miss Rate)"
RECALL = "Fraud that was flagged (Recall)"

# The documented amount above which the upstream detector blocks a transfer.
DOCUMENTED_FLAG_THRESHOLD = 200_000.0


def detector_metrics(log: DataFrame) -> DataFrame:
    """Precision, miss rate and recall of the upstream flag in percent; null if undefined."""
    true_pos = F.count_if(is_fraud() & is_flagged())
    false_neg = F.count_if(is_fraud() & is_unflagged())
    n_flagged = F.count_if(is_flagged())
    n_fraud = F.count_if(is_fraud())
    ratios = {
        PRECISION: (true_pos, n_flagged),
        MISS_RATE: (false_neg, n_fraud),
        RECALL: (true_pos, n_fraud),
    }
    aggregates = {
        metric: {"percentage": percentage(*ratio)} for metric, ratio in ratios.items()
    }
    return aggregate_to_rows(log, "metric", aggregates)


def detection_aggregates(prediction: Column) -> dict[str, Column]:
    """Return aggregate expressions that evaluate a boolean prediction against the fraud labels."""
    n_fraud = F.count_if(is_fraud())
    n_flagged = F.count_if(prediction)
    true_pos = F.count_if(is_fraud() & prediction)
    return {
        "transactions": F.count("*"),
        "fraud_count": n_fraud,
        "flagged": n_flagged,
        "caught": true_pos,
        "precision": F.try_divide(true_pos, n_flagged),
        "recall": F.try_divide(true_pos, n_fraud),
    }


def daily_detector_metrics(log: DataFrame) -> DataFrame:
    """The upstream flag's `detection_figures` per day. Works on a table or a stream."""
    return (
        log.filter(all_not_null("step"))
        .groupBy(day_of_step().alias("day"))
        .agg(*alias_columns(detection_aggregates(is_flagged())))
    )


def threshold_curve(
    log: DataFrame, baseline: float = DOCUMENTED_FLAG_THRESHOLD
) -> DataFrame:
    """Compute the precision-recall curve for flagging labelled transfers above a threshold.

    The thresholds are every distinct transfer amount, plus `baseline`.
    """
    transfers = log.filter(
        is_transfer() & is_labelled() & all_not_null("amount")
    ).select(F.col("amount").alias("threshold"), is_fraud().alias("fraud"))
    baseline_df = log.sparkSession.range(0, 1, 1, 1).select(
        F.lit(float(baseline)).alias("threshold")
    )
    threshold_counts = (
        transfers.unionByName(baseline_df, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(F.count("fraud").alias("transfers"), F.count_if("fraud").alias("frauds"))
    )
    n_flagged = F.col("transfers_total") - F.col("transfers_so_far")
    true_pos = F.col("frauds_total") - F.col("frauds_so_far")
    return running_totals(
        threshold_counts, [], "threshold", ["transfers", "frauds"]
    ).select(
        "threshold",
        n_flagged.alias("flagged"),
        true_pos.alias("caught"),
        F.try_divide(true_pos, n_flagged).alias("precision"),
        F.try_divide(true_pos, "frauds_total").alias("recall"),
    )


def known_mule_backtest(log: DataFrame) -> DataFrame:
    """Backtest blocking transfers to previous fraud recipients, with results per day.

    Blocking uses only labels from strictly earlier steps. Transfers are pre-aggregated by recipient
    and step, so even the busiest recipient's window partition has at most one row per hour.
    """
    hourly_totals = (
        log.filter(is_transfer() & all_not_null("step", "nameDest"))
        .groupBy("nameDest", "step")
        .agg(
            F.count("*").alias("transfers"),
            F.count_if(is_fraud()).alias("fraud"),
            F.count_if(is_legitimate()).alias("legitimate"),
            sum_where(is_fraud(), "amount").alias("stolen"),
        )
    )
    recipient_window = Window.partitionBy("nameDest").orderBy("step")
    prior_steps_window = recipient_window.rowsBetween(Window.unboundedPreceding, -1)
    is_blocked = F.col("earlier_fraud") > 0
    return (
        hourly_totals.withColumn(
            "earlier_fraud", F.sum("fraud").over(prior_steps_window)
        )
        .groupBy(day_of_step().alias("day"))
        .agg(
            F.sum("transfers").alias("transfers"),
            F.sum("fraud").alias("fraud_transfers"),
            sum_where(is_blocked, "transfers").alias("blocked"),
            sum_where(is_blocked, "fraud").alias("blocked_fraud"),
            sum_where(is_blocked, "legitimate").alias("blocked_legitimate"),
            sum_where(is_blocked, "stolen").alias("amount_saved"),
        )
    )
