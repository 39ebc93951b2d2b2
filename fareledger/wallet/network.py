"""Account graph analyses: fraud rings, fund tracing, cycles, communities and risk propagation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareledger.functions.columns import is_true, all_not_null, sum_columns
from fareledger.functions.numbers import is_positive, sum_or_zero, sum_where
from fareledger.functions.wallet import (
    has_both_names,
    is_fraud,
    is_transfer,
    is_not_blocked,
)
from fareledger.operators import graph
from fareledger.operators.joins import salted_join
from fareledger.operators.loops import find_short_cycles
from fareledger.workspace import stage


def _edges(log: DataFrame, *columns: Column | str) -> DataFrame:
    return log.filter(has_both_names()).select(
        F.col("nameOrig").alias("src"), F.col("nameDest").alias("dst"), *columns
    )


def _positive_transfers(log: DataFrame) -> DataFrame:
    return log.filter(is_transfer() & is_positive("amount"))


def fraud_rings(log: DataFrame) -> DataFrame:
    """Assign each account involved in fraud to a ring, a connected component of the fraud graph.

    A ring is identified by its smallest account name and includes its size, fraud count and amount.
    """
    fraud_edges = stage(_edges(log.filter(is_fraud()), "amount"), "links")
    members = graph.connected_components(fraud_edges.drop("amount"))
    sender_totals = fraud_edges.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("frauds"), F.sum("amount").alias("amount")
    )
    ring_stats = (
        members.join(sender_totals, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("ring"),
            F.count("*").alias("ring_size"),
            sum_or_zero("frauds").alias("ring_frauds"),
            sum_or_zero("amount").alias("ring_amount"),
        )
    )
    with_rings = salted_join(members, ring_stats, ["component"])
    return with_rings.drop("component").withColumnRenamed("node", "account")


def stolen_funds_trace(log: DataFrame) -> DataFrame:
    """Find every account that stolen funds could have reached via time-ordered transfers.

    Paths start at a fraudulent transfer, can have any length and exclude blocked transfers. Each
    row holds the step at which the account is first reached, whether it received a fraudulent
    transfer itself (`direct`), and the number of transfers it sent from that step onward.
    """
    eligible_transfers = _positive_transfers(log).filter(
        is_not_blocked() & all_not_null("step")
    )
    transfers = stage(
        _edges(eligible_transfers, F.col("step").alias("time"), "isFraud")
        .groupBy("src", "dst", "time")
        .agg(F.count("*").alias("count"), F.bool_or(is_fraud()).alias("stolen")),
        "transfers",
    )
    seeds = transfers.filter("stolen").select("dst", "time").toDF("node", "arrival")
    arrivals = graph.earliest_arrivals(transfers, seeds)
    direct_recipients = seeds.select("node", F.lit(True).alias("direct")).distinct()
    sent_per_hour = transfers.groupBy(F.col("src").alias("node"), "time").agg(
        *sum_columns(["count"])
    )
    return (
        arrivals.join(direct_recipients, "node", "left")
        .join(sent_per_hour, "node", "left")
        .groupBy(
            F.col("node").alias("account"),
            F.col("arrival").alias("first_step"),
            is_true(F.col("direct")).alias("direct"),
        )
        .agg(
            sum_where(F.col("time") >= F.col("arrival"), "count").alias(
                "onward_transfers"
            )
        )
    )


def risk_rank(log: DataFrame, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Score account risk with personalized PageRank, seeded by known mules and weighted by amount.

    The scores sum to 1, so an unlabelled account ranks high if a large share of mule funds could
    reach it.
    """
    transfers = _edges(
        _positive_transfers(log), F.col("amount").alias("weight"), "isFraud"
    )
    mules = transfers.filter(is_fraud()).select(F.col("dst").alias("node"))
    ranks = graph.personalized_pagerank(transfers, mules, iterations, damping)
    return ranks.toDF("account", "known_mule", "risk")


def transfer_loops(log: DataFrame, hours: int = 24) -> DataFrame:
    """Find the accounts and start steps of transfer cycles that complete within `hours`.

    A cycle passes through at most three other accounts.
    """
    transfers = _positive_transfers(log).filter(all_not_null("step"))
    return find_short_cycles(
        _edges(transfers, F.col("step").alias("time")), span=hours
    ).select(
        F.col("node").alias("account"),
        F.col("start").cast("int").alias("start_step"),
        "hops",
        F.col("end").cast("int").alias("end_step"),
    )


def detect_communities(log: DataFrame, iterations: int = 10) -> DataFrame:
    """Assign accounts to communities by label propagation over the transfer graph.

    Each row includes the community's size and number of known mules.
    """
    transfers = log.filter(is_transfer())
    edges = _edges(transfers.filter(F.col("nameOrig") != F.col("nameDest")))
    members = graph.label_propagation(edges, iterations).toDF("account", "community")
    mules = transfers.filter(is_fraud()).select("nameDest").distinct()
    community_stats = (
        members.join(mules, F.col("account") == F.col("nameDest"), "left")
        .groupBy("community")
        .agg(
            F.count("*").alias("community_size"),
            F.count("nameDest").alias("community_mules"),
        )
    )
    return salted_join(members, community_stats, ["community"])
