"""Streaming jobs for incoming transaction files.

Spark's per-key stateful operators and stream-stream joins shuffle every raw row for a key to one
task. To avoid this skew, the two account-keyed streams pre-aggregate each batch and store their
state in tables.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fareledger.functions.clock import HOURS_PER_DAY
from fareledger.functions.columns import all_not_null, sum_columns
from fareledger.functions.wallet import day_of_step, is_transfer, step_as_long
from fareledger.operators.joins import salted_join
from fareledger.schemas import WALLET_SCHEMA
from fareledger.streaming.base import AggregateStream, FileStream
from fareledger.streaming.sinks import AppendTable, UpsertTable
from fareledger.wallet.detection import daily_detector_metrics
from fareledger.wallet.patterns import CASHOUT_HOURS, cashout_legs
from fareledger.workspace import cached

# Decimal addition is associative, so sums do not depend on arrival order.
_ONE_AMOUNT = "decimal(25,12)"
_MANY_AMOUNTS = "decimal(37,12)"

# Join keys linking the transfer and cash-out legs of a theft.
_CASHOUT_JOIN_KEYS = ["account", "amount"]

_ALERT_SCHEMA = (
    "sender string, account string, amount double, transfer_step int, cashout_step int"
)


class DetectorMetricsStream(AggregateStream):
    """Keeps the upstream flag's precision and recall per day."""

    schema = WALLET_SCHEMA
    name = "detector_metrics"
    keys = ("day",)

    def aggregate(self, rows: DataFrame) -> DataFrame:
        return daily_detector_metrics(rows)


class SenderExposureStream(FileStream):
    """Tracks each sender's totals and the first step at which its running total exceeds `limit`.

    Running totals follow event time (`step`), not arrival order, so late data may change the alert
    step. To support this, each state row also stores the sender's hourly aggregates. A batch
    recomputes only the senders it contains.
    """

    schema = WALLET_SCHEMA

    def __init__(
        self, spark: SparkSession, source: str, folder: str, limit: int = 1_000_000
    ):
        super().__init__(spark, source, folder)
        self.limit = limit
        state_schema = self._senders(self._payments(self.no_rows())).schema
        self.table = UpsertTable(
            spark, f"{folder}/sender_exposure", state_schema, ["nameOrig"]
        )

    @staticmethod
    def _payments(transactions_df: DataFrame) -> DataFrame:
        """Split each amount into a `decimal` and a residual (`rest`) beyond its range or scale."""
        decimal_amount = F.coalesce(F.col("amount").try_cast(_ONE_AMOUNT), F.lit(0))
        return transactions_df.filter(
            all_not_null("nameOrig", "step", "amount")
        ).select(
            "nameOrig",
            "step",
            F.lit(1).alias("transactions"),
            decimal_amount.cast(_MANY_AMOUNTS).alias("decimal"),
            (F.col("amount") - decimal_amount.cast("double")).alias("rest"),
        )

    def _senders(self, payments_df: DataFrame) -> DataFrame:
        measures = ["transactions", "decimal", "rest"]
        hourly_df = payments_df.groupBy("nameOrig", "step").agg(*sum_columns(measures))
        running_window = Window.partitionBy("nameOrig").orderBy("step")
        excess = F.sum("decimal").over(running_window).cast(_MANY_AMOUNTS) - self.limit
        return (
            hourly_df.withColumn(
                "excess", excess.cast("double") + F.sum("rest").over(running_window)
            )
            .groupBy("nameOrig")
            .agg(
                F.sum("transactions").alias("transactions"),
                (F.sum("decimal").cast("double") + F.sum("rest")).alias("total_amount"),
                F.max("step").alias("last_step"),
                F.min(F.when(F.col("excess") > 0, F.col("step"))).alias("alert_step"),
                F.collect_list(F.struct("step", *measures)).alias("hours"),
            )
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        payments_df = self._payments(batch_df)
        state_df = self.table.before(
            batch_id, only=payments_df.select("nameOrig").distinct()
        )
        history_df = state_df.select("nameOrig", F.inline("hours"))
        self.table.write(self._senders(payments_df.unionByName(history_df)), batch_id)

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        return rows.writeStream.foreachBatch(self._take_in)

    def result(self) -> DataFrame:
        return self.table.read().drop("hours")


class CashoutAlertStream(FileStream):
    """Emits an alert once a transfer and its recipient's matching cash-out have both arrived.

    The legs can arrive in either order with unbounded delay, so every distinct leg is stored. State
    is bucketed by account and amount and sorted by day. A batch loads only the legs matching its
    accounts and amounts on nearby days. Each alert is emitted exactly once, by the batch that
    delivers its second leg.
    """

    schema = WALLET_SCHEMA

    def __init__(
        self, spark: SparkSession, source: str, folder: str, hours: int = CASHOUT_HOURS
    ):
        super().__init__(spark, source, folder)
        self.hours = hours
        leg_schema = self._legs(self.no_rows()).schema
        self.legs = UpsertTable(
            spark,
            f"{folder}/legs",
            leg_schema,
            leg_schema.names,
            filed_by=_CASHOUT_JOIN_KEYS,
        )
        self.alerts = AppendTable(
            spark, f"{folder}/alerts", StructType.fromDDL(_ALERT_SCHEMA)
        )

    @staticmethod
    def _legs(transactions_df: DataFrame) -> DataFrame:
        """Extract transfer and cash-out legs. `sender` is null for cash-outs."""
        sender = F.when(is_transfer(), F.col("nameOrig")).alias("sender")
        legs_df = cashout_legs(transactions_df.filter(all_not_null("nameOrig")))
        return legs_df.select(
            day_of_step().alias("day"), *_CASHOUT_JOIN_KEYS, "step", sender
        )

    def _new_alerts(self, legs_df: DataFrame) -> DataFrame:
        """Match deduplicated legs and return the pairs in which at least one leg `is_new`."""
        # The collected array is bounded at one entry per hour.
        cashouts_df = (
            legs_df.filter(F.col("sender").isNull())
            .groupBy(*_CASHOUT_JOIN_KEYS)
            .agg(F.collect_list(F.struct("step", "is_new")).alias("cashouts"))
        )

        def is_new_match(cashout: Column) -> Column:
            in_window = cashout["step"].between(
                step_as_long(), step_as_long() + self.hours
            )
            return in_window & (cashout["is_new"] | F.col("is_new"))

        return salted_join(
            legs_df.filter(all_not_null("sender")), cashouts_df, _CASHOUT_JOIN_KEYS
        ).select(
            "sender",
            *_CASHOUT_JOIN_KEYS,
            F.col("step").alias("transfer_step"),
            F.explode(F.filter("cashouts", is_new_match)["step"]).alias("cashout_step"),
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self._legs(batch_df)
        window_days = math.ceil(self.hours / HOURS_PER_DAY)
        candidate_days = {
            day + offset
            for (day,) in incoming_df.select("day").distinct().collect()
            for offset in range(-window_days, window_days + 1)
        }
        state_df = self.legs.before(
            batch_id, only=incoming_df.select(*_CASHOUT_JOIN_KEYS).distinct()
        )
        legs_df = (
            incoming_df.withColumn("is_new", F.lit(True))
            .union(
                state_df.filter(F.col("day").isin(candidate_days)).withColumn(
                    "is_new", F.lit(False)
                )
            )
            .groupBy(*incoming_df.columns)
            .agg(F.bool_and("is_new").alias("is_new"))
        )
        with cached(legs_df):
            self.legs.write(legs_df.filter("is_new"), batch_id)
            self.alerts.write(self._new_alerts(legs_df), batch_id)

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        return rows.writeStream.foreachBatch(self._take_in)

    def result(self) -> DataFrame:
        return self.alerts.read()
