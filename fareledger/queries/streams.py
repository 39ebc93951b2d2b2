"""Streaming queries that process all available files and return the persisted result.

Reruns with the same `out_dir` are incremental: only newly arrived files are processed.
"""

from pyspark.sql import DataFrame, SparkSession

from fareledger.queries.sql_parts import DAY
from fareledger.queries.trip_cleaning import CLEAN_TRIPS_SQL
from fareledger.sources import tables
from fareledger.streaming.trips import CleanTripStream, ZoneDemandStream
from fareledger.streaming.wallet import (
    CashoutAlertStream,
    DetectorMetricsStream,
    SenderExposureStream,
)
from fareledger.workspace import new_scratch_path

STREAM_CLEAN_TRIPS_SQL = CLEAN_TRIPS_SQL


def stream_clean_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean trips from newly arrived files and append them to the output table."""
    stream_dir = out_dir or new_scratch_path(spark, "stream_clean_trips")
    return CleanTripStream(
        spark, tables.path(data_dir, tables.TRIPS), stream_dir
    ).catch_up()


STREAM_ZONE_HOURLY_DEMAND_SQL = """
    SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, PULocationID, count(*) AS trips,
        coalesce(sum(total_amount) FILTER (total_amount > 0), 0) AS revenue,
        count(*) FILTER (trip_distance = 0 AND total_amount > 0) AS zero_distance_paid
    FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
"""


def stream_zone_hourly_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate hourly trip counts, revenue and meter anomalies per pickup zone."""
    stream_dir = out_dir or new_scratch_path(spark, "stream_zone_hourly_demand")
    return ZoneDemandStream(
        spark, tables.path(data_dir, tables.TRIPS), stream_dir
    ).catch_up()


STREAM_SENDER_EXPOSURE_SQL = """
    SELECT nameOrig, count(*) AS transactions, sum(amount) AS total_amount, max(step) AS last_step,
        min(step) FILTER (so_far > 1000000) AS alert_step
    FROM (
        SELECT *, sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 18)))
            OVER (PARTITION BY nameOrig ORDER BY step) AS so_far
        FROM wallet_log WHERE nameOrig IS NOT NULL AND step IS NOT NULL AND amount IS NOT NULL
    )
    GROUP BY nameOrig
"""


def stream_sender_exposure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each sender's running total and the step at which it first exceeds one million."""
    stream_dir = out_dir or new_scratch_path(spark, "stream_sender_exposure")
    return SenderExposureStream(
        spark, tables.path(data_dir, tables.WALLET_LOG), stream_dir
    ).catch_up()


STREAM_CASHOUT_ALERTS_SQL = """
    SELECT DISTINCT sent.nameOrig AS sender, sent.nameDest AS account, sent.amount,
        sent.step AS transfer_step, taken.step AS cashout_step
    FROM wallet_log AS sent JOIN wallet_log AS taken
        ON taken.nameOrig = sent.nameDest AND taken.amount = sent.amount
    WHERE sent.type = 'TRANSFER' AND taken.type = 'CASH_OUT' AND sent.amount > 0
        AND sent.nameOrig IS NOT NULL AND CAST(taken.step AS BIGINT) - sent.step BETWEEN 0 AND 24
"""


def stream_cashout_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert per matching transfer and cash-out pair once both events have arrived."""
    stream_dir = out_dir or new_scratch_path(spark, "stream_cashout_alerts")
    return CashoutAlertStream(
        spark, tables.path(data_dir, tables.WALLET_LOG), stream_dir
    ).catch_up()


STREAM_DETECTOR_METRICS_SQL = f"""
    SELECT {DAY} AS day, count(*) AS transactions, count(*) FILTER (isFraud = 1) AS fraud_count,
        count(*) FILTER (isFlaggedFraud = 1) AS flagged,
        count(*) FILTER (isFraud = 1 AND isFlaggedFraud = 1) AS caught,
        caught / nullif(flagged, 0) AS precision, caught / nullif(fraud_count, 0) AS recall
    FROM wallet_log WHERE step IS NOT NULL GROUP BY day
"""


def stream_detector_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The upstream flag's precision and recall per day, as labelled transactions arrive."""
    stream_dir = out_dir or new_scratch_path(spark, "stream_detector_metrics")
    return DetectorMetricsStream(
        spark, tables.path(data_dir, tables.WALLET_LOG), stream_dir
    ).catch_up()
