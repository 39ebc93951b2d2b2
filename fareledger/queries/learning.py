"""Queries that train and apply models."""

from pyspark.sql import DataFrame, SparkSession

from fareledger.models import (
    anomaly,
    classifier,
    duration,
    forecast,
    rules,
    segments,
    tariff,
)
from fareledger.queries.sql_parts import IS_CLEAN_TRIP, DURATION_SECONDS
from fareledger.sources import tables
from fareledger.workspace import new_scratch_path

_SCORE_OUTPUT_COLUMNS = ("step", "type", "amount", "nameOrig", "nameDest", "isFraud")


def fraud_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a fraud classifier on the first 23 days and score all later transactions."""
    folder = out_dir or new_scratch_path(spark, "fraud_classifier")
    scored = classifier.train_and_score(tables.wallet_log(spark, data_dir), folder)
    return scored.select(*_SCORE_OUTPUT_COLUMNS, "fraud_score")


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction to surface unlabelled fraud."""
    scored = anomaly.anomaly_scores(tables.wallet_log(spark, data_dir))
    return scored.select(*_SCORE_OUTPUT_COLUMNS, "anomaly_score")


def fraud_rule_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few readable fraud rules, compared with the upstream flag on days they have not seen."""
    return rules.mine_rules(tables.wallet_log(spark, data_dir))


# Each coefficient is the slope of the fare on that predictor's residual after regressing out the
# other predictor.
FARE_MODEL_SQL = f"""
    WITH metered AS (
        SELECT VendorID, fare_amount AS fare, trip_distance AS miles, {DURATION_SECONDS} / 60 AS minutes
        FROM taxi_trips
        WHERE {IS_CLEAN_TRIP} AND RatecodeID = 1 AND trip_distance <= 100 AND fare_amount <= 500
    ), separated AS (
        SELECT *, miles - minutes * regr_slope(miles, minutes) OVER vendor AS only_miles,
            minutes - miles * regr_slope(minutes, miles) OVER vendor AS only_minutes,
            abs(corr(miles, minutes) OVER vendor) < 1 - 1e-12 AS is_unique
        FROM metered WINDOW vendor AS (PARTITION BY VendorID)
    ), fitted AS (
        SELECT *, if(is_unique, regr_slope(fare, only_miles) OVER vendor, NULL) AS mile_price,
            if(is_unique, regr_slope(fare, only_minutes) OVER vendor, NULL) AS minute_price
        FROM separated WINDOW vendor AS (PARTITION BY VendorID)
    )
    SELECT VendorID, count(*) AS trips,
        avg(fare - mile_price * miles - minute_price * minutes) AS base_fare,
        min(mile_price) AS per_mile, min(minute_price) AS per_minute,
        stddev_pop(fare - mile_price * miles - minute_price * minutes) AS rmse
    FROM fitted GROUP BY VendorID HAVING count(*) >= 30
"""


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's base fare, price per mile and price per minute."""
    return tariff.fit_tariffs(tables.trips(spark, data_dir))


def trip_duration_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the duration of trips from March 2016 onwards using their zones and pickup times."""
    folder = out_dir or new_scratch_path(spark, "trip_duration_model")
    return duration.train_and_predict(tables.trips(spark, data_dir), folder)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for the week starting 2016-03-25."""
    return forecast.forecast_week(tables.trips(spark, data_dir))


def account_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group senders into four segments by usage pattern."""
    folder = out_dir or new_scratch_path(spark, "account_segments")
    return segments.segment_senders(tables.wallet_log(spark, data_dir), folder)
