"""Queries for each trip cleaning step, plus an audit of the dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from fareledger.queries.sql_parts import (
    IS_CLEAN_TRIP,
    DURATION_SECONDS,
    TRIP_COLUMN_LIST,
    IS_VALID_TRIP,
    round_to_cents,
)
from fareledger.sources import tables
from fareledger.trips import cleaning

_CAST_COLUMNS = """* EXCLUDE (file_month) REPLACE (
    TRY_CAST(VendorID AS INTEGER) AS VendorID,
    TRY_CAST(passenger_count AS INTEGER) AS passenger_count)"""

_FEATURES = f"""{round_to_cents(f"{DURATION_SECONDS} / 60")} AS trip_duration_min,
    {round_to_cents("fare_amount / nullif(trip_distance, 0)")} AS fare_per_mile,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
    CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year"""

CAST_TRIP_TYPES_SQL = f"SELECT {_CAST_COLUMNS} FROM taxi_trips"


def cast_trip_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast trip columns to the data types of the cleaned table."""
    return cleaning.cast_trip_types(tables.trips(spark, data_dir))


VALID_TRIPS_SQL = f"SELECT {TRIP_COLUMN_LIST} FROM taxi_trips WHERE {IS_VALID_TRIP}"


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with positive distance, fare and total, 1-6 passengers and both timestamps."""
    return cleaning.valid_trips(tables.trips(spark, data_dir))


TRIP_FEATURES_SQL = f"SELECT {TRIP_COLUMN_LIST}, {_FEATURES} FROM taxi_trips"


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add duration, fare per mile and pickup hour, month and year columns to all trips."""
    return cleaning.trip_features(tables.trips(spark, data_dir))


PLAUSIBLE_DURATIONS_SQL = (
    f"{TRIP_FEATURES_SQL} WHERE {DURATION_SECONDS} BETWEEN 1 AND 10799"
)


def plausible_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a positive duration under three hours, including derived columns."""
    return cleaning.plausible_durations(trip_features(spark, data_dir))


CLEAN_TRIPS_SQL = (
    f"SELECT {_CAST_COLUMNS}, {_FEATURES} FROM taxi_trips WHERE {IS_CLEAN_TRIP}"
)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that pass all cleaning rules, in the 24-column cleaned schema."""
    return cleaning.clean_trips(tables.trips(spark, data_dir))


TRIPS_CLEANING_AUDIT_SQL = f"""
    SELECT count(*) AS rows_before,
        count(*) FILTER (failed = 1) AS bad_distance, count(*) FILTER (failed = 2) AS bad_fare,
        count(*) FILTER (failed = 3) AS bad_total, count(*) FILTER (failed = 4) AS bad_passengers,
        count(*) FILTER (failed = 5) AS missing_time, count(*) FILTER (failed = 6) AS bad_duration,
        count(*) FILTER (failed IS NULL) AS rows_after
    FROM (
        SELECT CASE
            WHEN (trip_distance > 0) IS NOT TRUE THEN 1
            WHEN (fare_amount > 0) IS NOT TRUE THEN 2
            WHEN (total_amount > 0) IS NOT TRUE THEN 3
            WHEN (passenger_count BETWEEN 1 AND 6) IS NOT TRUE THEN 4
            WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 5
            WHEN {DURATION_SECONDS} NOT BETWEEN 1 AND 10799 THEN 6
        END AS failed
        FROM taxi_trips
    )
"""


def trips_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows before and after cleaning, and dropped rows by their first failed rule."""
    return cleaning.cleaning_audit(tables.trips(spark, data_dir))
