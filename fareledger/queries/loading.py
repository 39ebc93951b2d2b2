"""Queries that load, merge and publish the two datasets."""

import string

from pyspark.sql import DataFrame, SparkSession

from fareledger.plans import full_run as whole_work
from fareledger.plans import publish
from fareledger.plans.upsert import TripStore
from fareledger.queries.sql_parts import IS_CLEAN_TRIP, CSV_RECORDS, TRIP_COLUMN_LIST
from fareledger.queries.trip_cleaning import CLEAN_TRIPS_SQL
from fareledger.queries.wallet_quality import ROUNDED_MONEY_COLUMNS
from fareledger.schemas import TRANSACTION_TYPES, TRIP_KEY_COLUMNS, TRIP_SCHEMA
from fareledger.sources import tables
from fareledger.sources.monthly import MonthlyTripFiles
from fareledger.sources.parquet import read_parquet_set
from fareledger.workspace import new_scratch_path

TRIPS_MONTHLY_LOAD_SQL = """
    SELECT strftime(file_month, '%Y-%m') AS dataset, count(*) AS n_rows, 19 AS n_cols
    FROM taxi_trips GROUP BY dataset
    UNION ALL
    SELECT 'merged', count(*), 19 FROM taxi_trips
"""


def trips_monthly_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export monthly trip files and return their row and column counts, per month and combined."""
    folder = out_dir or new_scratch_path(spark, "trips_monthly_load")
    return MonthlyTripFiles.export(
        tables.trips_with_file_month(spark, data_dir), f"{folder}/months"
    ).shapes()


_STORED_TRIPS = f"SELECT {TRIP_COLUMN_LIST}, file_month FROM taxi_trips"
_LATE_TRIPS = f"""
    SELECT {TRIP_COLUMN_LIST}, file_month FROM (
        SELECT * REPLACE (
            TRY_CAST(trunc(passenger_count) AS BIGINT) AS passenger_count,
            TRY_CAST(trunc(RatecodeID) AS BIGINT) AS RatecodeID
        )
        FROM taxi_trips_late
    )
"""

TRIPS_UNION_DRIFTED_SQL = f"""
    SELECT *, 'monthly' AS delivery FROM ({_STORED_TRIPS})
    UNION ALL
    SELECT *, 'late' FROM ({_LATE_TRIPS})
"""


def trips_union_drifted(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the monthly and late-arriving trips under one schema and report any schema drift."""
    deliveries = {
        "monthly": read_parquet_set(spark, tables.path(data_dir, tables.TRIPS)),
        "late": tables.late_trips(spark, data_dir),
    }
    return publish.union_deliveries(
        deliveries, out_dir or new_scratch_path(spark, "trips_union_drifted")
    )


_TRIP_JOIN_CONDITION = " AND ".join(
    f"late.{c} IS NOT DISTINCT FROM stored.{c}" for c in TRIP_KEY_COLUMNS
)

TRIPS_LATE_UPSERT_SQL = f"""
    WITH stored AS ({_STORED_TRIPS}), late AS (SELECT DISTINCT * FROM ({_LATE_TRIPS}))
    SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN late ON {_TRIP_JOIN_CONDITION}
    UNION ALL
    SELECT *, 'replaced' FROM late SEMI JOIN stored ON {_TRIP_JOIN_CONDITION}
    UNION ALL
    SELECT *, 'inserted' FROM late ANTI JOIN stored ON {_TRIP_JOIN_CONDITION}
"""


def trips_late_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the trips to a table, upsert the late delivery, and return the full table."""
    store = TripStore(
        spark, f"{out_dir or new_scratch_path(spark, 'trips_late_upsert')}/trips"
    )
    store.replace(tables.trips_with_file_month(spark, data_dir))
    store.upsert(tables.late_trips(spark, data_dir))
    return store.read()


TRIPS_CLEAN_PUBLISH_SQL = CLEAN_TRIPS_SQL


def trips_clean_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and write the trips, overwriting existing output, and read them back."""
    trips = read_parquet_set(spark, tables.path(data_dir, tables.TRIPS), TRIP_SCHEMA)
    return publish.publish_clean_trips(
        trips, out_dir or new_scratch_path(spark, "trips_clean_publish")
    )


WALLET_CSV_LOAD_SQL = CSV_RECORDS


def wallet_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all transaction CSV records, parsing well-formed ones and quarantining the rest."""
    folder = out_dir or new_scratch_path(spark, "wallet_csv_load")
    return publish.load_wallet_csv(tables.wallet_lines(spark, data_dir), folder)


WALLET_CSV_TO_PARQUET_SQL = f"""
    SELECT * EXCLUDE (line_no, well_formed) REPLACE (
        {ROUNDED_MONEY_COLUMNS}, isFraud <> 0 AS isFraud, isFlaggedFraud <> 0 AS isFlaggedFraud
    )
    FROM ({CSV_RECORDS}) WHERE well_formed
"""


def wallet_csv_to_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the transaction CSV to a cleaned Parquet table and read it back."""
    folder = out_dir or new_scratch_path(spark, "wallet_csv_to_parquet")
    return publish.lines_to_parquet(tables.wallet_lines(spark, data_dir), folder)


def _trim_and_upper(column: str) -> str:
    return f"translate(trim({column}, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


WALLET_VALIDATE_PUBLISH_SQL = f"""
    SELECT * EXCLUDE (spelled), spelled IS DISTINCT FROM [type, nameOrig, nameDest] AS repaired,
        CASE WHEN (step BETWEEN 1 AND 744) IS NOT TRUE THEN 'step'
            WHEN (type IN {TRANSACTION_TYPES}) IS NOT TRUE THEN 'type'
            WHEN amount IS NULL THEN 'amount'
            WHEN regexp_full_match(nameOrig, 'C[0-9]+') IS NOT TRUE THEN 'nameOrig'
            WHEN regexp_full_match(nameDest, '[CM][0-9]+') IS NOT TRUE THEN 'nameDest'
            WHEN (isFraud IN (0, 1) AND isFlaggedFraud IN (0, 1)) IS NOT TRUE THEN 'flags'
        END AS reject_reason
    FROM (
        SELECT * REPLACE (
            replace({_trim_and_upper("type")}, '-', '_') AS type,
            {_trim_and_upper("nameOrig")} AS nameOrig, {_trim_and_upper("nameDest")} AS nameDest
        ), [type, nameOrig, nameDest] AS spelled
        FROM wallet_log
    )
"""


def wallet_validate_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize strings, publish the valid transactions and quarantine the rest with a reason."""
    folder = out_dir or new_scratch_path(spark, "wallet_validate_publish")
    return publish.publish_valid_wallet(tables.wallet_log(spark, data_dir), folder)


FULL_RUN_SQL = f"""
    SELECT 'trips' AS dataset, count(*) AS rows_in, count(*) FILTER ({IS_CLEAN_TRIP}) AS rows_out,
        24 AS n_cols
    FROM taxi_trips
    UNION ALL
    SELECT 'wallet', count(*), count(*) FILTER (well_formed), 11 FROM ({CSV_RECORDS})
"""


def full_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline for both datasets. Resumes if given the same `out_dir`."""
    return whole_work.full_run(
        spark,
        tables.path(data_dir, tables.TRIPS),
        tables.path(data_dir, tables.WALLET_LINES),
        out_dir or new_scratch_path(spark, "full_run"),
    )
