"""Data profiling queries for the raw trip and wallet tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareledger.operators import profiling
from fareledger.queries.sql_parts import columns_with_nulls, union_all
from fareledger.schemas import (
    ACCOUNT_NAME_COLUMNS,
    TRIP_COLUMNS,
    WALLET_COLUMNS,
    WALLET_FLAG_COLUMNS,
    WALLET_MONEY_COLUMNS,
)
from fareledger.sources import sql, tables
from fareledger.trips import analysis

_RAW_COLUMNS = {tables.TRIPS: TRIP_COLUMNS, tables.WALLET_LOG: WALLET_COLUMNS}


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        tables.TRIPS: tables.trips(spark, data_dir),
        tables.WALLET_LOG: tables.wallet_log(spark, data_dir),
    }


def _profile_raw_tables(
    profile_fn: Callable[[DataFrame], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    profiles = {
        name: profile_fn(df) for name, df in _raw_tables(spark, data_dir).items()
    }
    return profiling.union_with_label("dataset", profiles)


def trips_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary trips without a full table scan."""
    return profiling.preview(tables.trips(spark, data_dir))


DATASET_SHAPES_SQL = union_all(
    f"SELECT '{table}' AS dataset, count(*) AS n_rows, {len(columns)} AS n_cols FROM {table}"
    for table, columns in _RAW_COLUMNS.items()
)


def dataset_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the trip and wallet tables."""
    return profiling.dataset_shapes(_raw_tables(spark, data_dir))


NULL_COUNTS_SQL = union_all(
    f"""SELECT '{table}' AS dataset, '{name}' AS column_name,
        count(*) FILTER ({name} IS NULL) AS null_count FROM {table}"""
    for table, columns in _RAW_COLUMNS.items()
    for name in columns
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts per column, in descending order within each table."""
    counts_df = _profile_raw_tables(profiling.null_counts, spark, data_dir)
    return counts_df.orderBy("dataset", F.desc("null_count"), "column_name")


NULL_COLUMN_COUNT_SQL = union_all(
    f"SELECT '{table}' AS dataset, {columns_with_nulls(columns)} AS n_columns FROM {table}"
    for table, columns in _RAW_COLUMNS.items()
)


def null_column_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns that contain nulls in each table."""
    return _profile_raw_tables(profiling.null_column_count, spark, data_dir)


REPEATED_ROWS_SQL = union_all(
    f"""SELECT '{table}' AS dataset, count(*) AS n_rows,
        count(*) FILTER (copy > 1) AS surplus_rows, max(copy) AS most_copies
    FROM (SELECT row_number() OVER (PARTITION BY {", ".join(columns)}) AS copy FROM {table})"""
    for table, columns in _RAW_COLUMNS.items()
)


def repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's exact duplicate rows, which inflate counts and sums."""
    return _profile_raw_tables(profiling.repeated_rows, spark, data_dir)


_NUMERIC_AGGREGATES = """'{0}' AS column_name, count({0}) AS count, avg({0}) AS mean,
    stddev_samp({0}) AS stddev, CAST(min({0}) AS DOUBLE) AS min, CAST(max({0}) AS DOUBLE) AS max"""

NUMERIC_SUMMARY_SQL = union_all(
    f"SELECT {_NUMERIC_AGGREGATES.format(name)} FROM taxi_trips"
    for name in analysis.SUMMARY_COLUMNS
)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for fare, distance, passenger count, tip and total."""
    return analysis.trip_summary(tables.trips(spark, data_dir))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quantiles of distance, fare, tip and total."""
    return analysis.monthly_quantiles(tables.trips_with_file_month(spark, data_dir))


TABLE_SUMMARY_SQL = union_all(
    [
        f"SELECT {_NUMERIC_AGGREGATES.format(name)}, NULL AS min_text, NULL AS max_text FROM wallet_log"
        for name in ("step", *WALLET_MONEY_COLUMNS, *WALLET_FLAG_COLUMNS)
    ]
    + [
        f"""SELECT '{name}', count({name}), NULL, NULL, NULL, NULL, min({name}), max({name})
            FROM wallet_log"""
        for name in ("type", *ACCOUNT_NAME_COLUMNS)
    ]
)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric and string column in the wallet log."""
    return profiling.table_summary(tables.wallet_log(spark, data_dir))


DISTINCT_FLAG_PAIRS_SQL = "SELECT DISTINCT isFraud, isFlaggedFraud FROM wallet_log"


def distinct_flag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct fraud label and detector flag pairs, to check if a boolean cast is safe."""
    return profiling.distinct_values(
        tables.wallet_log(spark, data_dir), WALLET_FLAG_COLUMNS
    )


PREFIX_COUNTS_SQL = union_all(
    f"""SELECT '{name}' AS column_name, substring({name}, 1, 1) AS first_char, count(*) AS count
        FROM wallet_log GROUP BY first_char"""
    for name in ACCOUNT_NAME_COLUMNS
)


def prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account names by first character to identify customer, merchant and malformed names."""
    return profiling.prefix_counts(
        tables.wallet_log(spark, data_dir), ACCOUNT_NAME_COLUMNS
    )


LENGTH_COUNTS_SQL = union_all(
    f"""SELECT '{name}' AS column_name, CAST(length({name}) AS INTEGER) AS str_length,
        count(*) AS count FROM wallet_log GROUP BY str_length"""
    for name in ACCOUNT_NAME_COLUMNS
)


def length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account names by length."""
    return profiling.length_counts(
        tables.wallet_log(spark, data_dir), ACCOUNT_NAME_COLUMNS
    )


_PAYMENT_VOLUMES = """
    SELECT 'taxi' AS dataset, CAST(payment_type AS STRING) AS category, count(*) AS n_rows,
        sum(total_amount) AS total
    FROM taxi GROUP BY payment_type
    UNION ALL
    SELECT 'finfraud', type, count(*), sum(amount) FROM finfraud GROUP BY type
"""

PAYMENT_VOLUMES_SQL = f"""
    WITH taxi AS (FROM taxi_trips), finfraud AS (FROM wallet_log) {_PAYMENT_VOLUMES}
"""


def payment_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row counts and amounts by payment type for both tables using Spark SQL."""
    return sql.run_sql(
        spark, _PAYMENT_VOLUMES, **tables.raw_tables_by_view_name(spark, data_dir)
    )
