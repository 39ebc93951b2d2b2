"""Readers for the tables in a data directory, stored as `<name>.parquet` with declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from fareledger import schemas
from fareledger.sources.parquet import read_parquet, read_parquet_set

TRIPS = "taxi_trips"
LATE_TRIPS = "taxi_trips_late"
ZONES = "taxi_zones"
TRIP_CODES = "trip_codes"
WALLET_LOG = "wallet_log"
WALLET_LINES = "wallet_csv"


def path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips with their 19 source columns."""
    return trips_with_file_month(spark, data_dir).drop("file_month")


def trips_with_file_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips, including the `file_month` partition column."""
    return read_parquet(spark, path(data_dir, TRIPS), schemas.PARTITIONED_TRIP_SCHEMA)


def late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read late-arriving trips. The schema drifts, so it is inferred, but all files must match."""
    return read_parquet_set(spark, path(data_dir, LATE_TRIPS))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, path(data_dir, ZONES), schemas.ZONE_SCHEMA)


def trip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, path(data_dir, TRIP_CODES), schemas.TRIP_CODE_SCHEMA)


def wallet_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned transactions."""
    return read_parquet(spark, path(data_dir, WALLET_LOG), schemas.WALLET_SCHEMA)


def wallet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the transaction CSV exports, with line numbers."""
    return read_parquet(spark, path(data_dir, WALLET_LINES), schemas.LINE_SCHEMA)


def raw_tables_by_view_name(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the two raw tables, keyed by their SQL view names."""
    return {
        "taxi": trips_with_file_month(spark, data_dir),
        "finfraud": wallet_log(spark, data_dir),
    }
