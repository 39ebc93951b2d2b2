"""Builders for default trip and transaction rows, with per-test column overrides.

All data is synthetic.
"""

from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareledger.schemas import (
    DROPOFF,
    PARTITIONED_TRIP_SCHEMA,
    LINE_SCHEMA,
    PICKUP,
    WALLET_COLUMNS,
    WALLET_SCHEMA,
)

NOON = datetime(2016, 1, 5, 12)
CSV_HEADER = ",".join(WALLET_COLUMNS)


def trip(at: datetime = NOON, seconds: float = 600, **overrides) -> dict:
    defaults = {
        "VendorID": 1,
        PICKUP: at,
        DROPOFF: at + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "RatecodeID": 1,
        "store_and_fwd_flag": "N",
        "PULocationID": 10,
        "DOLocationID": 20,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": 13.3,
        "congestion_surcharge": None,
        "airport_fee": None,
        "file_month": date(2016, 1, 1),
    }
    assert overrides.keys() <= defaults.keys()
    return defaults | overrides


def make_transaction(
    sender="C1000", recipient="C2000", step=1, amount=100.0, **overrides
) -> dict:
    defaults = {
        "step": step,
        "type": "TRANSFER",
        "amount": amount,
        "nameOrig": sender,
        "oldbalanceOrg": 1000.0,
        "newbalanceOrig": 900.0,
        "nameDest": recipient,
        "oldbalanceDest": 50.0,
        "newbalanceDest": 150.0,
        "isFraud": 0,
        "isFlaggedFraud": 0,
    }
    assert overrides.keys() <= defaults.keys()
    return defaults | overrides


def to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_trips_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(list(rows), PARTITIONED_TRIP_SCHEMA), PARTITIONED_TRIP_SCHEMA
    )


def make_transactions_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(list(rows), WALLET_SCHEMA), WALLET_SCHEMA
    )


def number_lines(lines) -> list[dict]:
    return [
        {"line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def make_lines_df(spark: SparkSession, lines) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(number_lines(lines), LINE_SCHEMA), LINE_SCHEMA
    )
