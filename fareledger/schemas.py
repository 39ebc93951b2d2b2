"""Input table schemas and the column groups used by the analyses."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The 19 columns of a monthly trip file. Timestamps are in local time and amounts are in dollars.
TRIP_SCHEMA = _build_schema(
    VendorID=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=LongType(),
    trip_distance=DoubleType(),
    RatecodeID=LongType(),
    store_and_fwd_flag=StringType(),
    PULocationID=LongType(),
    DOLocationID=LongType(),
    payment_type=LongType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    mta_tax=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    improvement_surcharge=DoubleType(),
    total_amount=DoubleType(),
    congestion_surcharge=DoubleType(),
    airport_fee=DoubleType(),
)

# The trip schema plus file_month, the first day of the source file's month.
PARTITIONED_TRIP_SCHEMA = StructType(
    [*TRIP_SCHEMA.fields, StructField("file_month", DateType())]
)

ZONE_SCHEMA = _build_schema(
    LocationID=LongType(),
    borough=StringType(),
    zone_name=StringType(),
    service_zone=StringType(),
)

TRIP_CODE_SCHEMA = _build_schema(
    code_field=StringType(), code=LongType(), code_label=StringType()
)

# The 11 columns of the transaction log. A step is one hour. Note the mixed Org/Orig spellings.
WALLET_SCHEMA = _build_schema(
    step=IntegerType(),
    type=StringType(),
    amount=DoubleType(),
    nameOrig=StringType(),
    oldbalanceOrg=DoubleType(),
    newbalanceOrig=DoubleType(),
    nameDest=StringType(),
    oldbalanceDest=DoubleType(),
    newbalanceDest=DoubleType(),
    isFraud=IntegerType(),
    isFlaggedFraud=IntegerType(),
)

# Raw text, one row per line.
LINE_SCHEMA = _build_schema(line_no=LongType(), line=StringType())

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE_COLUMNS = ("PULocationID", "DOLocationID")
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

# Trips have no primary key. Records that match on these columns describe the same trip.
TRIP_KEY_COLUMNS = ("VendorID", PICKUP, DROPOFF, *ROUTE_COLUMNS)

# The charges that sum to total_amount.
TRIP_CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

WALLET_COLUMNS = tuple(WALLET_SCHEMA.names)
WALLET_MONEY_COLUMNS = (
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)
WALLET_FLAG_COLUMNS = ("isFraud", "isFlaggedFraud")
ACCOUNT_NAME_COLUMNS = ("nameOrig", "nameDest")
TRANSACTION_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")
