"""Data quality checks on the raw trips."""

from pyspark.sql import DataFrame, SparkSession

from fareledger.queries.sql_parts import (
    HAS_ROUTE,
    DURATION_SECONDS,
    TRIP_COLUMN_LIST,
    union_all,
)
from fareledger.schemas import ROUTE_COLUMNS
from fareledger.sources import tables
from fareledger.trips import quality

ZERO_DISTANCE_TRIPS_SQL = """
    SELECT VendorID, trip_distance, total_amount
    FROM taxi_trips WHERE trip_distance = 0 AND total_amount > 0
"""


def zero_distance_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with zero distance and a positive total amount."""
    return quality.zero_distance_trips(tables.trips(spark, data_dir))


ZERO_FARE_TRIPS_SQL = """
    SELECT VendorID, trip_distance, fare_amount, total_amount, payment_type
    FROM taxi_trips WHERE fare_amount = 0 AND trip_distance > 0
"""


def zero_fare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a zero fare and a positive distance."""
    return quality.zero_fare_trips(tables.trips(spark, data_dir))


ZERO_PASSENGER_TRIPS_SQL = (
    f"SELECT {TRIP_COLUMN_LIST} FROM taxi_trips WHERE passenger_count = 0"
)


def zero_passenger_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a passenger count of zero."""
    return quality.zero_passenger_trips(tables.trips(spark, data_dir))


ZERO_PASSENGER_BY_VENDOR_SQL = """
    SELECT VendorID, count(*) AS count FROM taxi_trips WHERE passenger_count = 0 GROUP BY ALL
"""


def zero_passenger_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero-passenger trips by vendor."""
    return quality.zero_passenger_by_vendor(tables.trips(spark, data_dir))


SHORTEST_TRIPS_SQL = f"""
    SELECT {DURATION_SECONDS} AS duration_seconds, trip_distance, fare_amount, total_amount
    FROM taxi_trips WHERE duration_seconds BETWEEN 0 AND 59
    ORDER BY ALL NULLS LAST LIMIT 10
"""


def shortest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten shortest trips lasting under a minute."""
    return quality.shortest_trips(tables.trips(spark, data_dir))


STATIONARY_TRIPS_SQL = """
    SELECT VendorID, passenger_count, trip_distance, fare_amount, total_amount, payment_type
    FROM taxi_trips WHERE trip_distance = 0 AND total_amount > 0 AND passenger_count > 0
"""


def stationary_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid zero-distance trips with at least one passenger."""
    return quality.stationary_trips(tables.trips(spark, data_dir))


NO_SURCHARGE_TRIPS_SQL = f"""
    SELECT {TRIP_COLUMN_LIST} FROM taxi_trips WHERE extra = 0 AND mta_tax = 0
"""


def no_surcharge_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips where both `extra` and `mta_tax` are zero."""
    return quality.no_surcharge_trips(tables.trips(spark, data_dir))


NO_SURCHARGE_SHARE_SQL = """
    SELECT count(*) FILTER (extra = 0 AND mta_tax = 0) AS matched, count(*) AS total,
        round(100 * matched / nullif(total, 0), 2) AS pct
    FROM taxi_trips
"""


def no_surcharge_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of trips where both `extra` and `mta_tax` are zero."""
    return quality.no_surcharge_share(tables.trips(spark, data_dir))


NO_SURCHARGE_BY_HOUR_SQL = """
    SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS count
    FROM taxi_trips WHERE extra = 0 AND mta_tax = 0 GROUP BY ALL
"""


def no_surcharge_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips where both `extra` and `mta_tax` are zero, by pickup hour."""
    return quality.no_surcharge_by_hour(tables.trips(spark, data_dir))


MISFILED_TRIPS_SQL = """
    SELECT file_month, count(*) AS trips,
        count(*) FILTER (tpep_pickup_datetime < file_month) AS earlier,
        count(*) FILTER (tpep_pickup_datetime >= file_month + INTERVAL 1 MONTH) AS later,
        count(*) - count(tpep_pickup_datetime) AS undated,
        min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
    FROM taxi_trips GROUP BY file_month
"""


def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips in each monthly file whose pickup timestamp is null or outside that month."""
    return quality.misfiled_trips(tables.trips_with_file_month(spark, data_dir))


SAME_ZONE_PROXY_CHECK_SQL = f"""
    SELECT PULocationID, count(*) AS trips, count(*) FILTER (returns) AS same_zone,
        count(*) FILTER (stands) AS stationary,
        count(*) FILTER (stands AND returns) AS stationary_same_zone,
        stationary_same_zone / nullif(stationary, 0) AS proxy_precision,
        stationary_same_zone / nullif(same_zone, 0) AS proxy_recall
    FROM (
        SELECT PULocationID, PULocationID = DOLocationID AS returns,
            trip_distance = 0 AND total_amount > 0 AND passenger_count > 0 AS stands
        FROM taxi_trips WHERE {HAS_ROUTE}
    )
    GROUP BY PULocationID
"""


def same_zone_proxy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of stationary trips as a proxy for same-zone trips."""
    return quality.same_zone_proxy_check(tables.trips(spark, data_dir))


_CODES_IN_USE = union_all(
    f"SELECT '{name}' AS code_field, {name} AS code FROM taxi_trips"
    for name in (*quality.CODED_COLUMNS, *ROUTE_COLUMNS)
)

TRIP_CODE_VALIDATION_SQL = f"""
    SELECT used.code_field, used.code,
        CASE WHEN used.code IS NULL THEN 'missing'
            WHEN coalesce(codes.code, LocationID) IS NULL THEN 'unlisted'
            ELSE 'listed' END AS status,
        coalesce(codes.code_label, zone_name) AS code_label, count(*) AS trips
    FROM ({_CODES_IN_USE}) AS used
    LEFT JOIN trip_codes AS codes ON codes.code_field = used.code_field AND codes.code = used.code
    LEFT JOIN taxi_zones
        ON LocationID = CASE WHEN used.code_field LIKE '%LocationID' THEN used.code END
    GROUP BY ALL
"""


def trip_code_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and label vendor, rate, payment and zone codes using the lookup tables."""
    return quality.code_usage(
        tables.trips(spark, data_dir),
        tables.trip_codes(spark, data_dir),
        tables.zones(spark, data_dir),
    )
