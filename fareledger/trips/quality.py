"""Data quality checks for raw trips: known meter anomalies and undocumented codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareledger.functions.clock import month_start
from fareledger.functions.trips import (
    duration_seconds,
    has_no_surcharge,
    has_route,
    has_zero_passengers,
    is_stationary_occupied,
    is_zero_distance_paid,
    is_zero_fare_moving,
    is_shorter_than,
)
from fareledger.operators.profiling import value_counts_by_column, match_rate
from fareledger.schemas import PICKUP, ROUTE_COLUMNS
from fareledger.trips.analysis import trips_by_hour, trips_by_vendor

CODED_COLUMNS = ("VendorID", "RatecodeID", "payment_type")


def zero_distance_trips(trips: DataFrame) -> DataFrame:
    """Return trips that were charged although the meter recorded zero distance."""
    return trips.filter(is_zero_distance_paid()).select(
        "VendorID", "trip_distance", "total_amount"
    )


def zero_fare_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a positive distance and a metered fare of zero."""
    return trips.filter(is_zero_fare_moving()).select(
        "VendorID", "trip_distance", "fare_amount", "total_amount", "payment_type"
    )


def zero_passenger_trips(trips: DataFrame) -> DataFrame:
    """Return trips recorded with zero passengers. A null count is not treated as zero."""
    return trips.filter(has_zero_passengers())


def zero_passenger_by_vendor(trips: DataFrame) -> DataFrame:
    """Count zero-passenger trips per vendor."""
    return trips_by_vendor(zero_passenger_trips(trips))


def shortest_trips(trips: DataFrame, max_seconds: int = 60, k: int = 10) -> DataFrame:
    """Return the `k` shortest trips under `max_seconds`.

    Ties are broken by ascending distance, fare and total.
    """
    short_trips = trips.filter(is_shorter_than(max_seconds)).select(
        duration_seconds().alias("duration_seconds"),
        "trip_distance",
        "fare_amount",
        "total_amount",
    )
    return short_trips.orderBy(*map(F.asc_nulls_last, short_trips.columns)).limit(k)


def stationary_trips(trips: DataFrame) -> DataFrame:
    """Return paid zero-distance trips with passengers, a proxy for trips ending at their origin."""
    return trips.filter(is_stationary_occupied()).select(
        "VendorID",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "payment_type",
    )


def no_surcharge_trips(trips: DataFrame) -> DataFrame:
    """Return trips that were charged neither an extra nor the tax."""
    return trips.filter(has_no_surcharge())


def no_surcharge_share(trips: DataFrame) -> DataFrame:
    """Return one row with the no-surcharge trip count, total trip count and percentage."""
    return match_rate(trips, has_no_surcharge())


def no_surcharge_by_hour(trips: DataFrame) -> DataFrame:
    """Count no-surcharge trips per pickup hour, to show whether they occur off-peak."""
    return trips_by_hour(no_surcharge_trips(trips))


def anomaly_checks() -> dict[str, Column]:
    """Return the predicate for each known anomaly, keyed by name."""
    return {
        "zero_distance_paid": is_zero_distance_paid(),
        "zero_fare_moving": is_zero_fare_moving(),
        "zero_passengers": has_zero_passengers(),
        "under_a_minute": is_shorter_than(60),
        "stationary_occupied": is_stationary_occupied(),
        "no_surcharge": has_no_surcharge(),
    }


def misfiled_trips(trips: DataFrame) -> DataFrame:
    """Count trips per `file_month` whose pickup time is before that month, after it or null.

    These trips explain why counts by file differ from counts by pickup month.
    """
    pickup_month = month_start(PICKUP)
    return trips.groupBy("file_month").agg(
        F.count("*").alias("trips"),
        F.count_if(pickup_month < F.col("file_month")).alias("earlier"),
        F.count_if(pickup_month > F.col("file_month")).alias("later"),
        F.count_if(pickup_month.isNull()).alias("undated"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )


def same_zone_proxy_check(trips: DataFrame) -> DataFrame:
    """Compute precision and recall of `stationary_trips` as a same-zone proxy, per pickup zone."""
    same_zone = F.col("PULocationID") == F.col("DOLocationID")
    stationary = is_stationary_occupied()
    counts = (
        trips.filter(has_route())
        .groupBy("PULocationID")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(same_zone).alias("same_zone"),
            F.count_if(stationary).alias("stationary"),
            F.count_if(stationary & same_zone).alias("stationary_same_zone"),
        )
    )
    return counts.withColumns(
        {
            "proxy_precision": F.try_divide("stationary_same_zone", "stationary"),
            "proxy_recall": F.try_divide("stationary_same_zone", "same_zone"),
        }
    )


def code_usage(trips: DataFrame, codes: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every vendor, rate, payment and zone code in use, with its label and trip count.

    `status` is "listed", "unlisted" or, for a null code, "missing". Trips are pre-aggregated, so
    the lookup tables are joined to one row per code.
    """
    fields = {
        name: F.col(name).cast("long") for name in (*CODED_COLUMNS, *ROUTE_COLUMNS)
    }
    code_counts = value_counts_by_column(trips, fields, "code_field", "code")
    zone_codes = zones.select(
        F.explode(F.lit(list(ROUTE_COLUMNS))).alias("code_field"),
        F.col("LocationID").alias("code"),
        F.col("zone_name").alias("code_label"),
    )
    code_lookup = (
        codes.filter(F.col("code_field").isin(*CODED_COLUMNS))
        .unionByName(zone_codes)
        .withColumn("listed", F.lit(True))
    )
    status = (
        F.when(F.col("code").isNull(), "missing")
        .when(F.col("listed"), "listed")
        .otherwise("unlisted")
    )
    return code_counts.join(code_lookup, ["code_field", "code"], "left").select(
        "code_field",
        "code",
        status.alias("status"),
        "code_label",
        F.col("count").alias("trips"),
    )
