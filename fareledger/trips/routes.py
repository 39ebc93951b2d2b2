"""Volumes, travel times and fares of clean trips by origin-destination zone pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareledger.functions.trips import duration_seconds, has_route
from fareledger.operators.joins import Lookup
from fareledger.operators.ranks import quantile, running_totals, window_totals
from fareledger.schemas import PICKUP, ROUTE_COLUMNS
from fareledger.trips.cleaning import is_clean


def flow_matrix(trips: DataFrame) -> DataFrame:
    """Build the origin-destination table with each route's volume, rank, mean fare and durations.

    Clean durations are whole seconds below three hours, so even the busiest route is reduced to at
    most 10,799 value counts before its exact quantiles are computed.
    """
    duration_counts = (
        trips.filter(is_clean() & has_route())
        .groupBy(*ROUTE_COLUMNS, duration_seconds().alias("seconds"))
        .agg(F.count("*").alias("trips"), F.sum("fare_amount").alias("fares"))
    )
    route_stats = (
        window_totals(duration_counts, ROUTE_COLUMNS, "seconds", ["trips"])
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("fares").alias("fares"),
            quantile("seconds", "trips", 0.5).alias("median_seconds"),
            quantile("seconds", "trips", 0.9).alias("p90_seconds"),
        )
    )
    origin_window = Window.partitionBy("PULocationID")
    return route_stats.select(
        *ROUTE_COLUMNS,
        "trips",
        (F.col("trips") / F.sum("trips").over(origin_window)).alias("origin_share"),
        F.row_number()
        .over(origin_window.orderBy(F.desc("trips"), "DOLocationID"))
        .alias("origin_rank"),
        (F.col("fares") / F.col("trips")).alias("avg_fare"),
        "median_seconds",
        "p90_seconds",
    )


def fare_outliers(
    trips: DataFrame, min_trips: int = 8, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return clean trips whose fare is a high outlier for their route.

    An outlier is more than `iqr_multiplier` interquartile ranges above the third quartile of a
    route with at least `min_trips` clean trips. The quartiles are exact.
    """
    route_trips = trips.filter(is_clean() & has_route()).select(
        "VendorID", PICKUP, *ROUTE_COLUMNS, "trip_distance", "fare_amount"
    )
    fare_counts = route_trips.groupBy(*ROUTE_COLUMNS, "fare_amount").agg(
        F.count("*").alias("trips")
    )
    quartiles = (
        running_totals(fare_counts, ROUTE_COLUMNS, "fare_amount", ["trips"])
        .filter(F.col("trips_total") >= min_trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            quantile("fare_amount", "trips", 0.25).alias("fare_q1"),
            quantile("fare_amount", "trips", 0.75).alias("fare_q3"),
        )
    )
    upper_bound = F.col("fare_q3") + iqr_multiplier * (
        F.col("fare_q3") - F.col("fare_q1")
    )
    return (
        Lookup.of(quartiles)
        .join(route_trips, ROUTE_COLUMNS)
        .filter(F.col("fare_amount") > upper_bound)
    )
