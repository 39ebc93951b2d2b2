"""Queries on routes, zone demand and fleet activity."""

from pyspark.sql import DataFrame, SparkSession

from fareledger.queries.sql_parts import (
    IS_CLEAN_TRIP,
    IS_METERED,
    HAS_ROUTE,
    DURATION_SECONDS,
)
from fareledger.sources import tables
from fareledger.trips import demand, routes

ZONE_FLOW_MATRIX_SQL = f"""
    SELECT PULocationID, DOLocationID, count(*) AS trips,
        count(*) / sum(count(*)) OVER (PARTITION BY PULocationID) AS origin_share,
        CAST(row_number() OVER (PARTITION BY PULocationID ORDER BY count(*) DESC, DOLocationID)
            AS INTEGER) AS origin_rank,
        avg(fare_amount) AS avg_fare, quantile_cont(seconds, 0.5) AS median_seconds,
        quantile_cont(seconds, 0.9) AS p90_seconds
    FROM (SELECT *, {DURATION_SECONDS} AS seconds FROM taxi_trips WHERE {IS_CLEAN_TRIP} AND {HAS_ROUTE})
    GROUP BY PULocationID, DOLocationID
"""


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix with each route's volume, rank, fare and travel times."""
    return routes.flow_matrix(tables.trips(spark, data_dir))


ROUTE_FARE_OUTLIERS_SQL = f"""
    SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, fare_amount,
        quantile_cont(fare_amount, 0.25) OVER route AS fare_q1,
        quantile_cont(fare_amount, 0.75) OVER route AS fare_q3
    FROM taxi_trips WHERE {IS_CLEAN_TRIP} AND {HAS_ROUTE}
    WINDOW route AS (PARTITION BY PULocationID, DOLocationID)
    QUALIFY count(*) OVER route >= 8 AND fare_amount > fare_q3 + 3 * (fare_q3 - fare_q1)
"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips whose fare exceeds Q3 + 3 * IQR for their route."""
    return routes.fare_outliers(tables.trips(spark, data_dir))


ZONE_YEAR_OVER_YEAR_SQL = f"""
    SELECT PULocationID, borough, zone_name,
        count(*) FILTER (period = '2015-01') AS trips_2015,
        count(*) FILTER (period = '2016-01') AS trips_2016,
        coalesce(sum(total_amount) FILTER (period = '2015-01'), 0) AS revenue_2015,
        coalesce(sum(total_amount) FILTER (period = '2016-01'), 0) AS revenue_2016,
        100 * (trips_2016 - trips_2015) / nullif(trips_2015, 0) AS growth_pct
    FROM (SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS period FROM taxi_trips)
    LEFT JOIN taxi_zones ON LocationID = PULocationID
    WHERE {IS_METERED} AND period IN ('2015-01', '2016-01')
    GROUP BY PULocationID, borough, zone_name
"""


def zone_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip count and revenue per pickup zone for January 2015 and 2016."""
    return demand.zone_year_over_year(
        tables.trips(spark, data_dir), tables.zones(spark, data_dir)
    )


DAILY_DEMAND_TREND_SQL = f"""
    WITH daily AS (
        SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
        FROM taxi_trips WHERE {IS_METERED} AND tpep_pickup_datetime IS NOT NULL GROUP BY ALL
    )
    SELECT today.PULocationID, today.pickup_date, today.trips,
        sum(past.trips) FILTER (past.pickup_date > today.pickup_date - 7) / 7 AS avg_7d,
        coalesce(max(past.trips) FILTER (past.pickup_date = today.pickup_date - 7), 0)
            AS week_before,
        100 * (today.trips - week_before) / nullif(week_before, 0) AS change_pct
    FROM daily AS today JOIN daily AS past
        ON past.PULocationID IS NOT DISTINCT FROM today.PULocationID
        AND past.pickup_date BETWEEN today.pickup_date - 7 AND today.pickup_date
    GROUP BY today.PULocationID, today.pickup_date, today.trips
"""


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trips per zone, with a seven-day moving average and week-over-week change."""
    return demand.daily_trend(tables.trips(spark, data_dir))


PEAK_CONCURRENT_TRIPS_SQL = f"""
    WITH every_second AS (
        SELECT moment, count(*) AS under_way
        FROM (
            SELECT unnest(range(date_trunc('second', tpep_pickup_datetime),
                date_trunc('second', tpep_dropoff_datetime), INTERVAL 1 SECOND)) AS moment
            FROM taxi_trips WHERE {IS_CLEAN_TRIP}
        )
        GROUP BY moment
    )
    SELECT date_trunc('hour', moment) AS hour_start, max(under_way) AS peak_trips,
        arg_max(moment, under_way * 3600 - minute(moment) * 60 - second(moment)) AS peak_at,
        CAST(sum(under_way) AS BIGINT) AS busy_seconds
    FROM every_second GROUP BY hour_start
"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips in each hourly window."""
    return demand.peak_concurrency(tables.trips(spark, data_dir))
