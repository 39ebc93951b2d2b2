"""Data quality and analysis reports on the raw data.

Each report writes its tables under a folder, overwriting existing output, then reads back and
returns the "summary" table.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareledger.functions.columns import alias_columns, all_not_null
from fareledger.functions.numbers import sum_or_zero, sum_where
from fareledger.operators import profiling
from fareledger.plans.outputs import write_tables
from fareledger.schemas import (
    ACCOUNT_NAME_COLUMNS,
    TRIP_COLUMNS,
    WALLET_COLUMNS,
    WALLET_FLAG_COLUMNS,
)
from fareledger.sources.literal import literal_table
from fareledger.trips import analysis, totals
from fareledger.trips import quality as trip_quality
from fareledger.wallet import detection, exposure, fraud
from fareledger.wallet import quality as wallet_quality
from fareledger.workspace import cached

SUMMARY = "summary"


def _take_examples(rows: DataFrame, n: int) -> DataFrame:
    """Return up to `n` arbitrary rows.

    Uses `take` because it stops scanning early, whereas writing a `limit` opens every file.
    """
    return literal_table(
        rows.sparkSession, [row.asDict() for row in rows.take(n)], rows.schema
    )


def trip_quality_report(
    trips: DataFrame, folder: str, examples: int = 10, summed: DataFrame | None = None
) -> DataFrame:
    """Report the rate of each trip anomaly, with example rows and two breakdowns.

    One scan aggregates the trips, unless `summed` is provided, and another finds the shortest ones.
    """
    if summed is None:
        summed = totals.sum_up(trips, totals.anomaly_aggregates())
    tables = {
        SUMMARY: totals.anomaly_rates(summed),
        **totals.anomaly_tables(summed),
        "zero_distance_examples": _take_examples(
            trip_quality.zero_distance_trips(trips), examples
        ),
        "zero_fare_examples": _take_examples(
            trip_quality.zero_fare_trips(trips), examples
        ),
        "under_a_minute_examples": trip_quality.shortest_trips(trips, k=examples),
        "stationary_examples": _take_examples(
            trip_quality.stationary_trips(trips), examples
        ),
    }
    return write_tables(tables, folder)[SUMMARY]


def trip_analysis_report(
    trips: DataFrame, folder: str, summed: DataFrame | None = None
) -> DataFrame:
    """Profile the trips and report their price and time trends.

    One scan aggregates the trips, unless `summed` is provided, and another profiles them.
    """
    trips = trips.select(*TRIP_COLUMNS)
    if summed is None:
        summed = totals.sum_up(trips, totals.price_aggregates())
    tables = profiling.compute_null_and_numeric_stats(trips, analysis.SUMMARY_COLUMNS)
    tables |= totals.price_tables(summed)
    return write_tables({SUMMARY: _trip_key_metrics(summed, tables), **tables}, folder)[
        SUMMARY
    ]


def _trip_key_metrics(summed: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row of key metrics, reusing the report tables where possible."""

    def scalar_metric(table: str, agg_expr: Column) -> Column:
        return tables[table].agg(agg_expr).scalar()

    def most_frequent(key: str) -> Column:
        return F.min_by(key, F.when(all_not_null(key), F.struct(-F.col("count"), key)))

    has_nulls = F.col("null_count") > 0
    metrics = {
        "trips": F.col("trips"),
        "columns_with_nulls": scalar_metric(
            "null_counts", F.count_if(has_nulls).cast("int")
        ),
        "fare_per_mile": F.col("fare_per_mile"),
        "top_payment_type": scalar_metric("payment_mix", most_frequent("payment_type")),
        "busiest_hour": scalar_metric("trips_by_hour", most_frequent("hour")),
    }
    for year in analysis.COMPARED_YEARS:
        january_trip_count = sum_where(F.col("year") == year, "total_trips")
        metrics[f"trips_jan_{year}"] = scalar_metric(
            "year_over_year", january_trip_count
        )
    global_aggs = {
        "trips": sum_or_zero("count"),
        "fare_per_mile": totals.revenue_per_mile(),
    }
    return summed.agg(*alias_columns(global_aggs)).select(*alias_columns(metrics))


def wallet_quality_report(log: DataFrame, folder: str, examples: int = 15) -> DataFrame:
    """Report on the log's shape, nulls, flags, names, zero amounts and balances, with examples."""
    log = log.select(*WALLET_COLUMNS)
    tables = {
        SUMMARY: wallet_quality.quality_measures(log),
        "table_summary": profiling.table_summary(log),
        "null_counts": profiling.null_counts(log),
        "distinct_flag_pairs": profiling.distinct_values(log, WALLET_FLAG_COLUMNS),
        "prefix_counts": profiling.prefix_counts(log, ACCOUNT_NAME_COLUMNS),
        "length_counts": profiling.length_counts(log, ACCOUNT_NAME_COLUMNS),
        "short_name_examples": _take_examples(
            wallet_quality.find_short_account_names(log), examples
        ),
        "zero_amount_examples": _take_examples(
            wallet_quality.zero_amount_transactions(log), examples
        ),
    }
    return write_tables(tables, folder)[SUMMARY]


def fraud_report(log: DataFrame, folder: str) -> DataFrame:
    """Run the full fraud analysis, caching the required columns and unpersisting afterwards."""
    input_df = log.select(
        "step",
        "type",
        "amount",
        "oldbalanceOrg",
        *ACCOUNT_NAME_COLUMNS,
        *WALLET_FLAG_COLUMNS,
    )
    with cached(input_df) as cached_df:
        # Materialize the cache first so the concurrent jobs don't each scan the source.
        cached_df.count()
        tables = {
            SUMMARY: fraud.headline_figures(cached_df),
            "top_fraud_exposure": exposure.top_fraud_exposure(cached_df),
            "transaction_mix": fraud.transaction_mix(cached_df),
            "fraud_prevalence": fraud.fraud_prevalence(cached_df),
            "detector_metrics": detection.detector_metrics(cached_df),
            "fraud_amount_by_type": fraud.fraud_amount_by_type(cached_df),
            "fraud_rate_by_type": fraud.fraud_rate_by_type(cached_df),
            "mule_accounts": fraud.mule_accounts(cached_df),
            "fraud_impact_tiers": fraud.fraud_impact_tiers(cached_df),
        }
        return write_tables(tables, folder)[SUMMARY]
