"""Tests for physical plan properties that determine query cost on large tables."""

import re

import pytest

from fareledger.operators import joins
from fareledger.operators.skew import SALT
from fareledger.queries import all_queries
from fareledger.queries.trip_billing import BILLING_REVERSAL_MATCHING_SQL
from fareledger.wallet import quality
from tests.compare import assert_results_equal, get_physical_plan, run_duckdb_query
from tests.rows import make_transactions_df, make_transaction

QUERIES = all_queries()


@pytest.fixture
def scans(spark, small_dir):
    def get_file_scans(name: str) -> list[str]:
        plan = get_physical_plan(QUERIES[name](spark, small_dir))
        return [line for line in plan.splitlines() if "FileScan" in line]

    return get_file_scans


@pytest.mark.parametrize(
    "name, columns",
    [
        ("trips_by_hour", 1),
        ("prefix_counts", 2),
        ("detector_metrics", 2),
        ("no_surcharge_share", 2),
        ("fare_per_mile_by_vendor", 3),
        ("approx_active_accounts", 3),
        ("balance_consistency", 4),
        ("sender_velocity", 4),
        ("year_over_year", 5),
        ("numeric_summary", 5),
        ("approx_trip_quantiles", 5),
        ("account_profiles", 5),
        ("known_mule_backtest", 5),
        ("trips_cleaning_audit", 6),
        ("peak_concurrent_trips", 6),
        ("zone_flow_matrix", 8),
        ("revenue_rollup", 9),
    ],
)
def test_query_uses_single_scan_with_column_pruning(scans, name, columns):
    (scan,) = scans(name)
    assert re.search(r"ReadSchema: struct<(.*)>", scan)[1].count(":") == columns


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("year_over_year", "LessThan(tpep_pickup_datetime,2015-02-01"),
        ("monthly_trend", "GreaterThanOrEqual(tpep_pickup_datetime,2016-01-01"),
        ("clean_trips", "LessThanOrEqual(passenger_count,6)"),
        (
            "zero_distance_trips",
            "GreaterThanOrEqual(trip_distance,-0.0), LessThanOrEqual(trip_",
        ),
        ("mule_accounts", "EqualTo(isFraud,1)"),
        ("known_mule_backtest", "EqualTo(type,TRANSFER)"),
    ],
)
def test_filters_are_pushed_down(scans, name, pushed):
    (scan,) = scans(name)
    assert pushed in scan.partition("PushedFilters")[2]


@pytest.mark.parametrize(
    "name",
    [
        "top_fraud_exposure",
        "sender_velocity",
        "progressive_drain_episodes",
        "known_mule_backtest",
        "daily_demand_trend",
        "peak_concurrent_trips",
        "zone_flow_matrix",
    ],
)
def test_window_functions_run_after_aggregation(spark, small_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    window_input_plan = plan.rpartition("Window ")[2].partition("FileScan")[0]
    assert "Window " in plan
    assert "partial_" in window_input_plan


def test_running_total_is_salted_for_skewed_senders(spark, large_dir):
    plan = get_physical_plan(QUERIES["cumulative_exposure"](spark, large_dir))
    assert re.search(rf"Exchange hashpartitioning\(nameOrig#\d+, {SALT}#", plan)
    assert "Join" not in plan


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_semi_join_filters_charges_before_shuffle(
    spark, medium_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    matches = QUERIES["billing_reversal_matching"](spark, medium_dir)
    plan_above_scan = get_physical_plan(matches).partition("taxi_trips")[0]
    assert "LeftSemi" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    assert_results_equal(
        matches, run_duckdb_query(BILLING_REVERSAL_MATCHING_SQL, medium_dir)
    )


def test_ledger_gaps_shuffles_once_without_skew(spark):
    rows = [
        make_transaction(f"C{n}", "M1", step) for n in range(50) for step in (1, 2, 5)
    ]
    gaps = quality.ledger_gaps(make_transactions_df(spark, rows))
    assert len(gaps.collect()) == 100
    final_plan = get_physical_plan(gaps).partition("Initial Plan")[0]
    assert final_plan.count("Exchange") == 1
    assert "Join" not in final_plan
