"""Tests comparing each named query with its reference SQL on typical, edge-case and empty data."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from fareledger.queries import all_queries
from tests.compare import assert_results_equal, get_physical_plan, run_duckdb_query

QUERIES = all_queries()
DATA_DIR_FIXTURES = ("medium_dir", "awkward_dir", "empty_dir")

# Queries that choose their execution plan based on input size and key skew.
ADAPTIVE_QUERIES = """
    cumulative_exposure route_fare_outliers transfer_cashout_matches trips_late_upsert fraud_rings
    stolen_funds_trace account_risk_rank transfer_loops account_communities stream_cashout_alerts
    sender_velocity flag_threshold_curve vendor_price_comparison top_fraud_exposure ledger_gaps
    billing_reversal_matching trip_correlations trip_distribution_drift
""".split()


def get_reference_sql(name: str) -> str | None:
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Return a future holding the result and physical plan for each selected test case.

    Small queries spend most of their time waiting, so they run concurrently.
    """

    def run_query(name: str, data_dir: str):
        df = QUERIES[name](spark, data_dir)
        return df.toArrow(), get_physical_plan(df)

    selected_tests = request.session.items
    cases = [
        item.callspec.params
        for item in selected_tests
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (case["name"], case["folder"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_natively_and_matches_reference_sql(request, outcomes, name, folder):
    result, plan = outcomes[name, folder].result()
    assert len(result) > 0 or folder == "empty_dir"
    for operator in (
        "EvalPython",
        "InPandas",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
    ):
        assert operator not in plan
    if sql := get_reference_sql(name):
        assert_results_equal(
            result, run_duckdb_query(sql, request.getfixturevalue(folder))
        )


@pytest.mark.usefixtures("as_if_large")
def test_adaptive_queries_match_reference_sql_with_salting_and_no_broadcast(
    spark, awkward_dir
):
    def check_query(name: str) -> None:
        assert_results_equal(
            QUERIES[name](spark, awkward_dir),
            run_duckdb_query(get_reference_sql(name), awkward_dir),
        )

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(check_query, ADAPTIVE_QUERIES))


def test_only_preview_approximate_and_model_queries_lack_reference_sql():
    assert {name for name in QUERIES if not get_reference_sql(name)} == {
        "trips_preview",
        "approx_trip_quantiles",
        "approx_active_accounts",
        "approx_heavy_recipients",
        "fraud_classifier",
        "transaction_anomaly_scores",
        "fraud_rule_mining",
        "trip_duration_model",
        "zone_demand_forecast",
        "account_segments",
    }
