"""Tests that sketch estimates stay within their error bounds of the exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareledger.operators.sketches import approx_heavy_hitters
from fareledger.queries.profiles import approx_trip_quantiles
from fareledger.queries.wallet_accounts import (
    approx_active_accounts,
    approx_heavy_recipients,
)
from fareledger.trips.analysis import monthly_quantiles
from fareledger.wallet.accounts import active_accounts
from tests.compare import collect_rows, collect_sorted_rows, run_duckdb_query
from tests.rows import make_transactions_df, make_transaction, trip, make_trips_df


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    trips_by_month = (
        run_duckdb_query("FROM taxi_trips", data_dir).to_pandas().groupby("file_month")
    )
    estimates = approx_trip_quantiles(spark, data_dir).toArrow().to_pandas()
    assert len(estimates) == len(trips_by_month) * 4 * 5
    for (month, column), rows in estimates.groupby(["file_month", "column_name"]):
        values = np.sort(trips_by_month.get_group(month)[column].dropna())
        assert rows.sort_values("percentile").estimate.is_monotonic_increasing
        for row in rows.itertuples():
            min_rank = np.searchsorted(values, row.estimate, "left") + 1
            max_rank = np.searchsorted(values, row.estimate, "right")
            tolerance = 0.001 * row.n + 1
            assert row.n == len(values)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= row.n * row.percentile / 100
                <= max_rank + tolerance
            )


def test_all_null_column_has_null_quantiles(spark):
    quantiles_df = monthly_quantiles(
        make_trips_df(spark, [trip(tip_amount=None)]), percentiles=[50]
    )
    actual = {
        column: (n, estimate)
        for _, column, _, n, estimate in collect_rows(quantiles_df)
    }
    assert actual["tip_amount"] == (0, None)
    assert actual["fare_amount"] == (1, 10.0)


def test_active_account_estimates_are_within_five_percent(spark, data_dir):
    daily_counts = Counter()
    accounts_by_day = defaultdict(set)
    sql = "SELECT step, nameOrig, nameDest FROM wallet_log WHERE step NOT NULL"
    for step, *names in collect_rows(run_duckdb_query(sql, data_dir)):
        day = -(-step // 24)
        daily_counts[day] += 1
        accounts_by_day[day] |= set(names) - {None}

    estimates = collect_rows(approx_active_accounts(spark, data_dir))
    assert {day: n for day, n, *_ in estimates} == daily_counts
    for day, _, *window_estimates in estimates:
        for first_day, estimate in zip(
            (day, day - 6, min(daily_counts)), window_estimates
        ):
            exact = len(
                set().union(
                    *(accounts_by_day[d] for d in daily_counts if first_day <= d <= day)
                )
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_active_accounts_counts_empty_names_and_ignores_nulls(spark):
    df = make_transactions_df(
        spark,
        [make_transaction("", "", step=1), make_transaction(None, None, step=200)],
    )
    assert collect_sorted_rows(active_accounts(df)) == [
        (1, 1, 1, 1, 1),
        (9, 1, 0, 0, 1),
    ]


def assert_heavy_hitters(rows, exact_counts: Counter):
    total = exact_counts.total()
    assert {name for name, n in exact_counts.items() if n > 0.002 * total} <= {
        row[0] for row in rows
    }
    for name, estimate, reported_total in rows:
        assert reported_total == total
        assert exact_counts[name] >= 0.001 * total
        assert abs(estimate - exact_counts[name]) <= 0.0005 * total


def test_approx_heavy_recipients_finds_all_heavy_hitters(spark, data_dir):
    recipients = run_duckdb_query(
        "SELECT nameDest FROM wallet_log WHERE nameDest NOT NULL", data_dir
    )
    exact_counts = Counter(recipients["nameDest"].to_pylist())
    assert_heavy_hitters(
        collect_rows(approx_heavy_recipients(spark, data_dir)), exact_counts
    )


@pytest.mark.parametrize("is_heavy", ["id < 601", "id >= 299399", "id % 499 = 0"])
def test_finds_heavy_hitter_just_above_threshold_in_high_cardinality_data(
    spark, is_heavy
):
    value_expr = F.when(F.expr(is_heavy), "heavy").otherwise(F.col("id").cast("string"))
    df = spark.range(0, 300_000, 1, 3).select(value_expr.alias("value"))
    exact_counts = Counter(df.toArrow()["value"].to_pylist())
    assert exact_counts["heavy"] > 600
    assert_heavy_hitters(
        collect_rows(approx_heavy_hitters(df, "value", 0.002)), exact_counts
    )
