"""Unit tests for trip transformations: boundary values, ties, ordering and parameters."""

import math
from datetime import date, datetime, timedelta

import pytest

from fareledger.sources import tables
from fareledger.trips import analysis, billing, cleaning, demand, quality, routes
from tests.compare import (
    assert_results_equal,
    collect_column,
    collect_rows,
    collect_sorted_rows,
)
from tests.rows import NOON, trip, make_trips_df


@pytest.fixture
def trips(spark):
    return lambda rows: make_trips_df(spark, rows)


def test_zero_distance_anomaly_requires_positive_total(trips):
    df = trips(trip(trip_distance=0.0, total_amount=x) for x in (5.0, 0.0, -5.0, None))
    assert collect_column(quality.zero_distance_trips(df), "total_amount") == [5.0]


def test_shortest_trips_are_sorted_with_nulls_last(trips):
    rows = [trip(seconds=s) for s in (60, 59, -1, 0)] + [
        trip(seconds=0, trip_distance=None)
    ]
    shortest_df = quality.shortest_trips(trips(rows)).select(
        "duration_seconds", "trip_distance"
    )
    assert collect_rows(shortest_df) == [(0, 2.0), (0, None), (59, 2.0)]


def test_fare_per_mile_is_ratio_of_sums_excluding_nan(trips):
    rows = [
        trip(total_amount=10.0, trip_distance=x)
        for x in (1.0, 9.0, None, math.nan, 0.0)
    ]
    assert collect_rows(analysis.fare_per_mile_by_vendor(trips(rows))) == [(1, 2.0)]


def test_tip_percentage_is_mean_of_ratios(trips):
    rows = [
        trip(tip_amount=t, fare_amount=f)
        for t, f in ((1.0, 10.0), (50.0, 100.0), (None, 7.0))
    ]
    yearly_df = analysis.year_over_year(trips(rows))
    assert collect_rows(yearly_df.select("total_trips", "avg_tip_pct")) == [(3, 30.0)]


def test_comparison_month_and_years_are_configurable(trips):
    rows = [
        trip(at=datetime(year, month, 9))
        for year in (2019, 2017, 2018)
        for month in (11, 12)
    ]
    yearly_df = analysis.year_over_year(trips(rows), month=12, years=(2019, 2017))
    assert collect_rows(yearly_df.select("year", "total_trips")) == [
        (2017, 1),
        (2019, 1),
    ]
    assert collect_column(analysis.monthly_trend(trips(rows), year=2018), "month") == [
        11,
        12,
    ]


def test_hours_are_ranked_after_rounding_with_ties_broken_by_earliest_hour(trips):
    rows = [
        trip(at=NOON.replace(hour=h), fare_amount=f)
        for h, f in ((9, 10.004), (3, 10.001))
    ]
    rows += [trip(tpep_pickup_datetime=None), trip(fare_amount=11.0)]
    assert collect_column(analysis.top_fare_hours(trips(rows)), "hour_of_day") == [
        12,
        3,
        9,
        None,
    ]
    assert collect_column(analysis.trips_by_hour(trips(rows)), "hour") == [
        3,
        9,
        12,
        None,
    ]


def test_cleaning_keeps_positive_durations_under_three_hours(trips):
    df = trips(trip(seconds=s) for s in (0, 1, 10799, 10800))
    assert collect_column(cleaning.clean_trips(df), "trip_duration_min") == [
        0.02,
        179.98,
    ]
    assert cleaning.clean_trips(df, max_minutes=181).count() == 3


def test_cleaning_keeps_one_to_six_passengers(trips):
    df = trips(trip(passenger_count=n) for n in (None, 0, 1, 6, 7, 2**32 + 1))
    assert collect_column(cleaning.clean_trips(df), "passenger_count") == [1, 6]
    assert collect_column(
        cleaning.clean_trips(df, max_passengers=7), "passenger_count"
    ) == [1, 6, 7]


def test_cleaning_matches_chained_steps_and_is_idempotent(spark, awkward_dir):
    raw_df = tables.trips(spark, awkward_dir)
    cleaned_df = cleaning.clean_trips(raw_df)
    stepwise_df = (
        raw_df.transform(cleaning.cast_trip_types)
        .transform(cleaning.valid_trips)
        .transform(cleaning.trip_features)
        .transform(cleaning.plausible_durations)
    )
    assert_results_equal(stepwise_df, cleaned_df)
    assert_results_equal(cleaning.clean_trips(cleaned_df), cleaned_df)


def test_rejected_trip_is_counted_only_under_first_failed_rule(trips):
    rows = [
        trip(),
        trip(fare_amount=None, passenger_count=0),
        trip(tpep_dropoff_datetime=None),
    ]
    assert collect_rows(cleaning.cleaning_audit(trips(rows))) == [
        (3, 0, 1, 0, 0, 1, 0, 1)
    ]


def test_each_charge_is_rounded_before_reconciliation(trips):
    rows = [
        trip(tip_amount=1.005, extra=0.285, total_amount=x)
        for x in (12.1, 12.09, 12.15, None)
    ]
    reconciled_df = billing.reconcile_totals(trips(rows))
    assert collect_rows(reconciled_df) == [(date(2016, 1, 1), 1, 4, 1, 1, 1, 4)]


def test_charge_matches_at_most_one_reversal_across_files(trips):
    charge = trip(VendorID=None)
    reversal = charge | {"total_amount": -13.3, "file_month": date(2016, 2, 1)}
    rows = [charge, reversal, reversal, charge | {"total_amount": -1.0}, trip()]
    matches_df = billing.match_reversals(trips(rows))
    assert [row[5:] for row in collect_sorted_rows(matches_df)] == [
        (1.0, 0, 1, 0, 1),
        (13.3, 1, 2, 1, 1),
    ]


def test_fare_outliers_are_strictly_outside_iqr_fence_on_high_volume_routes(trips):
    fares = [10.0] * 4 + [12.0] * 3 + [18.0, 18.5]
    high_volume_rows = [trip(fare_amount=fare) for fare in fares]
    low_volume_rows = [
        trip(DOLocationID=99, fare_amount=fare) for fare in [10.0] * 6 + [500.0]
    ]
    outliers_df = routes.fare_outliers(trips(high_volume_rows + low_volume_rows))
    assert collect_rows(outliers_df.select("fare_amount", "fare_q1", "fare_q3")) == [
        (18.5, 10.0, 12.0)
    ]


def test_daily_trend_counts_days_without_trips_as_zero(trips):
    rows = [trip(at=NOON + timedelta(days=d)) for d in (0, 0, 6, 7, 7, 7)]
    trend_df = demand.daily_trend(trips(rows))
    assert [row[2:] for row in collect_sorted_rows(trend_df)] == [
        (2, 2 / 7, 0, None),
        (1, 3 / 7, 0, None),
        (3, 4 / 7, 2, 50.0),
    ]


def test_peak_concurrency_treats_dropoff_time_as_exclusive(trips):
    pickup_time = NOON.replace(minute=30)
    rows = [
        trip(pickup_time, 9000),
        trip(pickup_time, 60),
        trip(NOON.replace(minute=31), 60),
    ]
    one_pm = NOON.replace(hour=13)
    two_pm = NOON.replace(hour=14)
    assert collect_sorted_rows(demand.peak_concurrency(trips(rows))) == [
        (NOON, 2, pickup_time, 1920),
        (one_pm, 1, one_pm, 3600),
        (two_pm, 1, two_pm, 3600),
    ]
