"""Tests for models: holdout accuracy, data leakage and edge-case input."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fareledger.functions.clock import timestamp_ntz_lit
from fareledger.models import (
    anomaly,
    classifier,
    duration,
    forecast,
    rules,
    segments,
    tariff,
)
from fareledger.queries.sql_parts import IS_CLEAN_TRIP, DURATION_SECONDS
from fareledger.schemas import DROPOFF, PICKUP, ROUTE_COLUMNS
from fareledger.sources import files, tables
from tests.compare import (
    assert_results_equal,
    collect_column,
    collect_rows,
    collect_sorted_rows,
    run_duckdb_query,
)
from tests.rows import make_transactions_df, make_transaction, trip, make_trips_df


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(scored: pd.DataFrame, score_col: str) -> float:
    labelled = scored[scored.isFraud.isin([0, 1])]
    positive_ranks = labelled[score_col].rank()[labelled.isFraud == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labelled) - len(positive_ranks)
    )


def test_classifier_detects_holdout_fraud_and_beats_upstream_flag(
    spark, large_dir, tmp_path
):
    scored = classifier.train_and_score(
        tables.wallet_log(spark, large_dir), str(tmp_path)
    )
    assert area_under_roc(to_pandas(scored), "fraud_score") > 0.95
    report = spark.read.parquet(f"{tmp_path}/fraud_model-*/evaluation")
    recall = dict(collect_rows(report.select("detector", "recall")))
    assert recall["fraud_score >= 0.5"] > recall["upstream flag"]


def test_classifier_trains_until_loss_converges(spark, medium_dir):
    summary = classifier.train(tables.wallet_log(spark, medium_dir)).summary
    *_, previous_loss, final_loss = summary.objectiveHistory
    assert summary.totalIterations > 20
    assert final_loss == pytest.approx(previous_loss, rel=1e-6)


def test_classifier_scores_every_row_without_leakage_columns(spark, awkward_dir):
    transactions = tables.wallet_log(spark, awkward_dir)
    model = classifier.train(transactions)
    leakage_cols = ["isFraud", "isFlaggedFraud", "newbalanceOrig", "newbalanceDest"]
    scored = classifier.score(model, transactions.drop(*leakage_cols))
    assert_results_equal(scored.drop("fraud_score"), transactions.drop(*leakage_cols))
    assert to_pandas(scored).fraud_score.between(0, 1).all()


def test_classifier_does_not_train_on_holdout_labels(spark, tmp_path):
    rows = [make_transaction(step=552, amount=amount) for amount in (5.0, 5e6)] * 20
    rows += [
        make_transaction(step=576, amount=5e6, isFraud=1),
        make_transaction(step=576, amount=5.0),
    ] * 20
    rows += [make_transaction(step=None, amount=5e6, isFraud=1)]
    scored = classifier.train_and_score(
        make_transactions_df(spark, rows), str(tmp_path)
    )
    scores = collect_column(scored, "fraud_score")
    assert scores == pytest.approx([scores[0]] * 40)
    assert scores[0] < 0.1


def test_anomaly_scores_detect_fraud_without_labels(spark, large_dir):
    transactions = tables.wallet_log(spark, large_dir)
    unlabelled = transactions.withColumnRenamed("isFraud", "hidden").drop(
        "isFlaggedFraud"
    )
    scored = anomaly.anomaly_scores(unlabelled).withColumnRenamed("hidden", "isFraud")
    assert area_under_roc(to_pandas(scored), "anomaly_score") > 0.9


def test_every_edge_case_row_gets_one_finite_anomaly_score(spark, awkward_dir):
    extreme_rows = [
        make_transaction(amount=x)
        for x in (float("nan"), float("inf"), 1e308, -1.0, 5e-324)
    ]
    transactions = tables.wallet_log(spark, awkward_dir).union(
        make_transactions_df(spark, extreme_rows)
    )
    scored = anomaly.anomaly_scores(transactions)
    assert np.isfinite(to_pandas(scored).anomaly_score).sum() == transactions.count()
    assert scored.distinct().count() == transactions.distinct().count()


def test_mined_rules_report_correct_counts_and_beat_upstream_flag_recall(
    spark, large_dir
):
    transactions = tables.wallet_log(spark, large_dir)
    baseline, *mined_rules = all_rules = rules.mine_rules(transactions).collect()
    holdout = transactions.where("step > 552 AND isFraud IN (0, 1)")
    expected_counts = holdout.selectExpr(
        *(
            f"array(count_if({r.condition}), count_if({r.condition} AND isFraud = 1))"
            for r in all_rules
        )
    )
    assert list(expected_counts.first()) == [
        [rule.flagged, rule.caught] for rule in all_rules
    ]
    assert 1 <= len(mined_rules) <= 5
    assert mined_rules[-1].combined_recall > max(5 * baseline.recall, 0.25)
    assert mined_rules[-1].combined_precision > 0.3


def test_rule_mining_recovers_known_rule_in_simplest_form(spark):
    rows = [
        make_transaction(
            step=step,
            type=txn_type,
            amount=x,
            isFraud=int(txn_type == "DEBIT" and x == 1000),
        )
        for step in range(530, 580)
        for txn_type in ("DEBIT", "TRANSFER", None)
        for x in (1000.0, 900.0, 10.0, None)
    ]
    assert collect_rows(
        rules.mine_rules(make_transactions_df(spark, rows)).select(
            "condition", "recall"
        )
    ) == [
        (rules.UPSTREAM_FLAG, 0.0),
        ("type = 'DEBIT' AND amount = oldbalanceOrg", 1.0),
    ]


def test_tariff_is_recovered_unless_features_are_collinear(spark):
    def make_metered_trip(vendor, miles, minutes):
        fare = 2.5 + 1.5 * miles + 0.4 * minutes
        return trip(
            seconds=minutes * 60, VendorID=vendor, trip_distance=miles, fare_amount=fare
        )

    rows = [make_metered_trip(None, 1 + i / 10, 5 + i % 7) for i in range(30)]
    rows += [make_metered_trip(1, 0.1 * i, 3 * i) for i in range(1, 31)]
    rows += [make_metered_trip(2, 0.7, i) for i in range(1, 31)]
    rows += [make_metered_trip(6, 1 + i / 10, 5 + i % 7) for i in range(29)]
    exact_fit, *singular_fits = collect_sorted_rows(
        tariff.fit_tariffs(make_trips_df(spark, rows))
    )
    assert exact_fit == pytest.approx((None, 30, 2.5, 1.5, 0.4, 0.0), abs=1e-6)
    assert singular_fits == [(vendor, 30, None, None, None, None) for vendor in (1, 2)]


def test_duration_model_beats_median_baseline_and_reports_mae(
    spark, medium_dir, tmp_path
):
    predictions = to_pandas(
        duration.train_and_predict(tables.trips(spark, medium_dir), str(tmp_path))
    )
    train_median_sql = f"SELECT median({DURATION_SECONDS}) FROM taxi_trips WHERE {IS_CLEAN_TRIP} AND {PICKUP} < '2016-03-01'"
    ((median,),) = collect_rows(run_duckdb_query(train_median_sql, medium_dir))
    mae = (predictions.predicted_seconds - predictions.actual_seconds).abs().mean()
    assert mae < 0.6 * (predictions.actual_seconds - median).abs().mean()
    report = files.read_json(spark, f"{tmp_path}/duration_error.json")
    assert report["mean_absolute_error"] == pytest.approx(mae)


def test_predicts_every_holdout_trip_from_pickup_time_and_zones_only(
    spark, awkward_dir, tmp_path
):
    trips = tables.trips(spark, awkward_dir)
    predictions = duration.train_and_predict(trips, str(tmp_path))
    holdout_sql = f"""SELECT {PICKUP}, PULocationID, DOLocationID, {DURATION_SECONDS} AS actual_seconds
        FROM taxi_trips WHERE {IS_CLEAN_TRIP} AND {PICKUP} >= '2016-03-01'"""
    assert_results_equal(
        predictions.drop("predicted_seconds"),
        run_duckdb_query(holdout_sql, awkward_dir),
    )

    is_holdout = F.col(PICKUP) >= timestamp_ntz_lit(duration.FIRST_PREDICTED_DAY)
    is_ten_minute_trip = F.col(DROPOFF) == F.col(PICKUP) + timedelta(minutes=10)
    delay = F.when(is_holdout & is_ten_minute_trip, timedelta(hours=1)).otherwise(
        timedelta()
    )
    delayed_predictions = duration.train_and_predict(
        trips.withColumn(DROPOFF, F.col(DROPOFF) + delay), str(tmp_path)
    )
    assert_results_equal(
        delayed_predictions.drop("actual_seconds"), predictions.drop("actual_seconds")
    )


@pytest.mark.parametrize("history", [[], [trip()]])
def test_predicts_positive_duration_for_unseen_and_null_zones(spark, history):
    model = duration.DurationModel.fit(make_trips_df(spark, history))
    new_trips = make_trips_df(
        spark, [trip(PULocationID=zone, DOLocationID=None) for zone in (None, 999)]
    )
    seconds = collect_column(
        model.predict(new_trips.select(PICKUP, *ROUTE_COLUMNS)), "predicted_seconds"
    )
    assert [0 < s < 10800 for s in seconds] == [True, True]


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    result = to_pandas(forecast.forecast_week(tables.trips(spark, medium_dir)))
    hourly_counts_sql = f"""SELECT PULocationID, date_trunc('hour', {PICKUP}), count(*)
        FROM taxi_trips GROUP BY ALL"""
    counts = {
        (zone, hour): n
        for zone, hour, n in collect_rows(
            run_duckdb_query(hourly_counts_sql, medium_dir)
        )
    }
    zones = {
        z for z, hour in counts if z is not None and hour and hour < forecast.CUT_OFF
    }
    zone_hours = list(zip(result.PULocationID, result.hour_start))
    assert sorted(zone_hours) == [
        (zone, forecast.CUT_OFF + timedelta(hours=h))
        for zone in sorted(zones)
        for h in range(168)
    ]
    assert result.actual.tolist() == [counts.get(key, 0) for key in zone_hours]
    last_week_counts = [
        counts.get((zone, hour - timedelta(weeks=1)), 0) for zone, hour in zone_hours
    ]
    assert (result.forecast >= 0).all()
    assert result.forecast.sum() == pytest.approx(result.actual.sum(), rel=0.1)
    squared_error = ((result.actual - result.forecast) ** 2).sum()
    assert squared_error < 0.6 * ((result.actual - last_week_counts) ** 2).sum()


def test_forecast_ignores_pickups_at_or_after_cutoff(spark, awkward_dir):
    trips = tables.trips(spark, awkward_dir)
    full_data_forecast = forecast.forecast_week(trips).drop("actual").toArrow()
    training_trips = trips.where(F.col(PICKUP) < timestamp_ntz_lit(forecast.CUT_OFF))
    assert_results_equal(
        forecast.forecast_week(training_trips).drop("actual"), full_data_forecast
    )
    assert np.isfinite(full_data_forecast.to_pandas().forecast).all()


def test_forecast_captures_weekly_peak_magnitude(spark):
    hours = [forecast.CUT_OFF + timedelta(hours=h) for h in range(-3 * 168, 168)]
    peak_hours = [hour for hour in hours if (hour.weekday(), hour.hour) == (5, 22)]
    rows = [trip(at=hour) for hour in hours] * 2 + [
        trip(at=hour) for hour in peak_hours
    ] * 1000
    result = to_pandas(forecast.forecast_week(make_trips_df(spark, rows)))
    assert result.forecast.sum() == pytest.approx(result.actual.sum(), rel=0.2)
    assert ((result.actual - result.forecast) ** 2).sum() <= 0.02 * (
        result.actual**2
    ).sum()


def test_segments_are_compact_and_centroids_are_saved(spark, medium_dir, tmp_path):
    result = to_pandas(
        segments.segment_senders(tables.wallet_log(spark, medium_dir), str(tmp_path))
    )
    features = result[list(segments.SHARE_COLUMNS)]
    centroids = features.groupby(result.segment).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum()
        < 0.35 * ((features - features.mean()) ** 2).values.sum()
    )

    saved_centroids = to_pandas(
        spark.read.parquet(f"{tmp_path}/segment_centres").orderBy("segment")
    )
    assert saved_centroids.senders.tolist() == result.groupby("segment").size().tolist()
    assert np.allclose(saved_centroids[list(segments.SHARE_COLUMNS)], centroids)


@pytest.mark.parametrize("mixes", [1, 3, 4])
def test_up_to_four_distinct_type_mixes_get_separate_segments(spark, tmp_path, mixes):
    rows = [make_transaction(f"common{i}", type="PAYMENT") for i in range(500)]
    rows += [
        make_transaction(txn_type, type=txn_type)
        for txn_type in ("DEBIT", "CASH_IN", "TRANSFER")[: mixes - 1]
    ]
    rows += [make_transaction(None), make_transaction("unknown type", type="payment")]
    segment_ids = collect_column(
        segments.segment_senders(make_transactions_df(spark, rows), str(tmp_path)),
        "segment",
    )
    assert len(segment_ids) == 499 + mixes
    assert set(segment_ids) == set(range(mixes))
