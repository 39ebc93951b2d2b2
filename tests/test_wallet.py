"""Unit tests for wallet transformations: boundary values, ties, ordering and parameters."""

import math

import pytest

from fareledger.operators import skew
from fareledger.sources import tables
from fareledger.wallet import (
    accounts,
    cleaning,
    detection,
    exposure,
    fraud,
    patterns,
    quality,
)
from tests.compare import (
    assert_results_equal,
    collect_column,
    collect_rows,
    collect_sorted_rows,
)
from tests.rows import make_transactions_df, make_transaction


@pytest.fixture
def log(spark):
    return lambda rows: make_transactions_df(spark, rows)


def test_account_name_length_is_measured_in_code_points(log):
    df = log(make_transaction(None, name) for name in ("C2", "𝐂123", "C1234", None))
    short_names_df = quality.find_short_account_names(df).select("nameDest", "under_4")
    assert collect_rows(short_names_df) == [("C2", True), ("𝐂123", False)]
    assert collect_column(
        quality.find_short_account_names(df, below=4), "nameDest"
    ) == ["C2"]


def test_one_cent_balance_tolerance_uses_double_arithmetic(log):
    balances = [(100.0, 90.0), (20.0, 9.99), (100.0, 89.99), (None, 1.0)]
    df = log(
        make_transaction(amount=10.0, oldbalanceOrg=old, newbalanceOrig=new, isFraud=1)
        for old, new in balances
    )
    assert collect_rows(quality.balance_consistency(df)) == [(1, 0, 2)]
    assert collect_rows(quality.balance_consistency(df, tolerance=0.02)) == [(0, 0, 3)]


def test_balance_audit_handles_deposits_merchants_and_blocked_transfers(log):
    rows = [
        make_transaction(type="CASH_IN", newbalanceOrig=1100.0, newbalanceDest=-50.0),
        make_transaction(type="PAYMENT", nameDest="M1", newbalanceDest=0.0),
        make_transaction(isFlaggedFraud=1, newbalanceOrig=1000.0),
    ]
    assert collect_sorted_rows(quality.audit_balances(log(rows))) == [
        ("CASH_IN", 0, 1, 1, 0, 1, 0),
        ("PAYMENT", 0, 1, 1, 0, 0, 0),
        ("TRANSFER", 0, 1, 1, 0, 1, 1),
    ]


def test_cleaning_rounds_amounts_and_casts_nonzero_flags_to_true(log):
    df = log(
        [
            make_transaction(amount=1.005, isFraud=-1),
            make_transaction(amount=None, isFraud=None),
        ]
    )
    cleaned_df = cleaning.clean_transactions(df)
    assert collect_rows(cleaned_df.select("amount", "isFraud")) == [
        (1.01, True),
        (None, None),
    ]
    assert_results_equal(cleaning.clean_transactions(cleaned_df), cleaned_df)


@pytest.mark.parametrize(
    "analyse",
    [
        fraud.headline_figures,
        fraud.fraud_rate_by_type,
        fraud.mule_accounts,
        detection.detector_metrics,
        detection.known_mule_backtest,
        exposure.top_fraud_exposure,
        quality.quality_measures,
        quality.balance_consistency,
    ],
)
def test_results_match_for_integer_and_boolean_flags(spark, small_dir, analyse):
    raw_df = tables.wallet_log(spark, small_dir)
    assert_results_equal(analyse(cleaning.flags_to_boolean(raw_df)), analyse(raw_df))


def test_fraud_with_null_flag_is_neither_true_positive_nor_false_negative(log):
    df = log(make_transaction(isFraud=1, isFlaggedFraud=flag) for flag in (0, 0, None))
    assert collect_rows(detection.detector_metrics(df)) == [
        (detection.PRECISION, None),
        (detection.MISS_RATE, 66.67),
        (detection.RECALL, 0.0),
    ]


def test_impact_tier_upper_bounds_are_inclusive(log):
    df = log(
        make_transaction(amount=x, isFraud=1)
        for x in (1e5, 1e5 + 0.5, 1e6, 1e6 + 0.5, None)
    )
    assert collect_rows(fraud.fraud_impact_tiers(df)) == [
        ("Medium Impact", 2, 1_100_000.5),
        ("High Impact", 1, 1_000_000.5),
        ("Low Impact", 2, 100_000.0),
    ]


def test_types_without_fraud_have_zero_rate_and_no_amount_row(log):
    df = log(
        [
            make_transaction(type="DEBIT"),
            make_transaction(isFraud=1),
            make_transaction(isFraud=None),
        ]
    )
    rates_df = fraud.fraud_rate_by_type(df)
    assert collect_rows(rates_df) == [("TRANSFER", 2, 1, 50.0), ("DEBIT", 1, 0, 0)]
    assert collect_rows(fraud.fraud_amount_by_type(df)) == [("TRANSFER", 100.0)]


def test_mules_rank_by_count_then_sum_then_name(log):
    payments = [
        ("twice", 1.0),
        ("twice", 1.0),
        ("a", None),
        (None, 5.0),
        ("c", 5.0),
        ("d", 9.0),
    ]
    df = log(
        make_transaction(recipient=name, amount=x, isFraud=1) for name, x in payments
    )
    assert collect_column(fraud.mule_accounts(df), "nameDest") == [
        "twice",
        "d",
        "c",
        None,
        "a",
    ]


def test_depletion_ratio_is_zero_for_zero_opening_balance(log):
    cases = [(5.0, 0.0), (None, 0.0), (30.0, 10.0), (5.0, None)]
    df = log(
        make_transaction(amount=amount, oldbalanceOrg=old) for amount, old in cases
    )
    assert collect_column(fraud.depletion_ratio(df), "depletion_ratio") == [
        0.0,
        0.0,
        3.0,
        None,
    ]


def test_rows_in_same_step_have_equal_cumulative_exposure(log):
    payments = [(None, None), (1, 10.0), (1, 20.0), (2, 5.0)]
    df = log(
        make_transaction(None, step=step, amount=amount) for step, amount in payments
    )
    exposure_df = exposure.cumulative_exposure(df).select("step", "cumulative_amount")
    assert collect_sorted_rows(exposure_df) == [
        (None, None),
        (1, 30.0),
        (1, 30.0),
        (2, 35.0),
    ]


def test_top_exposure_includes_non_fraud_amounts_and_duplicates(log):
    rows = [
        make_transaction("A", step=1, amount=30.0),
        *[make_transaction("A", step=2, amount=5.0, isFraud=1)] * 2,
        make_transaction("B", step=1, amount=40.0, isFraud=1),
        make_transaction("C", step=1, amount=39.0, isFraud=1),
        make_transaction("rich but honest", amount=1e9),
    ]
    assert collect_rows(exposure.top_fraud_exposure(log(rows), k=3)) == [
        ("A", 2, 5.0, 40.0),
        ("A", 2, 5.0, 40.0),
        ("B", 1, 40.0, 40.0),
    ]


def test_sender_velocity_counts_recipient_for_24_hours_after_last_payment(log):
    payments = [(1, "a"), (2, "b"), (24, "a"), (25, None), (26, "c"), (99, None)]
    df = log(
        make_transaction(recipient=name, step=step, amount=1.0)
        for step, name in payments
    )
    assert [row[1:] for row in collect_sorted_rows(exposure.sender_velocity(df))] == [
        (1, 1, 1.0, 1, None),
        (2, 2, 2.0, 2, 1),
        (24, 3, 3.0, 2, 22),
        (25, 3, 3.0, 2, 1),
        (26, 3, 3.0, 2, 1),
        (99, 1, 1.0, 0, 73),
    ]


def test_cashout_matches_0_to_24_steps_after_transfer(log):
    cashouts = [
        make_transaction("mule", step=step, type="CASH_OUT")
        for step in (9, 10, 10, 34, 35)
    ]
    transfers = [
        make_transaction(recipient="mule", step=10, amount=x) for x in (100.0, 100.01)
    ]
    matches_df = patterns.transfer_cashout_matches(log(cashouts + transfers))
    assert collect_rows(
        matches_df.select("amount", "cashouts", "first_cashout_step")
    ) == [(100.0, 3, 10)]


def test_drain_episode_requires_three_steps_and_zero_closing_balance(log):
    def make_episode(sender, steps, zero_balance_step):
        return [
            make_transaction(
                sender, step=s, newbalanceOrig=float(s != zero_balance_step)
            )
            for s in steps
        ]

    rows = make_episode("drained", (1, 13, 25, 38), 25) + make_episode(
        "paused", (1, 14, 15), 15
    )
    rows += make_episode("refilled", (1, 2, 3, 4), 3) + make_episode(
        "quick", (1, 1, 2), 2
    )
    assert collect_rows(patterns.drain_episodes(log(rows))) == [
        ("drained", 1, 25, 3, 300.0, 0)
    ]


def test_mule_is_blocked_only_after_first_fraud_step(log):
    labels = [(1, 0), (24, 1), (24, 1), (25, 1)]
    df = log(make_transaction(step=step, isFraud=label) for step, label in labels)
    assert collect_sorted_rows(detection.known_mule_backtest(df)) == [
        (1, 3, 2, 0, 0, 0, 0.0),
        (2, 1, 1, 1, 1, 0, 100.0),
    ]


def test_threshold_curve_always_includes_documented_threshold(log):
    df = log([make_transaction(amount=5.0), make_transaction(amount=3e5, isFraud=1)])
    assert sorted(collect_rows(detection.threshold_curve(df))) == [
        (5.0, 1, 1, 1.0, 1.0),
        (2e5, 1, 1, 1.0, 1.0),
        (3e5, 0, 0, None, 0.0),
    ]


def test_self_transfer_counts_as_both_sent_and_received(log):
    df = log(
        [
            make_transaction("M1", "M1", step=4, isFraud=1),
            make_transaction("M1", None, step=None),
        ]
    )
    assert collect_rows(accounts.account_profiles(df)) == [
        ("M1", True, 2, 200.0, 1, 1, 1, 100.0, 1, 1, 4, 4)
    ]


@pytest.mark.parametrize("min_part_rows", [skew.MIN_PART_ROWS, 1])
def test_ledger_gap_edge_cases_are_unaffected_by_skew_handling(
    log, monkeypatch, min_part_rows
):
    def make_entry(account, step, opening, closing, label=0):
        balances = {"oldbalanceOrg": opening, "newbalanceOrig": closing}
        return make_transaction(account, "M1", step, **balances, isFraud=label)

    monkeypatch.setattr(skew, "MIN_PART_ROWS", min_part_rows)
    min_step, max_step = -(2**31), 2**31 - 1
    rows = [
        make_entry("", min_step, 1.0, 2.0, None),
        make_entry("", max_step, 5.0, 6.0, 2),
    ] * 3
    rows += [
        make_entry("A", 1, 9.0, 0.0, 1),
        make_entry("A", 2, -0.0, 4.0),
        make_entry("A", 3, None, 7.0, 1),
    ]
    rows += [
        make_entry("A", None, 1.0, 1.0),
        make_entry("A", 4, 8.0, math.inf),
        make_entry("A", 5, 1.0, 1.0, 1),
    ]
    rows += [
        make_entry(None, 1, 1.0, 2.0),
        make_entry(None, 2, 3.0, 4.0),
        make_entry("B", 1, 1.0, 2.0),
    ]
    assert collect_sorted_rows(quality.ledger_gaps(log(rows))) == [
        ("", max_step, min_step, 3.0, False),
        ("A", 4, 2, 4.0, False),
        ("A", 5, 4, math.inf, True),
    ]
