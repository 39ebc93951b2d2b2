"""Test named queries on small synthetic inputs against hand-calculated results."""

from datetime import date, datetime

import pytest

from fareledger import schemas
from fareledger.queries import all_queries
from fareledger.schemas import PICKUP
from tests.awkward import write_parquet_tables
from tests.compare import collect_sorted_rows
from tests.rows import to_arrow_table, make_transaction, trip

JANUARY, FEBRUARY, APRIL = (date(2016, month, 1) for month in (1, 2, 4))
ZONES = [{"LocationID": 10, "borough": "North", "zone_name": "Harbour"}]
CODES = [{"code_field": "VendorID", "code": 1, "code_label": "First"}]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a query runner that returns sorted rows, optionally limited to the given columns."""

    def run_query(query_name: str, rows: list[dict], *columns: str) -> list:
        tables = {
            "taxi_trips": to_arrow_table(
                [row for row in rows if PICKUP in row], schemas.PARTITIONED_TRIP_SCHEMA
            ),
            "wallet_log": to_arrow_table(
                [row for row in rows if "step" in row], schemas.WALLET_SCHEMA
            ),
            "taxi_zones": to_arrow_table(ZONES, schemas.ZONE_SCHEMA),
            "trip_codes": to_arrow_table(CODES, schemas.TRIP_CODE_SCHEMA),
        }
        result_df = all_queries()[query_name](
            spark, write_parquet_tables(tmp_path / query_name, tables, files=1)
        )
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in collect_sorted_rows(result_df.select(*columns or "*"))
        ]

    return run_query


def test_zero_fare_trips_require_positive_distance(run):
    zero_fare = trip(fare_amount=0.0, total_amount=0.8)
    rows = [
        zero_fare,
        zero_fare,
        zero_fare | {"trip_distance": 0.0},
        trip(fare_amount=None),
        trip(),
    ]
    assert run("zero_fare_trips", rows) == [(1, 2.0, 0.0, 0.8, 1)] * 2


def test_null_passenger_count_is_not_treated_as_zero(run):
    no_passengers = trip(passenger_count=0)
    rows = [
        no_passengers,
        no_passengers,
        no_passengers | {"VendorID": None},
        trip(VendorID=2, passenger_count=None),
    ]
    assert run("zero_passenger_trips", rows, "VendorID") == [(None,), (1,), (1,)]
    assert run("zero_passenger_by_vendor", rows) == [(None, 1), (1, 2)]
    assert run("trips_by_vendor", rows) == [(None, 1), (1, 2), (2, 1)]


def test_stationary_trips_require_payment_passengers_and_zero_distance(run):
    stationary = trip(trip_distance=0.0, DOLocationID=10)
    rows = [
        stationary,
        stationary | {"DOLocationID": 20},
        stationary | {"DOLocationID": None},
        trip(),
    ]
    rows += [stationary | {"passenger_count": 0}, stationary | {"total_amount": 0.0}]
    assert run("stationary_trips", rows) == [(1, 1, 0.0, 10.0, 13.3, 1)] * 3
    assert run("same_zone_proxy_check", rows) == [(10, 5, 3, 2, 1, 1 / 2, 1 / 3)]


def test_no_surcharge_requires_zero_extra_and_zero_mta_tax(run):
    no_surcharge = {"extra": 0.0, "mta_tax": 0.0}
    rows = [
        trip(**no_surcharge),
        trip(**no_surcharge),
        trip(at=datetime(2016, 1, 5, 23, 59), **no_surcharge),
    ]
    rows += [trip(extra=0.0), trip(mta_tax=0.0), trip(extra=None, mta_tax=0.0), trip()]
    assert run("no_surcharge_trips", rows, "extra", "mta_tax") == [(0.0, 0.0)] * 3
    assert run("no_surcharge_share", rows) == [(3, 7, 42.86)]
    assert run("no_surcharge_by_hour", rows) == [(12, 2), (23, 1)]


def test_codes_are_classified_as_listed_unlisted_or_missing(run):
    assert run(
        "trip_code_validation", [trip(), trip(VendorID=7, payment_type=None)]
    ) == [
        ("DOLocationID", 20, "unlisted", None, 2),
        ("PULocationID", 10, "listed", "Harbour", 2),
        ("RatecodeID", 1, "unlisted", None, 2),
        ("VendorID", 1, "listed", "First", 1),
        ("VendorID", 7, "unlisted", None, 1),
        ("payment_type", None, "missing", None, 1),
        ("payment_type", 1, "unlisted", None, 1),
    ]


def test_trips_outside_partition_month_are_misfiled(run):
    before = datetime(2015, 12, 31, 23, 59, 59)
    after = datetime(2016, 2, 1)
    rows = [
        trip(at=before),
        trip(at=after),
        trip(at=after),
        trip(),
        trip(**{PICKUP: None}),
    ]
    assert run("misfiled_trips", rows) == [(JANUARY, 5, 1, 2, 1, before, after)]


def test_duplicate_rows_must_match_on_all_columns(run):
    rows = [
        trip(),
        trip(),
        trip(),
        trip(tip_amount=None),
        make_transaction(),
        make_transaction(step=2),
    ]
    duplicate_stats = run(
        "repeated_rows", rows, "n_rows", "surplus_rows", "most_copies"
    )
    assert duplicate_stats == [(2, 0, 1), (4, 2, 3)]


def test_prices_are_compared_within_distance_bands(run):
    cases = [(0.5, 5.0), (1.0, 4.0), (2.5, 20.0), (0.0, 9.0), (5.0, -1.0)]
    rows = [trip(trip_distance=miles, total_amount=total) for miles, total in cases]
    assert run("vendor_price_comparison", rows) == [
        (1, 0, 1, 0.5 / 4, 10.0, 10.0),
        (1, 1, 2, 3.5 / 4, 24 / 3.5, (4 + 8) / 2),
    ]


def test_zone_flows_are_ranked_per_origin(run):
    rows = [trip(seconds=100), trip(seconds=200), trip(seconds=600, fare_amount=16.0)]
    rows += [
        trip(DOLocationID=30),
        trip(DOLocationID=5),
        trip(seconds=0),
        trip(DOLocationID=None),
    ]
    assert run("zone_flow_matrix", rows) == [
        (10, 5, 1, 0.2, 2, 10.0, 600.0, 600.0),
        (10, 20, 3, 0.6, 1, 12.0, 200.0, 200 + 0.8 * 400),
        (10, 30, 1, 0.2, 3, 10.0, 600.0, 600.0),
    ]


def test_zone_year_over_year_growth_compares_january_trips(run):
    rows = [trip(at=datetime(2015, 1, 31, 23))] * 2 + [
        trip(),
        trip(),
        trip(total_amount=None),
    ]
    rows += [
        trip(PULocationID=99),
        trip(at=datetime(2016, 2, 1)),
        trip(fare_amount=0.0),
    ]
    assert run("zone_year_over_year", rows) == [
        (10, "North", "Harbour", 2, 3, 26.6, 26.6, 50.0),
        (99, None, None, 0, 1, 0.0, 13.3, None),
    ]


def test_rollup_distinguishes_subtotals_from_null_grouping_keys(run):
    rows = [trip(), trip(VendorID=None, tip_amount=None), trip(passenger_count=7)]
    known_vendor = (1, 2.0, 13.3, 2.0)
    null_vendor = (1, 2.0, 13.3, 0.0)
    all_vendors = (2, 4.0, 26.6, 2.0)
    assert run("revenue_rollup", rows) == [
        (0, JANUARY, None, 1, *null_vendor),
        (0, JANUARY, 1, 1, *known_vendor),
        (1, JANUARY, None, None, *null_vendor),
        (1, JANUARY, 1, None, *known_vendor),
        (2, JANUARY, None, 1, *all_vendors),
        (3, JANUARY, None, None, *all_vendors),
        (4, None, None, 1, *null_vendor),
        (4, None, 1, 1, *known_vendor),
        (5, None, None, None, *null_vendor),
        (5, None, 1, None, *known_vendor),
        (6, None, None, 1, *all_vendors),
        (7, None, None, None, *all_vendors),
    ]


def test_cash_tip_estimate_uses_zone_card_rate_with_monthly_fallback(run):
    cash_trip = trip(payment_type=2, fare_amount=50.0, tip_amount=99.0)
    rows = [trip(), trip(tip_amount=0.0), trip(tip_amount=None), cash_trip]
    rows += [trip(PULocationID=None, tip_amount=4.0), cash_trip | {"PULocationID": 11}]
    assert run("cash_tip_estimate", [*rows, cash_trip | {"file_month": FEBRUARY}]) == [
        (JANUARY, None, 1, 1, 0, 0.4, 0.0, 0.0),
        (JANUARY, 10, 2, 1, 1, 0.1, 50.0, 5.0),
        (JANUARY, 11, 0, 0, 1, 0.2, 50.0, 10.0),
        (FEBRUARY, 10, 0, 0, 1, None, 50.0, None),
    ]


def test_correlation_handles_tied_ranks_and_is_null_for_constant_columns(run):
    cases = [(1.0, 1.0), (2.0, 2.0), (6.0, 2.0)]
    rows = [trip(fare_amount=fare, trip_distance=miles) for fare, miles in cases]
    correlations = {
        row[:2]: row[2:]
        for row in run("trip_correlations", [*rows, trip(tip_amount=None)])
    }
    assert correlations.pop(("fare_amount", "trip_distance")) == (
        3,
        (3 / 7) ** 0.5,
        (3 / 4) ** 0.5,
    )
    assert list(correlations.values()) == [(3, None, None)] * 14


def test_drift_is_ks_statistic_between_monthly_distributions(run):
    fares = {JANUARY: [1.0, 2.0, 3.0], FEBRUARY: [2.0, 3.0, 4.0] * 2, APRIL: [None]}
    rows = [
        trip(fare_amount=fare, file_month=month)
        for month in fares
        for fare in fares[month]
    ]
    drift = {row[:2]: row[2:] for row in run("trip_distribution_drift", rows)}
    assert len(drift) == 10
    assert drift[FEBRUARY, "fare_amount"] == (JANUARY, 6, 3, 1 / 3, 1.0)
    assert drift[APRIL, "fare_amount"] == (FEBRUARY, 0, 6, None, None)
    assert drift[APRIL, "tip_amount"] == (FEBRUARY, 1, 6, 0.0, 2.0)


def test_very_large_charges_are_reconciled_to_the_cent(run):
    rows = [
        trip(tolls_amount=1e17),
        trip(total_amount=1e17),
        trip(total_amount=None),
        trip(),
    ]
    rows += [trip(VendorID=2, fare_amount=1e300, total_amount=1e300)]
    assert run("fare_total_reconciliation", rows) == [
        (JANUARY, 1, 4, 1, 1, 1, -1330),
        (JANUARY, 2, 1, 0, 0, 1, -330),
    ]


def test_net_gap_bigint_overflow_error_identifies_month_and_vendor(run):
    with pytest.raises(
        Exception, match="net gap of month 2016-01-01 and vendor 1 does not fit"
    ):
        run("fare_total_reconciliation", [trip(tolls_amount=1e17)])


def test_balance_audit_handles_very_large_balances(run):
    def make_transfer(amount, new_dest_balance):
        balances = {
            "oldbalanceOrg": amount,
            "newbalanceOrig": 0.0,
            "oldbalanceDest": amount,
        }
        return make_transaction(
            amount=amount, newbalanceDest=new_dest_balance, **balances
        )

    rows = [
        make_transfer(6e16, 1.2e17),
        make_transfer(1e17, 0.0),
        make_transfer(1e300, 2e300),
        make_transfer(1e300, 0.0),
    ]
    assert run("balance_audit_by_type", rows) == [("TRANSFER", 0, 4, 4, 0, 4, 2)]


def test_only_label_one_counts_as_fraud(run):
    flags = [(1, 0), (1, 0), (0, 0), (2, 0), (None, 1), (None, 1), (0, None)]
    rows = [
        make_transaction(isFraud=label, isFlaggedFraud=flag) for label, flag in flags
    ]
    assert run("fraud_prevalence", rows) == [(2, 7, 28.5714)]
    assert run("distinct_flag_pairs", rows) == [
        (None, 1),
        (0, None),
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_zero_amount_filter_does_not_round(run):
    rows = [
        make_transaction(step=n, amount=x)
        for n, x in enumerate([0.0, 0.004, None, -0.0])
    ]
    assert run("zero_amount_transactions", [*rows, rows[0]], "step") == [
        (0,),
        (0,),
        (3,),
    ]


def test_unchanged_balance_check_excludes_merchants_and_blocked_transfers(run):
    sender_unchanged = {"newbalanceOrig": 1000.0}
    recipient_unchanged = {"newbalanceDest": 50.0}
    rows = [
        make_transaction(step=1, **sender_unchanged),
        make_transaction(step=2, **recipient_unchanged),
        make_transaction(),
    ]
    rows += [
        make_transaction(recipient="M1", **recipient_unchanged),
        make_transaction(isFlaggedFraud=1, **sender_unchanged),
    ]
    rows += [make_transaction(amount=0.0, **sender_unchanged)]
    actual = run(
        "unmoved_balances", rows, "step", "sender_unmoved", "recipient_unmoved"
    )
    assert actual == [(1, True, False), (2, False, True)]


def test_fully_depleted_accounts_have_separate_band(run):
    rows = [
        make_transaction(amount=x) for x in (499.0, 500.0, 1000.0, 1001.0, None, -1.0)
    ]
    rows += [
        make_transaction(amount=1000.0, isFraud=1),
        make_transaction(amount=None, oldbalanceOrg=0.0),
    ]
    assert [row[1:] for row in run("fraud_rate_by_depletion", rows)] == [
        ("all", 2, 1, 0.5, 4.0),
        ("most", 1, 0, 0.0, 0.0),
        ("none", 2, 0, 0.0, 0.0),
        ("over", 1, 0, 0.0, 0.0),
        ("under_half", 1, 0, 0.0, 0.0),
        ("unknown", 1, 0, 0.0, 0.0),
    ]


def test_ledger_gap_is_minimum_balance_difference_between_steps(run):
    def make_entry(step, opening, closing, **overrides):
        balances = {"oldbalanceOrg": opening, "newbalanceOrig": closing}
        return make_transaction("A", "M1", step, **balances, **overrides)

    rows = [
        make_entry(1, 100.0, 90.0, isFraud=1),
        make_entry(1, 90.0, 70.0),
        make_entry(4, 75.0, 60.0),
    ]
    rows += [
        make_entry(4, 88.0, 50.0),
        make_entry(5, None, 1.0),
        make_transaction(None, "A", 9),
        make_entry(10, 0.0, 0.0),
    ]
    assert run("ledger_gaps", rows) == [
        ("A", 4, 1, 2.0, True),
        ("A", 10, 9, 150.0, False),
    ]


def test_fraud_rings_are_connected_by_fraud_edges_only(run):
    fraud_edges = [
        ("b", "a", 1, 5.0),
        ("b", "a", 1, 5.0),
        ("b", "c", 1, None),
        ("s", "s", 1, None),
    ]
    rows = [
        make_transaction(*row, isFraud=1, type="DEBIT")
        for row in [*fraud_edges, ("a", None, 1, 7.0)]
    ]
    assert run("fraud_rings", [*rows, make_transaction("c", "s")]) == [
        *((account, "a", 3, 3, 10.0) for account in "abc"),
        ("s", "s", 1, 1, 0.0),
    ]


def test_stolen_funds_trace_follows_only_completed_transfers_in_time_order(run):
    rows = [
        make_transaction("victim", "a", 5, isFraud=1),
        *[make_transaction("a", "b", 5)] * 2,
    ]
    rows += [
        make_transaction("b", "c", 9, isFlaggedFraud=None),
        make_transaction("a", "earlier", 4),
    ]
    rows += [
        make_transaction("a", "stopped", 6, isFlaggedFraud=1),
        make_transaction("a", "unpaid", 6, 0.0),
    ]
    rows += [
        make_transaction("a", "shop", 6, type="PAYMENT"),
        make_transaction("victim", "c", 20, isFraud=1),
    ]
    assert run("stolen_funds_trace", rows) == [
        ("a", 5, True, 2),
        ("b", 5, False, 1),
        ("c", 9, True, 0),
    ]


def test_risk_rank_is_amount_weighted_pagerank_seeded_by_mules(run):
    rows = [
        make_transaction("victim", "mule", isFraud=1),
        make_transaction("mule", "a", amount=300.0),
    ]
    rows += [
        make_transaction("mule", "b"),
        make_transaction("mule", "unpaid", amount=0.0),
    ]
    # Each iteration updates the mule's risk r to 0.15 + 0.85 * (1 - r).
    mule_risk = (1 + 0.85**21) / 1.85
    assert run("account_risk_rank", rows) == [
        ("a", False, 0.75 * (1 - mule_risk)),
        ("b", False, 0.25 * (1 - mule_risk)),
        ("mule", True, mule_risk),
        ("victim", False, 0.0),
    ]


def test_cycles_require_positive_transfers_within_24_hours(run):
    rows = [
        make_transaction("a", "b", 1),
        make_transaction("b", "a", 25),
        make_transaction("a", "a", 1),
    ]
    rows += [
        make_transaction("c", "d", 1),
        make_transaction("d", "c", 26),
        make_transaction("d", "c", 2, 0.0),
    ]
    rows += [make_transaction("d", "c", 2, type="CASH_OUT")]
    assert run("transfer_loops", rows) == [("a", 1, 2, 25)]


def test_communities_include_member_and_mule_counts(run):
    rows = [make_transaction(*pair) for pair in ("ab", "bc", "ca", "ca", "xy", "ss")]
    rows += [
        make_transaction(None, "y", isFraud=1),
        make_transaction("x", "c", type="DEBIT", isFraud=1),
    ]
    assert run("account_communities", rows) == [
        *((account, "a", 3, 0) for account in "abc"),
        *((account, "x", 2, 1) for account in "xy"),
    ]
