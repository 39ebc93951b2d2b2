"""Tests for column expressions on boundary values."""

import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareledger.functions import clock, numbers
from fareledger.functions.trips import duration_seconds
from fareledger.functions.wallet import day_of_step, hour_of_step
from tests.compare import collect_column, collect_rows
from tests.rows import make_transactions_df, make_transaction, trip, make_trips_df


def apply(spark, expression, values, data_type="double"):
    df = spark.createDataFrame(pa.table({"x": values}), f"x {data_type}")
    return collect_column(df.select(expression.alias("y")), "y")


def test_rounding_uses_shortest_decimal_representation(spark):
    values = [1.005, 0.285, 1.255, -1.005, 1.0049999999, 0.29, 1e300, math.inf, None]
    expected = [1.01, 0.29, 1.26, -1.01, 1.0, 0.29, 1e300, math.inf, None]
    assert apply(spark, numbers.round_half_up("x"), values) == expected


def test_rounding_does_not_return_negative_zero(spark):
    (zero,) = apply(spark, numbers.round_half_up("x"), [-0.001])
    assert math.copysign(1, zero) == 1


@pytest.mark.parametrize("places", [-1, 0, 2, 4])
def test_rounding_matches_spark_at_and_near_midpoints(spark, places):
    digits = F.pmod(
        F.xxhash64("id"), F.pow(F.lit(10), F.col("id") % 17 + 1).cast("long")
    )
    midpoint = F.concat(digits, F.lit(f".5e{-places}")).cast("double")
    variants = F.explode(
        F.array(
            midpoint,
            -midpoint,
            midpoint * (1 + 2**-52),
            midpoint * (1 - 2**-53),
            midpoint / 7,
        )
    )
    df = spark.range(50_000).select(variants.alias("x"))
    assert df.filter(
        numbers.round_half_up("x", places) != F.round("x", places)
    ).isEmpty()


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-(10**16), 10**16), min_size=100, max_size=100))
def test_sum_of_cents_matches_decimal_arithmetic(spark, thousandths):
    values = [n / 1000 for n in thousandths]
    expected = [
        int((Decimal(repr(x)) * 100).quantize(1, ROUND_HALF_UP)) for x in values
    ]
    assert apply(spark, numbers.sum_of_cents([F.col("x")])[0], values) == expected


def test_sum_of_cents_does_not_overflow(spark):
    exact, overflow = numbers.sum_of_cents([F.col("x"), F.col("x"), F.lit(0.005)])
    values = [None, 6e16, -(2.0**96), 1e30, -math.inf]
    assert apply(spark, exact, values)[:2] == [1, 12 * 10**18 + 1]
    assert apply(spark, exact.cast("double") + overflow, values) == pytest.approx(
        [1, 1.2e19, -200 * 2.0**96, 2e32, -math.inf]
    )


def test_is_zero_matches_negative_zero_in_parquet(spark, tmp_path):
    pq.write_table(
        pa.table({"x": [-5e-324, -0.0, 5e-324]}), tmp_path / "negative.parquet"
    )
    pq.write_table(pa.table({"x": [0.0, 1.0]}), tmp_path / "positive.parquet")
    assert collect_column(
        spark.read.parquet(str(tmp_path)).filter(numbers.is_zero("x")), "x"
    ) == [0.0, 0.0]


def test_nan_is_not_positive(spark):
    values = [math.nan, 0.0, 1e-300, None]
    assert apply(spark, numbers.is_positive("x"), values) == [False, False, True, None]


def test_hour_start_preserves_hour_in_dst_gap(spark):
    timestamps = [datetime(2016, 3, 13, 2, 30, 5, 7), None]
    hour_starts = apply(spark, clock.hour_start("x"), timestamps, "timestamp_ntz")
    assert hour_starts == [datetime(2016, 3, 13, 2), None]


def test_epoch_seconds_drops_fractional_seconds_before_and_after_1970(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(2016, 11, 6, 1, 30, 0, 999999),
    ]
    round_trip = clock.from_epoch_seconds(clock.epoch_seconds("x"))
    truncated = [ts.replace(microsecond=0) for ts in timestamps]
    assert apply(spark, round_trip, timestamps, "timestamp_ntz") == truncated


def test_within_month_handles_year_boundary(spark):
    year_end = datetime(2015, 12, 31, 23, 59, 59, 999999)
    timestamps = [datetime(2015, 12, 1), year_end, datetime(2016, 1, 1)]
    in_month = apply(
        spark, clock.within_month("x", 2015, 12), timestamps, "timestamp_ntz"
    )
    assert in_month == [True, True, False]


def test_duration_uses_wall_clock_times_truncated_to_seconds(spark):
    trips = [
        trip(at=datetime(2016, 1, 1, 0, 0, 0, 900000), seconds=0.2),
        trip(at=datetime(2016, 3, 13, 1, 50), seconds=4800),
    ]
    assert collect_rows(make_trips_df(spark, trips).select(duration_seconds())) == [
        (1,),
        (4800,),
    ]


def test_first_day_spans_steps_1_to_24(spark):
    transactions = make_transactions_df(
        spark, [make_transaction(step=step) for step in (0, 1, 24, 25)]
    )
    assert collect_rows(transactions.select(day_of_step(), hour_of_step())) == [
        (0, 23),
        (1, 0),
        (1, 23),
        (2, 0),
    ]
