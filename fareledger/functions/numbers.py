"""Arithmetic that safely handles nulls, zero denominators and extreme values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareledger.functions.columns import as_column

# Below this limit, a unit count plus 0.5 has at most 15 digits, which is within double precision.
_EXACT_UNITS_LIMIT = 1e14
_DECIMAL_LIMIT = 1e30


def is_positive(value: Column | str) -> Column:
    """Check `value > 0`. NaN is excluded explicitly because Spark orders it above every number."""
    value = as_column(value)
    return (value > 0) & ~F.isnan(value)


def is_zero(value: Column | str) -> Column:
    """Match 0.0 and -0.0. With a `= 0` filter, Parquet skips row groups whose only zero is -0.0."""
    return as_column(value).between(-0.0, 0.0)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over a group's rows that match `condition`, returning 0 if there are none."""
    return sum_or_zero(F.when(condition, as_column(value)))


def percentage(
    numerator: Column | str, denominator: Column | str, scale: int = 2
) -> Column:
    """Return 100 * numerator / denominator, rounded, or null if the denominator is 0."""
    return F.round(F.try_divide(as_column(numerator) * 100.0, denominator), scale)


def round_aggregate(value: Column, scale: int = 2) -> Column:
    """Round a sum or mean, first removing floating-point noise caused by summation order."""
    return F.round(F.round(value, scale + 7), scale)


def _round_to_units(value: Column, scale_factor: int) -> Column:
    """Round value * scale_factor to an integer-valued double by comparing against the midpoint."""
    magnitude = F.abs(value)
    floored = F.floor(magnitude * scale_factor).cast("double")
    return F.signum(value) * (
        floored + (magnitude >= (floored + 0.5) / scale_factor).cast("int")
    )


def round_half_up(value: Column | str, scale: int = 2) -> Column:
    """Round half away from zero using the shortest decimal representation, so 1.005 becomes 1.01.

    Matches Spark's `round`, which formats and re-parses every value and so costs several times as
    much as the underlying scan. Use this function per row, and Spark's `round` on aggregates.
    """
    value = as_column(value)
    if not 0 <= scale <= 9:
        return F.round(value, scale)
    scale_factor = 10**scale
    rounded = (
        _round_to_units(value, scale_factor) / scale_factor + 0.0
    )  # Normalize -0.0 to 0.0.
    is_exact = F.abs(value) < _EXACT_UNITS_LIMIT / scale_factor
    return F.when(is_exact, rounded).otherwise(F.round(value, scale))


def _to_cents(value: Column) -> Column:
    """Convert to whole cents as a decimal, rounding like `round_half_up`.

    Returns null for magnitudes of `_DECIMAL_LIMIT` or more.
    """
    decimal_cents = value.try_cast("decimal(32,2)") * 100
    return F.when(
        F.abs(value) < _EXACT_UNITS_LIMIT / 100,
        _round_to_units(value, 100).try_cast("long"),
    ).otherwise(decimal_cents.cast("decimal(32,0)"))


def sum_of_cents(amounts: Sequence[Column]) -> tuple[Column, Column]:
    """Sum a row's amounts after rounding each to whole cents, treating nulls as 0.

    Returns an exact decimal sum and an overflow sum. The overflow is a double holding the cents of
    amounts too large for a decimal, and is 0 for any realistic amount.
    """
    exact_cents = sum(F.coalesce(_to_cents(amount), F.lit(0)) for amount in amounts)
    overflow = sum(
        F.when(F.abs(amount) >= _DECIMAL_LIMIT, amount).otherwise(0.0)
        for amount in amounts
    )
    return exact_cents, overflow * 100
