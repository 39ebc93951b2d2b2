"""Row-level expressions for wallet transactions.

Label predicates accept both the raw 0/1 flags and the booleans in the cleaned log. A null flag, or
any other number, counts as neither set nor unset.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareledger.functions.clock import HOURS_PER_DAY
from fareledger.functions.columns import as_column, first_match, is_true, all_not_null
from fareledger.functions.numbers import is_zero

# Account name prefixes.
CUSTOMER_PREFIX = "C"
MERCHANT_PREFIX = "M"


def _flag_is(flag_col: str, value: int) -> Column:
    return F.col(flag_col).cast("int") == value


def is_fraud() -> Column:
    return _flag_is("isFraud", 1)


def is_legitimate() -> Column:
    return _flag_is("isFraud", 0)


def is_labelled() -> Column:
    return is_fraud() | is_legitimate()


def is_flagged() -> Column:
    """Check whether the upstream fraud detector blocked the transaction."""
    return _flag_is("isFlaggedFraud", 1)


def is_unflagged() -> Column:
    return _flag_is("isFlaggedFraud", 0)


def is_not_blocked() -> Column:
    """Return true unless the transaction is explicitly flagged. Never returns null."""
    return ~is_true(is_flagged())


def is_transfer() -> Column:
    return F.col("type") == "TRANSFER"


def is_cash_out() -> Column:
    return F.col("type") == "CASH_OUT"


def is_cash_in() -> Column:
    return F.col("type") == "CASH_IN"


def is_customer(account_name: Column | str) -> Column:
    return as_column(account_name).startswith(CUSTOMER_PREFIX)


def is_merchant(account_name: Column | str) -> Column:
    return as_column(account_name).startswith(MERCHANT_PREFIX)


def has_both_names() -> Column:
    return all_not_null("nameOrig", "nameDest")


def has_name_shorter_than(code_points: int) -> Column:
    return (F.length("nameOrig") < code_points) | (F.length("nameDest") < code_points)


def has_zero_amount() -> Column:
    return is_zero("amount")


def step_as_long() -> Column:
    """Cast `step` to bigint so that adding an hour offset cannot overflow."""
    return F.col("step").cast("long")


def day_of_step() -> Column:
    """Return the day number, where steps 1 to 24 are day 1."""
    return F.ceil(F.col("step") / HOURS_PER_DAY).cast("int")


def hour_of_step() -> Column:
    """Return the hour of the day, where step 1 is hour 0."""
    return F.pmod(step_as_long() - 1, F.lit(HOURS_PER_DAY))


def is_sender_balance_consistent(tolerance: float = 0.01) -> Column:
    """Check that the sender's balance decreased by the amount, regardless of transaction type.

    Returns null if any input is null. The subtraction uses doubles, so a discrepancy of exactly
    one cent may fall on either side of the tolerance.
    """
    balance_decrease = F.col("oldbalanceOrg") - F.col("newbalanceOrig")
    return F.abs(balance_decrease - F.col("amount")) < tolerance


def depletion() -> Column:
    """Return the ratio of the amount to the sender's opening balance, or 0 if that balance is 0."""
    return F.when(F.col("oldbalanceOrg") == 0, 0.0).otherwise(
        F.try_divide("amount", "oldbalanceOrg")
    )


def depletion_bands() -> dict[str, Column]:
    """Return the `depletion` band conditions in evaluation order. Exactly 1 has its own band."""
    ratio = depletion()
    return {
        "none": ratio <= 0,
        "under_half": ratio < 0.5,
        "most": ratio < 1,
        "all": ratio == 1,
        "over": ratio > 1,
    }


def depletion_band() -> Column:
    return first_match(depletion_bands(), otherwise="unknown")
