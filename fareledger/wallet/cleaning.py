"""Transaction log cleaning. No rows are dropped, and nulls are preserved."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareledger.functions.columns import (
    all_of,
    any_of,
    with_optimizer_barrier,
    is_true,
    all_not_null,
)
from fareledger.functions.numbers import round_half_up
from fareledger.functions.wallet import CUSTOMER_PREFIX, MERCHANT_PREFIX
from fareledger.schemas import (
    ACCOUNT_NAME_COLUMNS,
    TRANSACTION_TYPES,
    WALLET_FLAG_COLUMNS,
    WALLET_MONEY_COLUMNS,
)

# The log covers 31 days of hourly steps.
LAST_STEP = 744


def flags_to_boolean(log: DataFrame) -> DataFrame:
    """Cast both fraud flags to boolean: false for 0, true for any other number."""
    return log.withColumns(
        {flag: F.col(flag).cast("boolean") for flag in WALLET_FLAG_COLUMNS}
    )


def round_money(log: DataFrame, scale: int = 2) -> DataFrame:
    """Round the amount and the four balances half away from zero, keeping them as doubles."""
    return log.withColumns(
        {name: round_half_up(name, scale) for name in WALLET_MONEY_COLUMNS}
    )


def clean_transactions(log: DataFrame) -> DataFrame:
    """Cast the fraud flags to boolean and round monetary columns to whole cents."""
    return log.transform(flags_to_boolean).transform(round_money)


def validated(log: DataFrame) -> DataFrame:
    """Normalize transaction types and account names, and add `repaired` and `reject_reason`.

    Trims surrounding spaces, uppercases ASCII letters and replaces hyphens in `type` with
    underscores. `reject_reason` names the first validation rule that the normalized row fails, or
    is null if all rules pass. A rule that evaluates to null counts as a failure.
    """
    lower = string.ascii_lowercase
    upper = string.ascii_uppercase
    normalized = {
        name: F.translate(F.trim(name), lower, upper) for name in ACCOUNT_NAME_COLUMNS
    }
    normalized["type"] = F.translate(F.trim("type"), f"{lower}-", f"{upper}_")
    is_repaired = any_of(
        ~expr.eqNullSafe(F.col(name)) for name, expr in normalized.items()
    )
    rules = {
        "step": F.col("step").between(1, LAST_STEP),
        "type": F.col("type").isin(*TRANSACTION_TYPES),
        "amount": all_not_null("amount"),
        "nameOrig": F.col("nameOrig").rlike(rf"\A{CUSTOMER_PREFIX}[0-9]+\z"),
        "nameDest": F.col("nameDest").rlike(
            rf"\A[{CUSTOMER_PREFIX}{MERCHANT_PREFIX}][0-9]+\z"
        ),
        "flags": all_of(F.col(flag).isin(0, 1) for flag in WALLET_FLAG_COLUMNS),
    }
    reason = F.coalesce(*(F.when(~is_true(rule), name) for name, rule in rules.items()))
    return log.withColumns(normalized | {"repaired": is_repaired}).withColumn(
        "reject_reason", with_optimizer_barrier(reason)
    )
