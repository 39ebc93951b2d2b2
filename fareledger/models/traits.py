"""Integer-encoded categorical features for transactions.

Every feature has a fixed cardinality and a code for "unknown". Grouping by the features therefore
gives a count table of bounded size regardless of the input size, and the models train on that table.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareledger.functions.clock import HOURS_PER_DAY
from fareledger.functions.columns import first_match
from fareledger.functions.numbers import is_positive
from fareledger.functions.wallet import depletion_bands, hour_of_step, is_merchant
from fareledger.schemas import TRANSACTION_TYPES

# The first 23 days are used for training; later steps are held out for evaluation.
LAST_TRAINING_STEP = 552

_MAX_LOG2_AMOUNT = 32


@dataclass(frozen=True)
class Trait:
    """A categorical feature with a non-null integer `code` in the range [0, `size`)."""

    code: Column
    size: int

    @classmethod
    def of(cls, conditions: Iterable[Column]) -> "Trait":
        """Encode the index of the first true condition, or the number of conditions if none match."""
        conditions_by_code = dict(enumerate(conditions))
        return cls(
            first_match(conditions_by_code, otherwise=len(conditions_by_code)),
            len(conditions_by_code) + 1,
        )

    def within(self, outer: "Trait") -> "Trait":
        """Return the feature cross with `outer`. Codes for the same `outer` value are contiguous."""
        return Trait(outer.code * self.size + self.code, outer.size * self.size)


def kind() -> Trait:
    """Encode the transaction type, normalising variants such as "cash-out " to CASH_OUT."""
    exact = Trait.of(F.col("type") == name for name in TRANSACTION_TYPES)
    normalised_type = F.replace(F.upper(F.trim("type")), F.lit("-"), F.lit("_"))
    lenient = Trait.of(normalised_type == name for name in TRANSACTION_TYPES)
    code = F.when(F.col("type").isin(*TRANSACTION_TYPES), exact.code).otherwise(
        lenient.code
    )
    return Trait(code, exact.size)


def hour() -> Trait:
    return Trait(
        F.coalesce(hour_of_step().cast("int"), F.lit(HOURS_PER_DAY)), HOURS_PER_DAY + 1
    )


def amount_log2_bucket() -> Trait:
    """Bucket the amount on a log2 scale, using code 0 for all amounts that are not positive."""
    bucket = F.least(F.ceil(F.log2(F.col("amount") + 1)), F.lit(_MAX_LOG2_AMOUNT))
    code = F.when(is_positive("amount"), bucket.cast("int")).otherwise(0)
    return Trait(code, _MAX_LOG2_AMOUNT + 1)


def depletion() -> Trait:
    return Trait.of(depletion_bands().values())


def recipient() -> Trait:
    """Encode the recipient as a merchant or by opening balance: zero, below the amount, or higher."""
    balance = F.col("oldbalanceDest")
    return Trait.of(
        [is_merchant("nameDest"), balance == 0, balance < F.col("amount"), balance > 0]
    )


def recipient_change() -> Trait:
    """Encode whether the recipient's balance increased, stayed the same or decreased.

    This is only available after the transaction is executed.
    """
    old_balance = F.col("oldbalanceDest")
    new_balance = F.col("newbalanceDest")
    return Trait.of(
        [
            new_balance > old_balance,
            new_balance == old_balance,
            new_balance < old_balance,
        ]
    )
