"""Detection and salting of hot keys, which have too many rows for one task."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareledger.functions.columns import array_literal, named
from fareledger.session import shuffle_partitions

# A skewed hash slot is split into parts, one per salt value. This many parts fill an average
# shuffle partition, so they scale with the cluster. The target size is at least `MIN_PART_ROWS`.
PARTS_PER_PARTITION = 2
MIN_PART_ROWS = 500
# Rows are counted per hash slot, so the number of counts is bounded regardless of key cardinality.
SLOTS_PER_PART = 8
MIN_SLOTS = 1024

SALT = "_salt"


def _hash_bucket(keys: Sequence[str], n_slots: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_slots)).cast("int")


@dataclass(frozen=True)
class Salting:
    """A salting plan that specifies the number of salt values (parts) for each hot key.

    `scatter` salts the rows of a large table, and `replicate` copies the rows of another once per
    salt value. Other keys have a single salt value, so replication adds at most about one row in
    `SLOTS_PER_PART`. Both are no-ops when there are no hot keys.
    """

    keys: tuple[str, ...]
    parts_by_slot: dict[int, int] = field(default_factory=dict)
    n_slots: int = MIN_SLOTS

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> "Salting":
        """Detect hot keys in one pass over the key columns, collecting one count per hash slot."""
        target_parts = PARTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
        n_slots = max(MIN_SLOTS, SLOTS_PER_PART * target_parts)
        counts = dict(rows.groupBy(_hash_bucket(keys, n_slots)).count().collect())
        rows_per_part = max(MIN_PART_ROWS, sum(counts.values()) / target_parts)
        parts_by_slot = {
            slot: math.ceil(n / rows_per_part)
            for slot, n in counts.items()
            if n > rows_per_part
        }
        return cls(tuple(keys), parts_by_slot, n_slots)

    @property
    def salted_keys(self) -> list[str]:
        """The key columns, plus the salt column if there are hot keys."""
        return [*self.keys, SALT] if self.parts_by_slot else list(self.keys)

    def _parts(self) -> Column:
        """Look up the row's salt count by array index, because Spark map lookups are linear."""
        salt_counts = array_literal(
            self.parts_by_slot.get(slot, 1) for slot in range(self.n_slots)
        )
        return F.get(salt_counts, _hash_bucket(self.keys, self.n_slots))

    def is_hot(self) -> Column:
        """Return a predicate matching hot keys and the few keys that share their hash slots."""
        return self._parts() > 1 if self.parts_by_slot else F.lit(False)

    def scatter(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Salt each row by hashing the `by` columns (all columns by default)."""
        if not self.parts_by_slot:
            return rows
        # The partition ID spreads exact duplicates. Unlike a random salt, it is stable on retry.
        row_hash = (
            F.hash(*map(named, by or rows.columns)).cast("long")
            + F.spark_partition_id()
        )
        return rows.withColumn(SALT, F.pmod(row_hash, self._parts()).cast("int"))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self.parts_by_slot:
            return rows
        return rows.withColumn(SALT, F.explode(F.sequence(F.lit(0), self._parts() - 1)))


def running_sum(
    rows: DataFrame, keys: Sequence[str], period: str, value: str, name: str
) -> DataFrame:
    """Add a column `name` with the sum of `value` per key, up to and including the row's `period`.

    Null periods sort first. The rows are shuffled once, as for a plain window, but hot keys are
    salted. Each salted partition gets a copy of the key's per-period totals and sums those instead
    of its own rows.
    """
    salting = Salting.measure(rows, keys)
    is_hot = salting.is_hot()
    hot_totals = (
        rows.filter(is_hot).groupBy(*keys, period).agg(F.sum(value).alias(name))
    )
    detail_rows = rows.withColumns(
        {name: F.when(~is_hot, F.col(value)), "_is_row": F.lit(True)}
    )
    running_window = Window.partitionBy(*salting.salted_keys).orderBy(
        F.asc_nulls_first(period)
    )
    return (
        salting.scatter(detail_rows, by=[period, value])
        .unionByName(salting.replicate(hot_totals), allowMissingColumns=True)
        .withColumn(name, F.sum(name).over(running_window))
        .filter("_is_row")
        .drop("_is_row", SALT)
    )


def apply_per_key(
    rows: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` with fewer shuffles. Its aggregations and windows must be per key.

    Non-skewed keys are repartitioned once and need no further shuffle. Hot keys still shuffle at
    every step, which partially aggregates their rows first and spreads them across tasks.
    """
    is_hot = Salting.measure(rows, keys).is_hot()
    return transform(rows.filter(~is_hot).repartition(*keys)).union(
        transform(rows.filter(is_hot))
    )
