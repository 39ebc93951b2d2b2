"""Skew-tolerant joins between a large DataFrame and a lookup table with one row per key.

Join keys are null-safe: nulls match each other, as they do in `groupBy`. Every join keeps the
columns of the large side and may be "inner", "left", "left_semi" or "left_anti".
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from fareledger.functions.numbers import sum_or_zero
from fareledger.operators.skew import SALT, Salting
from fareledger.workspace import stage

MAX_BROADCAST_BYTES = 64 * 2**20
# Maximum number of 64-bit words in a Bloom filter table.
MAX_BLOOM_WORDS = 2**22

_KEYS_PER_BLOOM_WORD = 4
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _require_same_types(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> None:
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"both sides need the same types in {keys}, or their hashes differ"
        )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salting: Salting | None = None,
) -> DataFrame:
    """Join with a lookup of any size, salting the hot keys of `rows` to spread them across tasks.

    Hot keys are detected first unless `salting` is provided.
    """
    _require_same_types(rows, lookup, keys)
    salting = salting or Salting.measure(rows, keys)
    rows = salting.scatter(rows)
    lookup = salting.replicate(lookup)
    return null_safe_join(rows, lookup, salting.salted_keys, how).drop(SALT)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Conservatively estimate the size of a row in a broadcast hash table, in bytes."""
    size = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            raise TypeError(
                f"cannot measure the nested column {field.name}; use salted_join"
            )
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
    return size


@dataclass(frozen=True)
class Lookup:
    """A materialised table of known size, using a broadcast join if small and a salted join if not."""

    table: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Eagerly materialise `table` and measure its size."""
        return cls.measure(stage(table, "lookup"))

    @classmethod
    def measure(cls, table: DataFrame) -> "Lookup":
        """Measure the size of a table that is already materialised or cached."""
        return cls(
            table,
            *table.agg(
                F.count("*"), sum_or_zero(_estimate_row_bytes(table.schema))
            ).first(),
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= MAX_BROADCAST_BYTES

    def with_names(self, *columns: str) -> "Lookup":
        """Return this lookup with its columns renamed."""
        return Lookup(self.table.toDF(*columns), self.n_rows, self.n_bytes)

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        salting: Salting | None = None,
    ) -> DataFrame:
        if self.fits_broadcast:
            return null_safe_join(rows, F.broadcast(self.table), keys, how)
        return salted_join(rows, self.table, keys, how, salting)

    def narrow(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter `rows` to the keys in the table without shuffling them.

        A table too large to broadcast is replaced by a Bloom filter of bounded size, so the result
        may include false positives.
        """
        if self.fits_broadcast:
            return self.join(rows, keys, "left_semi")
        return self._bloom_join(rows, keys, "left_semi")

    def flag(self, rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        """Add a boolean column `name` that is true for the rows that `narrow` would keep."""
        if self.fits_broadcast:
            flags = self.table.select(*keys, F.lit(True).alias(name))
            return null_safe_join(rows, F.broadcast(flags), keys, "left").fillna(
                {name: False}
            )
        joined = self._bloom_join(rows, keys, "left")
        return joined.withColumn(name, F.col("_word").isNotNull()).drop(
            "_word", "_bits"
        )

    def matched(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the exact semi join with the table, shuffling only the rows that pass `narrow`."""
        candidates = self.narrow(rows, keys)
        return (
            candidates
            if self.fits_broadcast
            else self.join(candidates, keys, "left_semi")
        )

    def unmatched(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the exact anti join with the table, shuffling only the rows that pass `narrow`."""
        if self.fits_broadcast:
            return self.join(rows, keys, "left_anti")
        false_positives = self.join(self.narrow(rows, keys), keys, "left_anti")
        return self._bloom_join(rows, keys, "left_anti").union(false_positives)

    def _bloom_join(self, rows: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        """Join with a Bloom filter of the keys. A row that passes matches exactly one `_word`."""
        _require_same_types(rows, self.table, keys)
        key_hash = F.xxhash64(*keys)
        word_index = F.pmod(
            key_hash,
            F.lit(min(self.n_rows // _KEYS_PER_BLOOM_WORD + 1, MAX_BLOOM_WORDS)),
        )
        one = F.lit(1).cast("long")
        bit_positions = (
            F.shiftright(key_hash, shift).cast("int") for shift in (40, 48, 56)
        )
        mask = reduce(
            Column.bitwiseOR,
            (F.call_function("shiftleft", one, pos) for pos in bit_positions),
        )
        bloom = self.table.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        might_contain = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(F.broadcast(bloom), might_contain, how)
