"""Bounded edit distance as Spark column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareledger.llm.frames import let

# The diagonal band plus a carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30


def bigram_parity(text: Column) -> Column:
    """Compute a 64-bit parity sketch in which each character bigram flips one bit."""
    return F.aggregate(
        F.regexp_extract_all(text, F.lit("(?s)(?=(..))."), 1),
        F.lit(0).cast("long"),
        lambda acc, bigram: acc.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(bigram))
        ),
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the differing bits of two `bigram_parity` sketches. One edit flips at most four."""
    return F.bit_count(left.bitwiseXOR(right))


def common_affix_length(
    left: Column, right: Column, affix_fn: Callable[..., Column]
) -> Column:
    """Find the length of the common prefix (`F.left`) or suffix (`F.right`) by binary search."""

    def binary_search(max_length: Column) -> Column:
        def extend_match(matched: Column, exponent: Column) -> Column:
            length = F.least(
                matched + F.call_function("shiftleft", F.lit(1), exponent), max_length
            )
            return F.when(
                affix_fn(left, length) == affix_fn(right, length), length
            ).otherwise(matched)

        return F.aggregate(
            F.sequence(F.length(F.bin(max_length)) - 1, F.lit(0)),
            F.lit(0),
            extend_match,
        )

    return let(F.least(F.length(left), F.length(right)), binary_search)


def _strip_common_affixes(texts: Column) -> Column:
    """Strip the common prefix and suffix, which need no edits, from an array of two strings."""

    def strip_affix(
        pair: Column,
        affix_fn: Callable[..., Column],
        remainder_fn: Callable[..., Column],
    ) -> Column:
        return let(
            common_affix_length(pair[0], pair[1], affix_fn),
            lambda affix_length: F.transform(
                pair, lambda text: remainder_fn(text, F.length(text) - affix_length)
            ),
        )

    texts = let(texts, lambda pair: strip_affix(pair, F.left, F.right))
    return let(texts, lambda pair: strip_affix(pair, F.right, F.left))


def _banded_edit_distance(longer: Column, shorter: Column, max_edits: int) -> Column:
    """Compute the edit distance between two character arrays, exact up to `max_edits`.

    Uses Hyyrö's (2003) diagonal variant of Myers's bit-vector algorithm: each character of `shorter`
    updates one column of the distance matrix within the band, one bit per diagonal. `up` and `down`
    mark the cells whose vertical delta is +1 and -1 respectively.
    """
    band_width = 2 * max_edits + 1
    band_mask = F.lit(2**band_width - 1).cast("long")
    length_diff = F.size(longer) - F.size(shorter)

    def build_match_mask(char: Column, position: Column) -> Column:
        return sum(
            F.when(
                F.get(longer, position + (bit - max_edits)) == char, 2**bit
            ).otherwise(0)
            for bit in range(band_width)
        ).cast("long")

    def build_state(up: Column, down: Column, edits: Column) -> Column:
        return F.struct(up.alias("up"), down.alias("down"), edits.alias("edits"))

    def compute_next_column(state: Column, match_mask: Column) -> Column:
        up, down = state["up"], state["down"]

        def advance(diagonal_zero: Column) -> Column:
            horizontal_positive = down.bitwiseOR(
                diagonal_zero.bitwiseOR(up).bitwiseXOR(band_mask)
            )
            shifted = F.shiftright(diagonal_zero, 1)
            return build_state(
                diagonal_zero.bitwiseAND(up).bitwiseOR(
                    shifted.bitwiseOR(horizontal_positive).bitwiseXOR(band_mask)
                ),
                shifted.bitwiseAND(horizontal_positive),
                state["edits"] + 1 - F.getbit(diagonal_zero, length_diff + max_edits),
            )

        carry_bits = (match_mask.bitwiseAND(up) + up).bitwiseXOR(up)
        diagonal_zero_expr = (
            carry_bits.bitwiseOR(match_mask).bitwiseOR(down).bitwiseAND(band_mask)
        )
        return F.when(state["edits"] > max_edits, state).otherwise(
            let(diagonal_zero_expr, advance)
        )

    initial_state = build_state(
        band_mask - (2**max_edits - 1), F.lit(0).cast("long"), length_diff
    )
    return F.aggregate(
        F.transform(shorter, build_match_mask), initial_state, compute_next_column
    )["edits"]


def edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Compute the Levenshtein distance in code points, capped at `max_edits + 1`."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")

    def split_chars(text: Column) -> Column:
        return F.when(text != "", F.split(text, "")).otherwise(F.array())

    length_diff = F.length(left) - F.length(right)
    texts = F.when(length_diff >= 0, F.array(left, right)).otherwise(
        F.array(right, left)
    )
    stripped_chars = F.transform(_strip_common_affixes(texts), split_chars)
    distance = let(
        stripped_chars, lambda pair: _banded_edit_distance(pair[0], pair[1], max_edits)
    )
    distance_cap = F.lit(max_edits + 1)
    return F.when(F.abs(length_diff) > max_edits, distance_cap).when(
        length_diff.isNotNull(), F.least(distance, distance_cap)
    )
