"""Mix sources to target weights using hash thresholds computed from histograms.

Each document has a deterministic sampling hash, `draw`. A source's target is met with a number of
full epochs plus the documents whose hash is below a threshold. To find the threshold, word counts
are summed by source and hash bucket, and only the bucket containing the target is refined.
Documents are never sorted, and the mix for a smaller budget is a subset of that for any larger one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareledger.functions.columns import array_literal
from fareledger.llm.frames import pack_rows, stored, unpack_rows
from fareledger.operators.joins import Lookup, null_safe_join
from fareledger.operators.ranks import running_totals

_DRAW_BITS = 60
BUCKET_BITS = 12

_QUOTA = ["source", "budget"]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def _sampling_hash(seed: int) -> Column:
    hashed = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    return F.shiftrightunsigned(hashed, 64 - _DRAW_BITS)


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` the next `weight` in `cycle`, in code point order with nulls last."""
    sort_key = F.struct(F.col("source").isNull().alias("last"), "source")
    sources = (
        docs.select("source").distinct().withColumns({"order": sort_key, "n": F.lit(1)})
    )
    numbered = running_totals(stored(sources, "sources"), [], "order", ["n"])
    index = ((F.col("n_so_far") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.get(array_literal(map(float, cycle)), index).alias("weight")
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_epochs: float
) -> float:
    """Solve for the words per unit of weight at which the capped targets sum to the budget."""
    cap = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    prev_n_capped = None
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _find_boundary_buckets(sizes: DataFrame, searches: Lookup, bits: int) -> DataFrame:
    """Narrow each search to one bucket of the hashes where `draw >> bits` equals its `prefix`.

    Returns the bucket where the cumulative word count first exceeds `wanted`, with its `size`, its
    minimum and maximum hash (`first`, `last`), and the words still needed from it (`wanted`).
    """
    bucket = F.shiftright("draw", max(0, bits - BUCKET_BITS))
    cumulative_size = F.sum("size").over(Window.partitionBy(*_QUOTA).orderBy("prefix"))
    return (
        searches.join(sizes, ["source"])
        .filter(F.shiftright("draw", bits) == F.col("prefix"))
        .groupBy(*_QUOTA, "wanted", bucket.alias("prefix"))
        .agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("first"),
            F.max("draw").alias("last"),
        )
        .withColumn("wanted", F.col("wanted") - (cumulative_size - F.col("size")))
        .filter((F.col("wanted") >= 0) & (F.col("wanted") < F.col("size")))
    )


def _with_thresholds(quotas: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add the hash `threshold` that samples the word count closest to each quota's `wanted`."""
    sizes = sizes.filter(F.col("size") > 0).select("source", "size", "draw")
    searches = quotas.filter(F.col("wanted") > 0).withColumn("prefix", F.lit(0))
    resolved = [
        quotas.filter(F.col("wanted") == 0).select(*_QUOTA, F.lit(0).alias("threshold"))
    ]
    has_single_hash = F.col("first") == F.col("last")
    threshold = F.col("first") + (2 * F.col("wanted") >= F.col("size")).cast("long")
    bits = _DRAW_BITS
    while not searches.isEmpty():
        lookup = Lookup.of(searches.select(*_QUOTA, "prefix", "wanted"))
        boundaries = stored(_find_boundary_buckets(sizes, lookup, bits), "boundaries")
        resolved.append(boundaries.filter(has_single_hash).select(*_QUOTA, threshold))
        searches = boundaries.filter(~has_single_hash)
        bits = max(0, bits - BUCKET_BITS)
    return null_safe_join(quotas, reduce(DataFrame.union, resolved), _QUOTA).drop(
        "wanted"
    )


def _copies() -> Column:
    return F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan holding the document `sizes` and the `quotas` per source and budget."""

    sizes: DataFrame
    quotas: Lookup
    seed: int

    def ledger(self) -> DataFrame:
        """Return the number of `copies` and their total words (`taken`) per row and `budget`."""
        return self.quotas.join(self.sizes, ["source"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (_copies() * F.col("size")).alias("taken"),
            _copies().alias("copies"),
            *_QUOTA,
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Build the mixed corpus: one row per copy, with its 1-based `epoch` and its `budget`."""
        rows = pack_rows(docs, source=F.col("source"), draw=_sampling_hash(self.seed))
        sampled = self.quotas.join(rows, ["source"]).filter(_copies() > 0)
        return unpack_rows(
            sampled.withColumn("epoch", F.explode(F.sequence(F.lit(1), _copies()))),
            epoch=F.col("epoch"),
            budget=F.col("budget"),
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate each budget, a multiple of the corpus word count, across sources by weight.

    `docs` has `doc_id`, `source` and `text`; `weights` has `source` and `weight`. Each target is
    capped at `max_epochs` times the source size, and the excess is redistributed by weight.
    Documents are sampled whole, so a source can miss its target by at most half a document.

    A null source is treated like any other, and null text has zero words. Sources with no positive
    weight or no words get no allocation; multiple weights for a source are summed. Duplicate rows
    all count and are sampled together. Rows with a null id are sampled by a hash of their text.
    """
    if (
        max_epochs < 1
        or not budgets
        or not all(0 <= budget < math.inf for budget in budgets)
    ):
        raise ValueError(
            "max_epochs must be 1 or more, and budgets finite and not negative"
        )
    size = word_count("text").alias("size")
    sampling_hash = _sampling_hash(seed).alias("draw")
    sizes = stored(docs.select("doc_id", "source", size, sampling_hash), "sizes")
    weights = (
        weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = null_safe_join(sources, weights, ["source"], "left").fillna(
        {"weight": 0.0}
    )
    sources = stored(sources, "sources")

    budgets = sorted({float(budget) for budget in budgets})
    words_per_weight = [
        _solve_words_per_weight(sources, budget, max_epochs) for budget in budgets
    ]
    budget_rows = F.inline(
        F.arrays_zip(array_literal(budgets), array_literal(words_per_weight))
    )
    target = F.least(
        F.col("weight") * F.col("level"), F.col("source_size") * max_epochs
    )
    target_words = F.round(target).cast("long")
    words_per_epoch = F.greatest("source_size", F.lit(1))
    quotas = sources.select("*", budget_rows.alias("budget", "level")).select(
        *_QUOTA,
        "source_size",
        target.alias("target"),
        F.call_function("div", target_words, words_per_epoch).alias("epochs"),
        (target_words % words_per_epoch).alias("wanted"),
    )
    return MixPlan(sizes, Lookup.of(_with_thresholds(quotas, sizes)), seed)
