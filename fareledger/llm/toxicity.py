"""Score documents for toxicity based on the clauses that match `toxic_grammar`.

Labels are used to learn the corpus's insult words and stems, in any language, and to calibrate a
document's clause evidence into a probability. Scores depend only on the text.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareledger.llm import toxic_grammar
from fareledger.llm.frames import (
    bounded_sample,
    pack_rows,
    stored,
    text_or_empty,
    unpack_rows,
)
from fareledger.llm.tokens import tokenize_alphanumeric, slice_batches
from fareledger.llm.toxic_grammar import CLASSES, CLAUSE_ENDS, CUES
from fareledger.llm.transducers import Cascade
from fareledger.operators.joins import Lookup

# A lexicon entry is a whole word, or a stem of one of these lengths followed by a `*` wildcard.
STEM_LENGTHS = range(3, 9)

# An entry is learned only if at least this fraction of its occurrences is in toxic documents, and
# at least `_MIN_VOTES` of them rank it among their `_VOTES_PER_DOCUMENT` most discriminative words.
_MIN_TOXIC_SHARE = 2 / 3
_MIN_VOTES = 2
_VOTES_PER_DOCUMENT = 3

_COUNTING_BATCH_BYTES = 2**22


def _match_lexicon_entries(words: pa.Array, entries: Sequence[str]) -> np.ndarray:
    """Return the index of each word's first matching entry, or `len(entries)` if none matches."""
    first_match = np.full(len(words), len(entries))
    for length in {
        len(entry) - 1 if entry.endswith("*") else None for entry in entries
    }:
        indices = [
            i for i, entry in enumerate(entries) if entry.find("*") == (length or -1)
        ]
        keys = pc.utf8_slice_codeunits(words, 0, length) if length else words
        matches = pc.index_in(
            keys, pa.array([entries[i].rstrip("*") for i in indices], keys.type)
        )
        first_match = np.minimum(
            first_match,
            np.array([*indices, len(entries)])[matches.fill_null(-1).to_numpy()],
        )
    return first_match


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier with an `insults` lexicon; log-odds are `intercept + slope * log1p(evidence)`."""

    insults: Sequence[str] = tuple(toxic_grammar.COMMON_INSULTS)
    intercept: float = -3.0
    slope: float = 5.0
    grammar: Cascade = field(default_factory=toxic_grammar.clause_grammar, repr=False)

    def _classes(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's class index in `CLASSES`, or -1 for a clause delimiter."""
        cues = {
            word: CLASSES.index(name)
            for name, words in CUES.items()
            for word in words.split()
        }
        cues |= dict.fromkeys(CLAUSE_ENDS, -1)
        classes = [*cues.values(), *[CLASSES.index("insult")] * len(self.insults), 0]
        return np.array(classes, np.int8)[
            _match_lexicon_entries(vocabulary, [*cues, *self.insults])
        ]

    def weigh(self, texts: pa.Array) -> np.ndarray:
        """Compute each text's evidence. Only clauses with an insult or a violent verb can match."""
        tokens = tokenize_alphanumeric(
            texts, marks=CLAUSE_ENDS + CUES["pause"] + CUES["quote"]
        )
        words = tokens.strings().dictionary_encode()
        classes = self._classes(words.dictionary)[words.indices.to_numpy()]
        boundaries = np.union1d(np.flatnonzero(classes < 0), tokens.bounds)
        is_trigger = np.isin(
            classes, [CLASSES.index("insult"), CLASSES.index("violence")]
        )
        evidence = np.zeros(len(texts))
        for clause in np.unique(
            np.searchsorted(boundaries, np.flatnonzero(is_trigger), "right")
        ):
            start, end = boundaries[clause - 1], boundaries[clause]
            symbols = (CLASSES[i] for i in classes[start:end].tolist() if i >= 0)
            text_idx = np.searchsorted(tokens.bounds, start, "right") - 1
            evidence[text_idx] += self.grammar.weight(symbols)
        return evidence

    def evidence(self, text: Column | str) -> Column:
        """Return a column with the total weight of the text's matched clauses."""

        @F.arrow_udf("double")
        def clause_evidence(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate([[], *(self.weigh(batch["text"]) for batch in batches)])
            )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the score.
        return clause_evidence.asNondeterministic()(text_or_empty(text))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (0 to 1), `predicted` and `evidence` columns to `docs`, based on `text`.

        `predicted` is 1 when the score is at least 0.5. Null or empty text has no evidence and gets
        the lowest score. Rows are scored independently.
        """
        rows = pack_rows(docs, evidence=self.evidence("text"))
        score = 1 / (1 + F.exp(-self.intercept - self.slope * F.log1p("evidence")))
        return unpack_rows(
            rows,
            score=score,
            predicted=(score >= 0.5).cast("int"),
            evidence=F.col("evidence"),
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Drop the rows of `docs` predicted to be toxic, leaving the others unchanged."""
        scored = self.score(pack_rows(docs, text=F.col("text")))
        return unpack_rows(scored.filter(F.col("predicted") == 0))


def is_held_out(doc_id: Column | str = "doc_id", folds: int = 5) -> Column:
    """Return whether an id is in the deterministic evaluation holdout (one fifth by default)."""
    return (F.crc32(F.concat(doc_id).cast("binary")) % folds).eqNullSafe(0)


def _compute_term_frequencies(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and sparse term frequencies: text indices, word indices and counts."""
    tokens = tokenize_alphanumeric(texts)
    words = tokens.strings().dictionary_encode()
    vocab_size = max(1, len(words.dictionary))
    pairs, counts = np.unique(
        tokens.owners() * vocab_size + words.indices.to_numpy(), return_counts=True
    )
    return words.dictionary.cast(pa.string()), *np.divmod(pairs, vocab_size), counts


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each word's occurrences overall and in toxic texts, capped at two per text."""
    for batch in slice_batches(batches, n_bytes=_COUNTING_BATCH_BYTES):
        vocabulary, text_idx, word_idx, counts = _compute_term_frequencies(
            batch["text"]
        )
        uses = np.minimum(counts, 2)
        toxic_uses = uses * batch["toxic"].to_numpy()[text_idx]
        totals = [
            np.bincount(word_idx, n, len(vocabulary)).astype(np.int64)
            for n in (uses, toxic_uses)
        ]
        yield pa.record_batch([vocabulary, *totals], ["word", "uses", "toxic_uses"])


def _explode_word_entries() -> Column:
    """Explode `word` into one row per matching `entry`: the word itself and each of its stems."""
    stems = [
        F.when(
            F.length("word") >= length,
            F.concat(F.substring("word", 1, length), F.lit("*")),
        )
        for length in STEM_LENGTHS
    ]
    return F.explode(F.array_compact(F.array("word", *stems))).alias("entry")


def _find_discriminative_entries(texts: DataFrame) -> DataFrame | None:
    """Return each `entry` significantly associated with toxicity, with its log-likelihood `ratio`.

    Returns None if either the toxic or the non-toxic texts contain no words.
    """
    totals = [F.sum(name).alias(name) for name in ("uses", "toxic_uses")]
    partial_counts = texts.mapInArrow(
        _count_words, "word string, uses long, toxic_uses long"
    )
    word_counts = stored(partial_counts.groupBy("word").agg(*totals), "words")
    n_words, uses, toxic_uses = word_counts.agg(F.count("*"), *totals).first()
    if not toxic_uses or toxic_uses == uses:
        return None

    base_rate = toxic_uses / uses
    rate = F.col("toxic_uses") / F.col("uses")
    log_likelihood_ratio = F.col("uses") * (
        rate * F.log(rate / base_rate)
        + F.zeroifnull((1 - rate) * F.log((1 - rate) / (1 - base_rate)))
    )
    return (
        word_counts.select(_explode_word_entries(), "uses", "toxic_uses")
        .groupBy("entry")
        .agg(*totals)
        .filter(
            (rate >= max(_MIN_TOXIC_SHARE, base_rate))
            & (log_likelihood_ratio >= math.log(n_words))
        )
        .select("entry", log_likelihood_ratio.alias("ratio"))
    )


def _emit_distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit a (`digest`, `word`) row for each distinct word in each text."""
    for batch in slice_batches(batches):
        vocabulary, text_idx, word_idx, _ = _compute_term_frequencies(batch["text"])
        yield pa.record_batch(
            {
                "digest": batch["digest"].take(text_idx),
                "word": vocabulary.take(word_idx),
            }
        )


def _learn_insults(sample: DataFrame) -> list[str]:
    """Select discriminative entries by votes from toxic texts, to exclude mere co-occurrences.

    Each word is represented by its most discriminative matching entry. There is no cap on the
    number of candidates in the vote, and only the selected entries are collected to the driver.
    """
    texts = stored(sample.distinct(), "texts")
    candidates = _find_discriminative_entries(texts)
    if candidates is None:
        return []
    entries = (
        texts.filter(F.col("toxic") == 1)
        .select(F.xxhash64("text").alias("digest"), "text")
        .mapInArrow(_emit_distinct_words, "digest long, word string")
        .select("digest", "word", _explode_word_entries())
    )
    rank = F.struct(
        -F.col("ratio"), F.col("entry").endswith("*"), -F.length("entry"), "entry"
    )
    votes = (
        Lookup.measure(stored(candidates, "telling"))
        .join(entries, ["entry"])
        .groupBy("digest", "word")
        .agg(F.min(rank).alias("rank"))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("digest").orderBy("rank"))
        )
        .filter(F.col("place") <= _VOTES_PER_DOCUMENT)
        .select("digest", "rank")
        .distinct()
    )
    selected = votes.groupBy("rank").count().filter(F.col("count") >= _MIN_VOTES)
    return [rank["entry"] for rank, _ in sorted(selected.collect())]


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit a logistic regression on binned evidence, L2-regularized toward the current weights."""
    binned = sample.select(
        F.round(F.log1p(model.evidence("text")), 2).alias("level"), "toxic"
    )
    counts = binned.groupBy("level").agg(F.count("*"), F.sum("toxic"))
    level, n, n_toxic = np.array(sorted(counts.collect()), float).reshape(-1, 3).T
    features = np.stack([np.ones_like(level), level], axis=1)
    prior = np.array([model.intercept, model.slope])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            n @ np.logaddexp(0, logits)
            - n_toxic @ logits
            + ((weights - prior) ** 2).sum() / 2
        )

    weights, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-8:
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (n * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (n * probs - n_toxic) + weights - prior
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return replace(model, intercept=float(weights[0]), slope=float(weights[1]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    known_insults: Sequence[str] = tuple(toxic_grammar.COMMON_INSULTS),
) -> ToxicityModel:
    """Learn insults and calibrate scores from `docs` (`doc_id`, `text`) and `labels` (`toxic`).

    Trains on at most `max_labelled` documents, chosen by lowest id hash. Null ids and labels are
    dropped. An id with several labels is toxic if any label is toxic, and an id with several texts
    uses the smallest. With no labels, the model has the `known_insults` and default calibration.

    Identical texts with the same label are deduplicated when learning insults, so duplicates cannot
    make ordinary words look discriminative. Calibration uses the full sample, including duplicates.
    """
    labels = (
        labels.select(
            "doc_id", F.col("toxic").cast("boolean").cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = bounded_sample(stored(labels, "labels"), "doc_id", max_labelled)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = labelled.groupBy("doc_id", "toxic").agg(
        text_or_empty(F.min("text")).alias("text")
    )
    sample = stored(sample.drop("doc_id"), "labelled")
    insults = tuple(dict.fromkeys([*known_insults, *_learn_insults(sample)]))
    return _calibrate_model(ToxicityModel(insults), sample)
