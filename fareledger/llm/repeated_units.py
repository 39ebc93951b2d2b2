"""Hash-based deduplication of lines, paragraphs and long passages.

Units are normalised, hashed and grouped by digest across the corpus, and all but the earliest
occurrence of each are removed. Only digests and offsets are grouped, never text.

A passage pasted into the middle of a line changes that line's digest. To detect it, every sliding
window of `passage_words` words is also treated as a unit. Few windows need to be hashed: each has
an *anchor*, the minimum hash of its n-grams of half the window size, which adjacent windows usually
share (winnowing; Schleimer, Wilkerson and Aiken, 2003). A window can only repeat if its anchor
does. If an anchor always occurs in the same enclosing units (its context, the `setting` column),
those units are already removed from every later document, so its windows can be skipped.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fareledger.functions.columns import alias_columns, as_column
from fareledger.llm.frames import pack_rows, stored, text_or_empty, unpack_rows
from fareledger.llm.tokens import (
    Tokens,
    tokenize_alphanumeric,
    ranges,
    mix64,
    slice_batches,
)
from fareledger.operators.joins import null_safe_join, salted_join
from fareledger.operators.skew import Salting

SEPARATORS = {"line": "\n", "paragraph": "\n\n"}

# `version` is a hash of the text that distinguishes rows with the same id.
_DOCUMENT = ["doc_id", "version"]
_RANKED = ["rank", *_DOCUMENT]
_BASE = 0x9E3779B97F4A7C15

_SPAN = ["start", "end", "kept_doc_id", "kept_start"]
_CUT = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct(dict.fromkeys(_SPAN, pa.int64()))),
    }
)

# The index of each output row's source text, and the remaining output columns.
_Rows = tuple[np.ndarray, list[np.ndarray]]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])


def _hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash of each `hashes[start:end]`."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes) + 1, base, np.uint64))
        for base in (_BASE, pow(_BASE, -1, 2**64))
    )
    sums = _prefix_sums(hashes * powers[:-1])
    return ((sums[ends] - sums[starts]) * inverses[starts]).view(np.int64)


def _positional_hashes(words: Tokens, hashes: np.ndarray) -> np.ndarray:
    """Mix each word hash with its position in the unit. The results sum to the unit's digest."""
    return mix64(hashes + ranges(0, np.diff(words.bounds)).astype(np.uint64))


def _hash_units(batch: pa.RecordBatch, separator: str) -> _Rows:
    """Return the start, end and digest of each unit with words. Spans include the separator."""
    units_by_text = pc.split_pattern(batch["text"], separator)
    units = units_by_text.flatten()
    text_idx = pc.list_parent_indices(units_by_text).to_numpy()
    offsets = _prefix_sums(
        pc.utf8_length(units).to_numpy().astype(np.int64) + len(separator)
    )
    text_starts = offsets[units_by_text.offsets.to_numpy()[text_idx]]
    ends = np.minimum(
        offsets[1:] - text_starts, pc.utf8_length(batch["text"]).to_numpy()[text_idx]
    )

    words = tokenize_alphanumeric(units)
    n_words = np.diff(words.bounds)
    hashes = _positional_hashes(words, words.hashes())
    digest = [
        np.diff(_prefix_sums(half)[words.bounds]) for half in (hashes, mix64(hashes))
    ]
    columns = (
        offsets[:-1] - text_starts,
        ends,
        *(half.view(np.int64) for half in digest),
    )
    return text_idx[n_words > 0], [column[n_words > 0] for column in columns]


def _assign_window_anchors(hashes: np.ndarray, bounds: np.ndarray, size: int) -> _Rows:
    """Return each window's first word index and anchor. `bounds` delimits each text's words."""
    ngram_size = (size + 1) // 2
    ngram_starts = np.arange(len(hashes) - ngram_size + 1)
    min_hashes = _hash_spans(hashes, ngram_starts, ngram_starts + ngram_size)
    covered = ngram_size
    while covered < size:
        step = min(covered - ngram_size + 1, size - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    n_windows = np.maximum(np.diff(bounds) - size + 1, 0)
    window_starts = ranges(bounds[:-1], n_windows)
    return np.repeat(np.arange(len(n_windows)), n_windows), [
        window_starts,
        min_hashes[window_starts],
    ]


def _extract_anchors(batch: pa.RecordBatch, separator: str, size: int) -> _Rows:
    """Return the anchor and enclosing units' digest for each run of windows sharing an anchor."""
    units_by_text = pc.split_pattern(batch["text"], separator)
    words = tokenize_alphanumeric(units_by_text.flatten())
    hashes = words.hashes()
    bounds = words.bounds[units_by_text.offsets.to_numpy()]
    text_idx, (window_starts, anchors) = _assign_window_anchors(hashes, bounds, size)
    run_starts = np.flatnonzero(
        (window_starts == bounds[text_idx]) | (anchors != np.roll(anchors, 1))
    )
    starts = window_starts[run_starts]
    ends = starts + np.diff(run_starts, append=len(anchors)) + size - 1

    digests = np.diff(_prefix_sums(_positional_hashes(words, hashes))[words.bounds])
    first_unit = np.searchsorted(words.bounds, starts, "right") - 1
    digest_sums = _prefix_sums(mix64(digests))
    context_digests = (
        digest_sums[np.searchsorted(words.bounds, ends)] - digest_sums[first_unit]
    )
    return text_idx[run_starts], [anchors[run_starts], context_digests.view(np.int64)]


def _flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten lists of structs into parent row indices followed by one array per field."""
    columns = pc.list_parent_indices(lists), *lists.flatten().flatten()
    return [column.to_numpy() for column in columns]


def _hash_candidate_windows(batch: pa.RecordBatch, size: int) -> _Rows:
    """Return the start, end and digest of each window with a candidate anchor (`suspect`).

    Windows fully covered by already removed spans (`gone`) are skipped.
    """
    words = tokenize_alphanumeric(batch["text"])
    starts, ends = words.places()
    position_keys = (words.owners() << 32) + starts
    span_text_idx, *span_bounds = _flatten_struct_lists(batch["gone"])
    removed_starts, removed_ends = (
        np.searchsorted(position_keys, (span_text_idx << 32) + bound)
        for bound in span_bounds
    )
    retained_mask = np.ones(len(starts), np.int64)
    retained_mask[ranges(removed_starts, removed_ends - removed_starts)] = 0

    hashes = words.hashes()
    text_idx, (window_starts, anchors) = _assign_window_anchors(
        hashes, words.bounds, size
    )
    is_candidate = pc.is_in(anchors, batch["suspect"].flatten()).to_numpy(
        zero_copy_only=False
    )
    retained_counts = _prefix_sums(retained_mask)
    should_hash = is_candidate & (
        retained_counts[window_starts + size] > retained_counts[window_starts]
    )
    window_starts = window_starts[should_hash]
    digest = [
        _hash_spans(half, window_starts, window_starts + size)
        for half in (hashes, mix64(hashes))
    ]
    return text_idx[should_hash], [
        starts[window_starts],
        ends[window_starts + size - 1],
        *digest,
    ]


def _flat_map_texts(
    texts: DataFrame, map_fn: Callable[[pa.RecordBatch], _Rows], *names: str
) -> DataFrame:
    """Flat-map `map_fn` over the texts and materialize the rows with their document key and rank."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            text_idx, columns = map_fn(batch)
            key_columns = batch.select(_RANKED).take(text_idx).columns
            yield pa.record_batch([*key_columns, *columns], [*_RANKED, *names])

    schema = texts.select(
        *_RANKED, *(F.lit(None).cast("long").alias(name) for name in names)
    ).schema
    return stored(texts.mapInArrow(map_batches, schema), "units")


def _filter_by_group_aggregates(
    rows: DataFrame, keys: list[str], having: str, **aggregates: Column
) -> DataFrame:
    """Add per-key `aggregates` to the materialized `rows` and filter them by `having`.

    Rows with non-skewed keys are shuffled once. Only hot keys are aggregated separately and joined
    back with salting, which spreads their rows across many tasks.
    """
    salting = Salting.measure(rows, keys)
    regular_rows = rows.where(~salting.is_hot())
    hot_rows = rows.where(salting.is_hot())
    key_window = Window.partitionBy(*keys)
    hot_groups = hot_rows.groupBy(*keys).agg(*alias_columns(aggregates)).where(having)
    return (
        regular_rows.withColumns(
            {name: value.over(key_window) for name, value in aggregates.items()}
        )
        .where(having)
        .unionByName(
            salted_join(hot_rows, hot_groups.hint("merge"), keys, salting=salting)
        )
    )


def _find_duplicate_occurrences(
    units: DataFrame, location_cols: list[str]
) -> DataFrame:
    """Return units whose digest first occurs at a different location, along with that location."""
    earliest = F.min(F.struct(*_RANKED, "start"))
    duplicates = (
        _filter_by_group_aggregates(
            units, ["high", "low"], "n > 1", kept=earliest, n=F.count("*")
        )
        .where(
            F.struct(*location_cols)
            != F.struct(*(f"kept.{name}" for name in location_cols))
        )
        .withColumns(
            {"kept_doc_id": F.col("kept.doc_id"), "kept_start": F.col("kept.start")}
        )
    )
    return stored(duplicates.select(*_DOCUMENT, *_SPAN), "repeats")


def _find_repeated_passages(
    texts: DataFrame, removed_units: DataFrame, separator: str, size: int
) -> DataFrame:
    anchor_fn = partial(_extract_anchors, separator=separator, size=size)
    anchors = _flat_map_texts(texts, anchor_fn, "anchor", "setting")
    shared_anchors = _filter_by_group_aggregates(
        anchors,
        ["anchor"],
        "lowest < highest",
        lowest=F.min("setting"),
        highest=F.max("setting"),
    )

    def collect_by_document(
        rows: DataFrame, name: str, column: Column | str
    ) -> DataFrame:
        return rows.groupBy(*_DOCUMENT).agg(F.collect_set(column).alias(name))

    candidate_anchors = collect_by_document(shared_anchors, "suspect", "anchor")
    removed_spans = collect_by_document(removed_units, "gone", F.struct("start", "end"))
    candidates = null_safe_join(candidate_anchors, removed_spans, _DOCUMENT, "left")
    candidate_texts = null_safe_join(
        texts, stored(candidates, "suspects").hint("shuffle_hash"), _DOCUMENT
    )
    windows = _flat_map_texts(
        candidate_texts,
        partial(_hash_candidate_windows, size=size),
        "start",
        "end",
        "high",
        "low",
    )
    return _find_duplicate_occurrences(windows, _DOCUMENT)


def find_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    rank: Column | str | None = None,
    passage_words: int | None = 50,
) -> DataFrame:
    """Find all but the earliest occurrence of each repeated unit (line or paragraph) and passage.

    Units are equal if they have the same words, ignoring case, punctuation and whitespace.
    Occurrences are ordered by `rank` (if given), then `doc_id`, then offset, ascending with nulls
    first. A window of `passage_words` words is a duplicate if it appears in an earlier document;
    windows fully covered by duplicate units are ignored. If `passage_words` is None, only whole
    units are matched.

    Returns `doc_id`, `version` (a hash of the text), `start` and `end` (code points, end
    exclusive), and the earliest occurrence's `kept_doc_id` and `kept_start`.
    """
    if unit not in SEPARATORS:
        raise ValueError(f"unit must be one of {list(SEPARATORS)}")
    texts = docs.select(
        (F.lit(0) if rank is None else as_column(rank)).alias("rank"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("version"),
        text_or_empty("text").alias("text"),
    )
    hash_fn = partial(_hash_units, separator=SEPARATORS[unit])
    units = _flat_map_texts(texts, hash_fn, "start", "end", "high", "low")
    duplicates = _find_duplicate_occurrences(units, [*_DOCUMENT, "start"])
    if not passage_words:
        return duplicates
    return duplicates.union(
        _find_repeated_passages(texts, duplicates, SEPARATORS[unit], passage_words)
    )


def _remove_spans(text: str, repeats: Iterable[list]) -> tuple[str, list[tuple]]:
    """Remove the sorted spans, returning the remaining text and the spans with overlaps merged."""
    segments, removed, cursor = [], [], 0
    for span in repeats:
        if span[0] >= cursor:
            segments.append(text[cursor : span[0]])
            removed.append(span)
        removed[-1][1] = cursor = max(cursor, span[1])
    return "".join(segments) + text[cursor:], list(map(tuple, removed))


def _remove_spans_batch(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    return pa.array(
        (
            _remove_spans(text.as_py(), spans.as_py() or [])
            for text, spans in zip(texts, repeats)
        ),
        _CUT,
        size=len(texts),
    )


def drop_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    rank: Column | str | None = None,
    passage_words: int | None = 50,
) -> DataFrame:
    """Remove the duplicates found by `find_repeated_units` from `docs` (`doc_id`, `text`).

    Adds `removed` (each span's offsets in the original text and the location of the retained copy
    of its start), `n_removed` (the span count) and `removed_chars` (their total length).
    Every row is returned, even if its text becomes empty. Units without words are never duplicates,
    and null text stays null. Rows with the same id and text are treated as one document and get the
    same result.
    """
    spans = (
        find_repeated_units(docs, unit, rank, passage_words)
        .groupBy(*_DOCUMENT)
        .agg(F.sort_array(F.collect_set(F.array(*_SPAN))).alias("repeats"))
    )
    rows = pack_rows(docs, doc_id=F.col("doc_id").cast("long"), version=F.hash("text"))
    rows = null_safe_join(rows, spans.hint("shuffle_hash"), _DOCUMENT, "left")
    has_duplicates = F.col("repeats").isNotNull()
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, from_arrow_type(_CUT)
    ).asNondeterministic()
    rows = rows.withColumn(
        "cut",
        remove_spans_udf(
            text_or_empty(F.when(has_duplicates, F.col("row.text"))), "repeats"
        ),
    )
    text = F.when(has_duplicates, F.col("cut.text")).otherwise(F.col("row.text"))
    return unpack_rows(
        rows,
        text=text,
        n_removed=F.size("cut.removed"),
        removed_chars=F.when(
            has_duplicates, F.length("row.text") - F.length(text)
        ).otherwise(0),
        removed=F.col("cut.removed"),
    )
