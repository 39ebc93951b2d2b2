"""BM25 inverted index over short items, with threshold search using block-max WAND.

Each item's weights are normalized by its score against itself, so a single threshold applies to
all items.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareledger.llm.tokens import ranges
from fareledger.operators.joins import salted_join

POSTINGS_PER_BLOCK = 8

# Tolerance for floating-point error when the same weights are summed in a different order.
_ROUNDING_TOLERANCE = 1e-9


def compute_term_weights(
    items: DataFrame, full_match_terms: int, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Compute (`item`, `term`, `weight`) from checkpointed rows of `item` and its `terms` array.

    Each item's weights sum to 1. For items longer than `full_match_terms`, weights are scaled up
    proportionally so that a span of that many terms still scores about 1.
    """
    length = F.size("terms").alias("length")
    n_items, mean_length = items.agg(F.count("*"), F.avg(length)).first()
    occurrences = items.select("item", length, F.explode("terms").alias("term"))
    postings = occurrences.groupBy("item", "length", "term").agg(
        F.count("*").alias("tf")
    )
    doc_frequencies = postings.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log1p((n_items - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length_norm = k1 * (1 - b + b * F.col("length") / (mean_length or 1))
    bm25 = idf * F.col("tf") * (k1 + 1) / (F.col("tf") + length_norm)
    normalized_bm25 = bm25 / F.sum(bm25).over(Window.partitionBy("item"))
    weight = (
        normalized_bm25 * F.greatest(F.col("length") / full_match_terms, F.lit(1))
    ).alias("weight")
    return salted_join(postings, doc_frequencies, ["term"]).select(
        "item", "term", weight
    )


@dataclass(frozen=True)
class _Postings:
    """A term's posting list: sorted items, weights, and each block's last item and maximum weight.

    Each list ends with a sentinel (item infinity, weight 0) that a cursor never advances past.
    """

    items: list[float]
    weights: list[float]
    block_ends: list[float]
    block_tops: list[float]
    top: float


class _Cursor:
    def __init__(self, postings: _Postings):
        self.postings, self.top = postings, postings.top
        self.at, self.item = 0, postings.items[0]


class InvertedIndex:
    """Inverted index built from parallel arrays of zero-based item ids, terms and weights."""

    def __init__(
        self,
        items: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        threshold: float,
    ):
        self.threshold = threshold - _ROUNDING_TOLERANCE
        vocabulary, term_ids, counts = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        term_order = np.lexsort((items, term_ids))
        term_ids = term_ids[term_order]
        self._items = items[term_order]
        self._weights = weights[term_order]
        self._vocabulary = pd.Index(vocabulary)
        self._starts = np.concatenate([[0], np.cumsum(counts)])
        self._opened: dict[int, _Postings] = {}

        # `promising` assumes that each item's most frequent terms match, up to a cumulative weight
        # of half the threshold. These terms account for most of the postings.
        item_order = np.lexsort((-counts[term_ids], self._items))
        cumulative_weights = (
            pd.Series(self._weights[item_order])
            .groupby(self._items[item_order])
            .cumsum()
        )
        is_assumed_match = np.empty(len(term_order), bool)
        is_assumed_match[item_order] = cumulative_weights.to_numpy() <= threshold / 2
        self._granted = np.bincount(self._items, self._weights * is_assumed_match)
        self._telling = np.flatnonzero(~is_assumed_match)
        self._telling_starts = np.searchsorted(self._telling, self._starts)

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's id in the index, or -1 if it is out of vocabulary."""
        return self._vocabulary.get_indexer(terms)

    def promising(
        self, term_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the passages `term_ids[start:end]` that could match an item.

        This vectorized prefilter keeps passages where some item's score upper bound reaches the
        threshold. `search` is guaranteed to find no matches in the rest.
        """
        n_postings = np.append(np.diff(self._telling_starts), 0)
        positions = np.flatnonzero(n_postings[term_ids])
        offsets = np.searchsorted(positions, starts)
        counts = np.searchsorted(positions, ends) - offsets
        passage_ids = np.repeat(np.arange(len(starts)), counts)
        passage_term_keys = pd.unique(
            passage_ids * len(n_postings) + term_ids[positions[ranges(offsets, counts)]]
        )
        passage_ids, matched_terms = np.divmod(passage_term_keys, len(n_postings))

        postings = self._telling[
            ranges(self._telling_starts[matched_terms], n_postings[matched_terms])
        ]
        passage_ids = np.repeat(passage_ids, n_postings[matched_terms])
        pair_ids, passage_item_keys = pd.factorize(
            passage_ids * len(self._granted) + self._items[postings]
        )
        passage_ids, item_ids = np.divmod(passage_item_keys, len(self._granted))
        upper_bounds = (
            np.bincount(pair_ids, self._weights[postings]) + self._granted[item_ids]
        )
        return np.unique(
            passage_ids[upper_bounds >= self.threshold - _ROUNDING_TOLERANCE]
        )

    def _open(self, term_id: int) -> _Cursor:
        if term_id not in self._opened:
            term_slice = slice(self._starts[term_id], self._starts[term_id + 1])
            items = self._items[term_slice]
            weights = self._weights[term_slice]
            block_starts = np.arange(0, len(items), POSTINGS_PER_BLOCK)
            self._opened[term_id] = _Postings(
                [*items.tolist(), math.inf],
                [*weights.tolist(), 0.0],
                [*np.maximum.reduceat(items, block_starts).tolist(), math.inf],
                [*np.maximum.reduceat(weights, block_starts).tolist(), 0.0],
                float(weights.max()),
            )
        return _Cursor(self._opened[term_id])

    def _up_to_pivot(self, cursors: list[_Cursor]) -> int:
        """Count the sorted cursors at or before the first item that could reach the threshold."""
        upper_bound = 0.0
        for count, cursor in enumerate(cursors, 1):
            upper_bound += cursor.top
            if upper_bound >= self.threshold:
                while count < len(cursors) and cursors[count].item == cursor.item:
                    count += 1
                return count if cursor.item < math.inf else 0
        return 0

    def search(self, term_ids: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield `(item, score)` for each item that scores at least the threshold for these terms.

        Uses block-max WAND (Ding and Suel, 2011). The pivot is selected using per-term maximum
        weights. If the block maxima at the pivot sum to less than the threshold, the rest of those
        blocks is skipped without scoring.
        """
        cursors = [self._open(term_id) for term_id in sorted(set(term_ids) - {-1})]
        while True:
            cursors.sort(key=attrgetter("item"))
            lead_cursors = cursors[: self._up_to_pivot(cursors)]
            if not lead_cursors:
                return
            pivot = target = lead_cursors[-1].item
            upper_bound, min_block_end = 0.0, math.inf
            for cursor in lead_cursors:
                block = bisect_left(cursor.postings.block_ends, pivot)
                upper_bound += cursor.postings.block_tops[block]
                min_block_end = min(min_block_end, cursor.postings.block_ends[block])
            if upper_bound < self.threshold:
                next_item = (
                    cursors[len(lead_cursors)].item
                    if len(lead_cursors) < len(cursors)
                    else math.inf
                )
                target = min(min_block_end + 1, next_item)
            elif lead_cursors[0].item == pivot:
                score = sum(
                    cursor.postings.weights[cursor.at] for cursor in lead_cursors
                )
                if score >= self.threshold:
                    yield pivot, score
                target = pivot + 1
            for cursor in lead_cursors:
                cursor.at = bisect_left(cursor.postings.items, target, cursor.at)
                cursor.item = cursor.postings.items[cursor.at]
