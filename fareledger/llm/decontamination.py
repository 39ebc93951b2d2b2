"""Detect training documents that leak test set items.

The items are indexed and the index is broadcast, so the documents are never shuffled. Each document
is split into overlapping passages, and each passage is used as a query. BM25 retrieves candidate
items, which are then verified by exact n-gram overlap of their question and answer with the
passage. Index terms are word bigrams, since almost any two texts share unigrams.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fareledger.llm import bm25
from fareledger.llm.frames import (
    select_id_and_text,
    pack_rows,
    stored,
    text_or_empty,
    unpack_rows,
)
from fareledger.llm.tokens import tokenize_alphanumeric, ranges, mix64, slice_batches
from fareledger.operators.joins import Lookup, null_safe_join
from fareledger.sources.literal import empty_table

# Approximate word count per broadcast index shard. Each shard costs one pass over the documents.
WORDS_PER_INDEX = 2_000_000
# Passages start one stride (in words) apart and are two strides long, so any item shorter than the
# stride fits within one. Longer items are indexed separately, with this times a power of eight.
MIN_STRIDE = 64

_LEAKS = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "score": pa.float64(),
    }
)
_HASHED_ITEMS = (
    "item_id long, question array<long>, answer array<long>, terms array<long>"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that decide whether a passage leaks an item.

    Items scoring at least `min_score` are verified. A full match scores 1 or more, and a span of
    `quote_words` words about 0.5. A word overlaps if it is part of an n-gram of `run_words` words
    that also occurs in the passage. An item leaks if the fraction of overlapping words reaches
    `min_overlap`, or if `quote_words` consecutive words match.
    """

    min_score: float = 0.3
    min_overlap: float = 0.5
    run_words: int = 4
    quote_words: int = 13

    def __post_init__(self):
        if (
            min(self.min_score, self.min_overlap) <= 0
            or min(self.run_words, self.quote_words) < 2
        ):
            raise ValueError(
                "thresholds must be positive, and runs at least two words long"
            )

    def overlaps(
        self, parts: Sequence[list[int]], passage: list[int]
    ) -> list[float | None] | None:
        """Return the item's overall and per-part overlap ratios, or None if it has not leaked."""
        item_words = [word for part in parts for word in part]
        covered_counts = [
            _count_covered_words(part, passage, min(self.run_words, len(part)))
            for part in parts
        ]
        overlap = sum(covered_counts) / len(item_words)
        if overlap < self.min_overlap and not _count_covered_words(
            item_words, passage, self.quote_words
        ):
            return None
        return [
            overlap,
            *(
                n / len(part) if part else None
                for n, part in zip(covered_counts, parts)
            ),
        ]


def _count_covered_words(words: Sequence[int], passage: Sequence[int], n: int) -> int:
    """Count the words covered by an n-gram that also occurs in the passage."""
    passage_ngrams = set(zip(*(passage[offset:] for offset in range(n))))
    ngrams = zip(*(words[offset:] for offset in range(n)))
    return len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in passage_ngrams
            for offset in range(n)
        }
    )


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split each item's `text`, returning `item_id`, `question` and `answer`.

    The answer is everything after the last question mark. A text without one is treated as a
    completion task, with the last third of its words as the answer.
    """
    text = text_or_empty("text")
    answer = F.substring_index(text, "?", -1)
    words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    n_prompt_words = F.ceil(F.size(words) * 2 / 3).cast("int")
    return items.select(
        "item_id",
        F.when(text.contains("?"), F.left(text, F.length(text) - F.length(answer)))
        .otherwise(F.array_join(F.slice(words, 1, n_prompt_words), " "))
        .alias("question"),
        F.when(text.contains("?"), answer)
        .otherwise(F.array_join(F.slice(words, n_prompt_words + 1, F.size(words)), " "))
        .alias("answer"),
    )


def _hash_bigrams(word_hashes: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent words."""
    word_hashes = word_hashes.view(np.uint64)
    return (mix64(word_hashes[:-1]) + word_hashes[1:]).view(np.int64)


def _hash_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_words(texts: pa.Array) -> list[np.ndarray]:
        tokens = tokenize_alphanumeric(texts)
        return np.split(tokens.hashes().view(np.int64), tokens.bounds[1:-1])

    for batch in slice_batches(batches, "question"):
        hashes = {name: hash_words(batch[name]) for name in ("question", "answer")}
        hashes["terms"] = [
            _hash_bigrams(np.concatenate(qa_pair)) for qa_pair in zip(*hashes.values())
        ]
        columns = {
            name: pa.array(rows, pa.list_(pa.int64())) for name, rows in hashes.items()
        }
        yield pa.record_batch({"item_id": batch["item_id"], **columns})


def _build_weighted_items(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Return distinct items that have terms, with `postings`, `n_words` and passage `stride`."""
    texts = items.select(
        F.col("item_id").cast("long").alias("item_id"),
        *(text_or_empty(part).alias(part) for part in ("question", "answer")),
    )
    hashed_items = stored(
        texts.mapInArrow(_hash_items, _HASHED_ITEMS)
        .where(F.size("terms") > 0)
        .distinct()
        .withColumn("item", F.xxhash64("item_id", F.size("question"), "terms")),
        "items",
    )
    weights = bm25.compute_term_weights(
        hashed_items, full_match_terms=2 * (rule.quote_words - 1)
    )
    postings = F.collect_list(F.struct("term", "weight")).alias("postings")
    stride_exponent = F.greatest(
        F.ceil(F.log2(F.col("n_words") / MIN_STRIDE) / 3), F.lit(0)
    )
    return stored(
        hashed_items.join(weights.groupBy("item").agg(postings), "item")
        .withColumn("n_words", F.size("terms") + 1)
        .withColumn("stride", (MIN_STRIDE * F.pow(8, stride_exponent)).cast("long"))
        .drop("terms"),
        "weighted-items",
    )


@dataclass(frozen=True)
class _Shard:
    """A subset of the items, each at most `stride` words long, and its inverted index."""

    items: pa.Table
    index: bm25.InvertedIndex
    stride: int

    @classmethod
    def of(cls, items: pa.Table, stride: int, min_score: float) -> "_Shard":
        postings = pc.list_flatten(items["postings"])
        index = bm25.InvertedIndex(
            pc.list_parent_indices(items["postings"]).to_numpy(),
            pc.struct_field(postings, "term").to_numpy(),
            pc.struct_field(postings, "weight").to_numpy(),
            min_score,
        )
        return cls(items.select(["item_id", "question", "answer"]), index, stride)

    def retrieve(self, texts: pa.Array) -> Iterator[tuple[int, list[int], int, float]]:
        """Yield (text index, passage word hashes, item index, score) for each hit."""
        tokens = tokenize_alphanumeric(texts)
        word_hashes = tokens.hashes().view(np.int64)
        term_ids = self.index.term_numbers(_hash_bigrams(word_hashes))
        lengths = np.diff(tokens.bounds)
        n_passages = np.maximum((lengths - 1) // self.stride, lengths > 1)
        text_indices = np.repeat(np.arange(len(texts)), n_passages)
        starts = tokens.bounds[text_indices] + ranges(0, n_passages) * self.stride
        ends = np.minimum(starts + 2 * self.stride, tokens.bounds[text_indices + 1]) - 1
        for passage_idx in self.index.promising(term_ids, starts, ends):
            start = starts[passage_idx]
            end = ends[passage_idx]
            for item_idx, score in self.index.search(term_ids[start:end].tolist()):
                yield text_indices[passage_idx], word_hashes[
                    start : end + 1
                ].tolist(), item_idx, score


def _iter_shards(items: DataFrame, min_score: float) -> Iterator[_Shard]:
    """Yield item shards sized by word count, collecting one at a time to the driver."""
    for stride, n_words in sorted(items.groupBy("stride").sum("n_words").collect()):
        n_shards = math.ceil(n_words / WORDS_PER_INDEX)
        for shard_idx in range(n_shards):
            in_shard = (F.col("stride") == stride) & (
                F.pmod("item", n_shards) == shard_idx
            )
            if len(shard_items := items.where(in_shard).toArrow()):
                yield _Shard.of(shard_items, stride, min_score)


def _scan_for_leaks(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    shard = cloudpickle.loads(shared.value)
    for batch in slice_batches(batches):
        leaks = []
        for text_idx, passage, item_idx, score in shard.retrieve(batch["text"]):
            item_id, *parts = (
                column[item_idx].as_py() for column in shard.items.columns
            )
            if overlaps := rule.overlaps(parts, passage):
                leaks.append(
                    (
                        batch["doc_id"][text_idx].as_py(),
                        item_id,
                        *overlaps,
                        round(score, 9),
                    )
                )
        if leaks:
            yield pa.record_batch(list(zip(*leaks)), _LEAKS)


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per leaking (`doc_id`, `item_id`) pair, with the best passage's metrics.

    `docs` has `doc_id` and `text`; `items` has `item_id`, `question` and `answer`. Case and
    punctuation are ignored. `overlap`, `question_overlap` and `answer_overlap` are the fractions of
    words that overlap; a part shorter than `rule.run_words` must match in full. `score` is the BM25
    score.

    Null texts, questions and answers are treated as empty. An empty part has a null overlap, and an
    item with fewer than two words never leaks. Items are deduplicated. Rows with the same id,
    including a null id, are reported together.
    """
    spark = docs.sparkSession
    schema = from_arrow_schema(_LEAKS)
    shard_results = [empty_table(spark, schema)]
    for shard in _iter_shards(_build_weighted_items(items, rule), rule.min_score):
        # Serialize with cloudpickle so the index's code ships to the executors too.
        shared = spark.sparkContext.broadcast(cloudpickle.dumps(shard))
        scan = partial(_scan_for_leaks, shared=shared, rule=rule)
        shard_results.append(
            stored(select_id_and_text(docs).mapInArrow(scan, schema), "leaks")
        )
        shared.unpersist()
    key_columns = schema.names[:2]
    metric_columns = schema.names[2:]
    best_matches = (
        reduce(DataFrame.union, shard_results)
        .groupBy(*key_columns)
        .agg(F.max(F.struct(*metric_columns)).alias("best"))
    )
    return best_matches.select(*key_columns, "best.*")


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add `contaminated`, `n_items` and a `leaks` array to `docs`, given `find_leaks` output."""
    leak_struct = F.struct(*(name for name in leaks.columns if name != "doc_id"))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(leak_struct)).alias("leaks")
    )
    packed_docs = pack_rows(docs, doc_id=F.col("doc_id").cast("long"))
    leaks_or_empty = F.coalesce("leaks", F.array())
    return unpack_rows(
        null_safe_join(packed_docs, leaks_by_doc, ["doc_id"], "left"),
        contaminated=F.size(leaks_or_empty) > 0,
        n_items=F.size(leaks_or_empty),
        leaks=leaks_or_empty,
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `doc_id` appears in `leaks`."""
    contaminated_ids = Lookup.of(leaks.select("doc_id").distinct())
    packed_docs = pack_rows(docs, doc_id=F.col("doc_id").cast("long"))
    return unpack_rows(contaminated_ids.join(packed_docs, ["doc_id"], "left_anti"))
