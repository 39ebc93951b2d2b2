"""Exact top-k inner-product search using histogram-based selection.

Every query block is scored against every candidate block, but the scores are never materialized or
sorted. Each pass aggregates them into one histogram per query and narrows the query's range to the
bin containing its kth score. Once the bin width is 1, a final pass filters on that threshold.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareledger.functions.columns import all_not_null
from fareledger.llm.frames import stored

# Each block is shuffled once per block on the other side, so large blocks reduce shuffle volume.
QUERIES_PER_BLOCK = 4096
CANDIDATES_PER_BLOCK = 4096

_QUERIES_AT_ONCE = 128
_BIN_BITS = 11
_BINS = 2**_BIN_BITS
_MAX_SCORE = 2**60
# Sentinel below any valid score. Subtracting a score from it cannot overflow.
_NO_SCORE = -(2**62)


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and a `vector` of `floor(scale * x)` for each component `x` of `embedding`.

    Embeddings that are null or contain a null, NaN or infinity are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


@dataclass(frozen=True)
class _Blocks:
    """Vectors hash-partitioned by id: one row per `block`, with its `members` sorted by id."""

    table: DataFrame
    count: int
    dimensions: int
    longest: float

    @classmethod
    def of(cls, vectors: DataFrame, block_size: int) -> "_Blocks":
        vectors = vectors.filter(all_not_null("vec_id", "vector")).select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("vector").cast("array<long>").alias("vector"),
        )
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        n_rows, dimensions, max_norm = vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
        ).first()
        n_blocks = max(1, math.ceil(n_rows / block_size))
        blocks = (
            vectors.groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
            .groupBy(F.pmod(F.hash("vec_id"), F.lit(n_blocks)).alias("block"))
            .agg(
                F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias(
                    "members"
                )
            )
        )
        return cls(stored(blocks, "blocks"), n_blocks, dimensions or 0, max_norm or 0.0)

    def each_number(self) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(self.count - 1)))


@dataclass(frozen=True)
class _Tile:
    """The `scores` and range lower bounds (`floors`) for part of a block, one row per query."""

    block: int
    query_ids: np.ndarray
    candidate_ids: np.ndarray
    scores: np.ndarray
    floors: np.ndarray


@dataclass(frozen=True)
class _Scorer:
    """Scores tiles on the executors. No score exceeds `bound` in absolute value."""

    k: int
    dimensions: int
    bound: int

    def _unpack(self, members: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Doubles multiply much faster and represent integers exactly up to 2 ** 53.
        matrix = np.zeros(
            (len(members), self.dimensions), float if self.bound < 2**53 else np.int64
        )
        vectors = members.field("vector")
        mask = (
            np.arange(self.dimensions)
            < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        matrix[mask] = vectors.flatten().fill_null(0).to_numpy()
        return members.field("vec_id").to_numpy(), matrix

    def _tiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_Tile]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for block, queries, candidates, floors in rows:
            query_ids, query_matrix = self._unpack(queries.values)
            candidate_ids, candidate_matrix = self._unpack(candidates.values)
            floor_by_id = dict(floors.as_py() or [])
            floors = np.array(
                [[floor_by_id.get(qid, -self.bound)] for qid in query_ids.tolist()]
            )
            for start in range(0, len(query_matrix), _QUERIES_AT_ONCE):
                chunk = slice(start, start + _QUERIES_AT_ONCE)
                scores = (query_matrix[chunk] @ candidate_matrix.T).astype(np.int64)
                scores[query_ids[chunk, None] == candidate_ids] = _NO_SCORE
                yield _Tile(
                    block.as_py(),
                    query_ids[chunk],
                    candidate_ids,
                    scores,
                    floors[chunk],
                )

    def histograms(
        self, batches: Iterable[pa.RecordBatch], shift: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield score counts in bins of width `2 ** shift`, plus an overflow bin above the range.

        Bins below a tile's local kth score cannot contain the global kth score and are omitted.
        """
        for tile in self._tiles(batches):
            bins = np.clip((tile.scores - tile.floors) >> shift, -1, _BINS)
            bins += np.arange(len(bins))[:, None] * (_BINS + 2) + 1
            counts = np.bincount(bins.ravel(), minlength=len(bins) * (_BINS + 2))
            counts = counts.reshape(len(bins), -1)[:, 1:]
            n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
            row, bin_idx = np.nonzero((counts > 0) & (n_above < self.k))
            yield pa.record_batch(
                {
                    "block": np.full(len(row), tile.block, np.int32),
                    "query_id": tile.query_ids[row],
                    "floor": tile.floors[row, 0] + (bin_idx << shift),
                    "count": counts[row, bin_idx],
                }
            )

    def finalists(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidates above the kth score, plus each tile's `k` smallest ids tied with it."""
        for tile in self._tiles(batches):
            is_tied = tile.scores == tile.floors
            is_tied &= is_tied.cumsum(axis=1, dtype=np.int32) <= self.k
            row, column = np.nonzero(is_tied | (tile.scores > tile.floors))
            yield pa.record_batch(
                {
                    "query_id": tile.query_ids[row],
                    "vec_id": tile.candidate_ids[column],
                    "score": tile.scores[row, column],
                }
            )


def _tiles(
    queries: _Blocks, candidates: _Blocks, floors: DataFrame | None
) -> DataFrame:
    """Return one row for each pair of query block and candidate block."""
    if floors is None:
        query_df = queries.table.withColumn(
            "floors", F.lit(None).cast("map<long,long>")
        )
    else:
        query_df = queries.table.join(floors, "block", "left")
    candidate_df = candidates.table.toDF("against", "candidates")
    candidate_df = candidate_df.withColumn("block", queries.each_number())
    return (
        query_df.withColumn("against", candidates.each_number())
        .join(candidate_df.hint("merge"), ["block", "against"])
        .select("block", "members", "candidates", "floors")
    )


def _find_kth_bins(histograms: DataFrame, k: int) -> DataFrame:
    """Per block, map each query to the lower bound of the bin with its kth (or last) score."""
    window = Window.partitionBy("query_id").orderBy(F.desc("floor"))
    return (
        histograms.groupBy("block", "query_id", "floor")
        .agg(F.sum("count").alias("count"))
        .withColumn("above", F.sum("count").over(window) - F.col("count"))
        .filter(F.col("above") < k)
        .groupBy("block", "query_id")
        .agg(F.min("floor").alias("floor"))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("query_id", "floor"))).alias(
                "floors"
            )
        )
    )


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` candidates per query: `query_id`, one-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer `vector`. The score is the exact inner product, ties go
    to the smaller id, and a query never matches its own id. If there are fewer than `k` candidates,
    all are returned. Rows with a null id or vector are dropped, and duplicate ids keep only the
    smallest vector. Shorter vectors are zero-padded. Raises `OverflowError` if the vector norms are
    so large that a score might not fit in 61 bits.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    query_blocks = _Blocks.of(queries, QUERIES_PER_BLOCK)
    candidate_blocks = _Blocks.of(candidates, CANDIDATES_PER_BLOCK)
    bound = math.ceil(query_blocks.longest * candidate_blocks.longest * (1 + 1e-9)) + 1
    if bound > _MAX_SCORE:
        raise OverflowError(
            f"scores may reach {bound:.3g}; quantize with a smaller scale"
        )
    scorer = _Scorer(
        k, max(query_blocks.dimensions, candidate_blocks.dimensions), bound
    )

    floors, shift = None, (2 * bound).bit_length()
    while shift:
        shift = max(0, shift - _BIN_BITS)
        histograms = _tiles(query_blocks, candidate_blocks, floors).mapInArrow(
            partial(scorer.histograms, shift=shift),
            "block int, query_id long, floor long, count long",
        )
        floors = stored(_find_kth_bins(histograms, k), "floors")

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        _tiles(query_blocks, candidate_blocks, floors)
        .mapInArrow(scorer.finalists, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )
