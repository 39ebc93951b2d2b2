"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for each hash table. Here each document gets two small
collections of *half keys*, and every pair of a left and a right half forms the key of one table
(Andoni and Indyk, 2006; Christiani, 2019). At a similarity threshold of 0.8, this yields 361 tables
of eight minhashes from 152 minhashes instead of 2,888.

Documents that share a key form a bucket. Each is first compared only with the bucket's leader,
which clusters a group of duplicates in linear time. A second pass considers only pairs that are
still in different clusters. Every edge is verified against the full shingle sets.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareledger.llm.components import components
from fareledger.llm.frames import pack_rows, stored, tiled_join, unpack_rows
from fareledger.llm.tokens import mix64, slice_batches, tokenize_whitespace
from fareledger.operators.joins import Lookup, salted_join

# Up to this many documents, comparing sketches within a bucket costs less than another shuffle.
CROWDED_ABOVE = 2048

# Size of a document's parity sketch in 64-bit words. Each shingle flips one bit.
_PARITY_WORDS = 16
_SHINGLES_AT_ONCE = 2048
_ODD = np.uint64(0x9E3779B97F4A7C15)

_SIGNATURE = "doc_id long, n_shingles long, digest binary, halves array<long>, parity array<long>"
_SKETCH = ["doc_id", "n_shingles", "parity", "right"]


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two collections of `halves` half keys, with `rows` minhashes per half key."""

    halves: int
    rows: int = 4
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, threshold: float, max_miss_rate: float = 1e-4, rows: int = 4
    ) -> "Banding":
        """Choose the fewest half keys that satisfy `max_miss_rate` for pairs at the threshold."""
        halves = 1
        while 1 - cls(halves, rows).chance_to_meet(threshold) > max_miss_rate:
            halves += 1
        return cls(halves, rows)

    def chance_to_meet(self, similarity: float) -> float:
        """Return the probability that two documents collide on both a left and a right half key."""
        return (1 - (1 - similarity**self.rows) ** self.halves) ** 2

    def half_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per shingle set: its left half keys followed by its right half keys."""
        n_halves = 2 * self.halves
        hash_ids = np.arange(1, n_halves * self.rows + 1, dtype=np.uint64)
        permutations = (
            mix64(hash_ids * _ODD + np.uint64(self.seed)).astype(np.uint32) | 1
        )
        minhashes = np.full(
            (len(shingle_sets), len(permutations)), 2**32 - 1, np.uint32
        )
        for signature, shingles in zip(minhashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
                chunk = shingles[start : start + _SHINGLES_AT_ONCE].astype(np.uint32)
                np.minimum(
                    signature,
                    np.multiply.outer(permutations, chunk).min(axis=1),
                    out=signature,
                )
        keys = hash_ids[:n_halves] * _ODD
        for row in np.split(minhashes, self.rows, axis=1):
            keys = mix64(keys + row)
        return keys


def build_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of `n_words` words.

    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """
    tokens = tokenize_whitespace(texts)
    # Zero padding between texts completes the shingle of a short text.
    padded_hashes = np.zeros(len(tokens.starts) + (len(texts) + 1) * n_words, np.uint64)
    padded_hashes[np.arange(len(tokens.starts)) + tokens.owners() * n_words] = (
        tokens.hashes()
    )
    shingles = np.zeros(len(padded_hashes) - n_words, np.uint64)
    for offset in range(n_words):
        shingles = shingles * _ODD + padded_hashes[offset : offset + len(shingles)]
    shingles = mix64(shingles)

    shingle_sets = []
    for text_idx, word_count in enumerate(np.diff(tokens.bounds).tolist()):
        start = tokens.bounds[text_idx] + text_idx * n_words
        hashes = np.sort(
            shingles[start : start + max(word_count - n_words + 1, min(word_count, 1))]
        )
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return shingle_sets


def _compute_parity_sketch(shingles: np.ndarray) -> np.ndarray:
    n_bits = 64 * _PARITY_WORDS
    flip_counts = np.bincount(
        (shingles >> np.uint64(40)).astype(np.intp) % n_bits, minlength=n_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.int64)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], n_words: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], n_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
                ],
                "halves": _to_list_array(banding.half_keys(shingle_sets)),
                "parity": _to_list_array(
                    np.stack(
                        [_compute_parity_sketch(shingles) for shingles in shingle_sets]
                    )
                ),
            }
        )


def _compute_shingles(
    batches: Iterable[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in build_shingle_sets(batch["text"], n_words)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
            }
        )


def _with_shared_halves(signatures: DataFrame, banding: Banding) -> DataFrame:
    """Return the documents that can collide, with their shared `left` and `right` half keys.

    A table key collides only if both of its halves do, so most documents need no keys at all.
    """
    halves = signatures.select("doc_id", F.posexplode("halves").alias("slot", "half"))
    unique_slots = (
        halves.groupBy("slot", "half")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
        .filter(F.col("n") == 1)
        .groupBy("doc_id")
        .agg(F.collect_list("slot").alias("unique"))
    )
    # If an id has several texts, its unique halves cannot be attributed to one, so keep them all.
    single_text_ids = signatures.groupBy("doc_id").count().filter(F.col("count") == 1)
    unique_slots = unique_slots.join(single_text_ids, "doc_id", "left_semi")

    def get_shared_halves(first_slot: int) -> Column:
        slots = F.sequence(F.lit(first_slot), F.lit(first_slot + banding.halves - 1))
        slots = F.array_except(slots, F.coalesce("unique", F.array()))
        return F.transform(slots, lambda slot: F.col("halves")[slot])

    return (
        signatures.join(unique_slots, "doc_id", "left")
        .withColumns(
            {"left": get_shared_halves(0), "right": get_shared_halves(banding.halves)}
        )
        .filter((F.size("left") > 0) & (F.size("right") > 0))
        .select(*_SKETCH, "left")
    )


@dataclass(frozen=True)
class _Tables:
    """The materialized `sketches`, and the `common` left half keys too frequent for one bucket."""

    sketches: DataFrame
    common: Lookup

    @classmethod
    def of(cls, sketches: DataFrame) -> "_Tables":
        sketches = stored(sketches, "sketches")
        counts = (
            sketches.select(F.explode("left").alias("left_half"))
            .groupBy("left_half")
            .count()
        )
        hot_keys = counts.filter(F.col("count") > CROWDED_ABOVE).toDF(
            "left_half", "holders"
        )
        return cls(sketches, Lookup.of(hot_keys))

    def in_buckets(self, rows: DataFrame) -> DataFrame:
        """Explode each sketch to one row per bucket `key`, from left half `i` and right half `j`.

        Tables that share a rare left half are shuffled as one bucket, so shuffle volume is also
        about the square root of standard banding's. Their right halves are compared in the task.
        """
        by_left_half = rows.select("*", F.posexplode("left").alias("i", "left_half"))
        right_halves = F.when(F.col("holders").isNotNull(), F.col("right")).otherwise(
            F.array(F.lit(0))
        )
        return (
            self.common.join(by_left_half, ["left_half"], "left")
            .select("*", F.posexplode(right_halves).alias("j", "right_half"))
            .withColumn("key", F.xxhash64("left_half", "right_half"))
        )


def _meets_jaccard_threshold(
    n_differing: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check the Jaccard threshold given two sets' symmetric difference size and combined size."""
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    return (
        n_differing * max_diff_ratio.denominator
        <= total_size * max_diff_ratio.numerator
    )


def _is_candidate_pair(threshold: Fraction) -> Column:
    """Check that a bucket's `probe` and `target` share a table key and could meet the threshold.

    The size difference and the Hamming distance of the parity sketches are both lower bounds on the
    size of the symmetric difference.
    """
    probe, target = F.col("probe"), F.col("target")
    hamming_distance = sum(
        F.bit_count(probe["parity"][word].bitwiseXOR(target["parity"][word]))
        for word in range(_PARITY_WORDS)
    )
    total_size = probe["n_shingles"] + target["n_shingles"]
    size_diff = F.abs(probe["n_shingles"] - target["n_shingles"])
    return (
        _meets_jaccard_threshold(size_diff, total_size, threshold)
        & _meets_jaccard_threshold(hamming_distance, total_size, threshold)
        & F.arrays_overlap(probe["right"], target["right"])
    )


def _pair_id_columns() -> list[Column]:
    return [F.col("probe.doc_id").alias("one"), F.col("target.doc_id").alias("other")]


def _pair_with_bucket_leaders(tables: _Tables, threshold: Fraction) -> DataFrame:
    """Return candidate pairs between each document and the leaders of its buckets.

    The leader is the member with the most shared half keys: the least edited of a duplicate group.
    """
    priority = F.struct(F.size("left") + F.size("right"), F.xxhash64("doc_id")).alias(
        "standing"
    )
    members = tables.in_buckets(tables.sketches).select("key", "doc_id", priority)
    leaders = (
        members.groupBy("key")
        .agg(F.max_by("doc_id", "standing").alias("leader"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    non_leaders = salted_join(members.drop("standing"), leaders, ["key"]).filter(
        "doc_id <> leader"
    )
    pairs = stored(non_leaders.select("doc_id", "leader").distinct(), "led")
    sketches = tables.sketches.select("doc_id", F.struct(*_SKETCH))
    pairs = salted_join(pairs, sketches.toDF("leader", "target"), ["leader"])
    pairs = pairs.join(sketches.toDF("doc_id", "probe"), "doc_id")
    return pairs.filter(_is_candidate_pair(threshold)).select(*_pair_id_columns())


@dataclass(frozen=True)
class _ExactShingleSets:
    """Exact similarity checks on shingle sets recomputed from `texts` for selected documents."""

    texts: DataFrame
    n_words: int
    threshold: Fraction

    def _of(self, ids: DataFrame) -> DataFrame:
        selected_texts = Lookup.of(ids.toDF("doc_id").distinct()).join(
            self.texts, ["doc_id"], "left_semi"
        )
        shingle_fn = partial(_compute_shingles, n_words=self.n_words)
        return stored(
            selected_texts.mapInArrow(shingle_fn, "doc_id long, shingles array<long>"),
            "sets",
        )

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""
        pairs = stored(pairs, "candidates")
        if pairs.isEmpty():
            return pairs
        shingle_sets = self._of(pairs.select(F.explode(F.array("one", "other"))))
        joined = salted_join(pairs, shingle_sets.toDF("other", "theirs"), ["other"])
        joined = joined.join(shingle_sets.toDF("one", "ours"), "one")
        intersection_size = F.size(F.array_intersect("ours", "theirs")).cast("long")
        total_size = F.size("ours").cast("long") + F.size("theirs")
        is_similar = _meets_jaccard_threshold(
            total_size - 2 * intersection_size, total_size, self.threshold
        )
        return stored(joined.filter(is_similar).select("one", "other"), "links")

    def aloof(self, ids: DataFrame) -> DataFrame:
        """Return the documents in `ids` that cannot be near-duplicates of each other.

        Each has more unique shingles than its share of the symmetric difference a match allows.
        """
        shingle_sets = self._of(ids)
        sizes = shingle_sets.groupBy("doc_id").agg(
            F.sum(F.size("shingles")).alias("size"), F.count("*").alias("n")
        )
        unique_counts = (
            shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
            .filter(F.col("n") == 1)
            .groupBy("doc_id")
            .count()
        )
        is_dissimilar = ~_meets_jaccard_threshold(
            F.col("count"), F.col("size"), self.threshold
        )
        return (
            unique_counts.join(sizes.filter(F.col("n") == 1), "doc_id")
            .filter(is_dissimilar)
            .select("doc_id")
        )


def _filter_mixed_buckets(
    tables: _Tables, clusters: DataFrame
) -> tuple[DataFrame, Lookup]:
    """Return the members and sizes of buckets that span more than one cluster (`class`)."""
    clustered = tables.sketches.join(
        clusters.toDF("doc_id", "linked_to"), "doc_id", "left"
    )
    members = tables.in_buckets(
        clustered.withColumn("class", F.coalesce("linked_to", "doc_id"))
    )
    mixed_buckets = Lookup.of(
        members.groupBy("key", "class")
        .count()
        .groupBy("key")
        .agg(
            F.max(F.struct("count", "class"))["class"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("n_probes"),
            F.sum("count").alias("n_targets"),
        )
        .filter(F.col("n_probes") > 0)
    )
    return mixed_buckets.join(members, ["key"]), mixed_buckets


def _find_cross_cluster_pairs(
    tables: _Tables, clusters: DataFrame, shingle_sets: _ExactShingleSets
) -> DataFrame:
    """Return candidate pairs that share a bucket but not a cluster, each from its first collision.

    Only documents outside a bucket's largest cluster act as probes. Templates create oversized
    buckets of otherwise dissimilar documents; these need no comparison with each other either, so
    they are treated as one cluster.
    """
    members, mixed_buckets = _filter_mixed_buckets(tables, clusters)
    is_oversized = F.col("n_probes") > CROWDED_ABOVE
    if not mixed_buckets.table.filter(is_oversized).isEmpty():
        unclustered_ids = members.filter(
            is_oversized & F.col("linked_to").isNull()
        ).select("doc_id")
        dissimilar_ids = stored(shingle_sets.aloof(unclustered_ids), "aloof")
        pseudo_cluster = dissimilar_ids.withColumn(
            "class", dissimilar_ids.agg(F.min("doc_id")).scalar()
        )
        members, _ = _filter_mixed_buckets(tables, clusters.union(pseudo_cluster))

    earlier_halves = F.concat(
        F.slice("left", 1, F.col("i")), F.slice("right", 1, F.col("j"))
    )
    is_probe = F.col("class") != F.col("largest")
    member = F.struct(
        *_SKETCH, "class", earlier_halves.alias("earlier"), is_probe.alias("probes")
    )
    probe, target = F.col("probe"), F.col("target")
    is_canonical_order = ~target["probes"] | (probe["class"] > target["class"])
    collided_earlier = F.arrays_overlap(probe["earlier"], target["earlier"])
    return tiled_join(
        members.filter(is_probe).withColumn("probe", member),
        members.withColumn("target", member),
        ["key"],
        is_canonical_order
        & _is_candidate_pair(shingle_sets.threshold)
        & ~collided_earlier,
    ).select(*_pair_id_columns())


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding | None = None,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `docs` has `doc_id` and `text`. Text is split on ASCII whitespace, ignoring ASCII case.
    Documents match if the Jaccard similarity of their shingle sets is at least `threshold`.
    `component_id` is the smallest id in the connected component, and that document is `kept`. There
    are no false positives. With the default banding, the false negative rate is 1 in 10,000 at the
    threshold and far lower for more similar pairs.

    A null text or one without words matches nothing. A row with a null id also matches nothing; it
    is kept and has a null component. Rows with the same id are treated as one document with the
    matches of all its texts, and each gets an output row.
    """
    exact_threshold = Fraction(str(threshold))
    if (
        shingle_words < 1
        or not 0 < exact_threshold <= 1
        or exact_threshold.denominator > 10_000
    ):
        raise ValueError(
            "shingles need a word, and the threshold up to four decimals in (0, 1]"
        )
    banding = banding or Banding.for_threshold(threshold)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    signature_fn = partial(_compute_signatures, n_words=shingle_words, banding=banding)
    signatures = stored(texts.mapInArrow(signature_fn, _SIGNATURE), "signatures")

    is_matchable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    by_signature = signatures.filter(is_matchable).groupBy(
        "digest", "n_shingles", "halves", "parity"
    )
    distinct_signatures = stored(
        by_signature.agg(F.min("doc_id").alias("doc_id")), "distinct"
    )
    tables = _Tables.of(_with_shared_halves(distinct_signatures, banding))

    shingle_sets = _ExactShingleSets(texts, shingle_words, exact_threshold)
    clusters = components(
        shingle_sets.confirmed(_pair_with_bucket_leaders(tables, exact_threshold))
    )
    cross_cluster_edges = shingle_sets.confirmed(
        _find_cross_cluster_pairs(tables, clusters, shingle_sets)
    )
    if not cross_cluster_edges.isEmpty():
        clusters = components(cross_cluster_edges.union(clusters))

    representatives = distinct_signatures.select(
        "digest", F.col("doc_id").alias("node")
    )
    representatives = representatives.join(clusters, "node", "left")
    component_id = F.when(is_matchable, F.coalesce("component", "node")).otherwise(
        F.col("doc_id")
    )
    return salted_join(
        signatures.drop("halves", "parity"), representatives, ["digest"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `docs` with `cluster_near_duplicates`, keeping the smallest id in each cluster.

    Rows with the same id are kept or dropped together; all are kept if any one of them is.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, threshold)
    keep_flags = clusters.groupBy("doc_id").agg(F.max("kept").alias("kept"))
    duplicate_ids = Lookup.of(keep_flags.filter(~F.col("kept")).select("doc_id"))
    packed_docs = pack_rows(docs, doc_id=F.col("doc_id").cast("long"))
    return unpack_rows(duplicate_ids.join(packed_docs, ["doc_id"], "left_anti"))
