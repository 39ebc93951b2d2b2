"""Remove near-duplicate lines by edit distance, using only built-in Spark functions.

Implements a partition-based similarity join (Li, Deng, Wang and Feng, 2011). Each line is split
into `max_edits + 1` segments, so any similar line contains one of them unchanged at nearly the same
offset. Segments are indexed by segment number, text and line length, and each line probes the index
with the few substrings that could match a segment. Text is fetched only for lines with a hit.

Lines generated from the same template share a segment, which skews its bucket. To avoid comparing
all pairs in such a bucket, the remaining text is partitioned again until the buckets are small.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareledger.functions.columns import alias_columns, with_optimizer_barrier
from fareledger.llm.edit_distance import (
    common_affix_length,
    edit_distance,
    bigram_parity,
    hamming_distance,
)
from fareledger.llm.frames import let, pack_rows, stored, tiled_join, unpack_rows
from fareledger.operators.joins import Lookup, null_safe_join

# Wide segments are rounded down to a multiple of this, so lines of similar length share probes.
_WIDTH_STEP = 8
# A bucket that indexes more lines than this is considered skewed and is subdivided.
CROWDED_ABOVE = 2048

# `version` is the text hash, which distinguishes rows that share an id. Line positions are sorted
# by these columns in the order listed.
_DOCUMENT = ["doc_id", "version"]
_PLACE = [*_DOCUMENT, "line_no"]
_INDEX = ["key", "length"]


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank `line`, with its position."""
    return (
        docs.select("doc_id", F.hash("text").alias("version"), "text")
        .select(
            *_DOCUMENT, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("line", _trim_line(F.col("line")))
        .filter(F.col("line") != "")
    )


def _map_probes(
    length: Column, max_edits: int, probe_fn: Callable[[int, Column, Column], Column]
) -> Column:
    """Apply `probe_fn(number, start, width)` to a text's own segments, then to its other probes.

    Some unchanged segment `i` is preceded by at most `i` edits, so it has shifted by at most `i`.
    If it is the last segment, no edits follow it and it is located relative to the end of the text.
    """

    def segment_width(length: Column) -> Column:
        base = F.greatest(F.floor(length / (max_edits + 1)), F.lit(0)).cast("int")
        return F.when(base >= _WIDTH_STEP, base - base % _WIDTH_STEP).otherwise(base)

    def build_probes(width: Column) -> Column:
        segments = [(i, i * width) for i in range(max_edits)] + [
            (max_edits, length - width)
        ]
        shifted = [
            (i, i * width + d) for i in range(max_edits) for d in range(-i, i + 1) if d
        ]
        return F.array(
            *(probe_fn(number, start, width) for number, start in segments + shifted)
        )

    widths = F.array(
        *(segment_width(length + delta) for delta in (0, -max_edits, max_edits))
    )
    return F.array_distinct(
        F.flatten(F.transform(F.array_distinct(widths), build_probes))
    )


def _segment_key(text: str, number: int, start: Column, width: Column) -> Column:
    return F.xxhash64(F.lit(number), width, F.substring(text, start + 1, width))


def _get_first_occurrences(
    lines: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the first position of each distinct line, with its `length` and segment `keys`."""
    line, length = F.col("line"), F.col("length")
    keys = F.when(
        length >= min_chars,
        _map_probes(length, max_edits, partial(_segment_key, "line")),
    )
    hashed = lines.withColumn("length", F.length(line)).select(
        F.xxhash64(line).alias("high"),
        F.xxhash64(F.lit("low"), line).alias("low"),
        F.struct(*_PLACE, "length", keys.alias("keys")).alias("first"),
    )
    return (
        hashed.groupBy("high", "low")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )


def _get_shared_bucket_sizes(entries: DataFrame, *extra_aggs: Column) -> Lookup:
    """Return the sizes of the buckets where a segment matches a probe from another line."""
    size_aggs = F.count("*").alias("n_probes"), F.count_if("is_own").alias("n_targets")
    buckets = entries.groupBy("key").agg(*size_aggs, *extra_aggs)
    return Lookup.of(buckets.filter((F.col("n_probes") > 1) & (F.col("n_targets") > 0)))


def _find_index_hits(first_occurrences: DataFrame, max_edits: int) -> DataFrame:
    """Return the segments (`is_own`) and probes whose `key` matches across different lines."""
    entries = first_occurrences.select(
        *_PLACE, "length", F.posexplode("keys").alias("number", "key")
    )
    entries = entries.withColumn("is_own", F.col("number") <= max_edits).drop("number")
    return _get_shared_bucket_sizes(entries).join(entries, ["key"])


def _subdivide_buckets(members: DataFrame, max_edits: int) -> DataFrame:
    """Re-index each bucket on its remaining text, `rest`, and return hits with `rest` updated.

    Two lines stay within `max_edits` of each other after removing their unchanged segment, as well
    as the prefix and suffix common to their whole bucket.
    """

    def build_probe(number: int, start: Column, width: Column) -> Column:
        key = F.xxhash64("key", _segment_key("rest", number, start, width))
        rest = F.concat(
            F.left("rest", start), F.right("rest", F.length("rest") - start - width)
        )
        return F.struct(key.alias("key"), rest.alias("rest"))

    def common_prefix_length(texts: Column) -> Column:
        return common_affix_length(F.min(texts), F.max(texts), F.left)

    probes = F.posexplode(_map_probes(F.length("rest"), max_edits, build_probe)).alias(
        "number", "piece"
    )
    is_own = (F.col("is_own") & (F.col("number") <= max_edits)).alias("is_own")
    entries = members.select("*", probes).select(*_PLACE, "length", "piece.*", is_own)
    prefix_len = common_prefix_length(F.col("rest"))
    suffix_len = F.least(
        common_prefix_length(F.reverse("rest")), F.min(F.length("rest")) - prefix_len
    )
    max_len = F.max(F.length("rest")) - prefix_len - suffix_len
    buckets = _get_shared_bucket_sizes(
        entries,
        *alias_columns({"head": prefix_len, "tail": suffix_len, "longest": max_len})
    )
    trimmed_len = F.length("rest") - F.col("head") - F.col("tail")
    trimmed = F.substring("rest", F.col("head") + 1, trimmed_len)
    return stored(buckets.join(entries, ["key"]).withColumn("rest", trimmed), "hits")


def _split_skewed_buckets(
    hits: DataFrame, texts: DataFrame, max_edits: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of hits, with skewed buckets split into smaller ones."""
    is_skewed = F.col("n_targets") > CROWDED_ABOVE
    yield hits.filter(~is_skewed)
    remaining = hits.filter(is_skewed)
    members = null_safe_join(texts, remaining, _PLACE, "left_semi").withColumns(
        {
            "length": F.length("line"),
            "key": F.lit(0),
            "rest": F.col("line"),
            "is_own": F.lit(True),
        }
    )
    is_skewed &= F.col("longest") > 2 * max_edits
    while not remaining.isEmpty():
        subdivided = _subdivide_buckets(members, max_edits)
        yield subdivided.filter(~is_skewed).select(*hits.columns)
        members = remaining = subdivided.filter(is_skewed)


def _filter_matched_probes(
    probes: DataFrame, targets: DataFrame, is_match: Column
) -> DataFrame:
    """Keep probes for which an earlier line with the same `key` and `length` meets `is_match`."""
    line = F.struct(
        F.struct(*_PLACE).alias("place"),
        *sorted({"parity", "line"} & {*probes.columns})
    )
    is_earlier = F.col("target.place") < F.col("probe.place")
    join_sides = probes.withColumn("probe", line), targets.withColumn("target", line)
    return tiled_join(*join_sides, _INDEX, is_earlier & is_match, "left_semi").drop(
        "probe"
    )


def _find_near_duplicate_lines(
    lines: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Return the positions of first occurrences that are within `max_edits` of an earlier line.

    A single match is enough, so variants of the same line are never materialized as pairs. Probes
    are prefiltered on a 64-bit parity signature before the full lines are compared.
    """
    hits = stored(_find_index_hits(first_occurrences, max_edits), "hits")
    candidates = Lookup.of(hits.select(*_PLACE).distinct()).join(
        lines, _PLACE, "left_semi"
    )
    texts = stored(
        candidates.withColumn("parity", bigram_parity(F.col("line"))), "lines"
    )
    hits = reduce(DataFrame.union, _split_skewed_buckets(hits, texts, max_edits))
    hits = null_safe_join(hits, texts.drop("line"), _PLACE)

    lengths = F.explode(
        F.sequence(F.col("length") - max_edits, F.col("length") + max_edits)
    )
    probes, targets = hits.withColumn("length", lengths), hits.filter("is_own")
    parity_filter = (
        hamming_distance(F.col("probe.parity"), F.col("target.parity")) <= 4 * max_edits
    )
    probes = stored(
        _filter_matched_probes(probes, targets, parity_filter).distinct(), "probes"
    )
    targets = targets.join(probes.select(*_INDEX).distinct(), _INDEX, "left_semi")

    probes, targets = (
        null_safe_join(side, texts.drop("parity"), _PLACE) for side in (probes, targets)
    )
    is_similar = (
        edit_distance(F.col("probe.line"), F.col("target.line"), max_edits) <= max_edits
    )
    return _filter_matched_probes(probes, targets, parity_filter & is_similar).select(
        *_PLACE
    )


def _rebuild_text(text: Column, first_indices: Column, near_indices: Column) -> Column:
    """Return a struct of the deduplicated `text`, `n_lines` and the `exact` duplicate indices.

    Exact duplicates are the non-blank lines that are not in `first_indices`.
    """

    def deduplicate(lines: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(lines) - 1)

        def build_result(exact_indices: Column) -> Column:
            retained = F.array_except(indices, F.concat(exact_indices, near_indices))
            return F.struct(
                F.array_join(F.transform(retained, lambda i: lines[i]), "\n").alias(
                    "text"
                ),
                (F.size(exact_indices) + F.size(first_indices)).alias("n_lines"),
                exact_indices.alias("exact"),
            )

        duplicate_or_blank = F.array_except(indices, first_indices)
        return let(
            F.filter(duplicate_or_blank, lambda i: _trim_line(lines[i]) != ""),
            build_result,
        )

    return let(F.split(F.coalesce(text, F.lit("")), "\n"), deduplicate)


def drop_similar_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 12
) -> DataFrame:
    """Remove lines within `max_edits` of an earlier line from `docs` (`doc_id`, `text`).

    Lines are ordered by `doc_id`, nulls first, then by position. Comparisons ignore leading and
    trailing spaces, tabs and carriage returns. The earlier line may itself have been removed.
    Lines shorter than `min_chars` characters must match exactly, since a few edits can change
    their meaning.

    Adds `n_lines` (non-blank lines before removal), `n_removed`, and the zero-based indices of the
    removed lines in `exact_lines` and `near_lines`. Every row is returned, even if its text ends up
    empty. Blank lines and null texts are preserved. Rows with the same id and text are treated as
    one document and get the same result; different texts with the same id are ordered by hash.
    """
    if min_chars <= max_edits:
        raise ValueError("min_chars must exceed max_edits, so that no segment is empty")
    lines = _explode_lines(docs)
    first_occurrences = stored(
        _get_first_occurrences(lines, max_edits, min_chars), "first-lines"
    )
    near_duplicates = _find_near_duplicate_lines(
        lines, first_occurrences, max_edits
    ).withColumnRenamed("line_no", "near_no")
    indices_by_doc = (
        first_occurrences.select(*_PLACE)
        .unionByName(near_duplicates, allowMissingColumns=True)
        .groupBy(*_DOCUMENT)
        .agg(
            F.collect_list("line_no").alias("first"),
            F.collect_set("near_no").alias("near"),
        )
    )
    rows = pack_rows(docs, doc_id=F.col("doc_id"), version=F.hash("text"))
    rows = null_safe_join(rows, indices_by_doc.hint("shuffle_hash"), _DOCUMENT, "left")
    first_indices, near_duplicates = (
        F.sort_array(F.coalesce(name, F.array())) for name in ("first", "near")
    )
    text = F.col("row.text")
    return unpack_rows(
        rows.withColumn(
            "new",
            with_optimizer_barrier(_rebuild_text(text, first_indices, near_duplicates)),
        ),
        text=F.when(text.isNotNull(), F.col("new.text")),
        n_lines=F.col("new.n_lines"),
        n_removed=F.size("new.exact") + F.size(near_duplicates),
        exact_lines=F.col("new.exact"),
        near_lines=near_duplicates,
    )
