"""Extract the main text of web pages by diffing each against nearby pages on the same site.

Pages with neighbouring URLs share a template. Their lines are aligned by longest common
subsequence (LCS), and lines that a page shares with both of its reference pages are removed.

Diffing cannot detect boilerplate that varies between pages, such as adverts and comments, and
would remove a sentence that two articles happen to share. Explicit markup (see `html_lines`)
therefore takes precedence: marked boilerplate is removed and marked article prose is preserved.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fareledger.llm.frames import stored, text_or_empty
from fareledger.llm.html_lines import FURNITURE, PROSE, UNMARKED, extract_page_lines
from fareledger.llm.tokens import slice_batches
from fareledger.operators.joins import Lookup
from fareledger.operators.skew import Salting

# Number of pages to diff against, chosen from this many neighbours on each side.
NUM_REFERENCE_PAGES = 2

# Pages with the same host and HTML are treated as a single page.
_PAGE_FIELDS = {"host": pa.string(), "version": pa.int64()}
_FINGERPRINTS_SCHEMA = pa.schema(
    {**_PAGE_FIELDS, "path": pa.string(), "hashes": pa.binary(), "roles": pa.binary()}
)
_DELETIONS_SCHEMA = pa.schema({**_PAGE_FIELDS, "shared": pa.string()})
_LINES_SCHEMA = pa.schema(
    {
        **_PAGE_FIELDS,
        "page_id": pa.int64(),
        "url": pa.string(),
        "lines": pa.list_(pa.string()),
    }
)


def _lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    right, row = np.array(right), np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == value))
        )
    return row


def find_lcs_positions(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of an LCS, using Hirschberg's linear-space algorithm."""
    common = set(left) & set(right)
    positions = [i for i, value in enumerate(left) if value in common]
    left, right = [left[i] for i in positions], [
        value for value in right if value in common
    ]
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    left, right = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )

    middle = [0] if len(left) == 1 and left[0] in right else []
    if len(left) > 1 and right:
        half = len(left) // 2
        backward_lengths = _lcs_lengths(left[half:][::-1], right[::-1])[::-1]
        split = int(np.argmax(_lcs_lengths(left[:half], right) + backward_lengths))
        middle = find_lcs_positions(left[:half], right[:split])
        middle += [half + i for i in find_lcs_positions(left[half:], right[split:])]
    return (
        positions[:prefix_len]
        + [positions[prefix_len + i] for i in middle]
        + positions[prefix_len + len(left) :]
    )


def _iter_page_lines(
    batch: pa.RecordBatch, use_markup: bool
) -> Iterator[list[tuple[str, int]]]:
    for html in batch["html"].to_pylist():
        lines = extract_page_lines(html)
        yield lines if use_markup else [(text, UNMARKED) for text, _ in lines]


def _fingerprint_pages(
    batches: Iterable[pa.RecordBatch], use_markup: bool
) -> Iterator[pa.RecordBatch]:
    """Fingerprint each page using five bytes per line: a CRC-32 checksum and the line's role."""
    for batch in slice_batches(batches, "html"):
        hashes, roles = [], []
        for lines in _iter_page_lines(batch, use_markup):
            checksums = [zlib.crc32(text.encode()) for text, _ in lines]
            hashes.append(np.array(checksums, "<u4").tobytes())
            roles.append(bytes(role for _, role in lines))
        yield pa.record_batch(
            [*batch.select([*_PAGE_FIELDS, "path"]).columns, hashes, roles],
            _FINGERPRINTS_SCHEMA,
        )


def _with_neighbours(fingerprints: DataFrame) -> DataFrame:
    """Add each page's `neighbours` on the same host, in path order.

    Pages are range-partitioned to handle hosts of any size. Pages near a partition boundary get
    their neighbours in a second pass, which shuffles only the boundary rows by host.
    """
    sort_keys = ["path", "version"]
    partitioned = fingerprints.repartitionByRange("host", *sort_keys).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = stored(partitioned, "ranges")

    def add_neighbours(pages: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*sort_keys)
        offsets = [
            offset
            for distance in range(1, NUM_REFERENCE_PAGES + 1)
            for offset in (-distance, distance)
        ]
        neighbours = [
            F.lead(F.struct("path", "hashes"), offset).over(window)
            for offset in offsets
        ]
        return pages.withColumn("neighbours", F.array(*neighbours))

    partition_window = Window.partitionBy("host", "range").orderBy(*sort_keys)
    row_number = F.row_number().over(partition_window)
    unbounded_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.count("*").over(unbounded_window)
    with_depth = partitioned.withColumn(
        "depth", F.least(row_number, row_count + 1 - row_number)
    )
    interior = add_neighbours(with_depth, "host", "range").where(
        F.col("depth") > NUM_REFERENCE_PAGES
    )
    boundary = add_neighbours(
        with_depth.where(F.col("depth") <= 2 * NUM_REFERENCE_PAGES), "host"
    )
    return interior.unionByName(boundary.where(F.col("depth") <= NUM_REFERENCE_PAGES))


def _find_shared_lines(page: dict) -> list[int]:
    """Return the indices of lines that align with every reference page, excluding article prose.

    Reference pages are the neighbours with the longest common path prefix. A neighbour containing
    all of the page's content is skipped, since a duplicate reveals nothing about the template.
    """
    page_hashes = np.frombuffer(page["hashes"], "<u4").tolist()
    roles = page["roles"]
    content_hashes = {
        line_hash for line_hash, role in zip(page_hashes, roles) if role != FURNITURE
    }
    sorted_neighbours = sorted(
        filter(None, page["neighbours"]),
        key=lambda neighbour: -len(commonprefix([page["path"], neighbour["path"]])),
    )
    neighbour_hashes = [
        np.frombuffer(neighbour["hashes"], "<u4").tolist()
        for neighbour in sorted_neighbours
    ]
    references = [
        hashes for hashes in neighbour_hashes if not content_hashes.issubset(hashes)
    ][:NUM_REFERENCE_PAGES]
    aligned = [
        set(find_lcs_positions(page_hashes, hashes)) for hashes in references
    ] or [set()]
    return [i for i in sorted(set.intersection(*aligned)) if roles[i] != PROSE]


def _diff_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "hashes"):
        shared_indices = [
            ",".join(map(str, _find_shared_lines(page))) for page in batch.to_pylist()
        ]
        yield pa.record_batch(
            [*batch.select(list(_PAGE_FIELDS)).columns, shared_indices],
            _DELETIONS_SCHEMA,
        )


def _extract_content_lines(
    batches: Iterable[pa.RecordBatch], use_markup: bool
) -> Iterator[pa.RecordBatch]:
    """Extract each page's lines, replacing marked boilerplate with null."""
    for batch in slice_batches(batches, "html"):
        lines = [
            [None if role == FURNITURE else text for text, role in lines]
            for lines in _iter_page_lines(batch, use_markup)
        ]
        yield pa.record_batch(
            [*batch.select([*_PAGE_FIELDS, "page_id", "url"]).columns, lines],
            _LINES_SCHEMA,
        )


def extract_main_text(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Extract the main text from each row of `pages` (`page_id`, `url`, `html`).

    Returns `page_id`, `url`, `text` (the remaining blocks joined by newlines), `n_chars` and
    `n_shared_lines` (the number of lines removed by diffing). If `use_markup` is false, only
    diffing removes lines and article prose is not protected.

    Null HTML produces empty text. A page whose URL is null or has no host, or that is the only page
    on its host, has no reference pages, so only marked boilerplate is removed. Duplicate rows get
    the same result and are never diffed against each other. Ties on path are broken by HTML hash.
    """
    url = F.col("url")
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)", 1
    )
    pages = pages.select(
        F.make_valid_utf8(F.nullif(F.lower(host), F.lit(""))).alias("host"),
        F.xxhash64("html").alias("version"),
        text_or_empty(F.regexp_extract(url, r"//[^/?#]*([^#]*)", 1)).alias("path"),
        F.col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        text_or_empty("html").alias("html"),
    )
    fingerprint_fn = partial(_fingerprint_pages, use_markup=use_markup)
    fingerprints = pages.drop("page_id", "url").mapInArrow(
        fingerprint_fn, from_arrow_schema(_FINGERPRINTS_SCHEMA)
    )
    fingerprints = stored(fingerprints, "outlines")
    distinct_pages = (
        fingerprints.where(F.col("host").isNotNull() & (F.length("roles") > 0))
        .groupBy(*_PAGE_FIELDS, "hashes", "roles")
        .agg(F.min("path").alias("path"))
    )
    diffs = _with_neighbours(distinct_pages).mapInArrow(
        _diff_pages, from_arrow_schema(_DELETIONS_SCHEMA)
    )
    deletions = Lookup.of(diffs.where(F.col("shared") != ""))

    lines = pages.mapInArrow(
        partial(_extract_content_lines, use_markup=use_markup),
        from_arrow_schema(_LINES_SCHEMA),
    )
    shared_indices = F.coalesce(F.split("shared", ",").cast("array<int>"), F.array())
    retained_indices = F.array_except(
        F.transform("lines", lambda _, i: i), shared_indices
    )
    text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    salting = (
        None
        if deletions.fits_broadcast
        else Salting.measure(fingerprints, list(_PAGE_FIELDS))
    )
    return (
        deletions.join(lines, list(_PAGE_FIELDS), "left", salting)
        .select("page_id", "url", text.alias("text"), "shared")
        .withColumns(
            {
                "n_chars": F.length("text").cast("long"),
                "n_shared_lines": F.size(shared_indices),
            }
        )
        .drop("shared")
    )
