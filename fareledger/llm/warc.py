"""Read and write web archives (`.warc.gz`).

Tasks stream the files through `pyarrow.fs`, so they can be of any size and stored on a mounted disk,
HDFS, S3 or GCS. Each file is read sequentially by one task; multiple files are read in parallel.
"""

import hashlib
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fareledger.llm.frames import stored
from fareledger.llm.tokens import slice_batches
from fareledger.llm.warc_records import Record, encode_record, read_records
from fareledger.operators.joins import Lookup, salted_join
from fareledger.sources import files

_BATCH_BYTES = 2**23
_RECORD_OVERHEAD_BYTES = 1024

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _record_id(date: str, page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _encode_page(page: dict[str, Any], date: str) -> bytes:
    page_id = page["page_id"]
    original_id = page["original"]
    digest = page["digest"].hex()
    is_revisit = original_id is not None and original_id != page_id
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not is_revisit:
        return encode_record(headers, http_headers + page["payload"])
    headers["WARC-Refers-To"] = _record_id(date, original_id, digest)
    # Profile URI defined by the WARC standard for revisits with an identical payload.
    headers["WARC-Profile"] = (
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    )
    return encode_record(headers, http_headers)


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for first_page in pages:
        uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        file_system, path = _resolve_uri(uri)
        with file_system.open_output_stream(
            path, compression=None, buffer_size=2**20
        ) as archive:
            for page in itertools.chain([first_page], pages):
                archive.write(_encode_page(page, date))
                n_records += 1
                if archive.tell() >= file_bytes:
                    break
        yield pa.record_batch({"path": [uri], "n_records": [n_records]})


def write_warc(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 100, file_bytes: int = 2**28
) -> DataFrame:
    """Write `page_id`, `url` and `html` rows as WARC. Return each file's `path` and `n_records`.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the smallest ID is written as a `response`, and the rest as
    `revisit` records that reference it and have no payload. Rows tied for the smallest ID are all
    responses, and a null ID is never referenced. A null URL is written as `about:blank`.

    The returned list is also saved as the `_manifest` table in `folder`, which must not have one
    yet. Use the manifest to read the archives, since failed tasks may leave orphan files behind.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    duplicate_lookup = Lookup.of(
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    file_system, path = files.get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    write_partition = partial(
        _write_files,
        folder=file_system.makeQualified(path).toUri().toASCIIString(),
        date=f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
    )
    manifest = duplicate_lookup.join(pages, ["digest"], "left").mapInArrow(
        write_partition, "path string, n_records long"
    )
    manifest.hint("rebalance").write.parquet(f"{folder}/_manifest/files")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` and `n_records` of each archive that `write_warc` committed to `folder`."""
    return spark.read.parquet(files.escape_glob(f"{folder}/_manifest/files"))


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` of each file matching a glob pattern, for externally produced archives."""
    matched_files = spark.read.format("binaryFile").load(pattern)
    return matched_files.select(F.col("_metadata.file_path").alias("path"))


def _record_to_row(uri: str, record: Record, with_payload: bool) -> dict[str, Any]:
    get_header = record.headers.get
    payload = None if get_header("warc-type") == "revisit" else record.payload
    return {
        "path": uri,
        "offset": record.offset,
        "length": record.length,
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "url": get_header("warc-target-uri", "").strip("<>") or None,
        "date": get_header("warc-date"),
        "page_id": get_header("page-id"),
        "refers_to_record": get_header("warc-refers-to"),
        "payload": payload if with_payload else None,
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": (
            None if payload is None else hashlib.sha256(payload).hexdigest()
        ),
        "problem": record.problem,
    }


def _read_files(
    batches: Iterable[pa.RecordBatch], with_payload: bool, strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        file_system, path = _resolve_uri(uri)
        with file_system.open_input_file(path) as archive:
            for record in read_records(archive):
                if strict and record.problem:
                    raise ValueError(
                        f"{record.problem} at byte {record.offset} of {uri}"
                    )
                rows.append(_record_to_row(uri, record, with_payload))
                buffered_bytes += _RECORD_OVERHEAD_BYTES + len(
                    rows[-1]["payload"] or b""
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_warc(
    archives: DataFrame, with_payload: bool = True, strict: bool = True
) -> DataFrame:
    """Read each distinct file in the `path` column once and return one row per record.

    Validates each record's gzip checksum, content length, block digest and payload digest. An error
    fails the job if `strict`, and is otherwise reported in `problem`. `payload` is the block without
    any HTTP headers, and `payload_digest` is its hex SHA-256; both are null for revisits.
    """
    paths = stored(archives.select("path").dropna().distinct(), "archives")
    records = paths.repartition(max(1, paths.count())).mapInArrow(
        partial(_read_files, with_payload=with_payload, strict=strict),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, whose page ID is added as `refers_to`.

    These columns stay null if the referenced response is not in `records`.
    """
    records = stored(records, "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_columns = ["payload", "payload_bytes", "payload_digest"]
    revisits = records.where(is_revisit).drop(*payload_columns)
    referenced_ids = revisits.select(
        F.col("refers_to_record").alias("record_id")
    ).distinct()
    response = F.struct(F.col("page_id").alias("refers_to"), *payload_columns)
    responses = (
        records.where(~is_revisit)
        .join(referenced_ids, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.min(response).alias("response"))
        .select("refers_to_record", "response.*")
    )
    resolved = salted_join(revisits, responses, ["refers_to_record"], "left")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)
