import base64
import gzip
import hashlib
import io
import random
import tracemalloc

import pytest
from pyspark.errors import PythonException

from fareledger.llm import queries, warc, warc_records
from fareledger.llm.warc_records import encode_record, read_records
from tests.compare import (
    assert_results_equal,
    collect_column,
    collect_sorted_rows,
    run_duckdb_query,
)
from tests.llm.corpus import table, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def resource(payload: bytes) -> bytes:
    return encode_record({"WARC-Type": "resource"}, payload)


def make_warc_record(headers: str, block: bytes) -> bytes:
    return gzip.compress(
        f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("inflate_bytes", [3, 2**20])
@pytest.mark.parametrize("read_bytes", [1, 7, 2**16])
def test_records_are_framed_by_length_regardless_of_buffer_size(
    monkeypatch, read_bytes, inflate_bytes
):
    monkeypatch.setattr(warc_records, "READ_BYTES", read_bytes)
    monkeypatch.setattr(warc_records, "INFLATE_BYTES", inflate_bytes)
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        random.Random(0).randbytes(70_000),
        resource(b"x"),
    ]
    members = [resource(payload) for payload in payloads]
    archive = b"".join(members)
    records = list(read_records(io.BytesIO(archive)))
    assert [(record.payload, record.problem) for record in records] == [
        (p, None) for p in payloads
    ]
    assert [
        archive[record.offset : record.offset + record.length] for record in records
    ] == members


def test_reads_record_from_third_party_writer():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    headers = (
        "warc-type: response\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Length: 23"
    )
    (record,) = read_records(
        io.BytesIO(make_warc_record(headers, b"HTTP/1.1 200 OK\r\n\r\nbody"))
    )
    assert (record.payload, record.problem) == (b"body", None)


# These corrupt records are synthetic test data.
@pytest.mark.parametrize(
    "damaged, problem",
    [
        (make_warc_record("Content-Length: 3", b"body"), "wrong content length"),
        (make_warc_record("Content-Length: many", b"body"), "wrong content length"),
        (
            make_warc_record("Content-Length: " + "9" * 5000, b"body"),
            "wrong content length",
        ),
        (
            make_warc_record(
                "Content-Length: 4\r\nWARC-Block-Digest: sha256:00", b"body"
            ),
            "wrong block digest",
        ),
        (
            make_warc_record(
                "Content-Length: 4\r\nWARC-Payload-Digest: md5:00", b"body"
            ),
            "wrong payload digest",
        ),
        (gzip.compress(b"something else"), "not a WARC record"),
        (resource(b"body")[:-8] + bytes(8), "damaged gzip member"),
        (b"no gzip at all", "damaged gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, problem):
    records = list(read_records(io.BytesIO(resource(b"a") + damaged + resource(b"b"))))
    assert [record.problem for record in records] == [None, problem, None]
    assert records[1].length == len(damaged) and records[2].payload == b"b"


# These synthetic gzip members have a compression ratio of about 1000:1.
@pytest.mark.parametrize(
    "start, problem",
    [
        (b"WARC/1.1\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n", "wrong content length"),
        (b"no head\r\n\r\n", "not a WARC record"),
        (b"no end of the head", "not a WARC record"),
    ],
    ids=["overlong", "headless", "endless"],
)
def test_oversized_gzip_member_is_not_buffered_in_memory(monkeypatch, start, problem):
    monkeypatch.setattr(warc_records, "MAX_HEAD_BYTES", 2**10)
    archive = io.BytesIO(gzip.compress(start + bytes(2**26)) + resource(b"next"))
    tracemalloc.start()
    try:
        records = list(read_records(archive))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [record.problem for record in records] == [problem, None]
    assert records[1].payload == b"next" and peak_bytes < 2**24


def test_truncated_file_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut short.warc.gz").write_bytes(resource(b"a") + resource(b"b")[:-5])
    archives_df = warc.find_archives(spark, f"{tmp_path}/*.warc.gz")
    assert collect_column(warc.read_warc(archives_df, strict=False), "problem") == [
        None,
        "gzip member cut short",
    ]
    with pytest.raises(PythonException, match="cut short at byte"):
        warc.read_warc(archives_df).collect()


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_pages_round_trip(spark, tmp_path):
    small_html = "é" * 49 + "x"
    large_html = "é" * 50
    huge_html = "<p>\r\n\r\n" * 300_000
    rows = [
        (9, "http://a.example/é x\r\nWARC-Type: evil", large_html),
        (4, None, large_html),
        (4, None, large_html),
        (None, "http://a.example/", large_html),
        (5, "http://a.example/", small_html),
        (6, "http://a.example/", small_html),
        (7, "http://a.example/", None),
        (8, "http://a.example/", huge_html),
    ]
    output_dir = str(tmp_path / "with space")
    archives_df = warc.write_warc(
        with_clashing_columns(table(spark, rows, PAGE_SCHEMA)), output_dir, file_bytes=1
    )
    assert collect_column(archives_df, "n_records") == [1] * len(rows)
    (tmp_path / "with space" / "left-by-a-lost-task.warc.gz").write_bytes(
        resource(b"stale")
    )

    result_df = warc.resolve_revisits(
        warc.read_warc(warc.read_manifest(spark, output_dir))
    )
    assert collect_sorted_rows(
        result_df.select("page_id", "record_type", "refers_to", "url", "payload")
    ) == [
        (None, "revisit", 4, "http://a.example/", large_html.encode()),
        (4, "response", None, "about:blank", large_html.encode()),
        (4, "response", None, "about:blank", large_html.encode()),
        (5, "response", None, "http://a.example/", small_html.encode()),
        (6, "response", None, "http://a.example/", small_html.encode()),
        (7, "response", None, "http://a.example/", b""),
        (8, "response", None, "http://a.example/", huge_html.encode()),
        (
            9,
            "revisit",
            4,
            "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20evil",
            large_html.encode(),
        ),
    ]


def test_empty_input_round_trips_to_no_records(spark, tmp_path):
    archives_df = warc.write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert warc.resolve_revisits(warc.read_warc(archives_df)).count() == 0


def test_query_matches_reference_sql_and_writes_standard_gzip_files(
    spark, medium_dir, tmp_path
):
    result_df = queries.archived_pages(spark, medium_dir, str(tmp_path))
    assert_results_equal(
        result_df, run_duckdb_query(queries.ARCHIVED_PAGES_SQL, medium_dir)
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\n") == result_df.count()
