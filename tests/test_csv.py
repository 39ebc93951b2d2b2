"""Tests for CSV parsing. All lines, valid or malformed, are synthetic."""

import csv as python_csv
import io
import itertools
import re
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareledger.queries.sql_parts import DECIMAL_PATTERN, INTEGER_PATTERN
from fareledger.schemas import WALLET_COLUMNS, WALLET_SCHEMA
from fareledger.sources import csv
from fareledger.workspace import stage
from tests.compare import (
    assert_results_equal,
    collect_column,
    collect_rows,
    collect_sorted_rows,
)
from tests.rows import CSV_HEADER, make_lines_df, make_transactions_df, make_transaction

VALID_LINE = "1,PAYMENT,9.5,C1,10,0.5,M2,0.0,0.0,0,0"


def line(**overrides) -> str:
    return ",".join(
        (dict(zip(WALLET_COLUMNS, VALID_LINE.split(","))) | overrides).values()
    )


def parse(spark, lines):
    return csv.parse_lines(make_lines_df(spark, lines), WALLET_SCHEMA)


def test_parses_fields_written_by_python_csv_module(spark):
    rng = Random(5)
    records = [
        ["".join(rng.choices('a ,"\\é𝐂', k=rng.randrange(4))) for _ in range(3)]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    python_csv.writer(buffer).writerows(records)
    lines = make_lines_df(spark, buffer.getvalue().splitlines())
    parsed = csv.parse_lines(lines, StructType.fromDDL("x string, y string, z string"))
    assert collect_rows(parsed.select("x", "y", "z").fillna("")) == list(
        map(tuple, records)
    )


@pytest.mark.parametrize(
    "data_type, grammar", [("int", INTEGER_PATTERN), ("double", DECIMAL_PATTERN)]
)
def test_numeric_validation_matches_grammar_on_short_strings(spark, data_type, grammar):
    alphabets = dict.fromkeys([1, 2, 3], "01+-./eEdfL_ \t\x00\x7f٣") | {5: "0.eXxp-"}
    candidates = [
        "".join(characters)
        for length, alphabet in alphabets.items()
        for characters in itertools.product(alphabet, repeat=length)
    ]
    parsed = csv.parse_lines(
        make_lines_df(spark, candidates), StructType.fromDDL(f"n {data_type}")
    )
    assert collect_column(parsed, "well_formed") == [
        bool(re.fullmatch(grammar, text)) for text in candidates
    ]


def test_parses_supported_numeric_formats(spark):
    amounts = {"1.0E7": 1e7, "+5": 5.0, "-.5": -0.5, "2.": 2.0, '"3e-2"': 0.03}
    amounts |= {"": None, '""': None}
    parsed = parse(spark, [line(amount=text) for text in amounts])
    assert collect_rows(parsed.select("well_formed", "amount")) == [
        (True, x) for x in amounts.values()
    ]


def test_malformed_lines_keep_raw_text_with_null_fields(spark):
    malformed_lines = [
        *(
            line(amount=x)
            for x in (" 1", "1 ", "NaN", "1e999", "5d", '"1,000"', "-", "1.2.3", "e")
        ),
        *(line(step=x) for x in ("1.0", "1e2", "2147483648", "+", "1-", "٣")),
        line(nameOrig='"unclosed'),
        VALID_LINE + ",",
        VALID_LINE + "\n",
        VALID_LINE[:-2],
        " ",
    ]
    assert collect_rows(parse(spark, malformed_lines)) == [
        (line_no, False, *[None] * 11, text)
        for line_no, text in enumerate(malformed_lines, start=1)
    ]


def test_headers_and_empty_lines_are_skipped_anywhere(spark):
    parsed = parse(
        spark, [CSV_HEADER, VALID_LINE, "", line(type='"open'), CSV_HEADER, VALID_LINE]
    )
    assert collect_rows(parsed.select("line_no", "well_formed")) == [
        (2, True),
        (4, False),
        (6, True),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    parsed = parse(spark, [line(nameDest='"' + 'a,""' * 100_000 + '"')])
    assert collect_column(parsed, "nameDest") == ['a,"' * 100_000]


def test_rejects_long_line_with_malformed_last_field(spark):
    digits = "1" * 200_000
    long_lines = [
        line(
            amount=digits, nameOrig=f'"{digits}"', nameDest=digits, isFlaggedFraud="x"
        ),
        '"a",' * 200_000 + '"',
    ]
    assert collect_column(parse(spark, long_lines), "well_formed") == [False, False]
    inferred = csv.infer_types(make_lines_df(spark, long_lines), WALLET_COLUMNS)
    assert collect_column(inferred.filter("column_name = 'amount'"), "n_text") == [1]


def test_single_incompatible_value_widens_inferred_type(spark):
    lines = [
        "a,b,c,d,e,f",
        "1,1,1,1,,1",
        ",2147483648,1e3,n/a,,9223372036854775808",
        "too,short",
    ]
    assert collect_rows(csv.infer_types(make_lines_df(spark, lines), "abcdef")) == [
        ("a", 1, "int", 1, 1, 0, 0),
        ("b", 2, "bigint", 0, 2, 0, 0),
        ("c", 3, "double", 0, 1, 1, 0),
        ("d", 4, "string", 0, 1, 0, 1),
        ("e", 5, "string", 2, 0, 0, 0),
        ("f", 6, "double", 0, 1, 1, 0),
    ]


def test_csv_round_trips_with_inferred_and_explicit_schema(spark, tmp_path):
    rows = [
        make_transaction(" C1 ", 'M2, "kiosk"', amount=1e7),
        make_transaction(step=None, amount=0.005),
    ]
    transactions = make_transactions_df(spark, rows)
    export_dir = f"{tmp_path}/export"
    csv.write_csv(transactions, export_dir)
    assert_results_equal(csv.read_csv(spark, export_dir), transactions)
    assert_results_equal(csv.read_csv(spark, export_dir, WALLET_SCHEMA), transactions)
    parsed = csv.parse_lines(csv.read_lines(spark, export_dir), WALLET_SCHEMA)
    assert_results_equal(parsed.select(*WALLET_COLUMNS), transactions)


def test_lines_are_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b"first\r\n\r\nthird\r\n")
    lines = csv.with_line_numbers(
        stage(csv.read_lines(spark, str(tmp_path))), F.lit(True)
    )
    assert collect_sorted_rows(lines.drop("file")) == [
        (1, "first"),
        (2, ""),
        (3, "third"),
    ]
