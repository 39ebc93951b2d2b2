"""Tests for data profiling on tables with arbitrary schemas."""

import math
from collections import Counter
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fareledger.operators import profiling
from fareledger.queries.profiles import null_counts, trips_preview
from fareledger.sources import tables
from tests.compare import collect_column, collect_rows


@pytest.fixture(scope="module")
def mixed(spark):
    return spark.createDataFrame(
        pa.table(
            {
                "price.net": [1.0, 3.0, None, None],
                "odd`name": ["", "𝐂b", "Ｃ", None],
                "single": pa.array([7, None, None, None], pa.int32()),
                "day": [date(2016, 1, 1)] * 4,
            }
        )
    )


def test_null_counts_are_sorted_descending(mixed):
    expected = [("single", 3), ("price.net", 2), ("odd`name", 1), ("day", 0)]
    assert collect_rows(profiling.null_counts(mixed)) == expected
    assert collect_rows(profiling.null_column_count(mixed)) == [(3,)]


def test_null_counts_query_sorts_by_table_then_descending_count(spark, small_dir):
    rows = collect_rows(null_counts(spark, small_dir))
    assert rows == sorted(rows, key=lambda row: (row[0], -row[2]))


def test_nan_is_not_null(spark):
    assert collect_rows(
        profiling.null_counts(spark.range(1).select(F.lit(math.nan).alias("x")))
    ) == [("x", 0)]


def test_summary_includes_only_numeric_and_string_columns(mixed):
    assert set(collect_rows(profiling.table_summary(mixed))) == {
        ("price.net", 2, 2.0, math.sqrt(2), 1.0, 3.0, None, None),
        ("single", 1, 7.0, None, 7.0, 7.0, None, None),
        ("odd`name", 3, None, None, None, None, "", "𝐂b"),
    }


def test_summary_schema_is_independent_of_input(mixed):
    summary_df = profiling.table_summary(mixed.select("day"))
    assert summary_df.isEmpty()
    assert summary_df.dtypes == profiling.table_summary(mixed).dtypes


def test_prefixes_and_lengths_count_code_points(mixed):
    df = mixed.union(mixed.filter("`price.net` = 3"))
    assert (
        collect_column(profiling.prefix_counts(df, ["odd`name"]), "first_char")[0]
        == "𝐂"
    )
    lengths_df = profiling.length_counts(df, ["odd`name"]).drop("column_name")
    assert collect_rows(lengths_df) == [(0, 1), (1, 1), (2, 2), (None, 1)]


def test_value_frequencies_are_sorted_descending(mixed):
    assert collect_rows(profiling.value_frequencies(mixed, "single")) == [
        (None, 3, 75.0),
        (7, 1, 25.0),
    ]


def test_preview_returns_subset_of_source_rows(spark, awkward_dir):
    preview_rows = Counter(collect_rows(trips_preview(spark, awkward_dir)))
    assert preview_rows.total() == 10
    assert preview_rows <= Counter(collect_rows(tables.trips(spark, awkward_dir)))


def test_ordered_preview_is_deterministic(spark):
    df = spark.range(100).repartition(5)
    assert collect_column(profiling.preview(df, 3, order_by=[F.desc("id")]), "id") == [
        99,
        98,
        97,
    ]
