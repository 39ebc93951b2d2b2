"""Data profiling. Each profile takes one pass and shuffles only partial aggregates."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from fareledger.functions.columns import alias_columns, named
from fareledger.functions.numbers import percentage, sum_or_zero
from fareledger.sources.literal import literal_table
from fareledger.workspace import checkpoint

AggregatesByLabel = Mapping[str | int, Mapping[str, Column]]

_NUMERIC_AGGREGATES = {
    "count": F.count,
    "mean": F.avg,
    "stddev": F.stddev_samp,
    "min": F.min,
    "max": F.max,
}
_SUMMARY_SCHEMA = """column_name string, count long, mean double, stddev double,
    min double, max double, min_text string, max_text string"""


def _to_struct_array(label_col: str, aggregates: AggregatesByLabel) -> Column:
    structs = [
        F.struct(F.lit(key).alias(label_col), *alias_columns(aggs))
        for key, aggs in aggregates.items()
    ]
    return F.array(*structs)


def aggregate_to_rows(
    df: DataFrame, label_col: str, aggregates: AggregatesByLabel
) -> DataFrame:
    """Aggregate `df` once and return one row per entry of `aggregates`, even if `df` is empty.

    Each row has the entry's key in `label_col`, followed by its aggregate columns.
    """
    return df.agg(_to_struct_array(label_col, aggregates).alias("rows")).select(
        F.inline("rows")
    )


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending a `label_col` column with each row's source table name."""
    labelled = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def dataset_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each named table."""
    shapes = {
        name: df.agg(
            F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_cols")
        )
        for name, df in tables.items()
    }
    return union_with_label("dataset", shapes)


def preview(
    df: DataFrame, n: int = 10, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return `n` arbitrary rows, or the first `n` by `order_by` for a deterministic result."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def _null_count_aggregates(columns: Sequence[str]) -> AggregatesByLabel:
    return {
        name: {"null_count": F.count("*") - F.count(named(name))} for name in columns
    }


def _sort_by_null_count(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.desc("null_count"), "column_name")


def null_counts(df: DataFrame) -> DataFrame:
    """Count nulls per column, highest first. NaN and empty strings do not count as null."""
    return _sort_by_null_count(
        aggregate_to_rows(df, "column_name", _null_count_aggregates(df.columns))
    )


def count_columns_with_nulls(columns: Sequence[str]) -> Column:
    """Return an aggregate expression counting the `columns` that contain at least one null."""
    return sum((F.count(named(name)) < F.count("*")).cast("int") for name in columns)


def null_column_count(df: DataFrame) -> DataFrame:
    """Return one row with the number of columns that contain at least one null."""
    return df.agg(count_columns_with_nulls(df.columns).alias("n_columns"))


def _numeric_aggregates(columns: Sequence[str]) -> AggregatesByLabel:
    def build_aggregates(column: Column) -> dict[str, Column]:
        return {
            name: agg_func(column) for name, agg_func in _NUMERIC_AGGREGATES.items()
        }

    return {name: build_aggregates(named(name).cast("double")) for name in columns}


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of the numeric `columns`."""
    return aggregate_to_rows(df, "column_name", _numeric_aggregates(columns))


def compute_null_and_numeric_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, DataFrame]:
    """Eagerly compute `null_counts` and the `numeric_summary` of `columns` in one pass."""
    null_stats = _to_struct_array(
        "column_name", _null_count_aggregates(df.columns)
    ).alias("nulls")
    numeric_stats = _to_struct_array("column_name", _numeric_aggregates(columns)).alias(
        "numbers"
    )
    stats_df = checkpoint(df.agg(null_stats, numeric_stats)).coalesce(1)
    return {
        "null_counts": _sort_by_null_count(stats_df.select(F.inline("nulls"))),
        "numeric_summary": stats_df.select(F.inline("numbers")),
    }


def text_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, min and max (in code point order) of each of the string `columns`."""

    def build_aggregates(column: Column) -> dict[str, Column]:
        return {
            "count": F.count(column),
            "min_text": F.min(column),
            "max_text": F.max(column),
        }

    return aggregate_to_rows(
        df, "column_name", {name: build_aggregates(named(name)) for name in columns}
    )


def table_summary(df: DataFrame) -> DataFrame:
    """Combine `numeric_summary` for all numeric columns with `text_summary` for all string columns.

    The two read different columns. In a single aggregation, the string aggregates would disable
    Spark's code generation for the numeric ones.
    """
    summary = literal_table(df.sparkSession, [], _SUMMARY_SCHEMA)
    for data_type, summarise in (
        (NumericType, numeric_summary),
        (StringType, text_summary),
    ):
        if columns := [
            field.name for field in df.schema if isinstance(field.dataType, data_type)
        ]:
            summary = summary.unionByName(
                summarise(df, columns), allowMissingColumns=True
            )
    return summary


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `columns`, including those with nulls."""
    return df.select(*map(named, columns)).distinct()


def repeated_rows(df: DataFrame) -> DataFrame:
    """Return one row with the row count, duplicate count (`surplus_rows`) and max copies of a row."""
    row_counts = df.groupBy(*map(named, df.columns)).agg(F.count("*").alias("_copies"))
    return row_counts.agg(
        sum_or_zero("_copies").alias("n_rows"),
        sum_or_zero(F.col("_copies") - 1).alias("surplus_rows"),
        F.max("_copies").alias("most_copies"),
    )


def value_counts_by_column(
    df: DataFrame, expressions: Mapping[str, Column], label_col: str, value_col: str
) -> DataFrame:
    """Compute the value counts of several expressions in one pass."""
    pairs = [
        F.struct(F.lit(name).alias(label_col), expr.alias(value_col))
        for name, expr in expressions.items()
    ]
    return df.select(F.inline(F.array(*pairs))).groupBy(label_col, value_col).count()


def prefix_counts(df: DataFrame, columns: Sequence[str], n: int = 1) -> DataFrame:
    """Count rows by the first `n` code points of each column, most frequent first."""
    prefixes = {name: F.substring(named(name).cast("string"), 1, n) for name in columns}
    counts = value_counts_by_column(df, prefixes, "column_name", "first_char")
    return counts.orderBy("column_name", F.desc("count"), "first_char")


def length_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows by the string length, in code points, of each column, shortest first."""
    lengths = {name: F.length(named(name).cast("string")) for name in columns}
    counts = value_counts_by_column(df, lengths, "column_name", "str_length")
    return counts.orderBy("column_name", F.asc_nulls_last("str_length"))


def value_frequencies(df: DataFrame, column: str, share_name: str = "pct") -> DataFrame:
    """Return the count and percentage of rows for each value of `column`, most frequent first."""
    return with_percentages(df.groupBy(column).count(), column, share_name)


def with_percentages(
    counts: DataFrame, column: str, share_name: str = "pct"
) -> DataFrame:
    """Compute `value_frequencies` from a precomputed `count` per value."""
    frequencies = counts.withColumn(
        share_name, percentage("count", counts.agg(F.sum("count")).scalar())
    )
    return frequencies.orderBy(F.desc("count"), F.asc_nulls_last(column))


def match_rate_aggregates(condition: Column, places: int = 2) -> dict[str, Column]:
    """Return aggregates for the rows matching `condition`, the total rows and the match percentage."""
    matched = F.count_if(condition)
    total = F.count("*")
    return {
        "matched": matched,
        "total": total,
        "pct": percentage(matched, total, places),
    }


def match_rate(df: DataFrame, condition: Column, places: int = 2) -> DataFrame:
    """Return one row with the `match_rate_aggregates` of `condition`."""
    return df.agg(*alias_columns(match_rate_aggregates(condition, places)))
