"""CSV reading, writing and strict parsing.

`read_csv` wraps Spark's built-in reader and is meant for trusted files. It pads short lines, trims
numbers and accepts "NaN", so corrupt data can go undetected. The parsing functions work on numbered
lines and are strict: each line is one record, which is either well formed or reported as malformed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructType,
)

from fareledger.functions.columns import (
    all_of,
    any_of,
    with_optimizer_barrier,
    first_match,
    is_true,
)
from fareledger.operators.joins import Lookup

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with a header. Without `schema`, types are inferred in an extra pass."""
    return spark.read.csv(
        path, schema, header=True, escape='"', inferSchema=schema is None
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory as CSV with a header, preserving surrounding whitespace."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per `line`, with its `file`, input `split` and `serial` number.

    Serial numbers are consecutive within a split. Materialize them before calling
    `with_line_numbers` to derive line numbers.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )


def with_line_numbers(materialized_df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows matching `condition` with `line_no`, the 1-based line number in the file.

    `materialized_df` must have a row for every line from `read_lines`. The source files are not
    read again, since a second scan might produce different input splits.
    """
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split")
    ) - F.col("lines")
    offsets = Lookup.of(
        materialized_df.groupBy("file", "split")
        .agg(F.count("*").alias("lines"), F.min("serial").alias("first"))
        .select("file", "split", (preceding_lines + 1 - F.col("first")).alias("offset"))
    )
    line_no = (F.col("serial") + F.col("offset")).alias("line_no")
    other_columns = materialized_df.drop("file", "split", "serial").columns
    return offsets.join(materialized_df.filter(condition), ["file", "split"]).select(
        "file", line_no, *other_columns
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if quotes do not enclose a whole field."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(raw_fields, _unquote)
    )


def _contains_any(field: Column, characters: str) -> Column:
    return any_of(field.contains(character) for character in characters)


def _parse_field(field: Column, data_type: DataType) -> Column:
    """Strictly parse a field as `data_type`, returning null if it is empty or invalid.

    A cast alone accepts padding, "5d", "NaN" and hexadecimal. Checking the first and last
    characters rejects all but hexadecimal, at a fraction of the cost of a regular expression.
    """
    if isinstance(data_type, StringType):
        return F.when(field != "", field)
    # In code point order, "+", "-" and "." come just before the digits, and ":" just after.
    has_valid_ends = (
        (field >= "+") & (field < ":") & F.substring(field, -1, 1).between(".", "9")
    )
    if isinstance(data_type, IntegralType):
        return F.when(
            has_valid_ends & ~_contains_any(field, ".eE"), field.try_cast(data_type)
        )
    if isinstance(data_type, DoubleType):
        return F.when(
            has_valid_ends & ~_contains_any(field, "xX"), field.try_cast(data_type)
        )
    raise TypeError(f"no strict CSV parsing for {data_type.simpleString()}")


def _is_finite(number: Column) -> Column:
    return is_true(F.abs(number.cast("double")) < float("inf"))


def _is_record(column_names: Sequence[str]) -> Column:
    """Check that the line is neither empty nor a header."""
    return ~F.col("line").isin("", ",".join(column_names))


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "fields", with_optimizer_barrier(_split_fields(F.col("line")))
    )


def _with_parsed_values(
    lines: DataFrame, schema: StructType
) -> tuple[DataFrame, dict[str, Column]]:
    """Return `lines` with `fields` and parsed columns, plus a validity check per numeric column."""
    parsed_columns, validity_checks = {}, {}
    for position, column in enumerate(schema):
        field = F.get("fields", position)
        parsed_columns[column.name] = _parse_field(field, column.dataType)
        if not isinstance(column.dataType, StringType):
            validity_checks[column.name] = _is_finite(F.col(column.name)) | (
                field == ""
            )
    return _with_fields(lines).withColumns(parsed_columns), validity_checks


def parse_lines(
    lines: DataFrame, schema: StructType, keep_all: bool = False
) -> DataFrame:
    """Parse records, replacing `line` with `well_formed`, the schema's columns and `rejected_line`.

    A record is well formed if it has one field per column, and each is empty (null) or a valid
    value of the column's type. Otherwise its parsed columns are null and `rejected_line` holds the
    raw text. Empty lines and header lines are dropped, or kept as rows of nulls with `keep_all`.
    """
    is_record = _is_record(schema.names)
    parsed_df, validity_checks = _with_parsed_values(
        lines if keep_all else lines.filter(is_record), schema
    )
    is_valid = all_of(
        [F.size("fields").eqNullSafe(len(schema)), *validity_checks.values()]
    )
    well_formed = F.col("well_formed")
    return parsed_df.withColumn(
        "well_formed", with_optimizer_barrier(F.when(is_record, is_valid))
    ).select(
        *lines.drop("line").columns,
        "well_formed",
        *(F.when(well_formed, F.col(name)).alias(name) for name in schema.names),
        F.when(~well_formed, F.col("line")).alias("rejected_line"),
    )


def diagnose_malformed_lines(rejected_df: DataFrame, schema: StructType) -> DataFrame:
    """Add `n_fields`, a `reason` and the first invalid `column_name` to each malformed `line`."""
    parsed_df, validity_checks = _with_parsed_values(rejected_df, schema)
    n_fields = F.array_size("fields")
    reasons = {
        "stray_quote": n_fields.isNull(),
        "too_few_fields": n_fields < len(schema),
        "too_many_fields": n_fields > len(schema),
    }
    first_invalid_column = F.coalesce(
        *(F.when(~is_valid, name) for name, is_valid in validity_checks.items()),
        F.lit(None),
    )
    return parsed_df.select(
        *rejected_df.columns,
        n_fields.alias("n_fields"),
        first_match(reasons, otherwise="bad_number").alias("reason"),
        F.when(n_fields == len(schema), first_invalid_column).alias("column_name"),
    )


def infer_types(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Infer each column's narrowest type from all records with the expected number of fields.

    Each field is counted once as empty, integer, decimal or text, so the result also shows when a
    few corrupt values force a column to a wider type.
    """
    field = F.col("field")
    type_checks = {
        "empty": field == "",
        "int": _parse_field(field, IntegerType()).isNotNull(),
        "bigint": _parse_field(field, LongType()).isNotNull(),
        "double": _is_finite(_parse_field(field, DoubleType())),
    }
    type_counts_df = (
        _with_fields(lines.filter(_is_record(column_names)))
        .filter(F.size("fields") == len(column_names))
        .select(F.posexplode("fields").alias("index", "field"))
        .groupBy("index", first_match(type_checks, otherwise="string").alias("kind"))
        .count()
    )
    # Ensure every column has an output row, even if there are no records.
    column_indexes_df = lines.sparkSession.range(0, len(column_names), 1, 1).select(
        F.col("id").cast("int").alias("index")
    )

    def count_fields(*type_names: str) -> Column:
        return F.sum(
            F.when(F.col("kind").isin(*type_names), F.col("count")).otherwise(0)
        )

    type_precedence = ("string", "double", "bigint", "int")
    inferred_type = F.coalesce(
        *(F.when(count_fields(t) > 0, t) for t in type_precedence), F.lit("string")
    )
    return (
        type_counts_df.unionByName(column_indexes_df, allowMissingColumns=True)
        .groupBy(
            F.get(F.lit(list(column_names)), "index").alias("column_name"),
            (F.col("index") + 1).alias("position"),
        )
        .agg(
            inferred_type.alias("inferred_type"),
            count_fields("empty").alias("n_empty"),
            count_fields("int", "bigint").alias("n_integer"),
            count_fields("double").alias("n_decimal"),
            count_fields("string").alias("n_text"),
        )
        .orderBy("position")
    )
