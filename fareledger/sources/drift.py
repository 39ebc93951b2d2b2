"""Detect schema drift and conform DataFrames to an expected schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from fareledger.functions.clock import to_instant, to_wall_clock
from fareledger.functions.columns import named

# Type drift is allowed within a family. Any other type change indicates the wrong input data.
_TYPE_FAMILIES = (NumericType, TimestampType | TimestampNTZType)


class SchemaError(ValueError):
    """Raised when a table does not have the columns that a job requires."""


@dataclass(frozen=True)
class ColumnDrift:
    """An expected column that is missing, or stored with different casing or a different type."""

    name: str
    type: str
    stored_name: str | None
    stored_type: str | None

    def __str__(self) -> str:
        if self.stored_name is None:
            return f"{self.name} {self.type} is missing"
        return f"{self.name} {self.type} is stored as {self.stored_name} {self.stored_type}"


def _fields_by_lowercase_name(schema: StructType) -> dict[str, StructField]:
    return {field.name.lower(): field for field in schema}


def schema_drift(stored: StructType, expected: StructType) -> list[ColumnDrift]:
    """Return the expected columns that differ in `stored`, matching names case-insensitively."""
    stored_fields = _fields_by_lowercase_name(stored)
    drifts = []
    for field in expected:
        stored_field = stored_fields.get(field.name.lower())
        expected_spec = (field.name, field.dataType.simpleString())
        stored_spec = (
            (stored_field.name, stored_field.dataType.simpleString())
            if stored_field
            else (None, None)
        )
        if stored_spec != expected_spec:
            drifts.append(ColumnDrift(*expected_spec, *stored_spec))
    return drifts


def _cast_column(stored: StructField, expected: StructField, zone: str) -> Column:
    data_types = (stored.dataType, expected.dataType)
    is_same_family = any(
        all(isinstance(dtype, family) for dtype in data_types)
        for family in _TYPE_FAMILIES
    )
    if not (is_same_family or stored.dataType in (expected.dataType, NullType())):
        raise SchemaError(
            str(*schema_drift(StructType([stored]), StructType([expected])))
        )
    column = named(stored.name)
    if isinstance(stored.dataType, FractionalType) and isinstance(
        expected.dataType, IntegralType
    ):
        # The cast alone would clamp 2 ** 63 to the maximum bigint.
        column = F.when(column < 2.0**63, column)
    elif data_types == (TimestampType(), TimestampNTZType()):
        column = to_wall_clock(column, zone)
    elif data_types == (TimestampNTZType(), TimestampType()):
        column = to_instant(column, zone)
    return column.try_cast(expected.dataType).alias(expected.name)


def conformed_columns(
    stored: StructType, expected: StructType, zone: str = "UTC"
) -> list[Column]:
    """Build the expressions `conform_to_schema` selects from a table with the `stored` schema."""
    missing = [
        drift for drift in schema_drift(stored, expected) if drift.stored_name is None
    ]
    if missing:
        raise SchemaError("; ".join(map(str, missing)))
    stored_fields = _fields_by_lowercase_name(stored)
    return [
        _cast_column(stored_fields[field.name.lower()], field, zone)
        for field in expected
    ]


def conform_to_schema(
    df: DataFrame, expected: StructType, zone: str = "UTC"
) -> DataFrame:
    """Conform `df` to the expected column names, types and order, dropping extra columns.

    Fractional values cast to integers are truncated, and out-of-range values become null.
    Instants, such as INT96 timestamps, are converted to local time in `zone`, regardless of the
    session time zone. Raises `SchemaError` if a column is missing or has an incompatible type.
    """
    return df.select(*conformed_columns(df.schema, expected, zone))
