"""Pieces of DuckDB SQL that the statements beside the queries share."""

from collections.abc import Iterable

from fareledger.schemas import (
    TRIP_COLUMNS,
    TRIP_KEY_COLUMNS,
    WALLET_COLUMNS,
    WALLET_SCHEMA,
)

TRIP_COLUMN_LIST = ", ".join(TRIP_COLUMNS)
TRIP_KEY_LIST = ", ".join(TRIP_KEY_COLUMNS)

DURATION_SECONDS = """CAST(epoch(date_trunc('second', tpep_dropoff_datetime))
    - epoch(date_trunc('second', tpep_pickup_datetime)) AS BIGINT)"""
IS_METERED = "fare_amount > 0 AND trip_distance > 0"
IS_VALID_TRIP = f"""{IS_METERED} AND total_amount > 0 AND passenger_count BETWEEN 1 AND 6
    AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL"""
IS_CLEAN_TRIP = f"{IS_VALID_TRIP} AND {DURATION_SECONDS} BETWEEN 1 AND 10799"
HAS_ROUTE = "PULocationID IS NOT NULL AND DOLocationID IS NOT NULL"

DAY = "CAST(ceil(step / 24.0) AS INTEGER)"
HAS_BOTH_NAMES = "nameOrig IS NOT NULL AND nameDest IS NOT NULL"
DEPLETION_RATIO = "CASE WHEN oldbalanceOrg = 0 THEN 0.0 ELSE amount / oldbalanceOrg END"
BALANCE_DISCREPANCY = "abs((oldbalanceOrg - newbalanceOrig) - amount)"


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(statements)


def round_to_decimal(value: str) -> str:
    """A double rounded half up on its shortest decimal form, as a decimal."""
    return f"round(TRY_CAST(CAST({value} AS VARCHAR) AS DECIMAL(38, 20)), 2)"


def round_aggregate(total: str) -> str:
    """A sum or mean to two places, ignoring the last bits that depend on the order of adding."""
    return f"CAST(round(CAST({total} AS DECIMAL(38, 9)), 2) AS DOUBLE)"


def round_to_cents(value: str) -> str:
    return f"coalesce(CAST({round_to_decimal(value)} AS DOUBLE), {value})"


def columns_with_nulls(columns: Iterable[str]) -> str:
    return " + ".join(f"CAST(count({name}) < count(*) AS INTEGER)" for name in columns)


INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'
CSV_HEADER = ",".join(WALLET_COLUMNS)

# The records of the CSV text. `fields` is null unless there are exactly eleven.
CSV_FIELDS = f"""
    SELECT line_no,
        CASE WHEN regexp_full_match(line, '{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN}){{10}}') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '({CSV_FIELD_PATTERN}),', 1)
        ] END AS fields
    FROM wallet_csv WHERE line NOT IN ('', '{CSV_HEADER}')
"""

_CSV_CAST_TEMPLATES = {
    "string": "nullif({field}, '')",
    "int": "CASE WHEN regexp_full_match({field}, '{integer}') THEN TRY_CAST({field} AS INT) END",
    "double": """CASE WHEN regexp_full_match({field}, '{decimal}')
        AND isfinite(TRY_CAST({field} AS DOUBLE)) THEN TRY_CAST({field} AS DOUBLE) END""",
}
_CSV_VALUES = {
    column.name: _CSV_CAST_TEMPLATES[column.dataType.simpleString()].format(
        field=f"fields[{position}]", integer=INTEGER_PATTERN, decimal=DECIMAL_PATTERN
    )
    for position, column in enumerate(WALLET_SCHEMA, start=1)
}
CSV_FIELD_CHECKS = {
    name: f"(fields[{position}] = '' OR {value} IS NOT NULL)"
    for position, (name, value) in enumerate(_CSV_VALUES.items(), start=1)
}
_ALL_FIELDS_VALID = " AND ".join(CSV_FIELD_CHECKS.values())
_VALUES_IF_WELL_FORMED = ", ".join(
    f"CASE WHEN well_formed THEN {value} END AS {name}"
    for name, value in _CSV_VALUES.items()
)

CSV_RECORDS = f"""
    SELECT line_no, well_formed, {_VALUES_IF_WELL_FORMED}
    FROM (SELECT *, coalesce({_ALL_FIELDS_VALID}, false) AS well_formed FROM ({CSV_FIELDS}))
"""
