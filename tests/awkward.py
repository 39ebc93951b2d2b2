"""Small random tables sampled from a few edge-case values, so that ties and boundaries are common.

All rows, including the malformed CSV lines, are synthetic test data.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from fareledger import schemas
from tests.rows import CSV_HEADER, to_arrow_table, number_lines, make_transaction, trip

_PICKUPS = [
    datetime(2015, 1, 1),
    datetime(2015, 1, 31, 23, 59, 59, 999999),
    datetime(2015, 2, 1),
    datetime(2015, 12, 31, 23, 30),
    datetime(2016, 1, 1),
    datetime(2016, 1, 7, 8, 0, 0, 900000),
    datetime(2016, 1, 8, 8, 50),
    datetime(2016, 2, 29, 22, 59, 59),
    datetime(2016, 3, 13, 1, 55),
    datetime(2016, 3, 13, 2, 30),
    datetime(2016, 3, 27, 17, 5),
    datetime(2016, 11, 6, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
]
_MONTHS = [date(2015, 1, 1), date(2016, 1, 1), date(2016, 2, 1), date(2016, 3, 1)]
_NAMES = [
    "",
    " C1",
    "C1",
    "C1 ",
    "c1",
    "C123",
    "M1234",
    "m77777",
    "𝐂81",
    "Ｃ81",
    "C" + "9" * 1200,
]
_NAMES += [f"C{1000 + n}" for n in range(40)]
_TYPES = (
    ["TRANSFER"] * 8
    + ["CASH_OUT"] * 5
    + ["CASH_IN", "DEBIT", "PAYMENT", "CASH-OUT", "debit "]
)
_STEPS = [
    -(2**31),
    -24,
    0,
    1,
    2,
    12,
    13,
    14,
    24,
    25,
    26,
    27,
    48,
    49,
    552,
    553,
    560,
    2**31 - 1,
]
_AMOUNTS = [0.0, -0.0, -10.0, 0.004, 1.005, 10.0, 10.0, 10.0, 1e5, 2e5, 1e6, 1e6 + 0.25]
_CSV_NUMBERS = [
    "",
    "+7",
    "-0",
    "007",
    "1.",
    ".5",
    "1.0E7",
    "1e999",
    "1.005",
    '"3"',
    '""',
    " 4",
]
_CSV_NUMBERS += [
    "2147483648",
    "9223372036854775808",
    "NaN",
    "5d",
    '"1,000"',
    "٣",
    "-",
    "2",
]
_CSV_TEXTS = [
    "",
    " C1 ",
    '"a, ""b"""',
    '""""',
    '","',
    "Brío",
    "back\\slash",
    "#1",
    'stray"quote',
]


def _add_nulls_and_duplicates(
    rng: Random, rows: list[dict], non_null_columns=()
) -> list[dict]:
    rows = [
        {
            name: v if name in non_null_columns or rng.random() > 0.03 else None
            for name, v in row.items()
        }
        for row in rows
    ]
    return rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 10)


def _random_trip(rng: Random) -> dict:
    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(typical_values if rng.random() < 0.8 else edge_cases)

    return trip(
        at=rng.choice(_PICKUPS) + timedelta(seconds=rng.choice([0, 0, 1, 600])),
        seconds=sample_value(
            [60, 600, 601, 3600], [-1, 0, 0.2, 1, 59, 10799, 10800, 86400]
        ),
        VendorID=sample_value([1, 2], [6, 3, 2**31]),
        passenger_count=sample_value([1, 2, 6], [0, 7, -1, 2**32 + 1]),
        trip_distance=sample_value(
            [1.0, 2.99, 3.0, 0.4], [0.0, -1.0, 10.0, 100.0, 9633.5]
        ),
        RatecodeID=sample_value([1], [2, 99, 128]),
        store_and_fwd_flag=sample_value(["N"], ["Y", "y", " ", ""]),
        PULocationID=sample_value([1, 2], [0, 3]),
        DOLocationID=sample_value([1, 2], [3, 265]),
        payment_type=sample_value([1, 2], [0, 9]),
        fare_amount=sample_value(
            [10.0, 10.5, 11.0, 2.01], [0.0, -10.0, 1.005, 500.0, 7085.41]
        ),
        extra=sample_value([0.0, 0.5], [-1.0, 0.285]),
        mta_tax=sample_value([0.5], [-0.0]),
        tip_amount=sample_value([0.0, 2.0], [-0.005, 391.0]),
        total_amount=sample_value([13.3, 11.3], [0.0, -13.3, -2.0, 13.305]),
        file_month=rng.choice(_MONTHS),
    )


def _generate_late_trips(rng: Random, existing_rows: list[dict]) -> pa.Table:
    existing_rows = [row for row in existing_rows if row["VendorID"] != 2**31]
    corrections = [
        row | {"tip_amount": rng.choice([1.0, 3.0]), "file_month": rng.choice(_MONTHS)}
        for row in rng.choices(existing_rows[:30], k=40)
    ]
    new_rows = [row | {"PULocationID": 77} for row in rng.choices(existing_rows, k=20)]
    rows = [
        row | {"passenger_count": rng.choice([1.0, 1.9, -1.9, 2.0**63, 1e30, None])}
        for row in corrections + new_rows
    ] + rng.choices(existing_rows, k=30)
    drifted_types = {
        "VendorID": pa.int32(),
        "payment_type": pa.int32(),
        "congestion_surcharge": pa.int32(),
        "passenger_count": pa.float64(),
        "RatecodeID": pa.float64(),
    }
    base_schema = to_arrow_table([], schemas.PARTITIONED_TRIP_SCHEMA).schema
    fields = [
        (field.name, drifted_types.get(field.name, field.type)) for field in base_schema
    ]
    table = pa.Table.from_pylist(rows, pa.schema(reversed(fields)))
    return table.rename_columns({"airport_fee": "Airport_fee"})


def _random_transaction(rng: Random) -> dict:
    def sample_account_name() -> str:
        return "C1000" if rng.random() < 1 / 3 else rng.choice(_NAMES)

    amount = rng.choice(_AMOUNTS)
    balance = rng.choice([0.0, 20.0, 100.0, amount, amount * 2, -5.0])
    return make_transaction(
        sample_account_name(),
        sample_account_name(),
        rng.choice(_STEPS),
        amount,
        type=rng.choice(_TYPES),
        oldbalanceOrg=balance,
        newbalanceOrig=rng.choice([0.0, 9.99, 89.99, balance, balance - amount]),
        newbalanceDest=rng.choice([50.0, 50.0 + amount, 50.0 - amount]),
        isFraud=rng.choice([0] * 24 + [1, 2, -1]),
        isFlaggedFraud=rng.choice([0] * 6 + [1, 2]),
    )


def _random_csv_line(rng: Random) -> str:
    fields = "1,PAYMENT,9.5,C1,10,0.5,M2,0.0,0.0,0,0".split(",")
    field_index = rng.randrange(len(fields))
    fields[field_index] = rng.choice(
        _CSV_TEXTS if field_index in (1, 3, 6) else _CSV_NUMBERS
    )
    line = ",".join(fields)
    malformed_lines = [
        "",
        " ",
        CSV_HEADER,
        CSV_HEADER.lower(),
        line + ",",
        line[:9],
        line + line,
        "," * 10,
    ]
    return line if rng.random() < 0.85 else rng.choice(malformed_lines)


def generate_tables(seed: int) -> dict[str, pa.Table]:
    rng = Random(seed)
    trips = _add_nulls_and_duplicates(
        rng, [_random_trip(rng) for _ in range(900)], ["file_month"]
    )
    transactions = _add_nulls_and_duplicates(
        rng, [_random_transaction(rng) for _ in range(1200)]
    )
    zones = [
        {
            "LocationID": 1,
            "borough": "Sélandre",
            "zone_name": "Twin",
            "service_zone": "Core",
        },
        {
            "LocationID": 2,
            "borough": None,
            "zone_name": "Twin",
            "service_zone": "Outer",
        },
        {
            "LocationID": 3,
            "borough": "Midholm",
            "zone_name": None,
            "service_zone": None,
        },
    ]
    codes = [
        {"code_field": field, "code": code, "code_label": f"{field} {code}"}
        for field in ("VendorID", "RatecodeID", "payment_type")
        for code in (1, 2, 5)
    ]
    return {
        "taxi_trips": to_arrow_table(trips, schemas.PARTITIONED_TRIP_SCHEMA),
        "taxi_trips_late": _generate_late_trips(rng, trips),
        "taxi_zones": to_arrow_table(zones, schemas.ZONE_SCHEMA),
        "trip_codes": to_arrow_table(codes, schemas.TRIP_CODE_SCHEMA),
        "wallet_log": to_arrow_table(transactions, schemas.WALLET_SCHEMA),
        "wallet_csv": to_arrow_table(
            number_lines(_random_csv_line(rng) for _ in range(600)), schemas.LINE_SCHEMA
        ),
    }


def write_parquet_tables(
    folder: Path, tables: dict[str, pa.Table], files: int = 3
) -> str:
    """Write each table as a directory of Parquet part files."""
    for name, table in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            rows = table.take(pa.array(range(part, len(table), files), pa.int64()))
            pq.write_table(rows, folder / f"{name}.parquet" / f"part-{part}.parquet")
    return str(folder)
