"""Jobs that publish cleaned Parquet tables from raw input."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareledger.concurrency import run_concurrently
from fareledger.functions.columns import all_not_null
from fareledger.operators.profiling import union_with_label
from fareledger.plans.outputs import write_tables
from fareledger.schemas import (
    PARTITIONED_TRIP_SCHEMA,
    TRIP_COLUMNS,
    WALLET_COLUMNS,
    WALLET_SCHEMA,
)
from fareledger.sources import files
from fareledger.sources.csv import (
    diagnose_malformed_lines,
    with_line_numbers,
    parse_lines,
    read_lines,
)
from fareledger.sources.drift import conform_to_schema, schema_drift
from fareledger.sources.parquet import write_parquet
from fareledger.trips.cleaning import clean_trips, cleaning_audit
from fareledger.wallet.cleaning import clean_transactions, validated
from fareledger.wallet.quality import find_invalid_flag_values

logger = logging.getLogger(__name__)

# Output paths, relative to each job's output folder.
CLEAN_TRIPS = "trips_clean"
CLEANING_AUDIT = "trips_cleaning_audit.json"
SCHEMA_DRIFT = "trips_schema_drift.json"
WALLET_RECORDS = "wallet_records"
QUARANTINE = "wallet_quarantine"
INVALID_FLAGS = "wallet_odd_flags"
CLEAN_WALLET = "wallet_clean"
VALID_WALLET = "wallet_valid"
REJECTED_WALLET = "wallet_rejected"
VALIDATION_COUNTS = "wallet_validation.json"


def publish_clean_trips(
    trips: DataFrame,
    folder: str,
    audit: Callable[[DataFrame], DataFrame] = cleaning_audit,
) -> DataFrame:
    """Write the cleaned trips, overwriting existing output, and read them back.

    Row counts before and after cleaning, and per failed rule, are logged and written alongside the
    table. Pass a custom `audit` to reuse counts computed in another scan.
    """
    spark = trips.sparkSession
    results = run_concurrently(
        spark,
        {
            "table": lambda: write_parquet(
                clean_trips(trips.select(*TRIP_COLUMNS)), f"{folder}/{CLEAN_TRIPS}"
            ),
            "audit": lambda: audit(trips).first().asDict(),
        },
    )
    logger.info("cleaned the trips: %s", results["audit"])
    files.write_json(spark, f"{folder}/{CLEANING_AUDIT}", results["audit"])
    return results["table"]


def union_deliveries(deliveries: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Conform trip deliveries to one schema and union them, adding a `delivery` name column.

    Column name and type mismatches are logged and written to a schema drift report in `folder`.
    """
    drifts_by_delivery = {
        name: schema_drift(df.schema, PARTITIONED_TRIP_SCHEMA)
        for name, df in deliveries.items()
    }
    for name, drifts in drifts_by_delivery.items():
        for drift in drifts:
            logger.info("%s delivery: %s", name, drift)
    conformed = {
        name: conform_to_schema(df, PARTITIONED_TRIP_SCHEMA)
        for name, df in deliveries.items()
    }
    combined_df = union_with_label("delivery", conformed).select(
        *PARTITIONED_TRIP_SCHEMA.names, "delivery"
    )
    report = {
        name: [asdict(drift) for drift in drifts]
        for name, drifts in drifts_by_delivery.items()
    }
    files.write_json(combined_df.sparkSession, f"{folder}/{SCHEMA_DRIFT}", report)
    return combined_df


def load_wallet_csv(lines: DataFrame, folder: str) -> DataFrame:
    """Parse CSV lines, quarantine malformed ones, and return all records, well formed or not.

    `lines` either has `line_no` and `line` columns or comes from `read_lines`. The quarantine table
    records each malformed line's file, line number and error. The text is parsed only once; the
    quarantine and all downstream steps read the persisted records.
    """
    from_files = "line_no" not in lines.columns
    is_malformed = ~F.col("well_formed")
    parsed = parse_lines(lines, WALLET_SCHEMA, keep_all=from_files)
    records = write_parquet(parsed, f"{folder}/{WALLET_RECORDS}")
    rejected = (
        with_line_numbers(records, is_malformed)
        if from_files
        else records.filter(is_malformed)
    )
    rejected = rejected.drop("well_formed", *WALLET_COLUMNS)
    rejected = rejected.withColumnRenamed("rejected_line", "line")
    quarantine = write_parquet(
        diagnose_malformed_lines(rejected, WALLET_SCHEMA), f"{folder}/{QUARANTINE}"
    )
    if n_rejected := quarantine.count():
        logger.warning(
            "%d malformed lines are in %s/%s", n_rejected, folder, QUARANTINE
        )
    return records.filter(all_not_null("well_formed")).drop("rejected_line")


def well_formed_transactions(records: DataFrame) -> DataFrame:
    """Select the well-formed raw transactions from the output of `load_wallet_csv`."""
    return records.filter("well_formed").select(*WALLET_COLUMNS)


def publish_clean_wallet(log: DataFrame, folder: str) -> DataFrame:
    """Write the cleaned transactions, overwriting existing output, and read them back.

    Flag values other than 0 and 1 are reported first, because cleaning converts them all to true.
    """
    write_parquet(find_invalid_flag_values(log), f"{folder}/{INVALID_FLAGS}")
    return write_parquet(clean_transactions(log), f"{folder}/{CLEAN_WALLET}")


def publish_valid_wallet(log: DataFrame, folder: str) -> DataFrame:
    """Repair and validate transactions, writing valid and rejected rows to separate tables.

    Returns the union of the two written tables. Counts of valid and repaired rows, and of rejected
    rows per reason, are logged and written alongside them.
    """
    validated_df = validated(log.select(*WALLET_COLUMNS))
    is_rejected = all_not_null("reject_reason")
    tables = {
        VALID_WALLET: validated_df.filter(~is_rejected),
        REJECTED_WALLET: validated_df.filter(is_rejected),
    }
    output_df = DataFrame.union(*write_tables(tables, folder).values())
    by_reason = (
        output_df.groupBy("reject_reason")
        .agg(F.count("*"), F.count_if("repaired"))
        .collect()
    )
    counts = {
        "valid": sum(n for reason, n, _ in by_reason if reason is None),
        "repaired": sum(n_repaired for _, _, n_repaired in by_reason),
        "rejected": {reason: n for reason, n, _ in by_reason if reason is not None},
    }
    logger.info("validated the log: %s", counts)
    files.write_json(log.sparkSession, f"{folder}/{VALIDATION_COUNTS}", counts)
    return output_df


def lines_to_parquet(lines: DataFrame, folder: str) -> DataFrame:
    """Parse numbered CSV lines, then clean and publish the well-formed transactions."""
    return publish_clean_wallet(
        well_formed_transactions(load_wallet_csv(lines, folder)), folder
    )


def csv_to_parquet(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Run `lines_to_parquet` on the CSV files at `source`."""
    return lines_to_parquet(read_lines(spark, source), folder)
