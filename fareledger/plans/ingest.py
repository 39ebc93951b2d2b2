"""Ingestion of a folder of trip deliveries whose schemas may differ."""

import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareledger.schemas import TRIP_SCHEMA
from fareledger.sources import files
from fareledger.sources.drift import ColumnDrift, conformed_columns, schema_drift
from fareledger.sources.footers import SchemaGroup, group_files_by_schema
from fareledger.sources.literal import empty_table, literal_table
from fareledger.sources.parquet import write_parquet

logger = logging.getLogger(__name__)

# Output paths, relative to the job's output folder.
INGESTED_TRIPS = "trips"
REJECTED_FILES = "rejected_files"

_DELIVERY_STATUS_SCHEMA = (
    "delivery string, status string, missing int, respelled int, retyped int"
)


def _parse_delivery_name(path: str) -> str:
    return files.base_name(path).partition(".")[0]


def _summarize_delivery_drift(delivery: str, drifts: Sequence[ColumnDrift]) -> dict:
    """Return a delivery's status and drift counts, counting each column once across its files."""
    mismatches = [drift for drift in drifts if drift.stored_name is not None]
    missing_columns = {drift.name for drift in drifts if drift.stored_name is None}
    return {
        "delivery": delivery,
        "status": (
            "rejected" if missing_columns else "conformed" if drifts else "unchanged"
        ),
        "missing": len(missing_columns),
        "respelled": len(
            {drift.name for drift in mismatches if drift.stored_name != drift.name}
        ),
        "retyped": len(
            {drift.name for drift in mismatches if drift.stored_type != drift.type}
        ),
    }


def _write_rejected_files(
    spark: SparkSession, schema_groups: Sequence[SchemaGroup], output_path: str
) -> None:
    rejected = []
    for group in schema_groups:
        drifts = schema_drift(group.schema, TRIP_SCHEMA)
        if missing_columns := [
            drift.name for drift in drifts if drift.stored_name is None
        ]:
            logger.warning(
                "rejected %s for lack of %s", group, ", ".join(missing_columns)
            )
            rejected += [
                {"file": path, "missing_columns": missing_columns}
                for path in group.paths
            ]
    write_parquet(
        literal_table(spark, rejected, "file string, missing_columns array<string>"),
        output_path,
    )


def ingest_folder(
    spark: SparkSession, source: str, folder: str, zone: str = "UTC"
) -> DataFrame:
    """Publish the valid deliveries at `source` as one raw trip table with a `delivery` column.

    Files belong to the same delivery if their names match up to the first dot. If any file is
    missing a trip column, the whole delivery is rejected and that file is recorded with its missing
    columns. Other drift is conformed to the trip schema. An existing table is replaced only after
    the new one is fully written.

    Returns one row per delivery with its status, counts of missing, renamed and retyped columns,
    and counts of input rows, published rows and published rows with passengers.
    """
    schema_groups = group_files_by_schema(spark, source)
    drifts_by_delivery = defaultdict(list)
    for group in schema_groups:
        for delivery in set(map(_parse_delivery_name, group.paths)):
            drifts_by_delivery[delivery] += schema_drift(group.schema, TRIP_SCHEMA)
    statuses = {
        delivery: _summarize_delivery_drift(delivery, drifts)
        for delivery, drifts in drifts_by_delivery.items()
    }

    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    delivery = F.substring_index(file_name, ".", 1).alias("delivery")
    accepted_df = empty_table(spark, TRIP_SCHEMA).withColumn("delivery", F.lit(""))
    input_df = accepted_df.select("delivery")
    for group in schema_groups:
        reader = spark.read.schema(group.schema)
        input_df = input_df.union(
            reader.parquet(*map(files.escape_glob, group.paths)).select(delivery)
        )
        if paths := [
            path
            for path in group.paths
            if not statuses[_parse_delivery_name(path)]["missing"]
        ]:
            group_df = reader.parquet(*map(files.escape_glob, paths))
            columns = conformed_columns(group.schema, TRIP_SCHEMA, zone)
            accepted_df = accepted_df.union(group_df.select(*columns, delivery))
    published_df = write_parquet(accepted_df, f"{folder}/{INGESTED_TRIPS}")
    _write_rejected_files(spark, schema_groups, f"{folder}/{REJECTED_FILES}")

    input_counts = input_df.groupBy("delivery").agg(F.count("*").alias("rows_in"))
    output_counts = published_df.groupBy("delivery").agg(
        F.count("*").alias("rows_published"),
        F.count_if(F.col("passenger_count") > 0).alias("occupied"),
    )
    summary = literal_table(spark, list(statuses.values()), _DELIVERY_STATUS_SCHEMA)
    return (
        summary.join(input_counts, "delivery", "left")
        .join(output_counts, "delivery", "left")
        .fillna(0)
    )
