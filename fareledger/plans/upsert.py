"""A versioned trip table that supports upserts of late-arriving new, resent and corrected trips."""

import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass
from functools import reduce
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fareledger.operators.joins import Lookup
from fareledger.plans.progress import CheckpointStore
from fareledger.schemas import PARTITIONED_TRIP_SCHEMA, TRIP_KEY_COLUMNS
from fareledger.sources.drift import conform_to_schema
from fareledger.sources.literal import empty_table
from fareledger.sources.parquet import (
    append_partitions,
    partition_values,
    read_partitions,
    write_parquet,
)
from fareledger.workspace import stage

ACTION = "merge_action"
KEPT = "kept"
REPLACED = "replaced"
INSERTED = "inserted"

_STORED_SCHEMA = StructType(
    [*PARTITIONED_TRIP_SCHEMA.fields, StructField(ACTION, StringType())]
)
_SET_ASIDE = "set_aside"


@dataclass(frozen=True)
class _Snapshot:
    """A table version, with the folder its commit wrote and a mapping from month to data folder."""

    number: int
    name: str
    holders: dict[str, str]

    def next_name(self) -> str:
        """Generate a unique folder name for the next version."""
        return f"v{self.number + 1}-{uuid.uuid4().hex}"


def _to_stored_schema(trips: DataFrame) -> DataFrame:
    """Conform trips to the table schema. A null `file_month` partition key fails the job."""
    month = F.coalesce("file_month", F.raise_error("a trip has no file_month"))
    return conform_to_schema(trips, PARTITIONED_TRIP_SCHEMA).withColumn(
        "file_month", month
    )


def _collect_file_months(trips: DataFrame) -> set[str]:
    return {str(month) for (month,) in trips.select("file_month").distinct().collect()}


class TripStore:
    """A single-writer Parquet table of raw trips, partitioned by `file_month`.

    Updates are copy-on-write: only the affected partitions are written to a new folder, then a
    snapshot mapping each month to its folder is committed. Readers see the previous version until
    the commit, so an interrupted write is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._versions = CheckpointStore(spark, f"{folder}/_versions")

    def _latest(self) -> _Snapshot:
        versions = [
            _Snapshot(**metadata) for metadata in self._versions.finished().values()
        ]
        return max(versions, key=attrgetter("number"), default=_Snapshot(0, "", {}))

    def _commit(self, name: str, parent: _Snapshot, unchanged: Collection[str]) -> None:
        """Commit a snapshot of folder `name` plus the `unchanged` months of `parent`."""
        written_months = partition_values(
            self.spark, f"{self.folder}/{name}", "file_month"
        )
        unchanged_folders = {month: parent.holders[month] for month in unchanged}
        version = _Snapshot(
            parent.number + 1,
            name,
            unchanged_folders | dict.fromkeys(written_months, name),
        )
        self._versions.run(str(version.number), lambda: asdict(version))

    def _read_months(self, version: _Snapshot, months: Collection[str]) -> DataFrame:
        if not months:
            # limit(0) lets the optimizer eliminate joins against this empty table.
            return empty_table(self.spark, _STORED_SCHEMA).limit(0)
        dfs = []
        for name in sorted({version.holders[month] for month in months}):
            folder = f"{self.folder}/{name}"
            folder_months = [
                month for month in months if version.holders[month] == name
            ]
            df = read_partitions(
                self.spark, folder, _STORED_SCHEMA, "file_month", folder_months
            )
            dfs.append(
                df if name == version.name else df.withColumn(ACTION, F.lit(KEPT))
            )
        return reduce(DataFrame.union, dfs)

    def read(self) -> DataFrame:
        """Read the full table, with the `merge_action` the latest commit applied to each row."""
        latest = self._latest()
        return self._read_months(latest, latest.holders)

    def replace(self, trips: DataFrame) -> None:
        """Overwrite the entire table with `trips`."""
        df = _to_stored_schema(trips).withColumn(ACTION, F.lit(KEPT))
        latest = self._latest()
        name = latest.next_name()
        write_parquet(df, f"{self.folder}/{name}", partition_by=["file_month"])
        self._commit(name, latest, unchanged=())

    def upsert(self, delivery: DataFrame) -> None:
        """Upsert the delivery's distinct rows, replacing all stored rows with the same trip key.

        Incoming rows that share a key but differ in other columns are all kept, since there is no
        way to tell which is newer. Reapplying a delivery leaves the trip data unchanged.
        """
        latest = self._latest()
        key_columns = TRIP_KEY_COLUMNS
        source_df = _to_stored_schema(delivery)
        source_keys = Lookup.of(source_df.select(*key_columns).distinct())

        # The delivery's own partitions are always rewritten, but a matching trip may be stored in
        # any other. Finding those partitions only requires scanning the key columns.
        affected_months = _collect_file_months(source_df)
        other_months_df = self._read_months(
            latest, latest.holders.keys() - affected_months
        )
        affected_months |= _collect_file_months(
            source_keys.matched(
                other_months_df.select(*key_columns, "file_month"), key_columns
            )
        )

        # Copy the affected partitions in one pass, splitting out rows that may match a source key.
        # Only these candidates are then joined with the delivery.
        name = latest.next_name()
        target_df = self._read_months(latest, latest.holders.keys() & affected_months)
        target_df = source_keys.flag(
            target_df.withColumn(ACTION, F.lit(KEPT)), key_columns, _SET_ASIDE
        )
        write_parquet(
            target_df, f"{self.folder}/{name}", partition_by=[_SET_ASIDE, "file_month"]
        )
        merged_name = f"{name}/{_SET_ASIDE}=false"
        candidates_path = f"{self.folder}/{name}/{_SET_ASIDE}=true"
        months = partition_values(self.spark, candidates_path, "file_month")
        candidates_df = read_partitions(
            self.spark, candidates_path, _STORED_SCHEMA, "file_month", months
        )

        # Only large deliveries need a recheck, as their Bloom filter can produce false positives.
        matched_keys = candidates_df.select(*key_columns).distinct()
        recheck_df = candidates_df.limit(0)
        if not source_keys.fits_broadcast:
            matched_keys = source_keys.join(
                stage(matched_keys, "hits"), key_columns, "left_semi"
            )
            recheck_df = candidates_df
        matched_lookup = Lookup.of(matched_keys.withColumn(ACTION, F.lit(REPLACED)))
        upserts_df = matched_lookup.join(
            source_df.distinct(), key_columns, "left"
        ).fillna({ACTION: INSERTED})
        append_df = matched_lookup.unmatched(recheck_df, key_columns).unionByName(
            upserts_df
        )
        append_partitions(append_df, f"{self.folder}/{merged_name}", ["file_month"])
        self._commit(merged_name, latest, latest.holders.keys() - affected_months)
