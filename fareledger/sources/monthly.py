"""Read and write a directory containing one Parquet trip dataset per month."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareledger.operators.profiling import dataset_shapes
from fareledger.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from fareledger.sources import files
from fareledger.sources.drift import SchemaError, schema_drift
from fareledger.sources.footers import group_files_by_schema
from fareledger.sources.literal import empty_table
from fareledger.sources.parquet import read_parquet, read_parquet_set, write_parquet

# yyyy-MM, valid both as a glob and as a regular expression.
_MONTH_GLOB = "[0-9][0-9][0-9][0-9]-[01][0-9]"


@dataclass(frozen=True)
class MonthlyTripFiles:
    """Monthly trip files, discovered by name. Months use the yyyy-MM format.

    `name` is the template for each month's file or directory, for example "trips_{month}.parquet".
    Other entries in `folder` are ignored. Timestamps stored as instants are converted to local
    time in `zone`.
    """

    spark: SparkSession
    folder: str
    name: str = "month={month}"
    zone: str = "UTC"

    @classmethod
    def export(cls, trips: DataFrame, folder: str) -> "MonthlyTripFiles":
        """Write trips to monthly partitions based on `file_month`, in one pass with no shuffle."""
        month = F.substring_index(F.col("file_month").cast("string"), "-", 2).alias(
            "month"
        )
        write_parquet(
            trips.select(*TRIP_COLUMNS, month), folder, partition_by=["month"]
        )
        return cls(trips.sparkSession, folder)

    def _pattern(self, month: str) -> str:
        return f"{files.escape_glob(self.folder)}/{self.name.format(month=month)}"

    def months(self) -> list[str]:
        """List the available months in ascending order."""
        prefix, _, suffix = map(re.escape, self.name.partition("{month}"))
        name_regex = re.compile(f"{prefix}({_MONTH_GLOB}){suffix}$")
        paths = files.glob(self.spark, self._pattern(_MONTH_GLOB))
        return [name_regex.search(path)[1] for path in paths]

    def read_month(self, month: str) -> DataFrame:
        """Read one month, conformed to the trip schema."""
        return read_parquet_set(
            self.spark, self._pattern(month), TRIP_SCHEMA, self.zone
        )

    def read_all(self) -> DataFrame:
        """Read all months into one DataFrame, conformed to the trip schema."""
        if not self.months():
            return empty_table(self.spark, TRIP_SCHEMA)
        return self.read_month(_MONTH_GLOB)

    def shapes(self) -> DataFrame:
        """Return row and stored column counts for each month and for the "merged" table.

        Raises `SchemaError` if any file lacks a trip column or stores it with another name or type.
        """
        months = self.months()
        for group in (
            group_files_by_schema(self.spark, self._pattern(_MONTH_GLOB))
            if months
            else []
        ):
            if drifts := schema_drift(group.schema, TRIP_SCHEMA):
                raise SchemaError(f"{group}: {'; '.join(map(str, drifts))}")
        dfs_by_month = {
            month: read_parquet(self.spark, self._pattern(month)) for month in months
        }
        return dataset_shapes({**dfs_by_month, "merged": self.read_all()})
