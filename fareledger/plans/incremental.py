"""Incremental load of monthly trip files that publishes each new month once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareledger.concurrency import run_concurrently
from fareledger.functions.numbers import sum_or_zero
from fareledger.plans.progress import StageMetrics, CheckpointStore
from fareledger.schemas import TRIP_SCHEMA
from fareledger.sources.literal import empty_table, literal_table
from fareledger.sources.monthly import MonthlyTripFiles
from fareledger.sources.parquet import read_partitions, write_parquet
from fareledger.trips.cleaning import clean_trips


def _month_start(month: str) -> str:
    return f"{month}-01"


class IncrementalTripLoad:
    """Incrementally loads monthly files into a table of cleaned trips partitioned by `file_month`.

    A month is checkpointed only after its partition is written. If a run is interrupted, the next
    run overwrites any partially written partition.
    """

    def __init__(self, source: MonthlyTripFiles, table: str):
        self.spark = source.spark
        self.source = source
        self.table = table
        self.progress = CheckpointStore(self.spark, f"{table}/_loaded")

    def _publish(self, month: str, raw_df: DataFrame) -> StageMetrics:
        write_parquet(
            clean_trips(raw_df), f"{self.table}/file_month={_month_start(month)}"
        )
        return {"rows_read": raw_df.count()}

    def pending(self) -> list[str]:
        """Return the source months that have not been published yet."""
        completed = self.progress.finished()
        return [month for month in self.source.months() if month not in completed]

    def reload(self, month: str) -> None:
        """Validate one month's files and overwrite its partition, leaving the others unchanged."""
        if month not in self.source.months():
            raise FileNotFoundError(f"no file for {month} in {self.source.folder}")
        self.progress.run(
            month, partial(self._publish, month, self.source.read_month(month))
        )

    def run(self) -> list[str]:
        """Publish the pending months, and return them."""
        months = self.pending()
        run_concurrently(
            self.spark, {month: partial(self.reload, month) for month in months}
        )
        return months

    def read(self) -> DataFrame:
        """Read the cleaned trips for all completed months, including the `file_month` column."""
        empty_df = clean_trips(empty_table(self.spark, TRIP_SCHEMA))
        schema = empty_df.withColumn("file_month", F.lit(None).cast("date")).schema
        month_starts = map(_month_start, self.progress.finished())
        return read_partitions(
            self.spark, self.table, schema, "file_month", month_starts
        )

    def summary(self) -> DataFrame:
        """Return the raw row count, published row count and revenue for each completed month."""
        completed = self.progress.finished()
        rows = [
            {"file_month": _month_start(month), **metrics}
            for month, metrics in completed.items()
        ]
        input_stats = literal_table(self.spark, rows, "file_month date, rows_read long")
        output_stats = (
            self.read()
            .groupBy("file_month")
            .agg(
                F.count("*").alias("rows_published"),
                sum_or_zero("total_amount").alias("revenue"),
            )
        )
        return input_stats.join(output_stats, "file_month", "left").fillna(0)
