"""Base classes for streaming jobs: file source, checkpointing and trigger modes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fareledger.sources import files
from fareledger.sources.literal import empty_table
from fareledger.streaming.sinks import UpsertTable

# Cap the micro-batch size so a failure does not force Spark to reprocess an entire backlog.
MAX_BATCH_BYTES = 256 * 2**30

# By default, Spark ignores files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream. `source` may be a directory, glob pattern or single file."""
    if files.is_file(spark, source):
        # The file source rejects a plain file path, so wrap the file name in a brace glob.
        parent, sep, name = files.escape_glob(source).rpartition("/")
        source = f"{parent}{sep}{{{name}}}"
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        rate_limit = {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=_MAX_FILE_AGE, **rate_limit)
        .parquet(source)
    )


class FileStream(ABC):
    """Base class for Parquet file streams that store their output and checkpoint in `folder`.

    Restarting with the same folder resumes without data loss or duplicates. No watermark is set:
    rows arrive days late and some timestamps are off by years, so it would drop valid rows.
    """

    schema: StructType

    def __init__(self, spark: SparkSession, source: str, folder: str):
        self.spark = spark
        self.source = source
        self.folder = folder

    @abstractmethod
    def writer(self, rows: DataFrame) -> DataStreamWriter:
        """Transform the input stream and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output of all committed batches."""

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "1 minute"), or else `availableNow`."""
        stream_df = read_parquet_stream(
            self.spark, self.source, self.schema, files_per_batch
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all currently available files and return the result."""
        query = self.start(files_per_batch=files_per_batch)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def no_rows(self) -> DataFrame:
        """Return an empty input DataFrame, used to derive output schemas."""
        return empty_table(self.spark, self.schema)


class AggregateStream(FileStream):
    """Streaming aggregation backed by Spark's state store. Each batch upserts the updated groups."""

    name: str
    keys: Sequence[str]

    @abstractmethod
    def aggregate(self, rows: DataFrame) -> DataFrame:
        """Aggregate the input by `keys`."""

    @cached_property
    def table(self) -> UpsertTable:
        schema = self.aggregate(self.no_rows()).schema
        # Key cardinality is bounded by time periods and zones, so a single bucket is enough.
        return UpsertTable(
            self.spark, f"{self.folder}/{self.name}", schema, self.keys, filed_by=()
        )

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(rows)
            .writeStream.outputMode("update")
            .foreachBatch(self.table.write)
        )

    def result(self) -> DataFrame:
        return self.table.read()
