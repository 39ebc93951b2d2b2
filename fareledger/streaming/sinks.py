"""Parquet streaming sinks with exactly-once semantics.

Each micro-batch writes to its own directory. Writes are idempotent: a batch replayed after a
restart overwrites its previous output.
"""

from bisect import bisect_left
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fareledger.operators.joins import Lookup
from fareledger.session import shuffle_partitions
from fareledger.sources import files
from fareledger.sources.literal import empty_table
from fareledger.sources.parquet import write_parquet
from fareledger.workspace import cached

BATCH_COL = "batch"
BUCKET_COL = "bucket"


class AppendTable:
    """Append-only table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COL}={batch_id}"

    def _is_complete(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_parquet(df.select(*self.schema.names), self._folder(batch_id))

    def next_batch(self) -> int:
        """Return the first uncommitted batch ID, using binary search since IDs are contiguous."""
        upper_bound = 1
        while self._is_complete(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            key=lambda batch_id: not self._is_complete(batch_id),
        )

    def read(self) -> DataFrame:
        if not (next_batch_id := self.next_batch()):
            return empty_table(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(files.escape_glob(self.path))
        return df.filter(F.col(BATCH_COL) < next_batch_id).drop(BATCH_COL)


class UpsertTable(AppendTable):
    """Merge-on-read table of the latest row per key, hash-bucketed by the `filed_by` columns.

    A batch reads and writes only the buckets containing its keys. It adds a delta directory to each
    bucket, or compacts the bucket if it already has `MAX_FOLDERS` directories. The batch's index
    then records the active directories. The bucket count is fixed at the number of shuffle
    partitions in the first batch.
    """

    MAX_FOLDERS = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        filed_by: Sequence[str] | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.filed_by = keys if filed_by is None else filed_by

    def _note(self, batch_id: int) -> str:
        return f"{self._folder(batch_id)}/_index.json"

    def _is_complete(self, batch_id: int) -> bool:
        return files.read_json(self.spark, self._note(batch_id)) is not None

    def _holders(self, batch_id: int) -> list[list[int]]:
        """Return the active batch IDs for each bucket as of the start of `batch_id`."""
        if batch_id:
            return files.read_json(self.spark, self._note(batch_id - 1))["holders"]
        return [
            [] for _ in range(shuffle_partitions(self.spark) if self.filed_by else 1)
        ]

    def _bucket(self, batches_by_bucket: Sequence) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(0), *self.filed_by), F.lit(len(batches_by_bucket))
        ).cast("int")

    def _buckets_of(self, df: DataFrame, batches_by_bucket: Sequence) -> list[int]:
        return [
            bucket
            for (bucket,) in df.select(self._bucket(batches_by_bucket))
            .distinct()
            .collect()
        ]

    def _versions(
        self, batches_by_bucket: Sequence[Sequence[int]], buckets: Iterable[int]
    ) -> DataFrame:
        """Read all row versions in the buckets' active directories, with the `batch` column."""
        schema = StructType([*self.schema.fields, StructField(BATCH_COL, LongType())])
        bucket_dirs = [
            f"{files.escape_glob(self._folder(batch_id))}/{BUCKET_COL}={bucket}"
            for bucket in buckets
            for batch_id in batches_by_bucket[bucket]
        ]
        if not bucket_dirs:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*bucket_dirs).drop(BUCKET_COL)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self.schema.names), BATCH_COL).alias("row")
        return versions_df.groupBy(*self.keys).agg(latest_row).select("row.*")

    def write(self, df: DataFrame, batch_id: int) -> None:
        batches_by_bucket = self._holders(batch_id)
        with cached(df.select(*self.schema.names)) as updates_df:
            affected_buckets = self._buckets_of(updates_df, batches_by_bucket)
            buckets_to_compact = {
                bucket
                for bucket in affected_buckets
                if len(batches_by_bucket[bucket]) >= self.MAX_FOLDERS
            }
            if buckets_to_compact:
                new_versions_df = updates_df.withColumn(BATCH_COL, F.lit(batch_id))
                updates_df = self._latest(
                    new_versions_df.unionByName(
                        self._versions(batches_by_bucket, buckets_to_compact)
                    )
                )
            bucketed_df = updates_df.withColumn(
                BUCKET_COL, self._bucket(batches_by_bucket)
            ).hint("rebalance", BUCKET_COL)
            bucketed_df = bucketed_df.sortWithinPartitions(BUCKET_COL, *self.keys)
            write_parquet(
                bucketed_df,
                self._folder(batch_id),
                partition_by=[BUCKET_COL],
                presorted=True,
            )
        for bucket in affected_buckets:
            batches_by_bucket[bucket] = (
                [batch_id]
                if bucket in buckets_to_compact
                else [*batches_by_bucket[bucket], batch_id]
            )
        files.write_json(
            self.spark, self._note(batch_id), {"holders": batches_by_bucket}
        )

    def before(self, batch_id: int, only: DataFrame | None = None) -> DataFrame:
        """Return the table snapshot as of the start of `batch_id`, which is stable across retries.

        Pass distinct `filed_by` values as `only` to read just their buckets. If there are few
        values, non-matching rows are filtered out before any shuffle.
        """
        batches_by_bucket = self._holders(batch_id)
        if only is None or not any(batches_by_bucket):
            versions_df = self._versions(
                batches_by_bucket, range(len(batches_by_bucket))
            )
        else:
            versions_df = self._versions(
                batches_by_bucket, self._buckets_of(only, batches_by_bucket)
            )
            versions_df = Lookup.measure(only).join(
                versions_df, self.filed_by, "left_semi"
            )
        return (
            self._latest(versions_df)
            if max(map(len, batches_by_bucket)) > 1
            else versions_df.drop(BATCH_COL)
        )

    def read(self) -> DataFrame:
        return self.before(self.next_batch())
