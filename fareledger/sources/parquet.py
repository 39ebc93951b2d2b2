"""Parquet readers and writers, with support for schema drift across files."""

import logging
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext, suppress
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareledger.sources import files
from fareledger.sources.drift import SchemaError, conform_to_schema, schema_drift
from fareledger.sources.footers import group_files_by_schema
from fareledger.sources.literal import empty_table

logger = logging.getLogger(__name__)

# Entries Spark creates in a table directory: data files, markers, staging and partition directories.
_TABLE_CONTENTS_GLOB = "{part-*,_*,.spark-staging-*,*=*}"

# Sibling directories for a table's staged and archived versions. Readers ignore them.
INCOMING = "_incoming"
REPLACED = "_replaced"

# Always write the _SUCCESS marker, regardless of the cluster default.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Maximum concurrent partition writers per task. Each buffers one compressed row group.
MAX_OPEN_FILES = 16
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory, inferring the schema unless one is given."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_parquet_set(
    spark: SparkSession,
    pattern: str,
    schema: StructType | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Read all files and directories matching `pattern` into one DataFrame, keeping duplicates.

    Every file's schema is validated first. Without `schema`, all file schemas must match. With it,
    each file must contain the schema's columns, in any order, case and castable type, and is
    converted by `conform_to_schema`. Errors identify the offending file. Files with the same
    schema are read in a single scan.
    """
    paths = files.glob_paths(spark, pattern)
    file_groups = group_files_by_schema(spark, pattern)
    if schema is None:
        for group in file_groups[1:]:
            if set(group.schema) != set(file_groups[0].schema):
                raise SchemaError(f"{group}: stored unlike {file_groups[0]}")
        return spark.read.parquet(*paths)
    dfs = []
    for group in file_groups:
        reader = spark.read.schema(group.schema)
        if len(file_groups) == 1:
            df = reader.parquet(*paths)
        else:
            # Set basePath to preserve partition columns when reading individual files.
            options = (
                {"basePath": files.glob(spark, pattern)[0]} if len(paths) == 1 else {}
            )
            df = reader.options(**options).parquet(*map(files.escape_glob, group.paths))
        for drift in schema_drift(df.schema, schema):
            logger.info("%s: %s", group, drift)
        try:
            dfs.append(conform_to_schema(df, schema, zone))
        except SchemaError as exc:
            raise SchemaError(f"{group}: {exc}") from None
    return reduce(DataFrame.unionByName, dfs) if dfs else empty_table(spark, schema)


def partition_values(spark: SparkSession, table_path: str, column: str) -> list[str]:
    """List the values of partition column `column` from the table's directory names."""
    partition_dirs = files.glob(spark, f"{files.escape_glob(table_path)}/{column}=*")
    return [partition_dir.rpartition("=")[2] for partition_dir in partition_dirs]


def read_partitions(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    column: str,
    values: Iterable[str | int],
) -> DataFrame:
    """Read the given partitions, if any, without listing files in the other partitions."""
    partition_dirs = [
        f"{files.escape_glob(table_path)}/{column}={value}" for value in values
    ]
    if not partition_dirs:
        return empty_table(spark, schema)
    df = (
        spark.read.schema(schema)
        .option("basePath", table_path)
        .parquet(*partition_dirs)
    )
    return df.select(*schema.names)


@contextmanager
def _with_concurrent_writers(df: DataFrame) -> Iterator[DataFrame]:
    """Yield `df` in a cloned session that defaults to `MAX_OPEN_FILES` concurrent writers per task.

    Spark reads this setting at both planning and execution time, so changing it in the caller's
    session would break writes in other threads.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    settings = {_OPEN_FILES_SETTING: MAX_OPEN_FILES} | spark.conf.getAll
    for key, value in settings.items() - write_session.conf.getAll.items():
        # Configs that cannot be set per session are application-wide, so they are already shared.
        with suppress(AnalysisException):
            write_session.conf.set(key, value)
    # Without the no-op filter, dropping the view would also unpersist a cached `df`.
    df.filter("true").createGlobalTempView(view_name)
    try:
        yield write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), presorted: bool = False
) -> DataFrame:
    """Write `df` to `path`, replacing any existing table, and read it back.

    The existing table stays readable until the write completes, and if the write fails. On success
    it is archived in the sibling `REPLACED` directory rather than deleted. A path that does not
    look like Spark output is rejected, so a typo cannot overwrite unrelated files.

    Concurrent writers avoid Spark's default sort of each task's uncompressed rows. A task falls
    back to sorting its remaining rows only after reaching `MAX_OPEN_FILES` partitions. Data that
    is `presorted` by `partition_by` is written one file at a time.
    """
    spark = df.sparkSession
    if not _is_safe_to_overwrite(spark, path):
        raise FileExistsError(f"{path} holds something other than earlier output")
    with (
        _with_concurrent_writers(df)
        if partition_by and not presorted
        else nullcontext(df)
    ) as output_df:
        writer = output_df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by)
        if files.exists(spark, path):
            target_path = files.qualify_path(spark, path)
            parent, _, name = target_path.rpartition("/")
            version = f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            writer.parquet(f"{parent}/{INCOMING}/{version}")
            _replace_with_rollback(
                spark,
                target_path,
                f"{parent}/{INCOMING}/{version}",
                f"{parent}/{REPLACED}/{version}",
            )
        else:
            writer.parquet(path)
    return read_parquet(spark, files.escape_glob(path), df.schema)


def append_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append to a partitioned table that has no readers yet. A failure may leave partial output."""
    with _with_concurrent_writers(df) as output_df:
        output_df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by).parquet(
            path, mode="append"
        )


def _replace_with_rollback(
    spark: SparkSession, target_path: str, staging_path: str, backup_path: str
) -> None:
    files.move(spark, target_path, backup_path)
    try:
        files.move(spark, staging_path, target_path)
    except BaseException:
        files.move(spark, backup_path, target_path)
        raise


def _is_safe_to_overwrite(spark: SparkSession, path: str) -> bool:
    if not files.exists(spark, path):
        return True
    if files.is_file(spark, path):
        return False
    escaped_path = files.escape_glob(path)
    return files.count(spark, f"{escaped_path}/*") == files.count(
        spark, f"{escaped_path}/{_TABLE_CONTENTS_GLOB}"
    )
