"""Storage for intermediate results that survives executor loss.

All files are written under the shared directory configured in `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from fareledger.sources import files

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="fareledger-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    Only a local session may leave it unset, in which case it falls back to a temporary directory
    that is deleted when the process exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/fareledger/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage with a reliable checkpoint."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def stage(df: DataFrame, prefix: str = "stage") -> DataFrame:
    """Materialize `df` as Parquet in the shared directory and read it back to truncate its lineage.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner its
    actual size. A checkpoint keeps a size estimate that compounds in iterative self-joins.
    Each call writes to a new directory, which is deleted when the application exits.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    file_system, hadoop_path = files.get_fs_and_path(df.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` in memory and on disk inside the block, and unpersist it on exit.

    A DataFrame that the caller has already cached stays cached.
    """
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.cache()
    try:
        yield df
    finally:
        df.unpersist()
