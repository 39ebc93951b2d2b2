"""Read the stored schema of every file in a Parquet dataset.

Spark infers a dataset's schema from one file and silently reads columns missing from other files
as null. This module reads all the footers in one job using `pyarrow.fs`, without scanning any rows.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import read_metadata
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareledger.sources import files


@dataclass(frozen=True)
class SchemaGroup:
    """A stored schema and the sorted paths of the files that share it."""

    schema: StructType
    paths: Sequence[str]

    def __str__(self) -> str:
        n_other_files = len(self.paths) - 1
        return (
            f"{self.paths[0]} and {n_other_files} more"
            if n_other_files
            else self.paths[0]
        )


def _read_schema_digests(uris_df: DataFrame) -> DataFrame:
    """Return each file's `uri` with a `digest` of its column names and types."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for uri in batch[0].to_pylist():
                file_system, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
                try:
                    parquet_schema = read_metadata(path, filesystem=file_system).schema
                except pa.ArrowInvalid as exc:
                    raise ValueError(f"{uri} is not a Parquet file") from exc
                digests.append(
                    hashlib.sha256(str(list(parquet_schema)).encode()).digest()
                )
            yield pa.record_batch(
                [batch[0], pa.array(digests, pa.binary())], ["uri", "digest"]
            )

    return uris_df.mapInArrow(compute_digests, "uri string, digest binary")


def group_files_by_schema(spark: SparkSession, pattern: str) -> list[SchemaGroup]:
    """Group files by schema, covering all files and directories matching a glob pattern.

    File names are collected to the driver, as when Spark plans a scan, but no row data is.
    """
    files_df = spark.read.format("binaryFile").load(files.glob_paths(spark, pattern))
    uris_by_digest = defaultdict(list)
    if len(uris := files_df.inputFiles()) == 1:
        uris_by_digest[None] = uris
    elif uris:
        for uri, digest in _read_schema_digests(
            files_df.select("_metadata.file_path")
        ).collect():
            uris_by_digest[bytes(digest)].append(uri)
    groups = sorted(sorted(map(unquote, uris)) for uris in uris_by_digest.values())
    return [
        SchemaGroup(spark.read.parquet(files.escape_glob(paths[0])).schema, paths)
        for paths in groups
    ]
