"""Concurrent writes of a job's output tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from fareledger.concurrency import run_concurrently
from fareledger.sources.parquet import write_parquet


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table to `folder/<name>`, overwriting existing output, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = {
        name: partial(write_parquet, df, f"{folder}/{name}")
        for name, df in tables.items()
    }
    return run_concurrently(spark, writes)
