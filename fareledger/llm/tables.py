"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fareledger.sources.parquet import read_parquet
from fareledger.sources.tables import path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return read_parquet(spark, path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and the 0/1 labels `quality` and `toxic` for a subset of the documents."""
    return read_parquet(spark, path(data_dir, "labels"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must be excluded from training data."""
    return read_parquet(spark, path(data_dir, "benchmark"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages: `page_id`, `url` and `html`."""
    return read_parquet(spark, path(data_dir, "pages"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings: `vec_id` and `embedding`, an array of floats."""
    return read_parquet(spark, path(data_dir, "embeddings"))
