"""Run SQL queries against DataFrames registered as scoped temp views."""

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Temp views are session-scoped, so threads must not register the same name concurrently.
_TEMP_VIEW_LOCK = threading.Lock()


@contextmanager
def _scoped_temp_view(
    spark: SparkSession, name: str, table: DataFrame
) -> Iterator[None]:
    """Register `table` as temp view `name`, restoring any previous view on exit."""
    catalog = spark.catalog
    view_exists = catalog.tableExists(name) and catalog.getTable(name).isTemporary
    previous_df = spark.table(name) if view_exists else None
    storage_level = previous_df.storageLevel if view_exists else StorageLevel.NONE
    # Replacing or dropping a view uncaches its plan, so add a no-op filter to get a distinct plan.
    table.filter(F.lit(True)).createOrReplaceTempView(name)
    try:
        yield
    finally:
        catalog.dropTempView(name)
        if view_exists:
            previous_df.createTempView(name)
        if storage_level != StorageLevel.NONE:
            catalog.cacheTable(name, storage_level)


def run_sql(spark: SparkSession, text: str, /, **tables: DataFrame) -> DataFrame:
    """Return a lazy DataFrame for a SQL statement, exposing each keyword argument as a temp view.

    The views exist only while the statement is analyzed, so later calls cannot see them. Existing
    temp views with the same names are restored afterwards.
    """
    with _TEMP_VIEW_LOCK, ExitStack() as stack:
        for name, df in tables.items():
            stack.enter_context(_scoped_temp_view(spark, name, df))
        return spark.sql(text)
