"""Build small DataFrames from literal values.

Avoids `createDataFrame`, which starts Python workers on the executors to deserialize its rows.
"""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows of JSON-serializable values."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    parsed = F.from_json(
        F.lit(json.dumps(rows)), ArrayType(schema), {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return literal_table(spark, [], schema)
