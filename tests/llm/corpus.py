"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for intermediate and output columns.
CLASHING_NAMES = """row version key rank count first near new removed n_removed Score evidence
    size draw epoch budget kept digest line leaks threshold payload host path block a.b""".split()


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, texts: Sequence[str | None | tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, using the list index when no ID is given."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in CLASHING_NAMES if name not in df.columns}
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate synthetic words with a Zipf-like frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}x" for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def replace_random_words(rng: random.Random, text: str, n_words: int) -> str:
    """Replace `n_words` randomly chosen words in `text` with new ones."""
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), n_words):
        tokens[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)
