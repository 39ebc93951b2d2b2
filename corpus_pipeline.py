"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the session, the previous stage's output and the data directory. Its result is
checkpointed as Parquet under `spark.checkpoint.dir`, so losing an executor only requires
recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareledger.llm import (
    decontamination,
    minhash,
    mixing,
    similar_lines,
    tables,
    toxicity,
)
from fareledger.llm.frames import pack_rows, stored, unpack_rows


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the clause grammar classifies as toxic. Null and empty texts are kept.

    The model is trained on the labelled documents in `sf_dir`, excluding the held-out set.
    """
    train_labels = tables.labels(spark, sf_dir).filter(~toxicity.is_held_out())
    return toxicity.fit_toxicity(
        tables.documents(spark, sf_dir), train_labels
    ).drop_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line and recompute `n_chars`.

    Documents that lose all their lines are dropped. Those that had none (e.g. null text) are kept.
    """
    packed_df = pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    deduped_df = similar_lines.drop_similar_lines(packed_df)
    all_lines_removed = (F.col("n_removed") > 0) & (
        F.col("n_removed") == F.col("n_lines")
    )
    return unpack_rows(
        deduped_df.filter(~all_lines_removed),
        text=F.col("text"),
        n_chars=F.length("text").cast("long"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity of five-word shingles, keeping each cluster's smallest id.

    Texts without words belong to no cluster and are kept.
    """
    return minhash.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the benchmark in `sf_dir`."""
    benchmark_items = decontamination.split_question_answer(
        tables.benchmark(spark, sf_dir)
    )
    return decontamination.drop_leaks(
        docs, decontamination.find_leaks(docs, benchmark_items)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match round-robin source weights of 1, 2 and 3.

    A document appears at most three times, with its copies numbered by `epoch`.
    """
    return mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs)).apply(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training mix."""
    docs = tables.documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        docs = stored(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
