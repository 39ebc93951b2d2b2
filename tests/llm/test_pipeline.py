"""The insult in these tests is synthetic data for the toxicity stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from fareledger.workspace import stage
from tests.compare import collect_column
from tests.llm.corpus import (
    replace_random_words,
    random_text,
    records,
    table,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_input_tables(spark, folder, docs_df, benchmark_text: str) -> str:
    docs_df.write.parquet(f"{folder}/documents.parquet")
    table(spark, [(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, [(0, benchmark_text)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(6)
    original = random_text(rng, 300)
    benchmark_text = random_text(rng, 40)
    unique_line = random_text(rng, 50)
    texts = {
        1: original,
        2: f"{random_text(rng, 50)}. You idiot!",
        3: original,
        4: f"{unique_line}\n{original}!",
        5: replace_random_words(rng, original, 2),
        6: f"{random_text(rng, 20_000)} {benchmark_text}",
        7: None,
        8: "",
        None: random_text(rng, 50),
        **{doc_id: random_text(rng, 50) for doc_id in range(10, 70)},
    }
    rows = [
        (
            doc_id,
            text,
            None,
            ["a", "b", None][(doc_id or 0) % 3],
            None if text is None else len(text),
        )
        for doc_id, text in texts.items()
    ]
    docs_df = with_clashing_columns(table(spark, [*rows, rows[-1]], DOCUMENT_SCHEMA))
    input_dir = write_input_tables(spark, tmp_path, docs_df, benchmark_text)

    removed_ids = {}
    for stage_name, transform in corpus_pipeline.STAGES[:-1]:
        output_df = stage(transform(spark, docs_df, input_dir))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids[stage_name] = list(
            Counter(collect_column(docs_df, "doc_id"))
            - Counter(collect_column(output_df, "doc_id"))
        )
        docs_df = output_df
    assert removed_ids == {
        "toxicity": [2],
        "line_dedup": [3],
        "near_dedup": [5],
        "decontamination": [6],
    }
    changed_rows = [
        row for row in records(docs_df) if row["text"] != texts[row["doc_id"]]
    ]
    assert [(row["doc_id"], row["text"], row["n_chars"]) for row in changed_rows] == [
        (4, unique_line, len(unique_line))
    ]

    word_counts = Counter()
    for row in records(corpus_pipeline.mix_sources(spark, docs_df, input_dir)):
        word_counts[row["source"]] += len((row["text"] or "").split())
    shares = [word_counts[source] / word_counts.total() for source in ("a", "b", None)]
    assert shares == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.05)


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(
        spark,
        write_input_tables(spark, tmp_path, table(spark, [], DOCUMENT_SCHEMA), "a b"),
    )
    assert mixed_df.count() == 0
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "epoch",
        "budget",
    ]
