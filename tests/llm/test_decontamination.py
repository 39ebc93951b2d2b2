import math
import random
from collections import Counter

import numpy as np
import pytest

from fareledger.llm import bm25, decontamination, queries, tables
from fareledger.llm.decontamination import (
    split_question_answer,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from tests.compare import collect_column, collect_rows, collect_sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
    records,
    table,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.15, 0.4, 1.0])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(3)
    term_frequencies = 1 / np.arange(1, 201)
    weights = (rng.random((300, 200)) < 2 * term_frequencies) * rng.random((300, 200))
    weights /= weights.sum(axis=1, keepdims=True)
    items, terms = np.nonzero(weights)
    index = bm25.InvertedIndex(items, terms * 7, weights[items, terms], threshold)

    passages = [rng.integers(0, 260, rng.integers(40)) for _ in range(150)]
    passages += [terms[items == item] for item in range(0, 300, 10)]
    end_offsets = np.cumsum([len(passage) for passage in passages])
    term_ids = index.term_numbers(np.concatenate(passages) * 7)
    candidates = index.promising(term_ids, np.r_[0, end_offsets[:-1]], end_offsets)
    assert 30 <= len(candidates) < len(passages)
    for i, passage in enumerate(passages):
        scores = weights[:, np.unique(passage[passage < 200])].sum(axis=1)
        expected = {
            item: scores[item] for item in np.flatnonzero(scores >= threshold - 1e-9)
        }
        assert dict(index.search(index.term_numbers(passage * 7))) == pytest.approx(
            expected
        )
        assert i in candidates or not expected


def test_term_weights_are_normalized_bm25_scores(spark):
    items = {0: [1, 1, 2], 1: [2], 2: [2, 3, 3, 3, 4]}
    expected = []
    for item, terms in items.items():
        raw_weights = {}
        for term, term_freq in Counter(terms).items():
            doc_freq = sum(term in item_terms for item_terms in items.values())
            idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            raw_weights[term] = (
                idf
                * term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(terms) / 3))
            )
        scale = max(1, len(terms) / 4) / sum(raw_weights.values())
        expected += [
            (item, term, pytest.approx(weight * scale))
            for term, weight in raw_weights.items()
        ]
    items_df = table(spark, list(items.items()), "item long, terms array<long>")
    assert (
        collect_sorted_rows(bm25.compute_term_weights(items_df, full_match_terms=4))
        == expected
    )


@pytest.mark.parametrize("words_per_index", [10**6, 500])
def test_detects_injected_items_without_false_positives(
    spark, monkeypatch, words_per_index
):
    monkeypatch.setattr(decontamination, "WORDS_PER_INDEX", words_per_index)
    rng = random.Random(5)
    items = [
        (item_id, random_text(rng, 40), random_text(rng, 24)) for item_id in range(12)
    ]
    items.append((12, random_text(rng, 300), random_text(rng, 100)))
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    texts = [
        f"{random_text(rng, prefix_length)} {item_texts[0]} {random_text(rng, 70)}"
        for prefix_length in range(130)
    ]
    texts += [
        f"{random_text(rng, 100_000)} {item_texts[1].upper().replace(' ', ', ')}",
        f"{random_text(rng, 90)} {replace_random_words(rng, item_texts[2], 5)}",
        f"Question: {items[3][1]} {random_text(rng, 50)}",
        f"{random_text(rng, 333)} {item_texts[12]}",
        f"{random_text(rng, 80)} {' '.join(item_texts[5].split()[33:46])}",
        f"{' '.join(item_texts[6].split()[:12])} and no more",
        " ".join(sorted(item_texts[4].split())),
        *(random_text(rng, 300) for _ in range(50)),
    ]
    leaks = collect_by_id(
        find_leaks(documents(spark, texts), table(spark, items, ITEM_SCHEMA))
    )
    expected_item_ids = dict(enumerate([0] * 130 + [1, 2, 3, 12, 5]))
    assert {
        doc_id: row["item_id"] for doc_id, row in leaks.items()
    } == expected_item_ids
    assert {leaks[doc_id]["overlap"] for doc_id in [*range(131), 133]} == {1.0}
    assert (leaks[132]["question_overlap"], leaks[132]["answer_overlap"]) == (1.0, 0.0)


def test_splits_text_at_last_question_mark_or_before_last_third(spark):
    rows = [(0, "Who? Or what? Nobody"), (1, "a b\nc d e f"), (2, None)]
    assert collect_rows(
        split_question_answer(table(spark, rows, "item_id long, text string"))
    ) == [
        (0, "Who? Or what?", " Nobody"),
        (1, "a b c d", "e f"),
        (2, "", ""),
    ]


def test_handles_nulls_duplicate_ids_and_empty_text(spark):
    question = "how many moons has the red planet"
    items = [
        (1, question, "two"),
        (1, question, "two"),
        (2, None, None),
        (None, "lorem ipsum", None),
    ]
    rows = [
        (None, "Lorem ipsum!"),
        (1, f"{question}? Answer: two"),
        (1, "clean"),
        (2, None),
        (3, ""),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    leaks_df = find_leaks(docs_df, table(spark, items, ITEM_SCHEMA))
    assert collect_sorted_rows(leaks_df.drop("score")) == [
        (None, None, 1.0, 1.0, None),
        (1, 1, 1.0, 1.0, 1.0),
    ]
    flags_df = flag_leaks(docs_df, leaks_df).select("doc_id", "n_items")
    assert collect_sorted_rows(flags_df) == [(None, 1), (1, 1), (1, 1), (2, 0), (3, 0)]
    assert sorted(collect_column(drop_leaks(docs_df, leaks_df), "doc_id")) == [2, 3]


@pytest.mark.parametrize("texts, items", [([], [(1, "a b", "c")]), (["a b c"], [])])
def test_empty_input_returns_no_leaks(spark, texts, items):
    assert (
        find_leaks(documents(spark, texts), table(spark, items, ITEM_SCHEMA)).count()
        == 0
    )


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    def normalize_text(text: str) -> str:
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    items = [
        normalize_text(row["text"])
        for row in records(tables.benchmark(spark, medium_dir))
    ]
    item_halves = [
        half
        for item in items
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    docs = records(tables.documents(spark, medium_dir))
    docs = {row["doc_id"]: normalize_text(row["text"]) for row in docs}
    flags = dict(
        collect_rows(
            queries.benchmark_leaks(spark, medium_dir)["doc_id", "contaminated"]
        )
    )
    assert any(flags.values())
    assert flags == {
        doc_id: any(half in text for half in item_halves)
        for doc_id, text in docs.items()
    }
