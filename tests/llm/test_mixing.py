import random
from collections import Counter, defaultdict

import pytest

from fareledger.llm import mixing, queries, tables
from fareledger.llm.mixing import plan_mix, assign_round_robin_weights
from tests.compare import (
    assert_results_equal,
    collect_column,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.corpus import collect_by_id, records, table, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def compute_expected_targets(sizes: dict, budget: float = 1.0) -> dict:
    """Allocate the budget by weight, cap each source at 3x its size and redistribute the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_words = budget * sum(sizes.values()) - sum(capped_targets.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped_targets
        )
        targets = {
            source: remaining_words * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped_targets
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in targets
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(8)
    sources = ["big"] * 30 + ["Zed", "é", "😀", "￿"] * 4 + ["tiny", None]
    rows = [
        (doc_id, rng.choice(sources), "word " * rng.randrange(40))
        for doc_id in range(1500)
    ]
    return table(
        spark, [*rows, (-1, "hollow", None), (-2, "hollow", " \t")], DOCUMENT_SCHEMA
    )


def test_nested_budgets_match_sort_based_sampling(spark, skewed, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 7)
    mix = plan_mix(skewed, assign_round_robin_weights(skewed), budgets=[0.1, 1.0, 5.0])
    sampling_keys = {
        doc_id: row["draw"] for doc_id, row in collect_by_id(mix.sizes).items()
    }
    groups = defaultdict(list)
    for row in sorted(
        records(mix.ledger()), key=lambda row: sampling_keys[row["doc_id"]]
    ):
        groups[row["budget"], row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for (_, source), rows in groups.items()
    }

    for (budget, source), rows in groups.items():
        target = compute_expected_targets(sizes, budget)[source]
        assert (rows[0]["target"], rows[0]["source_size"]) == (
            pytest.approx(target),
            sizes[source],
        )
        copies = [row["copies"] for row in rows]
        assert copies == sorted(copies, reverse=True) and copies[0] <= min(
            3, copies[-1] + 1
        )
        cumulative_sizes = [0]
        for row in rows * 3:
            cumulative_sizes.append(cumulative_sizes[-1] + row["size"])
        min_error = min(abs(size - target) for size in cumulative_sizes)
        assert abs(sum(row["taken"] for row in rows) - target) <= min_error + 1
        assert all(
            a["copies"] <= b["copies"] for a, b in zip(groups[0.1, source], rows)
        )


@pytest.mark.usefixtures("as_if_large")
def test_mixed_corpus_matches_planned_copy_counts(spark, skewed):
    docs_df = with_clashing_columns(skewed)
    mix = plan_mix(docs_df, assign_round_robin_weights(docs_df))
    expected_copies = {
        doc_id: row["copies"]
        for doc_id, row in collect_by_id(mix.ledger()).items()
        if row["copies"]
    }
    assert Counter(collect_column(mix.apply(docs_df), "doc_id")) == expected_copies
    assert mix.apply(docs_df).columns == docs_df.columns


def test_handles_nulls_and_duplicates_in_documents_and_weights(spark):
    rows = [
        (None, "a", "x y"),
        (1, "a", "x\x0cy"),
        (1, "a", "x\x0cy"),
        (2, "b", "x\xa0y z " * 3),
    ]
    weights_df = table(
        spark,
        [("a", 1.0), ("a", 1.0), ("b", None), ("c", 5.0)],
        "source string, weight double",
    )
    ledger_df = plan_mix(table(spark, rows, DOCUMENT_SCHEMA), weights_df).ledger()
    assert [row[:5] for row in collect_sorted_rows(ledger_df)] == [
        (None, 2, 6, 12.0, 4),
        (1, 2, 6, 12.0, 4),
        (1, 2, 6, 12.0, 4),
        (2, 6, 6, 0.0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs_df = table(spark, [], DOCUMENT_SCHEMA)
    assert plan_mix(docs_df, assign_round_robin_weights(docs_df)).ledger().count() == 0


def test_query_meets_targets_without_sorting_and_is_deterministic(spark, medium_dir):
    result_df = queries.source_mix(spark, medium_dir)
    assert "Sort" not in get_physical_plan(result_df)
    docs_df = tables.documents(spark, medium_dir)
    ledger = collect_by_id(result_df)
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc_id, doc in collect_by_id(docs_df).items():
        size = len(doc["text"].encode().split())
        assert ledger[doc_id]["size"] == size
        sizes[doc["source"]] += size
        sampled_sizes[doc["source"]] += ledger[doc_id]["taken"]
        max_doc_sizes[doc["source"]] = max(size, max_doc_sizes[doc["source"]])
    for source, target in compute_expected_targets(sizes).items():
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1
    assert_results_equal(
        result_df,
        plan_mix(docs_df.repartition(5), assign_round_robin_weights(docs_df))
        .ledger()
        .drop("budget"),
    )
