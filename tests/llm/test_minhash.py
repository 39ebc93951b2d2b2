import itertools
import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from fareledger.llm import components, frames, minhash, queries
from fareledger.llm.minhash import (
    Banding,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.compare import (
    assert_results_equal,
    collect_column,
    collect_sorted_rows,
    run_duckdb_query,
)
from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_text,
    table,
    with_clashing_columns,
)


def find_connected_components(nodes, edges) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def brute_force_clusters(texts: list[str | None], shingle_words: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_words])
                for i in range(max(1, len(words) - shingle_words + 1))
            }
            - {()}
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    cluster_ids = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingles), cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicate_corpus() -> list[str | None]:
    """Build a corpus with near-threshold groups, chained edits, a shared passage and edge cases."""
    rng = random.Random(4)
    texts = [None, "", " \n\t", "One", "one", "ONE two", "one\x0bTWO", "É", "é"]
    for _ in range(6):
        original = random_text(rng, 120)
        texts += [
            replace_random_words(rng, original, rng.randrange(12)) for _ in range(15)
        ]
    texts.append(random_text(rng, 150))
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 3))
    passage = random_text(rng, 100)
    texts += [f"{passage} {random_text(rng, rng.randrange(8, 40))}" for _ in range(60)]
    texts += [random_text(rng, 30)] * 40
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, texts))
    ) == brute_force_clusters(texts, 5)


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_brute_force_when_buckets_are_tiled_and_salted(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "TILE_ROWS", 8)
    monkeypatch.setattr(minhash, "CROWDED_ABOVE", 4)
    texts = make_near_duplicate_corpus()
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, texts), 2)
    ) == brute_force_clusters(texts, 2)


def test_documents_that_share_only_a_template_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(minhash, "CROWDED_ABOVE", 10)
    monkeypatch.setattr(
        minhash, "tiled_join", join_spy := Mock(wraps=minhash.tiled_join)
    )
    rng = random.Random(3)
    template = random_text(rng, 100)
    texts = [f"{template} number{n} {random_text(rng, 17)}" for n in range(300)]
    texts.append(f"{texts[-1]} more")
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, texts))
    ) == brute_force_clusters(texts, 5)
    assert set(collect_column(join_spy.call_args.args[0], "doc_id")) == {299, 300}


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    prefix = random_text(random.Random(1), 30_000)
    suffixes = [" ".join(f"{letter}{n}" for n in range(5000)) for letter in "pq"]
    texts = [
        "a b c d",
        "a b c d e",
        "k l m",
        "k l m n",
        *(f"{prefix} {suffix}" for suffix in suffixes),
    ]
    result = collect_sorted_rows(
        cluster_near_duplicates(documents(spark, texts), shingle_words=1)
    )
    assert [row[2] for row in result] == [0, 0, 2, 3, 4, 5]


def test_handles_nulls_and_duplicate_ids(spark):
    text = "the same five words here"
    other_text = "a text of quite other words"
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (4, text),
        (4, text),
        (5, None),
        (6, other_text),
        (6, text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        3,
        3,
        5,
        6,
        6,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_tensoring_reduces_minhash_count_to_about_square_root():
    banding = Banding.for_threshold(0.8)
    assert (banding.halves**2, 2 * banding.halves * banding.rows) == (361, 152)
    assert banding.chance_to_meet(0.8) > 0.9999 and banding.chance_to_meet(0.1) < 1e-5


def test_half_band_collision_rate_matches_theory():
    def make_text(pair_id, start):
        return " ".join(f"{pair_id}-{n}" for n in range(start, start + 90))

    texts = [make_text(pair_id, start) for pair_id in range(500) for start in (0, 10)]
    keys = Banding(19).half_keys(minhash.build_shingle_sets(pa.array(texts), 1))
    collisions = (keys[0::2] == keys[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(38 * 0.8**4, rel=0.03)
    assert np.var(collisions) == pytest.approx(38 * 0.8**4 * (1 - 0.8**4), rel=0.2)


def test_contracts_graph_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_LINKS_PER_TASK", 150)
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(900, 1000)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    components_df = components.components(table(spark, edges, "one long, other long"))
    assert dict(collect_sorted_rows(components_df)) == find_connected_components(
        set(itertools.chain(*edges)), edges
    )


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_duckdb_query(queries.NEAR_DUPLICATES_SQL, medium_dir)
    assert_results_equal(queries.near_duplicates(spark, medium_dir), expected)
