import math
import random

import pytest

from fareledger.llm import queries, top_k
from tests.compare import assert_results_equal, collect_sorted_rows, run_duckdb_query
from tests.llm.corpus import table, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in candidate_rows
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("largest", [2, 400_000_000])
def test_matches_brute_force_with_multiple_blocks_and_ties(spark, monkeypatch, largest):
    monkeypatch.setattr(top_k, "QUERIES_PER_BLOCK", 8)
    monkeypatch.setattr(top_k, "CANDIDATES_PER_BLOCK", 40)
    rng = random.Random(largest)
    rows = [
        (
            vec_id,
            (
                [rng.randint(-largest, largest) for _ in range(4)]
                if vec_id % 3
                else [largest] * 4
            ),
        )
        for vec_id in range(200)
    ]
    result_df = top_k.top_k(
        table(spark, rows[::10], VECTOR_SCHEMA), table(spark, rows, VECTOR_SCHEMA), k=7
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows[::10], rows, 7)


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.0005]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
        (7, [-1.0, 1.0, 5.0]),
    ]
    embeddings_df = with_clashing_columns(
        table(spark, rows, "vec_id long, embedding array<float>")
    )
    vectors_df = top_k.quantize_embeddings(embeddings_df)
    assert collect_sorted_rows(
        top_k.top_k(vectors_df.filter("vec_id = 0"), vectors_df)
    ) == [
        (0, 1, 1, 1024 * 512),
        (0, 2, 2, 0),
        (0, 3, 7, -1024 * 1024 - 1024),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    assert top_k.top_k(vectors_df, vectors_df).count() == 0


def test_raises_on_score_overflow(spark):
    vectors_df = table(spark, [(0, [2**40]), (1, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(OverflowError, match="smaller scale"):
        top_k.top_k(vectors_df, vectors_df)


def test_query_matches_reference_sql(spark, large_dir):
    expected = run_duckdb_query(queries.NEAREST_VECTORS_SQL, large_dir)
    assert_results_equal(queries.nearest_vectors(spark, large_dir), expected)
