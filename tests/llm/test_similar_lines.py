import random
import re
from collections import defaultdict
from os.path import commonprefix
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from fareledger import workspace
from fareledger.llm import frames, queries, similar_lines, tables
from fareledger.llm.edit_distance import edit_distance, bigram_parity, hamming_distance
from fareledger.llm.similar_lines import drop_similar_lines
from tests.compare import collect_column, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    records,
    table,
    with_clashing_columns,
)

ALPHABET = "abé 😀"


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randrange(2) :]
    return text


def random_line(rng: random.Random, length_limit: int) -> str:
    return "".join(rng.choices(ALPHABET, k=rng.randrange(length_limit)))


def within(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between the strings is at most `max_edits`."""
    if left == right or not max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    edit_offsets = (1, 1), (1, 0), (0, 1)
    return any(
        within(left[prefix_len + a :], right[prefix_len + b :], max_edits - 1)
        for a, b in edit_offsets
    )


def brute_force_deduplicate(
    texts: dict[int, str], max_edits: int, min_chars: int
) -> dict[int, str]:
    """Deduplicate texts by comparing each line with all earlier lines of similar length."""
    seen_by_length, result = defaultdict(set), {}
    for doc_id in sorted(texts):
        kept_lines = []
        for raw_line in texts[doc_id].split("\n"):
            line = raw_line.strip(" \t\r")
            lengths = range(
                max(min_chars, len(line) - max_edits), len(line) + max_edits + 1
            )
            candidates = (
                other
                for n in lengths
                for other in seen_by_length[n]
                if len(line) >= min_chars
            )
            is_duplicate = line in seen_by_length[len(line)] or any(
                within(line, c, max_edits) for c in candidates
            )
            if not line or not is_duplicate:
                kept_lines.append(raw_line)
            seen_by_length[len(line)].add(line)
        result[doc_id] = "\n".join(kept_lines)
    return result


def collect_texts_by_id(docs_df) -> dict[int, str]:
    return {doc_id: row["text"] for doc_id, row in collect_by_id(docs_df).items()}


def make_near_duplicate_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    originals = [random_line(rng, 110) for _ in range(120)]
    originals += originals[:1] * 60
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(6))
        for _ in range(900)
    ]
    return ["\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_bit_parallel_distance_matches_builtin_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    originals = [random_line(rng, 12 + 3 * max_edits) for _ in range(1500)]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randrange(2 * max_edits + 3)))
        for text in originals
    ]
    df = table(spark, [*pairs, (None, "a"), ("", "")], "one string, other string")
    left, right = F.col("one"), F.col("other")
    exact_distance = F.levenshtein(left, right)
    capped_distance = F.when(exact_distance > max_edits, max_edits + 1).otherwise(
        exact_distance
    )
    assert (
        df.where(
            ~edit_distance(left, right, max_edits).eqNullSafe(capped_distance)
        ).take(3)
        == []
    )
    assert (
        df.where(
            hamming_distance(bigram_parity(left), bigram_parity(right))
            > 4 * exact_distance
        ).take(3)
        == []
    )


@pytest.mark.parametrize("max_edits, min_chars", [(1, 2), (3, 4)])
def test_similarity_join_matches_brute_force(spark, max_edits, min_chars):
    texts = make_near_duplicate_texts(max_edits)
    result_df = drop_similar_lines(documents(spark, texts), max_edits, min_chars)
    assert collect_texts_by_id(result_df) == brute_force_deduplicate(
        dict(enumerate(texts)), max_edits, min_chars
    )


@pytest.mark.usefixtures("as_if_large")
def test_similarity_join_matches_brute_force_with_tiled_and_salted_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "TILE_ROWS", 8)
    monkeypatch.setattr(similar_lines, "CROWDED_ABOVE", 30)
    texts = make_near_duplicate_texts(2)
    result_df = drop_similar_lines(documents(spark, texts))
    assert collect_texts_by_id(result_df) == brute_force_deduplicate(
        dict(enumerate(texts)), 2, 12
    )


def test_splits_skewed_buckets_of_templated_lines(spark, monkeypatch):
    monkeypatch.setattr(similar_lines, "CROWDED_ABOVE", 10)
    monkeypatch.setattr(
        similar_lines, "tiled_join", join_spy := Mock(wraps=frames.tiled_join)
    )
    rng = random.Random(5)
    order_numbers = [rng.randrange(10 ** rng.randrange(4, 9)) for _ in range(500)]
    texts = [
        f"Your order number {number} has left our warehouse today"
        for number in order_numbers
    ]
    result_df = drop_similar_lines(documents(spark, texts))
    assert collect_texts_by_id(result_df) == brute_force_deduplicate(
        dict(enumerate(texts)), 2, 12
    )
    assert max(collect_column(join_spy.call_args.args[1], "n_targets")) < 50


def test_handles_edge_case_rows(spark):
    line = "a line that is long enough"
    rows = [
        (None, f"{line}\nyes"),
        (1, f"\n  {line}\r\n\nyet\nyes\n{line}!!\nfresh"),
        (2, None),
        (3, ""),
        (4, "twice the same row"),
        (4, "twice the same row"),
        (5, line),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = drop_similar_lines(docs_df)
    assert result_df.columns == [
        *docs_df.columns,
        "n_lines",
        "exact_lines",
        "near_lines",
    ]
    columns = (
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
        "exact_lines",
        "near_lines",
        "first",
    )
    assert collect_sorted_rows(result_df.select(*columns)) == [
        (None, f"{line}\nyes", 2, 0, [], [], "theirs"),
        (1, "\n\nyet\nfresh", 5, 3, [1, 4], [5], "theirs"),
        (2, None, 0, 0, [], [], "theirs"),
        (3, "", 0, 0, [], [], "theirs"),
        (4, "twice the same row", 1, 0, [], [], "theirs"),
        (4, "twice the same row", 1, 0, [], [], "theirs"),
        (5, "", 1, 1, [0], [], "theirs"),
    ]


def test_compares_very_long_lines_in_full_without_python_udfs(spark, monkeypatch):
    plans = []

    def record_plan_and_stage(df, label):
        plans.append(get_physical_plan(df))
        return workspace.stage(df, label)

    monkeypatch.setattr(frames, "stage", record_plan_and_stage)
    long_line = "".join(random.Random(0).choices("abcdefgh", k=60_000))
    result_df = drop_similar_lines(
        documents(spark, [long_line, f"x{long_line}y", f"{long_line[:-4]}wxyz"])
    )
    assert [row["near_lines"] for row in records(result_df.orderBy("doc_id"))] == [
        [],
        [0],
        [],
    ]
    assert plans and not re.search(
        "Python|Pandas|InArrow", "".join(plans) + get_physical_plan(result_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_similar_lines(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_deduplicate(
        collect_texts_by_id(tables.documents(spark, small_dir)), 2, 12
    )
    assert collect_texts_by_id(queries.line_dedup(spark, small_dir)) == expected
