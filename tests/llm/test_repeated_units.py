import random
import re

import pytest
from pyspark.sql import functions as F

from fareledger.llm import frames, queries, repeated_units, tables
from fareledger.llm.repeated_units import drop_repeated_units
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_text,
    table,
    with_clashing_columns,
)

WORD_PATTERN = re.compile(r"[^\W_]+")


def brute_force_deduplicate(texts: dict[int, str], size: int) -> dict[int, str]:
    """Deduplicate texts by checking each line and word window against all those seen so far."""
    seen_lines = set()
    seen_windows = set()
    result = {}
    for doc_id in sorted(texts):
        text, removed_offsets = texts[doc_id], set()
        for line in re.finditer(r"[^\n]*\n?", text.lower()):
            if (words := tuple(WORD_PATTERN.findall(line[0]))) and words in seen_lines:
                removed_offsets.update(range(*line.span()))
            seen_lines.add(words)
        words, doc_windows = list(WORD_PATTERN.finditer(text.lower())), set()
        for window in (words[i : i + size] for i in range(len(words) - size + 1)):
            if not removed_offsets.issuperset(word.start() for word in window):
                doc_windows.add(
                    (
                        " ".join(word[0] for word in window),
                        window[0].start(),
                        window[-1].end(),
                    )
                )
        removed_offsets.update(
            *(
                range(start, end)
                for words, start, end in doc_windows
                if words in seen_windows
            )
        )
        seen_windows.update(words for words, _, _ in doc_windows)
        result[doc_id] = "".join(
            char for offset, char in enumerate(text) if offset not in removed_offsets
        )
    return result


def assert_matches_brute_force(result_df, texts: dict[int, str], size: int) -> None:
    rows = collect_by_id(result_df)
    assert {
        doc_id: row["text"] for doc_id, row in rows.items()
    } == brute_force_deduplicate(texts, size)
    for doc_id, row in rows.items():
        restored = row["text"]
        for span in row["removed"]:
            removed_text = texts[doc_id][span["start"] : span["end"]]
            restored = (
                restored[: span["start"]] + removed_text + restored[span["start"] :]
            )
            kept_match = WORD_PATTERN.search(
                texts[span["kept_doc_id"]], span["kept_start"]
            )
            assert kept_match[0].lower() == WORD_PATTERN.search(removed_text)[0].lower()
        assert restored == texts[doc_id]
        assert row["removed_chars"] == len(restored) - len(row["text"])


def test_query_matches_brute_force(spark, small_dir):
    texts = {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(tables.documents(spark, small_dir)).items()
    }
    assert_matches_brute_force(queries.substring_dedup(spark, small_dir), texts, 50)


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_on_repetitive_random_texts(spark):
    rng = random.Random(7)
    fragments = ["a ", "A, ", "é ", "É—", "zz ", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(120)]
    result_df = drop_repeated_units(documents(spark, texts), passage_words=9)
    assert_matches_brute_force(result_df, dict(enumerate(texts)), 9)


def test_removes_inline_passages_of_at_least_fifty_words(spark):
    passage = random_text(random.Random(1), 50)
    texts = [
        f"one {passage} two",
        f"three {passage} four",
        f"five {passage.rpartition(' ')[0]} six",
    ]
    rows = collect_sorted_rows(
        drop_repeated_units(documents(spark, texts)).select("doc_id", "text")
    )
    assert [text for _, text in rows] == [texts[0], "three  four", texts[2]]


def test_units_are_normalised_and_offsets_count_code_points(spark):
    texts = [
        "Café au lait, please!",
        "😀\n  CAFÉ  au lait — please\r\nlait au café please\n***\n***",
    ]
    row = collect_by_id(
        drop_repeated_units(documents(spark, texts), passage_words=None)
    )[1]
    assert row["text"] == "😀\nlait au café please\n***\n***"
    assert row["removed"] == [
        {"start": 2, "end": 28, "kept_doc_id": 0, "kept_start": 0}
    ]


def test_keeps_duplicate_paragraphs_in_document_with_lowest_rank(spark):
    rows = [
        (1, "one\ntwo\n\nthree four\n\nfive", 0.2),
        (2, "six\n\none two\n\nthree\nfour", 0.9),
    ]
    docs_df = table(spark, rows, "doc_id long, text string, quality double")
    result = collect_by_id(
        drop_repeated_units(docs_df, "paragraph", -F.col("quality"), passage_words=None)
    )
    assert (result[1]["text"], result[2]["text"]) == ("five", rows[1][1])


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {n % 50_000}" for n in range(50_001))
    rows = [
        (None, "first"),
        (1, "first"),
        (2, None),
        (3, ""),
        (4, "a\na"),
        (4, "a\na"),
        (5, long_text),
    ]
    result_df = drop_repeated_units(with_clashing_columns(documents(spark, rows)))
    assert collect_sorted_rows(
        result_df.select("doc_id", "text", "n_removed", "rank")
    ) == [
        (None, "first", 0, "theirs"),
        (1, "", 1, "theirs"),
        (2, None, 0, "theirs"),
        (3, "", 0, "theirs"),
        (4, "a\n", 1, "theirs"),
        (4, "a\n", 1, "theirs"),
        (5, long_text.removesuffix("line 0"), 1, "theirs"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_units(documents(spark, [])).toArrow().num_rows == 0


@pytest.fixture
def steps(monkeypatch) -> list[tuple[str, int]]:
    """Record the physical plan and row count of each materialised intermediate DataFrame."""
    recorded_steps = []

    def store_and_record(df, label):
        stored_df = frames.stored(df, label)
        recorded_steps.append((get_physical_plan(df), stored_df.count()))
        return stored_df

    monkeypatch.setattr(repeated_units, "stored", store_and_record)
    return recorded_steps


def test_non_skewed_digests_and_anchors_are_shuffled_once(spark, steps):
    passage = random_text(random.Random(2), 60)
    drop_repeated_units(
        documents(spark, [f"one {passage}\nend", f"two {passage}\nend"])
    )
    _, lines_plan, _, candidates_plan, _, windows_plan = (plan for plan, _ in steps)
    for plan in lines_plan, windows_plan:
        assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert len(re.findall(r"FileScan parquet \S*anchor#", candidates_plan)) == 1


def test_skips_window_hashing_for_duplicates_removed_by_line_dedup(spark, steps):
    rng = random.Random(3)
    text = "\n".join(random_text(rng, 30) for _ in range(6))
    result_df = drop_repeated_units(documents(spark, [text, text, text.upper()]))
    assert collect_sorted_rows(result_df.select("doc_id", "text")) == [
        (0, text),
        (1, ""),
        (2, ""),
    ]
    assert [n_rows for plan, n_rows in steps if "MapInArrow" in plan][-1] == 0


def test_removes_duplicate_passages_with_different_line_boundaries(spark):
    rng = random.Random(4)
    a, b, c, d, e, f = (random_text(rng, 40) for _ in range(6))
    texts = [f"{a}\n{b}", f"{a} {b}", f"{c}\n\n{d}", f"{c}\n{d} more"]
    texts += [f"one {e}\ntwo {f}", f"two {e}\none {f}"]
    for window_size in 1, 20, 50:
        result_df = drop_repeated_units(
            documents(spark, texts), passage_words=window_size
        )
        assert_matches_brute_force(result_df, dict(enumerate(texts)), window_size)


@pytest.mark.parametrize("hot", [False, True])
def test_passage_dedup_handles_null_and_duplicate_ids(spark, request, hot):
    if hot:
        request.getfixturevalue("as_if_large")
    rows = [
        (None, "a b c d x"),
        (None, None),
        (1, "y a b c d"),
        (1, "y a b c d"),
        (1, "a b c d z"),
    ]
    rows += [(2, ""), (3, "e f g h, e f g h"), (3, "e f g h, e f g h")]
    result_df = drop_repeated_units(
        documents(spark, rows), rank="doc_id", passage_words=4
    )
    assert collect_sorted_rows(
        result_df.select("doc_id", "text", F.col("removed").cast("string"))
    ) == [
        (None, None, "[]"),
        (None, "a b c d x", "[]"),
        (1, " z", "[{0, 7, null, 0}]"),
        (1, "y ", "[{2, 9, null, 0}]"),
        (1, "y ", "[{2, 9, null, 0}]"),
        (2, "", "[]"),
        (3, "e f g h, e f g h", "[]"),
        (3, "e f g h, e f g h", "[]"),
    ]
