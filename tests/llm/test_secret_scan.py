"""All credentials in these tests are fake: random characters in realistic formats."""

import hashlib
import math
import random
import re
import string

import pytest

from fareledger.llm import queries, tables
from fareledger.llm.automata import infer_automaton
from fareledger.llm.secret_scan import find_secrets, format_spans
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_text,
    table,
    with_clashing_columns,
)


def make_fake_secret(rng: random.Random, prefix: str, length: int) -> str:
    return prefix + "".join(rng.choices(string.ascii_letters + string.digits, k=length))


def find_baseline_spans(text: str) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    matches.sort(key=lambda pair: pair[1].start())
    return [f"{kind}:{match.start()}:{match.end()}" for kind, match in matches]


def test_state_merging_keeps_fixed_prefix_and_generalises_random_suffix():
    rng = random.Random(0)
    examples = [make_fake_secret(rng, "zq_", 30) for _ in range(300)]
    automaton = infer_automaton(examples)
    assert len(automaton.states) < 15
    assert automaton == infer_automaton(reversed(examples))
    unseen_suffix = make_fake_secret(rng, "", 30)
    assert automaton.bits(f"zq_{unseen_suffix}") == pytest.approx(
        30 * math.log2(62) + 6, abs=5
    )
    assert (
        automaton.bits(f"xy_{unseen_suffix}")
        > automaton.bits(f"zq_{unseen_suffix}") + 15
    )
    assert automaton.bits(f"zq-{unseen_suffix}") == math.inf


def test_transition_probabilities_sum_to_one_per_state():
    rng = random.Random(1)
    examples = [
        make_fake_secret(rng, rng.choice(["k-", "K", ""]), rng.randrange(9))
        for _ in range(500)
    ]
    automaton = infer_automaton(examples)
    assert all(automaton.bits(example) < math.inf for example in examples)
    for transitions in automaton.states:
        assert sum(2**-cost for cost, _ in transitions.values()) == pytest.approx(1)
    assert infer_automaton([]).bits("") == math.inf


def test_detects_held_out_credentials_by_format_alone(spark):
    rng = random.Random(2)
    labelled_texts = [
        f"{random_text(rng, 200)} token = '{make_fake_secret(rng, 'zqk_', 28)}'"
        for _ in range(80)
    ]
    custom_examples = [("own", make_fake_secret(rng, "X9-Y-", 20)) for _ in range(80)]
    known_secrets_df = table(spark, custom_examples, "kind string, value string")
    unlabelled_texts = [
        f"use {make_fake_secret(rng, *secret_format)}. Then"
        for secret_format in [("zqk_", 28), ("X9-Y-", 27)] * 50
    ]
    clean_texts = [make_fake_secret(rng, "", 32) for _ in range(100)]
    clean_texts += [
        "internationalization 4041894974608795 docs/getting_started/index.html"
    ]
    result = collect_by_id(
        find_secrets(
            documents(spark, unlabelled_texts + clean_texts + labelled_texts),
            known_secrets_df,
        )
    )
    spans = {
        doc_id: [(s["kind"], s["start"], s["end"]) for s in row["spans"]]
        for doc_id, row in result.items()
    }
    assert sum(spans[doc_id] == [("inferred", 4, 36)] for doc_id in range(100)) >= 95
    assert not any(spans[doc_id] for doc_id in range(100, 201))
    assert all(
        [kind for kind, _, _ in spans[doc_id]] == ["assign"]
        for doc_id in range(201, 281)
    )


@pytest.mark.parametrize(
    "length, padding, in_text", [(10, "", True), (2, "", True), (6, "==", False)]
)
def test_detects_short_credentials_by_format(spark, length, padding, in_text):
    rng = random.Random(3)
    keys = [make_fake_secret(rng, "zqk_", length) + padding for _ in range(350)]
    # Use every letter in the background texts, or only the keys would define what follows a "z".
    background_texts = [
        "".join(rng.choices(string.ascii_lowercase + " " * 5, k=1000))
        for _ in range(100)
    ]
    texts = [f"use {key}. Then" for key in keys[:50]] + background_texts
    if in_text:
        result_df = find_secrets(
            documents(spark, texts + [f"token: {key}" for key in keys[50:]])
        )
    else:
        known_secrets_df = table(
            spark, [("own", key) for key in keys[50:]], "kind string, value string"
        )
        result_df = find_secrets(documents(spark, texts), known_secrets_df)
    spans = dict(
        collect_sorted_rows(
            result_df.select("doc_id", format_spans(result_df["spans"]))
        )
    )
    assert (
        sum(
            spans[doc_id] == f"inferred:4:{4 + len(keys[doc_id])}"
            for doc_id in range(50)
        )
        >= 45
    )
    assert not any(spans[doc_id] for doc_id in range(50, 150))


def test_scores_long_token_shorter_than_all_examples(spark):
    rng = random.Random(4)
    examples = [("own", make_fake_secret(rng, "zqk_", 36)) for _ in range(300)]
    docs_df = documents(
        spark, [f"{make_fake_secret(rng, 'zqk_', 12)} {random_text(rng, 5000)}"]
    )
    result_df = find_secrets(
        docs_df, table(spark, examples, "kind string, value string")
    )
    assert collect_sorted_rows(result_df.select(format_spans(result_df["spans"]))) == [
        ("inferred:0:16",)
    ]


def test_fixed_patterns_match_baseline_on_edge_case_rows(spark):
    texts = [
        "😀 PassWord\"  :  'hunter2' token=short ſecret=abcdefg toKen=abcdefg",
        "token=token=abc secret=ab token:\nabcdefg api_key=" + "0f" * 12,
        "AKIA" + "Z" * 15 + " xAKIA" + "7" * 24 + " " + "a" * 23,
        "x " * 300_000 + "apikey=abc.def",
        "",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), (9, None)]
    result_df = find_secrets(
        with_clashing_columns(documents(spark, rows)), min_bits=math.inf
    )
    expected = [
        (doc_id, ",".join(find_baseline_spans(text or ""))) for doc_id, text in rows
    ]
    actual = collect_sorted_rows(
        result_df.select("doc_id", format_spans(result_df["spans"]))
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert dict(actual)[0] == "assign:2:24"


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).count() == 0


def test_query_returns_all_fixed_pattern_matches(spark, medium_dir):
    result = collect_by_id(queries.secrets(spark, medium_dir))
    docs = collect_by_id(tables.documents(spark, medium_dir))
    assert result.keys() == docs.keys()
    for doc_id, row in result.items():
        expected = find_baseline_spans(docs[doc_id]["text"])
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row["spans"] == ",".join(expected)
        for kind in "assign", "access", "hex":
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
