"""The insults and threats in these tests are synthetic data that exercise the grammar."""

import itertools
import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fareledger.llm import queries, tables
from fareledger.llm.toxicity import ToxicityModel, fit_toxicity, is_held_out
from fareledger.llm.transducers import Cascade, Transducer
from tests.compare import (
    assert_results_equal,
    collect_column,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    table,
    with_clashing_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def test_cascade_weight_matches_applying_transducers_sequentially():
    rng = random.Random(0)

    def random_arcs():
        return [(rng.choice("ab"), rng.random(), rng.randrange(3)) for _ in range(2)]

    def random_transducer():
        arcs = {(state, symbol): random_arcs() for state in range(3) for symbol in "ab"}
        return Transducer(0, lambda *key: arcs[key], [1.0, 0.5, 0.0].__getitem__)

    def enumerate_outputs(transducer, text, state):
        if not text:
            return [("", transducer.final(state))]
        return [
            (symbol + suffix, weight * suffix_weight)
            for symbol, weight, next_state in transducer.arcs(state, text[0])
            for suffix, suffix_weight in enumerate_outputs(
                transducer, text[1:], next_state
            )
        ]

    first = random_transducer()
    second = random_transducer()
    cascade = Cascade.of([first, second], "ab")
    for text in itertools.product("ab", repeat=4):
        path_weights = [
            a * b
            for intermediate, a in enumerate_outputs(first, text, 0)
            for _, b in enumerate_outputs(second, intermediate, 0)
        ]
        assert cascade.weight(text) == pytest.approx(sum(path_weights))


@pytest.mark.parametrize(
    "text, evidence",
    [
        ("What a fine day.", 0),
        ("What an IDIOT.", 1),
        ("You’re such an idiot!", 3),
        ("An idiot is what you are.", 3),
        ("Thank you. What an idiot.", 1),
        ("You idiot, what a moron", 4),
        ("You idiot! You moron!", 6),
        ("You aren't an idiot.", 1 / 9),
        ("You are not an idiot.", 1 / 3),
        ("No, you idiot.", 3),
        ("She said you are an idiot.", 1 / 3),
        ("The word “idiot” is Greek.", 1 / 9),
        ('He wrote "hello", the idiot.', 1),
        ("I will kill you.", 5),
        ("Ich werde dich töten.", 5),
        ("I will never hurt you.", 5 / 9),
        ("That will kill the process.", 0.1),
        ("Kill the process.", 0.004),
    ],
)
def test_weights_clauses_by_pattern(text, evidence):
    assert ToxicityModel().weigh(pa.array(["you", text, "you"])) == pytest.approx(
        [0, evidence, 0]
    )


def test_learns_insult_stems_and_ignores_co_occurring_words(spark):
    rng = random.Random(1)

    def make_text(*extra_words):
        return " ".join(
            rng.sample([*words(rng, 60), *extra_words], 60 + len(extra_words))
        )

    def make_insults():
        return [f"grumb{rng.choice('aeiou')}{rng.choice('klmnp')}" for _ in range(4)]

    texts = [
        (
            make_text(*make_insults(), "bystander")
            if doc_id < 15
            else make_text(*make_insults())
        )
        for doc_id in range(30)
    ]
    texts += [make_text("grumpy") for _ in range(270)]
    labels_df = table(
        spark, [(doc_id, int(doc_id < 30)) for doc_id in range(300)], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, texts), labels_df, known_insults=[])
    assert model.insults == ("grumb*",)
    unseen_texts = [
        f"{make_text('grumbzz')}. {make_text('grumbyx')}",
        make_text("grumpy", "bystander"),
    ]
    assert collect_column(model.score(documents(spark, unseen_texts)), "predicted") == [
        1,
        0,
    ]


def learn_insults_with_long_documents(spark, suffixes: list[str]) -> tuple[str, ...]:
    """Return insults learned from six "grumbel" texts and a 1,000-word toxic text per suffix."""
    rng = random.Random(2)
    neutral_words = [f"w{i}" for i in range(200)]
    long_text = " ".join(
        "".join(rng.choices("bcdfhjklmnpqstvxz", k=10)) for _ in range(1000)
    )
    toxic_texts = [f"{long_text} {suffix}" for suffix in suffixes]
    toxic_texts += [
        " ".join(["grumbel", *rng.sample(neutral_words, 20)]) for _ in range(6)
    ]
    texts = toxic_texts + [
        " ".join(rng.sample(neutral_words, 100)) for _ in range(1000)
    ]
    labels_df = table(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
        LABEL_SCHEMA,
    )
    return fit_toxicity(documents(spark, texts), labels_df, known_insults=[]).insults


def test_learns_rare_insult_despite_thousands_of_higher_ranked_candidates(spark):
    assert "grumbel" in learn_insults_with_long_documents(
        spark, [f"w{i}" for i in range(10)]
    )


def test_duplicate_documents_do_not_add_spurious_insults(spark):
    assert learn_insults_with_long_documents(spark, [""] * 30) == ("grumbel",)


@pytest.mark.parametrize(
    "labelled", [[], [(1, 1), (1, 0), (None, 1), (2, None), (3, 0), (99, 1)]]
)
def test_handles_edge_case_rows(spark, labelled):
    long_text = "all is well. " * 100_000 + "you idiot"
    rows = [(None, "you moron"), (1, long_text), (1, long_text), (2, None), (3, "")]
    docs_df = with_clashing_columns(documents(spark, rows))
    model = fit_toxicity(docs_df, table(spark, labelled, LABEL_SCHEMA))
    scored_df = model.score(docs_df)
    assert collect_sorted_rows(scored_df.select("doc_id", "predicted")) == [
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
    ]
    assert all(0 < score < 1 for score in collect_column(scored_df, "score"))
    assert_results_equal(model.drop_toxic(docs_df), docs_df.filter("doc_id > 1"))
    assert get_physical_plan(model.drop_toxic(docs_df)).count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        fit_toxicity(docs_df, table(spark, [(1, 1)], LABEL_SCHEMA))
        .score(docs_df)
        .toArrow()
        .num_rows
        == 0
    )


def test_held_out_recall_and_precision_meet_thresholds(spark, large_dir):
    scores = collect_by_id(queries.toxicity_scores(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labels = collect_by_id(tables.labels(spark, large_dir).filter(is_held_out()))
    pairs = [
        (row["toxic"], scores[doc_id]["predicted"]) for doc_id, row in labels.items()
    ]
    true_positives = pairs.count((1, 1))
    # About 5% of the documents labelled toxic are junk with no toxicity signal, which caps recall.
    assert true_positives / (true_positives + pairs.count((1, 0))) >= 0.9
    assert true_positives / (true_positives + pairs.count((0, 1))) >= 0.95


def test_held_out_labels_do_not_affect_scores(spark, medium_dir, tmp_path):
    tables.documents(spark, medium_dir).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    tables.labels(spark, medium_dir).withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_results_equal(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, medium_dir),
    )
