import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from fareledger.llm.tokens import (
    tokenize_alphanumeric,
    slice_batches,
    tokenize_whitespace,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAzZé9 \t\n\x0b\x00.,—«😀", max_size=40), max_size=6
)


def group_tokens_by_text(tokens) -> list[list[str]]:
    strings = tokens.strings().to_pylist()
    return [strings[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])]


@given(TEXTS_STRATEGY)
def test_tokenize_whitespace_splits_on_ascii_whitespace(texts):
    expected = [
        [word.decode() for word in (text or "").encode().lower().split()]
        for text in texts[1:]
    ]
    assert (
        group_tokens_by_text(tokenize_whitespace(pa.array(texts, pa.string())[1:]))
        == expected
    )


@given(TEXTS_STRATEGY)
def test_tokenize_alphanumeric_drops_punctuation_except_given_marks(texts):
    expected = [
        re.findall(r'[\w😀]+|[."]', (text or "").lower().replace("«", '"'))
        for text in texts
    ]
    assert (
        group_tokens_by_text(
            tokenize_alphanumeric(pa.array(texts, pa.string()), marks='."')
        )
        == expected
    )


@given(st.lists(st.text("ab\x00", min_size=1, max_size=26), min_size=1, max_size=50))
def test_hashes_match_only_for_equal_tokens(words):
    hashes = tokenize_whitespace(pa.array([" ".join(words)])).hashes().tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


def test_hashes_very_long_tokens_without_truncation():
    long_prefix = "x" * 100_000
    assert (
        len(
            set(
                tokenize_whitespace(
                    pa.array([f"{long_prefix}a {long_prefix}b {long_prefix}a"])
                ).hashes()
            )
        )
        == 2
    )


def test_slice_batches_preserves_rows_and_order():
    texts = ["x" * 30, None, "", "y" * 7, "z" * 7, "w"]
    batches = list(slice_batches([pa.record_batch({"text": texts})], n_bytes=10))
    assert len(batches) > 1
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
