"""Detect credentials in text using fixed patterns and formats inferred from their matches.

The first pass collects pattern matches and character bigram counts for the corpus. The matches
serve as labelled examples for inferring one automaton per credential kind. The second pass scores
tokens. A token that is much more likely under an automaton than as ordinary text or a random string
is also reported as a secret, even without an adjacent keyword.
"""

import math
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fareledger.llm.automata import Automaton, infer_automaton
from fareledger.llm.frames import bounded_sample, select_id_and_text, stored
from fareledger.llm.tokens import slice_batches

# Maps each kind to (regex, minimum credential length). The last group captures the credential.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
INFERRED = "inferred"
KINDS = (*PATTERNS, INFERRED)

# Tokens of at least this length are scored even if every labelled credential is longer.
ALWAYS_SCORED_CHARS = 16
MAX_EXAMPLE_CHARS = 256

# Scores are cached per batch of this size, so a token repeated within a batch is scored once.
_SCORING_BATCH_BYTES = 2**22

_CHAR_GROUPS = string.digits, string.ascii_lowercase, string.ascii_uppercase, "+/_.=-"
_ALPHABET = "".join(_CHAR_GROUPS)
# Characters outside the alphabet map to code 0, which therefore marks token boundaries.
_N_CODES = len(_ALPHABET) + 1
_BYTE_TO_CODE = bytes(_ALPHABET.find(chr(byte)) + 1 for byte in range(256))

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "bits": pa.float64(),
        }
    )
)
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value": pa.string(),
        }
    )
)
_SCAN_SCHEMA = pa.schema({"finds": _MATCHES_TYPE, "pair_counts": pa.list_(pa.int64())})
_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": _SPANS_TYPE})


def _find_pattern_matches(texts: pa.Array) -> list[list[tuple]]:
    """Return each text's pattern matches as `(kind, start, end, value)` tuples."""
    strings = texts.to_pylist()
    matches = [[] for _ in strings]
    for kind, (pattern, min_chars) in PATTERNS.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            matches[row] += [
                (kind, *match.span(), match[match.lastindex].rstrip("."))
                for match in re.finditer(pattern, strings[row], re.ASCII)
                if len(match[match.lastindex]) >= min_chars
            ]
    return matches


def _scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a row of matches per document, then a final row with the task's bigram counts."""
    bigram_counts = np.zeros(_N_CODES**2, np.int64)
    for batch in slice_batches(batches):
        joined = b" ".join(batch["text"].cast(pa.binary()).to_pylist())
        codes = np.frombuffer(
            b"\0" + joined.translate(_BYTE_TO_CODE) + b"\0", np.uint8
        ).astype(np.int16)
        bigram_counts += np.bincount(
            codes[:-1] * _N_CODES + codes[1:], minlength=_N_CODES**2
        )
        yield pa.record_batch(
            [_find_pattern_matches(batch["text"]), [None] * len(batch)], _SCAN_SCHEMA
        )
    yield pa.record_batch([[None], [bigram_counts]], _SCAN_SCHEMA)


@dataclass(frozen=True)
class FormatModel:
    """A token scorer based on credential automata and the corpus's character bigram costs in bits."""

    automata: Sequence[Automaton]
    pair_bits: Sequence[Sequence[float]]
    min_bits: float
    min_chars: int

    def advantage(self, token: str) -> float:
        """Return the bits the best format saves over the better of the text and random baselines."""
        credential_bits = min(
            (automaton.bits(token) for automaton in self.automata), default=math.inf
        )
        if credential_bits == math.inf:
            return -math.inf
        codes = [0, *token.encode().translate(_BYTE_TO_CODE), 0]
        text_bits = sum(
            self.pair_bits[prev_code][code] for prev_code, code in pairwise(codes)
        )
        alphabet_size = sum(
            len(group) for group in _CHAR_GROUPS if not set(group).isdisjoint(token)
        )
        random_bits = len(token) * math.log2(alphabet_size or 1) + math.log2(
            math.e * (len(token) + 1)
        )
        return min(text_bits, random_bits) - credential_bits

    def _inferred(self, text: str, score_fn: Callable[[str], float]) -> Iterator[tuple]:
        """Yield tokens scoring at least `min_bits`, in the format of `_find_pattern_matches`."""
        for match in re.finditer(rf"[A-Za-z0-9+/_.-]{{{self.min_chars},}}=*", text):
            token = match[0].rstrip(".")
            if len(token) >= self.min_chars and score_fn(token) >= self.min_bits:
                yield INFERRED, match.start(), match.start() + len(token), token

    def _spans(
        self, texts: pa.Array, score_fn: Callable[[str], float]
    ) -> Iterator[list[tuple]]:
        for text, matches in zip(texts.to_pylist(), _find_pattern_matches(texts)):
            matches += self._inferred(text, score_fn)
            spans, max_end = [], 0
            for kind, start, end, value in sorted(
                matches, key=lambda m: (m[1], KINDS.index(m[0]))
            ):
                if kind != INFERRED or end > max_end:
                    spans.append((kind, start, end, score_fn(value)))
                    max_end = max(max_end, end)
            yield spans

    def find_spans(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, n_bytes=_SCORING_BATCH_BYTES):
            spans = list(self._spans(batch["text"], cache(self.advantage)))
            yield pa.record_batch([batch["doc_id"], spans], _RESULT_SCHEMA)


def _get_min_secret_length(examples: DataFrame) -> int:
    """Return the shortest credential length, excluding padding, capped at `ALWAYS_SCORED_CHARS`."""
    length = F.length(F.rtrim("value", F.lit("=")))
    valid_examples = examples.where(F.col("kind").isNotNull() & (length > 0))
    return valid_examples.agg(
        F.least(F.min(length), F.lit(ALWAYS_SCORED_CHARS))
    ).first()[0]


def _infer_formats(examples: DataFrame, max_examples: int) -> list[Automaton]:
    """Infer one automaton per `kind`, splitting `max_examples` evenly across kinds."""
    is_valid = F.col("kind").isNotNull() & F.length("value").between(
        1, MAX_EXAMPLE_CHARS
    )
    values = stored(examples.where(is_valid).distinct(), "credentials")
    kinds = values.select("kind").distinct().orderBy("kind").take(max_examples)
    samples = (
        bounded_sample(
            values.where(F.col("kind") == kind), "value", max_examples // len(kinds)
        )
        for (kind,) in kinds
    )
    return [
        infer_automaton(row["value"] for row in sample.collect()) for sample in samples
    ]


def _compute_bigram_costs(scan_results: DataFrame) -> list[list[float]]:
    counts = np.full(_N_CODES**2, 0.5)
    totals = (
        scan_results.select(F.posexplode("pair_counts").alias("pair", "n"))
        .groupBy("pair")
        .sum("n")
    )
    for bigram, n in totals.collect():
        counts[bigram] += n
    counts = counts.reshape(_N_CODES, _N_CODES)
    return (-np.log2(counts / counts.sum(axis=1, keepdims=True))).tolist()


def find_secrets(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    max_examples: int = 3000,
    min_bits: float = 10.0,
) -> DataFrame:
    """Scan `docs` (`doc_id`, `text`) for secrets and return `doc_id` and `spans` for each row.

    Each span has a `kind`, a `start` and `end` (code points, end exclusive), and a `bits` score
    (see `FormatModel.advantage`). Spans are sorted by start, then in `KINDS` order. Every match of
    `PATTERNS` produces a span, and different kinds may overlap. Tokens that score at least
    `min_bits` and are not covered by a match are added as `inferred`.

    Formats are learned from at most `max_examples` distinct values of up to `MAX_EXAMPLE_CHARS`,
    sampled from the matches and any known `credentials` (`kind`, `value`). A token in any text is
    scored if it is at least as long as the shortest of those values (sampled or not) or
    `ALWAYS_SCORED_CHARS`. Shorter tokens are skipped because the automata do not track length and
    would mistake a format's bare prefix for a credential.

    Null text produces no spans. Null ids and duplicate rows are passed through.
    """
    texts = select_id_and_text(docs)
    scan_results = stored(
        texts.mapInArrow(_scan_batches, from_arrow_schema(_SCAN_SCHEMA)), "finds"
    )
    examples = scan_results.select(F.inline("finds")).select("kind", "value")
    if credentials is not None:
        examples = examples.union(credentials.select("kind", "value"))
    automata = _infer_formats(examples, max_examples)
    model = FormatModel(
        automata,
        _compute_bigram_costs(scan_results),
        min_bits,
        _get_min_secret_length(examples),
    )
    return texts.mapInArrow(model.find_spans, from_arrow_schema(_RESULT_SCHEMA))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
