"""Vectorized tokenization of Arrow text batches, with no per-token Python loop."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Batches are processed in slices of about this many bytes of text to keep temporary arrays small.
SLICE_BYTES = 2**19

_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)
_DOUBLE_QUOTES = "«»“”„"


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `n_bytes` of `column` each."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // n_bytes)) + 1
        )
        for start, end in pairwise([0, *split_points, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count into one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


@dataclass(frozen=True)
class Tokens:
    """Tokens stored as offsets into a byte buffer: token `i` is `data[starts[i]:ends[i]]`.

    Text `t` begins at `data[origins[t]]` and contains the tokens `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of each token's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full token, computed over eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            chunk = uint64_view[positions] & _BYTE_MASKS[np.minimum(n_remaining, 8)]
            return mix64(mix64(chunk) + n_remaining.astype(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_tokens = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_tokens] - 1) // 8
        idx = np.repeat(long_tokens, n_extra_chunks)
        offsets = 8 * ranges(1, n_extra_chunks)
        np.add.at(
            hashes, idx, hash_chunks(self.starts[idx] + offsets, lengths[idx] - offsets)
        )
        return hashes

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets within its text, in code points."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        starts, ends, origins = (
            pos - np.searchsorted(continuations, pos)
            for pos in (self.starts, self.ends, self.origins)
        )
        text_starts = origins[self.owners()]
        return starts - text_starts, ends - text_starts

    def strings(self) -> pa.Array:
        """Return the tokens as an Arrow string array."""
        offsets = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        tokens_and_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return tokens_and_gaps.take(np.arange(0, len(tokens_and_gaps), 2))


def _concat_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the joined UTF-8 bytes and offsets."""
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]).copy(), offsets


def _build_tokens(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, marks: str = ""
) -> Tokens:
    is_start = in_word[1:] & ~in_word[:-1]
    is_end = in_word[:-1] & ~in_word[1:]
    for mark in marks.encode("ascii"):
        is_mark = data == mark
        is_start |= is_mark[1:]
        is_end |= is_mark[:-1]
    starts = np.flatnonzero(is_start) + 1
    ends = np.flatnonzero(is_end) + 1
    return Tokens(data, starts, ends, offsets + 1, np.searchsorted(starts, offsets))


def tokenize_whitespace(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, offsets = _concat_utf8(pc.ascii_lower(texts))
    return _build_tokens(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def _non_ascii_letter_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of non-ASCII bytes, excluding U+0080-00BF, U+2000-203F and U+3000-303F.

    Modifies `data` in place, replacing the first byte of each typographic double quote with `"`.
    """
    is_letter = data >= 0x80
    lead_pos = np.flatnonzero((data == 0xE2) | (data == 0xE3))
    for pos, width in (np.flatnonzero(data == 0xC2), 2), (
        lead_pos[data[lead_pos + 1] == 0x80],
        3,
    ):
        is_letter[pos[:, None] + np.arange(width)] = False
        quotes = [
            quote.encode()[-1]
            for quote in _DOUBLE_QUOTES
            if len(quote.encode()) == width
        ]
        data[pos[np.isin(data[pos + width - 1], quotes)]] = ord('"')
    return is_letter


def tokenize_alphanumeric(texts: pa.Array, marks: str = "") -> Tokens:
    """Split into lowercase alphanumeric tokens, with each of the ASCII `marks` as its own token.

    All non-ASCII characters outside the common punctuation blocks are treated as letters.
    """
    data, offsets = _concat_utf8(pc.utf8_lower(texts))
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    return _build_tokens(
        data, offsets, is_letter | is_digit | _non_ascii_letter_mask(data), marks
    )
