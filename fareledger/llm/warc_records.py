"""Encode and parse WARC 1.1 records, with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

READ_BYTES = 2**16
# Maximum output per decompression call, regardless of the compression ratio.
INFLATE_BYTES = 2**20
# A gzip member whose headers exceed this size is treated as invalid.
MAX_HEAD_BYTES = 2**24

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_DIGITS = 32


@dataclass(frozen=True)
class Record:
    """A WARC record spanning `length` bytes from `offset`. Header names are lowercase.

    `problem` describes the validation error, and is None for a valid record.
    """

    offset: int
    length: int
    headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def encode_record(headers: Mapping[str, object], block: bytes, level: int = 4) -> bytes:
    """Encode a record as one gzip member, adding the block's digest and length.

    Headers whose value is None are omitted.
    """
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines]).encode()
    compressor = zlib.compressobj(level, wbits=_GZIP)
    return (
        compressor.compress(head + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def _check_digest(
    declared_digest: str | None, content: bytes, label: str
) -> str | None:
    """Verify a hex or base32 digest such as `sha1:...`, if declared. Return the error or None."""
    if declared_digest is None:
        return None
    algorithm, _, expected = declared_digest.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in _ALGORITHMS:
        return f"unknown algorithm in the {label} digest"
    digest = hashlib.new(algorithm, content).digest()
    if expected == digest.hex():
        return None
    base32_digest = base64.b32encode(digest).decode().lower()
    return (
        None
        if expected.rstrip("=") == base32_digest.rstrip("=")
        else f"wrong {label} digest"
    )


def _parse_headers(head: bytes | bytearray) -> dict[str, str] | None:
    """Parse the header fields, or return None if `head` is not a WARC header."""
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if not version.startswith("WARC/"):
        return None
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _parse_content_length(headers: Mapping[str, str]) -> int | None:
    value = headers.get("content-length", "")
    return int(value) if value.isdecimal() and len(value) <= _MAX_DIGITS else None


def _has_invalid_framing(member: bytearray) -> bool:
    """Return whether the bytes decompressed so far rule out a single, correctly framed record."""
    head_end = member.find(_BLANK_LINE)
    if head_end < 0:
        return len(member) > MAX_HEAD_BYTES
    content_length = _parse_content_length(_parse_headers(member[:head_end]) or {})
    return content_length is None or len(member) > head_end + content_length + 2 * len(
        _BLANK_LINE
    )


def _parse_record(offset: int, length: int, member: bytes) -> Record:
    head, _, body = member.partition(_BLANK_LINE)
    if (headers := _parse_headers(head)) is None:
        return Record(offset, length, problem="not a WARC record")
    content_length = _parse_content_length(headers)
    if content_length is None or body[content_length:] != _BLANK_LINE:
        return Record(offset, length, headers, problem="wrong content length")
    block = payload = body[:content_length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    problem = _check_digest(headers.get("warc-block-digest"), block, "block")
    # Revisit and truncated records declare the digest of a payload they do not fully contain.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        problem = problem or _check_digest(
            headers.get("warc-payload-digest"), payload, "payload"
        )
    return Record(offset, length, headers, payload, problem)


def _find_next_gzip_member(archive: BinaryIO, start: int) -> int:
    """Return the offset of the first gzip magic bytes at or after `start`, or the end of file."""
    while True:
        archive.seek(start)
        chunk = archive.read(READ_BYTES + len(_GZIP_MAGIC))
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            return start + magic_index
        if len(chunk) <= READ_BYTES:
            return start + len(chunk)
        start += READ_BYTES


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive in order, holding one in memory at a time.

    A corrupt byte range yields a record with `problem` set, and reading resumes at the next member.
    Data beyond a member's declared length is decompressed to find the member's end, then discarded.
    """
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        member = bytearray()
        end = offset
        try:
            while not decompressor.eof and (
                buffer := buffer or archive.read(READ_BYTES)
            ):
                end += len(buffer)
                while not decompressor.eof and (
                    chunk := decompressor.decompress(buffer, INFLATE_BYTES)
                ):
                    buffer = decompressor.unconsumed_tail
                    if not _has_invalid_framing(member):
                        member += chunk
                buffer = decompressor.unused_data
                end -= len(buffer)
            problem = None if decompressor.eof else "gzip member cut short"
        except zlib.error:
            problem = "damaged gzip member"
        if problem:
            end = _find_next_gzip_member(archive, offset + 1)
            buffer = b""
            archive.seek(end)
            yield Record(offset, end - offset, problem=problem)
        else:
            yield _parse_record(offset, end - offset, bytes(member))
        offset = end
