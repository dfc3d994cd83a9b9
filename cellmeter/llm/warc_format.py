"""Serialization and parsing of individual WARC records (ISO 28500)."""

import base64
import hashlib
from collections.abc import Iterator
from typing import BinaryIO

CHUNK_BYTES = 1 << 20
# Larger headers are treated as corrupt rather than buffered in memory.
MAX_HEADER_BYTES = 64 << 20
_LINE_END = b"\r\n"
_BLANK_LINE = _LINE_END * 2


class MalformedRecord(Exception):
    """Raised when a WARC record is invalid or truncated."""


def compute_payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, as is conventional in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_header(start_line: str, fields: dict) -> bytes:
    """Serialize a WARC or HTTP header, including the terminating blank line. Fields set to None are omitted."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def serialize_record(fields: dict, block: bytes) -> bytes:
    """Serialize a complete WARC record from its header fields and content block."""
    return (
        serialize_header("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lowercase field name, unfolding continuation lines."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines if line)
    }


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, skipping leading blank lines. Returns empty bytes at EOF."""
    while (line := stream.readline(CHUNK_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise MalformedRecord(f"a record starts with {line[:20]!r}")
    header = bytearray(line)
    while line and line != _LINE_END:
        line = stream.readline(MAX_HEADER_BYTES - len(header))
        if not line.endswith(b"\n"):
            raise MalformedRecord("a record's head does not end")
        header += line
    return bytes(header)


def read_body(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """Yield a record's content block and terminator in chunks, using Content-Length alone to find the boundary."""
    content_length = fields.get("content-length", "")
    if not (content_length.isascii() and content_length.isdigit()):
        raise MalformedRecord(f"a record's length is {content_length[:20]!r}")
    remaining = int(content_length)
    while remaining and (chunk := stream.read(min(remaining, CHUNK_BYTES))):
        remaining -= len(chunk)
        yield chunk
    if remaining or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise MalformedRecord("a record does not end where its length says")
    yield _BLANK_LINE


def split_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Split a record into its WARC header fields, HTTP header fields (empty if absent) and payload."""
    header, _, block = record[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
    fields = parse_header_fields(header)
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, {}, block
    http_header, _, payload = block.partition(_BLANK_LINE)
    return fields, parse_header_fields(http_header), payload
