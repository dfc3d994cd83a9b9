"""Byte-level helpers that run inside tasks.

Spark's text reader emits part of a corrupt archive before it fails, and cannot quarantine the file.
These helpers can. They buffer a bounded portion of a file in memory, regardless of its size.
"""

import bz2
import gzip
import hashlib
import io
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle

from cellmeter.task_files import open_for_reading

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
# Archives of up to this many blocks are decompressed once; larger ones are validated first and then re-read.
HELD_BLOCKS = 64
BATCH_BYTES = 8 << 20


class DamagedArchive(Exception):
    """The archive is corrupt or truncated and cannot be fully decompressed."""


def _open(file: dict) -> BinaryIO:
    return (
        io.BytesIO(file["file_bytes"])
        if "file_bytes" in file
        else open_for_reading(file["task_path"])
    )


def _read_chunks(stream: BinaryIO) -> Iterator[bytes]:
    while chunk := stream.read(BLOCK_BYTES):
        yield chunk


def _gunzip(stream: BinaryIO) -> Iterator[bytes]:
    return _read_chunks(gzip.open(stream))


def _bunzip(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress each bzip2 member separately, since `bz2.open` ignores a corrupt later member as trailing data."""
    decompressor = bz2.BZ2Decompressor()
    compressed = b""
    while True:
        if decompressor.eof:
            if not (compressed := decompressor.unused_data or stream.read(BLOCK_BYTES)):
                return
            decompressor = bz2.BZ2Decompressor()
        elif decompressor.needs_input and not (compressed := stream.read(BLOCK_BYTES)):
            raise EOFError("the archive is cut short")
        try:
            chunk, compressed = decompressor.decompress(compressed, BLOCK_BYTES), b""
        except OSError as error:
            raise DamagedArchive from error
        yield chunk


def _inflate(stream: BinaryIO) -> Iterator[bytes]:
    decompressor = zlib.decompressobj()
    for compressed in _read_chunks(stream):
        while compressed:
            if decompressor.eof:
                decompressor = zlib.decompressobj()
            yield decompressor.decompress(compressed, BLOCK_BYTES)
            compressed = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise EOFError("the archive is cut short")


_DECODERS = {
    "plain": _read_chunks,
    "gzip": _gunzip,
    "bzip2": _bunzip,
    "deflate": _inflate,
}


def _decompress_chunks(file: dict) -> Iterator[bytes]:
    """Yield decompressed chunks. Corrupt data raises `DamagedArchive`; storage errors propagate so Spark retries."""
    with _open(file) as stream:
        try:
            yield from _DECODERS[file["codec"]](stream)
        except (EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise DamagedArchive from error


def _align_chunks_to_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Re-split chunks at line boundaries. A trailing CR is buffered, since an LF may follow it."""
    pending = []
    for chunk in chunks:
        split_at = max(chunk.rfind(b"\n"), chunk.rfind(b"\r", 0, -1)) + 1
        if split_at:
            yield b"".join([*pending, chunk[:split_at]])
            pending = []
        pending.append(chunk[split_at:])
    if any(pending):
        yield b"".join(pending)


def _decode_blocks(chunks: Iterable[bytes], with_offsets: bool) -> Iterator[dict]:
    offset = 0
    for block in _align_chunks_to_lines(chunks):
        text = (
            block.replace(b"\r\n", b"\n")
            .replace(b"\r", b"\n")
            .removesuffix(b"\n")
            .decode(errors="replace")
        )
        line_lengths = (
            map(len, block.splitlines(keepends=True)[:-1]) if with_offsets else ()
        )
        yield {
            "file_state": "ok",
            "offsets": list(accumulate(line_lengths, initial=offset)),
            "text": text,
        }
        offset += len(block)


def file_blocks(file: dict, with_offsets: bool = True) -> Iterable[dict]:
    """Return all text blocks of a file, or a single status row explaining why it has none."""
    if file["listed_state"]:
        return [{"file_state": file["listed_state"]}]
    try:
        chunks = _decompress_chunks(file)
        buffered_chunks = list(islice(chunks, HELD_BLOCKS))
        remaining_count = sum(1 for _ in chunks)
    except DamagedArchive:
        return [{"file_state": "damaged"}]
    return _decode_blocks(
        _decompress_chunks(file) if remaining_count else buffered_chunks, with_offsets
    )


def file_summary(file: dict) -> Iterable[dict]:
    """Return one row with a file's state and the size, line count and SHA-256 digest of its decompressed content."""
    if file["listed_state"]:
        size = 0 if file["listed_state"] == "empty" else None
        return [
            {
                "file_state": file["listed_state"],
                "plain_bytes": size,
                "line_count": size,
            }
        ]
    digest, size, line_count = hashlib.sha256(), 0, 0
    try:
        for block in _align_chunks_to_lines(_decompress_chunks(file)):
            digest.update(block)
            size += len(block)
            line_count += len(block.splitlines())
    except DamagedArchive:
        return [{"file_state": "damaged"}]
    return [
        {
            "file_state": "ok",
            "plain_bytes": size,
            "line_count": line_count,
            "digest": digest.digest(),
        }
    ]


def expand(
    batches: Iterable[pa.RecordBatch],
    rows_of: Callable[[dict], Iterable[dict]],
    inputs: list[str],
    kept: list[str],
    added: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Flat-map each file to the rows returned by `rows_of`, passing through the file's `kept` columns."""

    def build_batch(
        batch: pa.RecordBatch, file_indices: list[int], rows: list[dict]
    ) -> pa.RecordBatch:
        columns = (
            batch.select(kept).take(file_indices).columns
            + pa.RecordBatch.from_pylist(rows, added).columns
        )
        return pa.RecordBatch.from_arrays(columns, kept + added.names)

    for batch in batches:
        file_indices, rows, size = [], [], 0
        for index, file in enumerate(batch.select(inputs).to_pylist()):
            for row in rows_of(file):
                file_indices.append(index)
                rows.append(row)
                size += len(row.get("text", ""))
                if size >= BATCH_BYTES:
                    yield build_batch(batch, file_indices, rows)
                    file_indices, rows, size = [], [], 0
        if rows:
            yield build_batch(batch, file_indices, rows)
