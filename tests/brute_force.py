"""In-memory reference implementations for results that cannot be expressed in SQL."""

import bz2
import gzip
import re
import zlib
from collections import Counter, defaultdict
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq


class Line(NamedTuple):
    file_id: int
    file_name: str
    offset: int
    text: str

    @property
    def unmarked(self) -> str:
        return (
            self.text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
            if self.offset == 0
            else self.text
        )

    @property
    def line_id(self) -> str:
        return f"{self.file_name}-{self.offset}"


def _decompress_members(decompressor, packed: bytes) -> bytes:
    member = decompressor()
    decompressed = member.decompress(packed)
    if not member.eof:
        raise EOFError
    return decompressed + (
        _decompress_members(decompressor, member.unused_data)
        if member.unused_data
        else b""
    )


CODECS = {
    ".gz": ("gzip", gzip.decompress),
    ".bz2": ("bzip2", partial(_decompress_members, bz2.BZ2Decompressor)),
    ".deflate": ("deflate", partial(_decompress_members, zlib.decompressobj)),
}


def read_decompressed_files(data_dir: str) -> list[dict]:
    """Read `log_files`, adding `codec`, `state`, `bare_name` and `plain` (the decompressed content, if any)."""
    files = pq.read_table(f"{data_dir}/log_files.parquet").to_pylist()
    for file in files:
        name, raw_bytes = file["file_name"], file["file_bytes"]
        suffix = next((suffix for suffix in CODECS if name.endswith(suffix)), "")
        codec, decompress = CODECS.get(suffix, ("plain", bytes))
        file.update(codec=codec, bare_name=name.removesuffix(suffix), plain=None)
        if name.startswith(("_", ".")):
            file["state"] = "hidden"
        elif raw_bytes is None:
            file["state"] = "missing"
        elif not raw_bytes:
            file.update(state="empty", plain=b"")
        else:
            try:
                file.update(state="ok", plain=decompress(raw_bytes))
            except (OSError, EOFError, ValueError, zlib.error):
                file["state"] = "damaged"
    return files


def split_lines(content: bytes) -> list[tuple[int, str]]:
    matches = re.finditer(rb"([^\r\n]*)(\r\n|\r|\n|\Z)", content)
    return [
        (match.start(), match[1].decode(errors="replace"))
        for match in matches
        if match[0]
    ]


def read_lines_with_offsets(data_dir: str) -> list[Line]:
    return [
        Line(file["file_id"], file["bare_name"], offset, text)
        for file in read_decompressed_files(data_dir)
        for offset, text in split_lines(file["plain"] or b"")
    ]


def parse_long(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def record(line: str) -> tuple[str, int, int] | str:
    """Parse a log line into `(phone, up, down)`, or return the rejection reason if it is malformed."""
    fields = line.rstrip("\t").split("\t")
    if len(fields) < 5:
        return "short"
    up = parse_long(fields[-3])
    down = parse_long(fields[-2])
    return (
        "bad_up"
        if up is None
        else "bad_down" if down is None else (fields[1], up, down)
    )


def sorted_totals(lines) -> list[tuple[str, int, int, int]]:
    up_totals, down_totals = Counter(), Counter()
    for parsed in map(record, lines):
        if isinstance(parsed, tuple):
            up_totals[parsed[0]] += parsed[1]
            down_totals[parsed[0]] += parsed[2]
    rows = [
        (
            phone,
            up_totals[phone],
            down_totals[phone],
            up_totals[phone] + down_totals[phone],
        )
        for phone in up_totals
    ]
    return sorted(rows, key=lambda row: (-row[3], row[0]))


def pagerank(nodes: list, edges: list[tuple], damping: float = 0.85) -> dict:
    """Solve the PageRank equations directly."""
    index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[index[source], index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, (scores / scores.sum()).tolist()))


def spread_labels(seeds: dict, edges: list[tuple]) -> dict:
    """Run label propagation, mapping each labelled node to its label and the iteration that assigned it."""
    labelled = {node: (label, 0) for node, label in seeds.items()}
    for iteration in range(1, len(edges) + 1):
        votes = defaultdict(Counter)
        for source, target, weight in edges:
            for neighbour, node in ((source, target), (target, source)):
                if neighbour in labelled and node not in labelled:
                    votes[node][labelled[neighbour][0]] += weight
        if not votes:
            break
        labelled |= {
            node: (max(sorted(weights), key=weights.get), iteration)
            for node, weights in votes.items()
        }
    return labelled
