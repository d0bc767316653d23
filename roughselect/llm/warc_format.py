"""Encode and decode WARC records (ISO 28500), uncompressed or gzip-compressed."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_COMPRESSION_LEVEL = 3


class Record(NamedTuple):
    """A WARC record: header values keyed by lowercase name, content block and any parse error."""

    headers: dict[str, list[str]]
    block: bytes
    error: str | None = None


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting null headers and escaping header line breaks."""
    lines = ["WARC/1.1"]
    for name, value in {**headers, "Content-Length": str(len(block))}.items():
        if value is not None:
            lines.append(f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A"))
    record = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return zlib.compress(record, _COMPRESSION_LEVEL, wbits=31)


def decode_records(archive: bytes) -> Iterator[Record]:
    """Yield the records of a WARC file, decompressing one at a time.

    A corrupt section yields one record with ``error`` set. Parsing resumes at the next version
    line, or stops if the gzip stream itself is corrupt.
    """
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        yield from _read_records(stream)
    except (EOFError, OSError, zlib.error):
        yield Record({}, b"", "broken compression")


def decode_chunks(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Like ``decode_records``, but for a decompressed file split into arbitrary chunks."""
    return _read_records(io.BufferedReader(_ChunkedStream(chunks)))


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its decoded head and raw body."""
    head, *body = _HEADER_END_PATTERN.split(block, maxsplit=1)
    return head.decode("latin-1"), b"".join(body)


class _ChunkedStream(io.RawIOBase):
    """A readable stream over byte chunks that buffers only one chunk at a time."""

    def __init__(self, chunks: Iterable[bytes]):
        self.pieces = filter(None, chunks)
        self.rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self.rest or memoryview(next(self.pieces, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self.rest = remaining[:size], remaining[size:]
        return size


def _read_records(stream: BinaryIO) -> Iterator[Record]:
    is_resyncing = False
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            record = _read_record(stream)
            is_resyncing = record.error is not None
            yield record
        elif line.strip() and not is_resyncing:
            is_resyncing = True
            yield Record({}, b"", "bytes outside a record")


def _read_record(stream: BinaryIO) -> Record:
    headers: dict[str, list[str]] = {}
    current_values = [""]
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            current_values[-1] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            current_values = headers.setdefault(name.lower(), [])
            current_values.append(value.strip())
    length = headers.get("content-length", [""])[0]
    if not (length.isdecimal() and len(length) < 10):
        return Record(headers, b"", "no valid Content-Length")
    block = stream.read(int(length))
    return Record(
        headers, block, None if len(block) == int(length) else "block cut short"
    )
