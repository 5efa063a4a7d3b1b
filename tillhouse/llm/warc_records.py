"""Encode and decode WARC records (one gzip member each), and find record boundaries from any file offset."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_TERMINATOR = re.compile(rb"\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_READ_AHEAD = 2**20
_CHUNK_BYTES = 2**13
# Deflate copies at most this many bytes verbatim before it inserts a block header.
_LONGEST_STORED_BLOCK = 65_535


class CorruptArchiveError(ValueError):
    """Raised when an archive has no valid record at an expected record boundary."""


@dataclass(frozen=True)
class Record:
    """A WARC record whose compressed bytes span file offsets ``start`` to ``end``. Header names are lowercase."""

    start: int
    end: int
    headers: Mapping[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    return encode_base32(hashlib.sha1(payload).digest())


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def build_message(start_line: str, headers: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC or HTTP message, omitting headers whose value is ``None``."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def split_message(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message into its headers, keyed by lowercase name, and its body.

    Accepts the bare LF line endings that some servers send, and unfolds indented header continuation lines.
    """
    head, *body = _HEADER_TERMINATOR.split(content, maxsplit=1)
    fields = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(" ", head.decode(errors="replace")).split(
            "\n"
        )[1:]
    )
    return {name.lower(): value.strip(" \t\r") for name, _, value in fields}, b"".join(
        body
    )


def build_compressed_record(headers: Mapping[str, object], block: bytes) -> bytes:
    record = (
        build_message(_VERSION, {**headers, "Content-Length": len(block)}, block)
        + _BLANK_LINE
    )
    return gzip.compress(record, compresslevel=6, mtime=0)


class ArchiveFile:
    """Reads records from a seekable file of ``size`` bytes, keeping one record and one buffer in memory at a time."""

    def __init__(self, file: BinaryIO, size: int, name: str):
        self._file = file
        self._size = size
        self._name = name
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records starting in ``[start, end)``. Ranges that partition a file yield each record exactly once.

        Corruption raises :class:`CorruptArchiveError` in at least one range; records are never silently dropped.
        """
        end = min(end, self._size)
        offset = self._first_record(start, end) if start else 0
        if offset is None:
            return
        while offset < end:
            record = self._record_at(offset)
            if record is None:
                raise CorruptArchiveError(
                    f"{self._name} has no valid record at offset {offset}"
                )
            yield record
            offset = record.end
        if not self._is_boundary(offset):
            raise CorruptArchiveError(
                f"{self._name} is damaged soon after offset {offset}"
            )

    def _first_record(self, start: int, end: int) -> int | None:
        while start < end:
            chunk_size = min(_CHUNK_BYTES, end - start)
            magic_index = self._read(start, chunk_size + len(_GZIP_MAGIC) - 1).find(
                _GZIP_MAGIC
            )
            if magic_index >= 0 and self._is_boundary(start + magic_index):
                return start + magic_index
            start += chunk_size if magic_index < 0 else magic_index + 1
        return None

    def _is_boundary(self, start: int) -> bool:
        """Return whether ``start`` is the start of a top-level record or the end of the file.

        A payload may be a nested archive, whose valid gzip members deflate copies verbatim. A run of nested records
        breaks at the end of its stored block, so a run that is longer than a block, or reaches EOF, is top-level.
        """
        offset = start
        while offset < self._size and offset - start <= _LONGEST_STORED_BLOCK:
            record = self._record_at(offset)
            if record is None:
                return False
            offset = record.end
        return True

    def _record_at(self, start: int) -> Record | None:
        """Decode a candidate gzip member. It must pass its checksum and contain one record of the declared length."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            chunk = self._read(offset, _CHUNK_BYTES)
            offset += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None
        headers, body = split_message(bytes(content))
        block = body.removesuffix(_BLANK_LINE)
        if "warc-type" not in headers or headers.get("content-length", "-").lstrip(
            "0"
        ) != str(len(block)).lstrip("0"):
            return None
        return Record(start, offset - len(decompressor.unused_data), headers, block)

    def _read(self, offset: int, size: int) -> bytes:
        end = min(offset + size, self._size)
        if offset < self._buffer_start or end > self._buffer_start + len(self._buffer):
            self._file.seek(offset)
            self._buffer, self._buffer_start = self._file.read(_READ_AHEAD), offset
        return self._buffer[offset - self._buffer_start : end - self._buffer_start]
