"""Parse a WARC file into valid records and corrupt byte ranges (gaps).

A file may contain gzip members, uncompressed records or both. A validation failure starts a gap, and
the scan resumes at the next gzip header or version line where all checks pass. Every byte of the
file belongs to a record or a gap. Only the bytes around the current record are buffered.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Header fields that the WARC standard requires in every record.
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_GZIP_HEADER = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d\.\d\d?\r\n")
_CANDIDATE = re.compile(_GZIP_HEADER + b"|" + _VERSION.pattern)
_MAX_CANDIDATE_BYTES = len(b"WARC/0.18\r\n")
_FIELD = re.compile(rb"([!-9;-~]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)\r\n")
_INFLATE_CHUNK_BYTES = 8192


class Record(NamedTuple):
    """A valid record. In a compressed file, `offset` and `length` refer to its gzip member."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the first validation failure in it.

    For corruption inside a valid gzip member, `member` is that member's offset in the file, and
    `offset` and `length` refer to its uncompressed bytes.
    """

    offset: int
    length: int
    reason: str
    member: int | None = None


class _CorruptDataError(Exception):
    """Raised when data fails validation."""


class _TruncatedDataError(_CorruptDataError):
    """Raised when data is incomplete. Reading more bytes may resolve it."""


class _ReadBuffer:
    """A sliding buffer whose `content` holds the bytes read so far from file offset `start`."""

    def __init__(self, chunks: Iterable[bytes]):
        self.start = 0
        self.content = b""
        self._chunks = iter(chunks)

    @property
    def end(self) -> int:
        """The offset after the last byte read."""
        return self.start + len(self.content)

    def extend(self, position: int, size: int) -> bool:
        """Read until `size` bytes follow `position`, discarding earlier bytes. Return whether any were read."""
        new_chunks = []
        bytes_needed = position + size - self.end
        while bytes_needed > 0 and (chunk := next(self._chunks, None)) is not None:
            new_chunks.append(chunk)
            bytes_needed -= len(chunk)
        if new_chunks:
            self.start, self.content = position, b"".join(
                [self.content[position - self.start :], *new_chunks]
            )
        return any(new_chunks)

    def next_candidate(self, position: int) -> int:
        """Return the offset of the first gzip header or version line at or after `position`, or of EOF if none."""
        while not (candidate := _CANDIDATE.search(self.content, position - self.start)):
            position = max(position, self.end - _MAX_CANDIDATE_BYTES)
            if not self.extend(position, 2 * _MAX_CANDIDATE_BYTES):
                return self.end
        return self.start + candidate.start()


def salvage(
    content: bytes | Iterable[bytes], max_member_bytes: int = 1 << 30
) -> Iterator[Record | Gap]:
    """Yield a file's records and gaps in order, given its full content or chunks of any size.

    A gzip member or uncompressed record larger than `max_member_bytes` is reported as a gap.
    """
    return _scan(
        _ReadBuffer([content] if isinstance(content, bytes) else content),
        max_member_bytes,
        max_member_bytes,
    )


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, `sha1:<base32>`."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _scan(
    buffer: _ReadBuffer, max_record_bytes: int, max_member_bytes: int
) -> Iterator[Record | Gap]:
    position, gap_start, reason = 0, 0, None
    while buffer.extend(position, _MAX_CANDIDATE_BYTES) or position < buffer.end:
        buffer_offset = position - buffer.start
        try:
            if buffer.content.startswith(_GZIP_HEADER, buffer_offset):
                decompressed, length = _inflate(
                    buffer.content, buffer_offset, max_member_bytes
                )
                entries = _scan_member(decompressed, position, length, max_record_bytes)
            else:
                record = _parse(buffer.content, buffer_offset, max_record_bytes)
                entries, length = [record._replace(offset=position)], record.length
        except _CorruptDataError as error:
            if not (
                isinstance(error, _TruncatedDataError)
                and buffer.extend(position, 2 * (buffer.end - position))
            ):
                reason, position = reason or str(error), buffer.next_candidate(
                    position + 1
                )
            continue
        if reason:
            yield Gap(gap_start, position - gap_start, reason)
        yield from entries
        position += length
        gap_start, reason = position, None
    if reason:
        yield Gap(gap_start, position - gap_start, reason)


def _scan_member(
    decompressed: bytes, start: int, length: int, max_record_bytes: int
) -> Iterator[Record | Gap]:
    for entry in _scan(
        _ReadBuffer([decompressed]), max_record_bytes, max_member_bytes=0
    ):
        yield (
            entry._replace(member=start)
            if isinstance(entry, Gap)
            else entry._replace(offset=start, length=length)
        )


def _inflate(content: bytes, start: int, max_bytes: int) -> tuple[bytes, int]:
    """Decompress the gzip member at `start` and return its content and compressed length."""
    decompressor = zlib.decompressobj(wbits=31)
    decompressed = bytearray()
    position = start
    while not decompressor.eof:
        chunk = content[position : position + _INFLATE_CHUNK_BYTES]
        if not chunk:
            raise _TruncatedDataError("truncated gzip member")
        try:
            decompressed += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptDataError("corrupt gzip member") from error
        if max(len(decompressed), position - start) > max_bytes:
            raise _CorruptDataError("oversized gzip member")
        position += len(chunk)
    return bytes(decompressed), position - len(decompressor.unused_data) - start


def _parse(content: bytes, start: int, max_bytes: int) -> Record:
    headers, position = _headers(content, start)
    if not all(name in headers for name in _MANDATORY_HEADERS) or not re.fullmatch(
        "[0-9]{1,18}", headers["content-length"]
    ):
        raise _CorruptDataError("missing or invalid mandatory field")
    end = position + int(headers["content-length"])
    if end - start > max_bytes:
        raise _CorruptDataError("oversized record")
    if end + len(_BLANK_LINE) > len(content):
        raise _TruncatedDataError("truncated record")
    if not content.startswith(_BLANK_LINE, end):
        raise _CorruptDataError("wrong content length")
    block = content[position:end]
    if not _is_digest_valid(headers.get("warc-block-digest", ""), block):
        raise _CorruptDataError("wrong block digest")
    return Record(start, end + len(_BLANK_LINE) - start, headers, block)


def _headers(content: bytes, start: int) -> tuple[dict[str, str], int]:
    """Return the header fields keyed by lowercase name, and the start offset of the content block."""
    if not (version := _VERSION.match(content, start)):
        raise _CorruptDataError("no version line")
    headers, position = {}, version.end()
    while field := _FIELD.match(content, position):
        name = field[1].decode().lower()
        value = b" ".join(field[2].split()).decode(errors="replace")
        # A duplicate mandatory field indicates a truncated header running into the next record's header.
        if name in headers and name in _MANDATORY_HEADERS:
            raise _CorruptDataError("malformed header")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
        position = field.end()
    if content.find(b"\n", position) < 0:
        raise _TruncatedDataError("malformed header")
    if not content.startswith(b"\r\n", position):
        raise _CorruptDataError("malformed header")
    return headers, position + 2


def _is_digest_valid(expected_digest: str, block: bytes) -> bool:
    """Check a base32 or hex digest against `block`. Missing digests and unknown algorithms count as valid."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
