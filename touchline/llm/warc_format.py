"""Serialize and sequentially read gzip-compressed WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_READ_BYTES = 2**13
_BLOCK_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 2**20


class CorruptRecordError(ValueError):
    """Raised when a record fails decompression, parsing or digest verification."""


@dataclass
class Record:
    """A WARC record with its gzip member's offset and length. Header names are lowercase."""

    offset: int
    length: int | None = None
    headers: dict[str, str] = field(default_factory=dict)
    http_status: int | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    error: str | None = None


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def gzip_member(data: bytes) -> bytes:
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return compressor.compress(data) + compressor.flush()


def serialize_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding the block digest and content length.

    Headers whose value is ``None`` are omitted.
    """
    block_headers = {
        "WARC-Block-Digest": f"sha1:{base32(hashlib.sha1(block).digest())}",
        "Content-Length": len(block),
    }
    fields = {**headers, **block_headers}.items()
    lines = (f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return gzip_member(
        f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + _RECORD_END
    )


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the current file position."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                _READ_BYTES
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not compressed and not self._inflater.eof:
                raise CorruptRecordError("the gzip member is cut off")
        return 0

    def end(self) -> int:
        return self._source.tell() - len(self._inflater.unused_data)


def _read_header_block(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while limit and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    version, *lines = (
        _read_header_block(stream, _MAX_HEADER_BYTES)
        .decode(errors="replace")
        .split("\n")
    )
    if not version.startswith("WARC/"):
        raise CorruptRecordError("there is no WARC header")
    headers, name = {}, None
    for line in lines:
        if name and line.startswith((" ", "\t")):
            headers[name] += f" {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.lower()
            headers[name] = value.strip()
    return headers


class _Digest:
    """An incremental hash using the algorithm declared in a digest header, e.g. ``sha1:...``."""

    def __init__(self, headers: dict[str, str], part: str):
        algorithm, _, self._declared = headers.get(
            f"warc-{part}-digest", "sha1"
        ).partition(":")
        self._part = part
        self.kind = algorithm.lower().replace("-", "")
        if self.kind not in ("md5", "sha1", "sha256", "sha512"):
            raise CorruptRecordError(f"the {part} digest is of an unknown kind")
        self.running = hashlib.new(self.kind)

    def verify(self) -> str:
        """Check the digest against any declared base32 or hex value and return it as base32."""
        actual = base32(self.running.digest())
        accepted_values = ("", actual.rstrip("="), self.running.hexdigest().upper())
        if self._declared.upper().rstrip("=") not in accepted_values:
            raise CorruptRecordError(f"the {self._part} digest differs")
        return actual


def _read_record(stream: BinaryIO, record: Record, keep_payload: bool) -> None:
    headers = record.headers = _parse_headers(stream)
    content_length = headers.get("content-length", "")
    if not (
        content_length.isascii()
        and content_length.isdigit()
        and len(content_length) < 20
    ):
        raise CorruptRecordError("there is no Content-Length")
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_head = (
        _read_header_block(stream, min(int(content_length), _MAX_HEADER_BYTES))
        if is_http
        else b""
    )
    status = http_head.partition(b" ")[2][:3]
    if http_head.startswith(b"HTTP/") and status.isdigit():
        record.http_status = int(status)

    block_digest = _Digest(headers, "block")
    payload_digest = _Digest(headers, "payload")
    payload_sha1 = (
        payload_digest if payload_digest.kind == "sha1" else _Digest({}, "payload")
    )
    block_digest.running.update(http_head)
    size = remaining = int(content_length) - len(http_head)
    chunks = []
    while remaining and (chunk := stream.read(min(remaining, _BLOCK_CHUNK_BYTES))):
        for digest in {block_digest, payload_digest, payload_sha1}:
            digest.running.update(chunk)
        chunks += [chunk] * keep_payload
        remaining -= len(chunk)
    if remaining or stream.read(len(_RECORD_END)) != _RECORD_END:
        raise CorruptRecordError("the block doesn't end at its Content-Length")
    block_digest.verify()
    # A revisit record's payload digest refers to a payload stored in another record.
    if headers.get("warc-type") != "revisit":
        verified = payload_digest.verify()
        record.payload_digest = (
            verified if payload_sha1 is payload_digest else payload_sha1.verify()
        )
        record.payload_bytes, record.payload = size, (
            b"".join(chunks) if keep_payload else None
        )


def _find_next_member(source: BinaryIO, start: int) -> int:
    """Return the offset of the first gzip header at or after ``start``, or of EOF if none."""
    while True:
        source.seek(start)
        data = source.read(_READ_BYTES)
        if _GZIP_MAGIC in data or len(data) < _READ_BYTES:
            return start + len(data.partition(_GZIP_MAGIC)[0])
        start += len(data) - len(_GZIP_MAGIC) + 1


def read_records(source: BinaryIO, keep_payload: bool = True) -> Iterator[Record]:
    """Yield the records of a seekable archive in order, holding one in memory at a time.

    A corrupt record has an ``error`` and no payload; reading resumes at the next gzip member.
    Records in the same member share its offset, and only the last one has ``length`` set.
    """
    offset, size = 0, source.seek(0, io.SEEK_END)
    while offset < size:
        source.seek(offset)
        member = _GzipMemberReader(source)
        record = Record(offset)
        stream = io.BufferedReader(member, _READ_BYTES)
        try:
            while stream.peek(1):
                if record.headers:
                    yield record
                _read_record(stream, record := Record(offset), keep_payload)
            end = member.end()
        except (CorruptRecordError, zlib.error) as exc:
            record = Record(offset, headers=record.headers, error=str(exc))
            end = _find_next_member(source, offset + 1)
        record.length, offset = end - offset, end
        if record.headers or record.error:
            yield record
