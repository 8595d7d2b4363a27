"""Serialise WARC records (ISO 28500) and stream them from gzipped archives."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 2**14
_MAX_HEADER_BYTES = 2**24


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one valid WARC record."""


@dataclass(frozen=True)
class Record:
    """A WARC record with the offset and size of its gzip member. Header names are lowercased."""

    offset: int
    stored_bytes: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def build_gzip_member(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialise one record as its own gzip member, adding the block's length and digest to the headers."""
    framing = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in {**headers, **framing}.items()
    )
    return zlib.compress(
        b"".join([b"WARC/1.1", lines.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        level,
        _GZIP_WBITS,
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive, holding one in memory at a time.

    A corrupt byte range yields a single record with a ``problem`` and no content, and reading resumes
    at the next valid gzip member.
    """
    offset, pending = 0, b""
    corruption: tuple[int, str] | None = None
    while pending := pending or file.read(_CHUNK_BYTES):
        reader = _GzipMemberReader(file, pending)
        try:
            headers, payload = _parse_record(reader)
        except (CorruptRecordError, zlib.error) as error:
            corruption = corruption or (offset, str(error))
            offset, pending = _seek_member(file, offset + 1), b""
            continue
        if corruption:
            yield Record(corruption[0], offset - corruption[0], problem=corruption[1])
        pending, corruption = reader.beyond, None
        end = file.tell() - len(pending)
        yield Record(offset, end - offset, headers, payload)
        offset = end
    if corruption:
        yield Record(corruption[0], offset - corruption[0], problem=corruption[1])


class _GzipMemberReader:
    """Decompresses one gzip member on demand, so excess data is never expanded."""

    def __init__(self, file: BinaryIO, pending: bytes):
        self._file = file
        self._unread = pending
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._plain = bytearray()

    @property
    def beyond(self) -> bytes:
        """Bytes read from the file past the end of the gzip member."""
        return self._inflater.unused_data

    def read_headers(self) -> bytes:
        while (end := self._plain.find(_BLANK_LINE)) < 0:
            if len(self._plain) > _MAX_HEADER_BYTES or not self._inflate():
                raise CorruptRecordError("the headers do not end")
        return self.read(end + len(_BLANK_LINE))[:end]

    def read(self, size: int) -> bytes:
        """Read the next ``size`` decompressed bytes, or fewer if the member ends."""
        while len(self._plain) < size and self._inflate():
            pass
        data = bytes(self._plain[:size])
        del self._plain[:size]
        return data

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        compressed = self._unread or self._file.read(_CHUNK_BYTES)
        decompressed = self._inflater.decompress(compressed, 16 * _CHUNK_BYTES)
        if not (compressed or decompressed or self._inflater.eof):
            raise CorruptRecordError("the file ends inside a record")
        self._plain += decompressed
        self._unread = self._inflater.unconsumed_tail
        return True


def _parse_record(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    unfolded_headers = (
        reader.read_headers()
        .decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded_headers.split("\r\n")
    headers = {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = headers.get("content-length", "")
    if not version.startswith("WARC/") or not content_length.isdecimal():
        raise CorruptRecordError("no WARC version or Content-Length")

    block = reader.read(int(content_length))
    if reader.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise CorruptRecordError(
            "the gzip member does not end where Content-Length says"
        )
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _verify_digest(headers, "warc-block-digest", block)
    # Revisit and truncated records declare the digest of a full payload that they do not contain.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _verify_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    """Verify a digest header, if present, formatted as ``algorithm:value`` in hex or base32."""
    if header_name not in headers:
        return
    algorithm, _, expected = headers[header_name].lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha384", "sha512"):
        raise CorruptRecordError(
            f"{header_name} uses the unknown algorithm {algorithm}"
        )
    digest = hashlib.new(algorithm, content).digest()
    if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
        digest
    ).decode().lower().rstrip("="):
        raise CorruptRecordError(f"{header_name} does not match")


def _seek_member(file: BinaryIO, offset: int) -> int:
    """Seek to the first gzip magic number at or after ``offset``, or to EOF if none, and return the position."""
    while True:
        file.seek(offset)
        chunk = file.read(_CHUNK_BYTES)
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            return file.seek(offset + magic_index)
        if len(chunk) < _CHUNK_BYTES:
            return offset + len(chunk)
        offset += len(chunk) - len(_GZIP_MAGIC) + 1
