"""Serialize and parse WARC 1.1 (ISO 28500) records, stored as one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

# Members that decompress beyond this limit are reported as corrupt to avoid running out of memory.
MAX_RECORD_BYTES = 1 << 30

_CHUNK_BYTES = 1 << 14
_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """A record is truncated, is malformed or fails digest verification."""


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")


def labelled_digest(data: bytes) -> str:
    return f"sha1:{base32(hashlib.sha1(data).digest())}"


def pack_record(headers: dict[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member, adding the content length and block digest headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        head.encode() + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def _seek_next_member(stream: BinaryIO, start: int) -> int:
    """Seek to the first gzip magic number at or after ``start``, or to EOF if there is none."""
    while True:
        stream.seek(start)
        chunk = stream.read(_CHUNK_BYTES)
        magic_index = chunk.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(chunk) < _CHUNK_BYTES:
            return stream.seek(
                start + (magic_index if magic_index >= 0 else len(chunk))
            )
        start += len(chunk) - len(_GZIP_MAGIC) + 1


def iter_gzip_members(
    stream: BinaryIO,
) -> Iterator[tuple[int, int, bytes | CorruptRecordError]]:
    """Yield the offset, compressed length and content of each member, decompressing in chunks.

    A corrupt member yields an error in place of its content, and reading resumes at the next one.
    """
    offset, pending = 0, b""
    while pending := pending or stream.read(_CHUNK_BYTES):
        start = offset
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        try:
            while not decompressor.eof:
                if not (chunk := pending or stream.read(_CHUNK_BYTES)):
                    raise zlib.error("the file ends within it")
                content += decompressor.decompress(chunk)
                if len(content) > MAX_RECORD_BYTES:
                    raise zlib.error("it is too large")
                pending = decompressor.unused_data
                offset += len(chunk) - len(pending)
        except zlib.error as error:
            offset, pending = _seek_next_member(stream, start + 1), b""
            yield start, offset - start, CorruptRecordError(f"bad gzip member: {error}")
        else:
            yield start, offset - start, bytes(content)


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, headers (keyed by lowercase name) and body."""
    head, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    start_line, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        body,
    )


def _verify_digest(headers: dict[str, str], header_name: str, data: bytes) -> None:
    """Verify a base32 or hex digest header, skipping missing headers and unknown algorithms."""
    label, _, expected = headers.get(header_name, "").partition(":")
    if (algorithm := label.lower().replace("-", "")) in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        expected = expected.rstrip("=")
        if expected.upper() != base32(digest) and expected.lower() != digest.hex():
            raise CorruptRecordError(f"{header_name} does not match")


def unpack_record(content: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Parse a record into WARC headers, HTTP headers and payload, verifying framing and digests."""
    version, headers, body = _parse_message(content)
    if not version.startswith("WARC/"):
        raise CorruptRecordError("not a WARC record")
    block = body.removesuffix(_BLANK_LINE)
    if block == body or headers.get("content-length", "?").lstrip("0") != str(
        len(block) or ""
    ):
        raise CorruptRecordError("content-length does not frame the block")
    _verify_digest(headers, "warc-block-digest", block)

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _parse_message(block)
    # In revisit and truncated records, the payload digest covers bytes that aren't in the record.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, http_headers, payload
