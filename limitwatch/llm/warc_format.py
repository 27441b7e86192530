"""Serialize and parse WARC 1.1 records. Each is a separate gzip member to allow random access."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_READ_BYTES = 1 << 15
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the HTTP body from the content block."""
        return self.block.partition(_BLANK_LINE)[2]


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP 200 response header for an HTML payload."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % payload_bytes
    )


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, adding its length and block digest and omitting null fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, _GZIP_WBITS
    )


def _parse_record(content: bytes) -> WarcRecord:
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in parts}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("not one whole WARC record")
    algorithm, _, digest = fields.get("warc-block-digest", "").partition(":")
    if algorithm == "sha1" and digest != sha1_base32(body[:length]):
        raise ValueError("the block does not match its digest")
    return WarcRecord(fields, body[:length])


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, WarcRecord]]:
    """Yield (offset, compressed length, record) tuples. Raise `ValueError` on corrupt input."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        try:
            while buffer and not decompressor.eof:
                chunks.append(decompressor.decompress(buffer))
                length += len(buffer) - len(decompressor.unused_data)
                buffer = (
                    decompressor.unused_data
                    if decompressor.eof
                    else stream.read(_READ_BYTES)
                )
            if not decompressor.eof:
                raise ValueError("the file ends early")
            record = _parse_record(b"".join(chunks))
        except (ValueError, zlib.error) as error:
            raise ValueError(f"damaged record at offset {offset}: {error}") from error
        yield offset, length, record
        offset += length
