"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_READ_BYTES = 8192
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A parsed record: its gzip member's byte range, header fields keyed by lower-case name, and content block."""

    offset: int
    length: int
    fields: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in upper-case Base32, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_uri(uri: str) -> str:
    """Percent-encode spaces and control characters, which would break a header or an index line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), uri)


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise one record as gzip data ending in a zero byte. Fields set to None are omitted.

    A gzip member ends with its uncompressed size, whose last byte is zero below 16 MiB. If that byte is
    non-zero, an empty member is appended, which gzip readers skip.
    """
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    member = zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, _GZIP_WBITS
    )
    return member + zlib.compress(b"", wbits=_GZIP_WBITS) if member[-1] else member


def _iter_gzip_members(data: memoryview) -> Iterator[tuple[int, int, bytes]]:
    position = 0
    while position < len(data):
        offset = position
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            chunk = data[position : position + _READ_BYTES]
            if not chunk:
                raise ValueError(f"The gzip member at byte {offset} is cut off")
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise ValueError(
                    f"The gzip member at byte {offset} is damaged: {error}"
                ) from error
            position += len(chunk) - len(decompressor.unused_data)
        yield offset, position - offset, b"".join(parts)


def decode_records(archive: bytes | memoryview) -> Iterator[Record]:
    """Yield the records of a gzipped archive. Corrupt data raises a ValueError that includes the byte offset."""
    for offset, length, content in _iter_gzip_members(memoryview(archive)):
        position = 0
        while position < len(content):
            header_end = content.find(_BLANK_LINE, position)
            version, *lines = (
                content[position:header_end].decode(errors="replace").split("\r\n")
            )
            fields = {
                name.lower(): value.strip(" \t")
                for name, _, value in (line.partition(":") for line in lines)
            }
            if (
                header_end < 0
                or not version.startswith("WARC/")
                or not fields.get("content-length", "").isdecimal()
            ):
                raise ValueError(f"No WARC header at byte {offset}")
            start = header_end + len(_BLANK_LINE)
            end = start + int(fields["content-length"])
            if not content.startswith(_BLANK_LINE, end):
                raise ValueError(
                    f"The record at byte {offset} does not have its stated length"
                )
            yield Record(offset, length, fields, content[start:end])
            position = end + len(_BLANK_LINE)
