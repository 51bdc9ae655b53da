"""Serialise and parse WARC records (ISO 28500), uncompressed or as one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
PAGE_ID_FIELD = "WARC-Page-ID"
UNKNOWN_URI = "about:invalid"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_FIELD = re.compile(rb"([!-9;-~]+):(.*)\r\n")
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_MAX_FIELD_BYTES = 64 << 20
_INFLATE_BYTES = 8 << 10


def format_record(
    record_id: str,
    refers_to: str | None,
    page_id: str | None,
    url: str | None,
    payload: bytes,
    date: str,
) -> bytes:
    """Serialise a response record, or a revisit record with no payload if ``refers_to`` is set.

    Record IDs are 32 hexadecimal digits.
    """
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n%b" % (
        len(payload),
        b"" if refers_to else payload,
    )
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": _format_urn(record_id),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(url or UNKNOWN_URI),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "WARC-Profile": refers_to and _REVISIT_PROFILE,
        "WARC-Refers-To": refers_to and _format_urn(refers_to),
        PAGE_ID_FIELD: page_id and _escape_header_value(page_id),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    header = "".join(f"\r\n{name}: {value}" for name, value in fields.items() if value)
    return b"WARC/1.1" + header.encode() + _BLANK_LINE + block + _BLANK_LINE


def read_header(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the WARC header at the current stream position.

    Return its fields keyed by lowercase name, or None if there is no valid header.
    """
    if stream.readline(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return None
    fields: dict[str, str] = {}
    name = None
    while (line := stream.readline(_MAX_FIELD_BYTES)) != b"\r\n":
        if match := _FIELD.fullmatch(line):
            name = match[1].decode().lower()
            value = match[2].strip().decode(errors="replace")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        elif name and line.startswith((b" ", b"\t")):
            fields[name] = (
                f"{fields[name]} {line.strip().decode(errors='replace')}".strip()
            )
        else:
            return None
    return (
        fields
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


def plain_record_end(stream: BinaryIO) -> int | None:
    """Return the current candidate record's expected end offset, or None for an invalid header."""
    fields = read_header(stream)
    return fields and stream.tell() + int(fields["content-length"]) + len(_BLANK_LINE)


def gzip_record_end(stream: BinaryIO) -> int | None:
    """Return the current gzip member's end offset, or None if truncated, corrupt or not WARC."""
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    while not decompressor.eof:
        if not (data := stream.read(_INFLATE_BYTES)):
            return None
        try:
            prefix += decompressor.decompress(data)[: len(PLAIN_MAGIC) - len(prefix)]
        except zlib.error:
            return None
        if not PLAIN_MAGIC.startswith(prefix):
            return None
    return stream.tell() - len(decompressor.unused_data)


def read_records(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], bytes | None, bytes]]:
    """Yield each record's fields, HTTP head and payload from a buffered, uncompressed stream."""
    while stream.peek(1):
        fields = read_header(stream)
        block = fields and stream.read(int(fields["content-length"]))
        if not fields or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("A WARC record does not end where its header says")
        if fields.get("content-type", "").lower().startswith("application/http"):
            head_end = _HTTP_HEAD_END.search(block)
            yield fields, block[: head_end.start()], block[head_end.end() :]
        else:
            yield fields, None, block


def _format_urn(hex_id: str) -> str:
    return f"<{uuid.UUID(hex_id, version=3).urn}>"


def _escape_header_value(value: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), value)
