"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
_MAX_HEADER_BYTES = 1 << 20
_MAX_READ_BYTES = 8 << 20
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_GZIP_OR_ZLIB = 32 + zlib.MAX_WBITS


class FormatError(ValueError):
    """Raised when a WARC record or HTTP message is malformed."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + CRLF * 2
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (keyed by lowercase name) and content block of each record in an uncompressed stream."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise FormatError("no record where one should begin")
        header_lines = []
        while (line := stream.readline(_MAX_HEADER_BYTES)).strip():
            header_lines.append(line)
        fields = _parse_fields(b"".join(header_lines))
        length = parse_integer(fields.get("content-length"))
        if length is None or length < 0:
            raise FormatError("record without a length")
        yield fields, _read_block(stream, length)


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in bounded chunks, so a corrupt length cannot force an allocation beyond the file size."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, _MAX_READ_BYTES))):
            raise FormatError("record cut short")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def parse_integer(value: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer, returning None if it is missing, invalid or out of range."""
    if value is None or not re.fullmatch("-?[0-9]{1,19}", value):
        return None
    return int(value) if -(2**63) <= int(value) < 2**63 else None


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = _HEADER_CONTINUATION.sub(" ", header.decode("utf-8", "replace")).split("\n")
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode ``payload`` with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding, ignoring chunk extensions and trailers."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        start = size_line.end()
        end = size_line.end() + int(size_line[1], 16)
        if start == end:
            return b"".join(chunks)
        if end > len(body) or not (line_end := _LINE_END.match(body, end)):
            break
        chunks.append(body[start:end])
        offset = line_end.end()
    raise FormatError("broken chunked framing")


def extract_http_body(message: bytes) -> bytes:
    """Return the raw body of an HTTP response without decoding it."""
    return _BLANK_LINE.split(message, maxsplit=1)[-1]


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP response with its transfer encodings decoded. Non-HTTP input is returned unchanged."""
    if not message.startswith(b"HTTP/"):
        return message
    separator = _BLANK_LINE.search(message)
    if separator is None:
        raise FormatError("HTTP header without an end")
    body = message[separator.end() :]
    encodings = _parse_fields(message[: separator.start()]).get("transfer-encoding", "")
    for encoding in reversed(encodings.lower().replace(",", " ").split()):
        if encoding == "chunked":
            body = decode_chunked(body)
        elif encoding != "identity":
            try:
                body = zlib.decompress(body, _GZIP_OR_ZLIB)
            except zlib.error as error:
                raise FormatError(f"cannot undo transfer coding {encoding}") from error
    return body
