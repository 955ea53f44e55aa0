"""Serialization and parsing of WARC records (ISO 28500) and the HTTP messages they contain."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)


class WarcFormatError(Exception):
    """Raised when a record cannot be parsed. The message is the error code."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting fields whose value is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + 2 * CRLF
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (with lowercased names) and block of each record in a plain or gzipped archive."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("no record starts here")
            fields = _read_fields(stream)
            length = int(fields["content-length"])
            if length < 0 or len(block := stream.read(length)) < length:
                raise EOFError
            yield fields, block
    except (
        EOFError,
        KeyError,
        OSError,
        OverflowError,
        ValueError,
        zlib.error,
    ) as error:
        raise WarcFormatError("unreadable_archive") from error


def build_http_header(content_type: str) -> bytes:
    """Build the status line and headers of a 200 OK response with a chunked body."""
    return f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nTransfer-Encoding: chunked\r\n\r\n".encode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode ``payload`` with HTTP chunked transfer encoding."""
    return b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in [*split_bytes(payload, chunk_bytes), b""]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding any chunked encoding and discarding its extensions and trailers."""
    if not (header_end := _HEADER_END.search(message)):
        raise WarcFormatError("bad_http_head")
    if not _CHUNKED.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, offset = [], header_end.end()
    while size_match := _CHUNK_SIZE.match(message, offset):
        chunk_end = size_match.end() + int(size_match[1], 16)
        if chunk_end == size_match.end():
            return b"".join(chunks)
        if chunk_end > len(message) or not (
            line_end := _LINE_END.match(message, chunk_end)
        ):
            break
        chunks.append(message[size_match.end() : chunk_end])
        offset = line_end.end()
    raise WarcFormatError("bad_chunks")


def split_bytes(content: bytes, size: int) -> list[bytes]:
    """Split ``content`` into chunks of ``size`` bytes. The last chunk may be shorter."""
    return [content[start : start + size] for start in range(0, len(content), size)]


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, value = line.split(":", 1)
            fields[name := name.lower()] = value.strip(" \t")
    return fields
