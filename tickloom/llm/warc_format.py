"""Encode and parse WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

Headers = dict[str, str]

_GZIP_MAGIC = b"\x1f\x8b"
_HAS_EXTRA_FIELD = 4
# A gzip header with the "sl" extra field, which holds the member's compressed and raw sizes.
_SIZED_HEADER = "<2sBBIBBH2sHII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER)
_INITIAL_READ_BYTES = 512
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")


def encode_record(
    headers: Iterable[tuple[str, str]], block: bytes, compress: bool
) -> bytes:
    """Serialize a record, percent-encoding header control characters to prevent CRLF injection."""
    fields = (
        f"{name}: {value}" for name, value in [*headers, ("Content-Length", len(block))]
    )
    lines = [
        "WARC/1.1",
        *(_CONTROL_CHAR_PATTERN.sub(lambda m: quote(m[0]), field) for field in fields),
        "",
        "",
    ]
    record = b"".join(["\r\n".join(lines).encode(), block, b"\r\n\r\n"])
    if not compress:
        return record
    compressed = zlib.compress(record, level=3, wbits=-zlib.MAX_WBITS)
    member_size = _SIZED_HEADER_BYTES + len(compressed) + 8
    fixed_fields = _GZIP_MAGIC, zlib.DEFLATED, _HAS_EXTRA_FIELD, 0, 0, 255
    gzip_header = struct.pack(
        _SIZED_HEADER, *fixed_fields, 12, b"sl", 8, member_size, len(record)
    )
    return b"".join(
        [gzip_header, compressed, struct.pack("<II", zlib.crc32(record), len(record))]
    )


def scan_records(
    file: BinaryIO, predicate: Callable[[Headers], bool], with_blocks: bool
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield the headers (with lowercased names) and block of each record matching ``predicate``.

    Skipped blocks are never held in memory. In uncompressed files and members that declare their
    size they are not read at all; other gzip data must be decompressed to find the next record.
    """
    file_size = file.seek(0, io.SEEK_END)
    offset = 0
    while offset < file_size:
        file.seek(offset)
        prefix = file.read(_SIZED_HEADER_BYTES)
        member_size = _declared_member_size(prefix)
        if not member_size:
            file.seek(offset)
            stream = (
                gzip.GzipFile(fileobj=file) if prefix.startswith(_GZIP_MAGIC) else file
            )
            yield from _scan_stream(stream, predicate, with_blocks)
            return
        if offset + member_size > file_size:
            raise ValueError("the archive ends inside a record")
        yield from _scan_member(file, prefix, member_size, predicate, with_blocks)
        offset += member_size


def extract_http_payload(headers: Headers, block: bytes) -> bytes:
    """Return the raw HTTP body from ``block``, or the whole block if it is not an HTTP message."""
    if not headers.get("content-type", "").startswith("application/http"):
        return block
    blank_line = re.search(rb"\r?\n\r?\n", block)
    return block[blank_line.end() :] if blank_line else b""


def _declared_member_size(prefix: bytes) -> int:
    if len(prefix) < _SIZED_HEADER_BYTES:
        return 0
    magic, _, flags, *_, field_id, field_length, member_size, _ = struct.unpack(
        _SIZED_HEADER, prefix
    )
    has_size_field = (
        magic == _GZIP_MAGIC
        and flags & _HAS_EXTRA_FIELD
        and (field_id, field_length) == (b"sl", 8)
    )
    return member_size if has_size_field and member_size > len(prefix) else 0


def _scan_member(
    file: BinaryIO, prefix: bytes, member_size: int, predicate, with_blocks: bool
) -> Iterator:
    """Decompress a record's headers, and the remainder only if its block is needed."""
    decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    buffer = decompressor.decompress(prefix)
    remaining = member_size - len(prefix)
    while remaining and b"\r\n\r\n" not in buffer:
        read_size = min(remaining, _INITIAL_READ_BYTES)
        buffer = buffer + decompressor.decompress(file.read(read_size))
        remaining = remaining - read_size
    raw_headers, _, partial_block = buffer.partition(b"\r\n\r\n")
    headers = _parse_headers(raw_headers)
    if not predicate(headers):
        return
    if not with_blocks:
        yield headers, None
        return
    body = partial_block + decompressor.decompress(file.read(remaining))
    yield headers, _read_exactly(io.BytesIO(body), int(headers["content-length"]))


def _scan_stream(stream: BinaryIO, predicate, with_blocks: bool) -> Iterator:
    for first_line in stream:
        if not first_line.strip():
            continue
        lines = [first_line]
        while (line := stream.readline()).rstrip(b"\r\n"):
            lines.append(line)
        headers = _parse_headers(b"".join(lines))
        length = int(headers["content-length"])
        is_match = predicate(headers)
        block = None
        if is_match and with_blocks:
            block = _read_exactly(stream, length)
        elif length:
            stream.seek(length - 1, io.SEEK_CUR)
            _read_exactly(stream, 1)
        if is_match:
            yield headers, block


def _parse_headers(raw_headers: bytes) -> Headers:
    """Parse headers, unfolding continuation lines and joining repeated headers with commas."""
    version, *lines = re.sub(
        r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\n")
    headers = {}
    for line in filter(None, lines):
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t\r")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"not a WARC record: {raw_headers[:40]!r}")
    return headers


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    data = stream.read(length)
    if len(data) < length:
        raise ValueError("the archive ends inside a record")
    return data
