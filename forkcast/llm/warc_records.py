"""Encode and parse plain or gzipped WARC records (ISO 28500). Payloads are decoded only on demand."""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with a single extra field, "sl", that stores the member's compressed and uncompressed lengths.
MEMBER_HEADER = "<4s6x6sII"
MEMBER_HEADER_BYTES = struct.calcsize(MEMBER_HEADER)
MEMBER_START = b"\x1f\x8b\x08\x04"
LENGTHS_FIELD = b"\x0c\x00sl\x08\x00"
BLANK_LINE = b"\r\n\r\n"
HEADER_READ_BYTES = 512
MAX_LINE_BYTES = 1 << 24
HEADER_ACRONYMS = {"warc", "id", "uri", "ip"}
CONTROL_CHARACTERS = {code: quote(chr(code)) for code in [*range(0x20), 0x7F]}

# Returns the first n bytes of a record's content block, or the whole block if it is shorter.
Block = Callable[[int], bytes]
Record = tuple[dict[str, str], Block]


class WarcFormatError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise one WARC record.

    Header keys are column names such as `warc_type`. Null values are omitted and control characters percent-encoded.
    """
    lines = ["WARC/1.1"]
    for column, value in {**headers, "content_length": len(block)}.items():
        if value is not None:
            name = "-".join(
                word.upper() if word in HEADER_ACRONYMS else word.title()
                for word in column.split("_")
            )
            lines.append(f"{name}: {str(value).translate(CONTROL_CHARACTERS)}")
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member with its length in the header, so that readers can skip it."""
    body = zlib.compress(record, level, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        struct.pack(
            MEMBER_HEADER,
            MEMBER_START,
            LENGTHS_FIELD,
            MEMBER_HEADER_BYTES + len(body),
            len(record),
        )
        + body
    )


def read_records(source: io.BufferedReader) -> Iterator[Record]:
    """Yield each record's headers, keyed by column name, and a block reader that is valid until the next record.

    Unread blocks are skipped. Only gzip members without a length field must be decompressed to find where they end.
    """
    while prefix := source.read(MEMBER_HEADER_BYTES):
        position = source.seek(-len(prefix), io.SEEK_CUR)
        magic, field, length, _ = struct.unpack(
            MEMBER_HEADER, prefix.ljust(MEMBER_HEADER_BYTES)
        )
        if (magic, field) != (
            MEMBER_START,
            LENGTHS_FIELD,
        ) or length <= MEMBER_HEADER_BYTES:
            yield from _stream_records(
                gzip.GzipFile(fileobj=source)
                if prefix.startswith(GZIP_MAGIC)
                else source
            )
            return
        yield _read_member_record(source, position + length)
        source.seek(position + length - 1)
        if not source.read(1):
            raise WarcFormatError("the archive ends inside a record")


def parse_header_lines(lines: Iterable[str]) -> dict[str, str]:
    """Parse headers into a dict keyed by column name. Indented lines are continuations; the last duplicate wins."""
    headers, column = {}, None
    for line in lines:
        if line[0] in " \t" and column:
            headers[column] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            column = name.strip().lower().replace("-", "_")
            headers[column] = value.strip(" \t")
    return headers


def _read_member_record(source: BinaryIO, end: int) -> Record:
    inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
    buffer = bytearray()

    def inflate(size: int) -> None:
        compressed = (
            b""
            if inflater.eof
            else inflater.unconsumed_tail or source.read(min(size, end - source.tell()))
        )
        decompressed = inflater.decompress(compressed, size)
        if not compressed and not decompressed:
            raise WarcFormatError("a gzip member ends inside its record")
        buffer.extend(decompressed)

    while BLANK_LINE not in buffer:
        inflate(max(HEADER_READ_BYTES, len(buffer)))
    header_stream = io.BytesIO(buffer)
    headers = _read_headers(header_stream)
    if headers is None:
        raise WarcFormatError("a gzip member holds no record")
    del buffer[: header_stream.tell()]
    length = int(headers["content_length"])

    def read_block(n_bytes: int) -> bytes:
        if n_bytes >= length:
            # Decompress to the end of the member so that its checksum is verified.
            buffer.extend(
                inflater.decompress(
                    inflater.unconsumed_tail + source.read(end - source.tell())
                )
            )
        while len(buffer) < min(n_bytes, length):
            inflate(n_bytes)
        return _whole(buffer, min(n_bytes, length))

    return headers, read_block


def _stream_records(source: BinaryIO) -> Iterator[Record]:
    while (headers := _read_headers(source)) is not None:
        length = int(headers["content_length"])
        end = source.tell() + length
        yield headers, _make_block_reader(source, length)
        if source.tell() < end:
            source.seek(end - 1)
            _whole(source.read(1), 1)


def _make_block_reader(source: BinaryIO, length: int) -> Block:
    buffer = bytearray()

    def read_block(n_bytes: int) -> bytes:
        size = min(n_bytes, length)
        buffer.extend(source.read(max(size - len(buffer), 0)))
        return _whole(buffer, size)

    return read_block


def _read_headers(source: BinaryIO) -> dict[str, str] | None:
    """Read the next record's headers, or return None at EOF."""
    while (line := _read_line(source)) and not line.strip():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcFormatError(f"a record starts with {line[:20]!r}")
    headers = parse_header_lines(
        iter(lambda: _read_line(source).rstrip(b"\r\n").decode(errors="replace"), "")
    )
    if not headers.get("content_length", "").isdecimal():
        raise WarcFormatError("a record has no Content-Length")
    return headers


def _read_line(source: BinaryIO) -> bytes:
    if len(line := source.readline(MAX_LINE_BYTES + 1)) > MAX_LINE_BYTES:
        raise WarcFormatError(f"a header line has over {MAX_LINE_BYTES} bytes")
    return line


def _whole(data: bytes | bytearray, length: int) -> bytes:
    if len(data) < length:
        raise WarcFormatError("the archive ends inside a record")
    return bytes(data[:length])
