"""Parse HTTP messages (RFC 9112) in archived records. The head is read first; the body is decoded only on demand."""

import re
import zlib
from collections.abc import Mapping

from forkcast.llm.warc_records import (
    GZIP_MAGIC,
    HEADER_READ_BYTES,
    Block,
    parse_header_lines,
)

COLUMN_PREFIX = "http_"
HEAD_END = re.compile(rb"\n\r?\n")
STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})\b")
CHUNK_START = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\n]*)?\r?\n")


def read_head(block: Block) -> bytes:
    """Return a block up to its first blank line, or the whole block if there is none, with limited read-ahead."""
    n_bytes = HEADER_READ_BYTES
    while (
        not (terminator := HEAD_END.search(prefix := block(n_bytes)))
        and len(prefix) == n_bytes
    ):
        n_bytes *= 2
    return prefix[: terminator.end()] if terminator else prefix


def parse_head(head: bytes) -> dict[str, object]:
    """Return `http_head`, `http_status` (None for a request) and one column per header, such as `http_content_type`."""
    lines = (
        line.rstrip("\r") for line in head.decode(errors="replace").split("\n")[1:]
    )
    columns = {
        COLUMN_PREFIX + name: value
        for name, value in parse_header_lines(filter(None, lines)).items()
    }
    status = STATUS_LINE.match(head)
    return columns | {
        "http_head": head,
        "http_status": int(status[1]) if status else None,
    }


class _BodyDecodeError(Exception):
    """Raised when a body cannot be decoded. The message is the failure reason that `decode_body` returns."""


def decode_body(
    columns: Mapping[str, object], payload: bytes, max_bytes: int
) -> tuple[bytes | None, str | None]:
    """Decode a payload using the encodings (chunked, gzip and deflate) declared in its `parse_head` columns.

    Returns (body, None) on success and (None, reason) on failure. The reason is `unknown coding`, `broken`, or
    `too large` if the decompressed size exceeds `max_bytes`. Some crawlers decode chunked and gzip payloads but keep
    the header, so these two encodings are skipped when the payload lacks the expected leading bytes.
    """
    encodings = f"{columns.get('http_content_encoding', '')},{columns.get('http_transfer_encoding', '')}"
    body = payload
    try:
        for encoding in reversed(encodings.lower().replace(",", " ").split()):
            body = body and _decode_payload(encoding, body, max_bytes)
    except _BodyDecodeError as error:
        return None, str(error)
    return body, None


def _decode_payload(encoding: str, data: bytes, max_bytes: int) -> bytes:
    if encoding == "chunked":
        return _decode_chunked(data) if CHUNK_START.match(data) else data
    if encoding in ("gzip", "x-gzip"):
        return (
            _decompress(data, 16 + zlib.MAX_WBITS, max_bytes)
            if data.startswith(GZIP_MAGIC)
            else data
        )
    if encoding == "deflate":
        has_zlib_header = (
            data[0] & 0x0F == zlib.DEFLATED and int.from_bytes(data[:2]) % 31 == 0
        )
        return _decompress(
            data, zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS, max_bytes
        )
    if encoding != "identity":
        raise _BodyDecodeError("unknown coding")
    return data


def _decode_chunked(data: bytes) -> bytes:
    chunks, position = [], 0
    while position < len(data) and (chunk_header := CHUNK_START.match(data, position)):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        position = chunk_header.end() + size
        chunks.append(data[chunk_header.end() : position])
    raise _BodyDecodeError("broken")


def _decompress(data: bytes, window_bits: int, max_bytes: int) -> bytes:
    """Decompress a deflate stream or concatenated gzip members."""
    content = bytearray()
    while True:
        decompressor = zlib.decompressobj(window_bits)
        try:
            content += decompressor.decompress(data, max_bytes + 1 - len(content))
        except zlib.error as error:
            raise _BodyDecodeError("broken") from error
        if not decompressor.eof or len(content) > max_bytes:
            raise _BodyDecodeError(
                "too large" if len(content) > max_bytes else "broken"
            )
        if not (data := decompressor.unused_data).startswith(GZIP_MAGIC):
            return bytes(content)
