"""Parse archived HTTP responses into headers and payload, and decode the payload as text."""

from __future__ import annotations

import codecs
import re
import zlib
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa

from shelfcast.llm.warc import Headers, headers_to_dict, parse_headers

_HEAD = re.compile(
    rb"(HTTP/[\d.]+) +(\d{3})[^\r\n]*\r?\n((?:[^\r\n]+\r?\n)*)(?:\r?\n|\Z)"
)
_CHUNK = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,12})[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_HTML_START = re.compile(rb"\s*<(?:!doctype html|html|head|body)", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Content encodings that zlib does not support, mapped to their Arrow codec names.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_DECOMPRESS_CHUNK_BYTES = 1 << 20

# Browsers scan this many leading bytes of a page for a charset declaration.
_PRESCAN_BYTES = 1024

# Guard against decompression bombs: payloads that expand beyond this limit raise an error.
_MAX_INFLATED_BYTES = 256 << 20


@dataclass(frozen=True)
class Response:
    """An HTTP response. ``body`` is raw; ``payload`` is dechunked but may still be compressed."""

    version: str
    status: int
    headers: Headers
    body: bytes
    payload: bytes

    @classmethod
    def parse(cls, message: bytes) -> Response | None:
        """Parse ``message``, returning ``None`` if it is not an HTTP response."""
        if not (head := _HEAD.match(message)):
            return None
        headers = parse_headers(head[3])
        body = message[head.end() :]
        is_chunked = (
            "chunked" in headers_to_dict(headers).get("transfer-encoding", "").lower()
        )
        payload = _decode_chunked_body(body) if is_chunked else body
        return cls(head[1].decode(), int(head[2]), headers, body, payload)

    def text(self) -> tuple[str | None, bool]:
        """Return the decoded payload (``None`` for non-text content) and whether it is HTML.

        Raises ``ValueError`` if the payload cannot be decompressed.
        """
        headers = headers_to_dict(self.headers)
        content_type = headers.get("content-type", "")
        media_type = content_type.partition(";")[0].strip().lower()
        is_html = media_type in ("text/html", "application/xhtml+xml")
        if media_type and not is_html and media_type != "text/plain":
            return None, False
        data = _decompress_payload(
            self.payload, headers.get("content-encoding", "").lower()
        )
        if not media_type and not _HTML_START.match(data):
            return None, False
        return _decode_text(data, content_type), media_type != "text/plain"


def _decode_chunked_body(body: bytes) -> bytes:
    """Some crawlers store the body joined already, and keep the header that says otherwise."""
    chunks, position = [], 0
    while chunk_header := _CHUNK.match(body, position):
        position = chunk_header.end() + int(chunk_header[1], 16)
        chunks.append(body[chunk_header.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress_payload(payload: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity") or not payload:
        return payload
    if encoding in ("gzip", "x-gzip", "deflate"):
        # Try with a gzip or zlib header first, then fall back to raw deflate.
        for window_bits in (47, -15):
            decompressor = zlib.decompressobj(window_bits)
            try:
                data = decompressor.decompress(payload, _MAX_INFLATED_BYTES)
            except zlib.error:
                continue
            if decompressor.eof:
                return data
    elif codec := _ARROW_CODECS.get(encoding):
        with suppress(OSError), pa.CompressedInputStream(
            pa.BufferReader(payload), codec
        ) as stream:
            parts = []
            for _ in range(_MAX_INFLATED_BYTES // _DECOMPRESS_CHUNK_BYTES + 1):
                parts.append(stream.read(_DECOMPRESS_CHUNK_BYTES))
                if not parts[-1]:
                    return b"".join(parts)
    raise ValueError(f"cannot undo the content encoding {encoding}")


def _decode_text(data: bytes, content_type: str) -> str:
    """Decode using the BOM, HTTP charset or in-page charset, in that order; default to UTF-8."""
    charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if data.startswith(bom)
    ]
    charsets += _CHARSET.findall(
        f"{content_type} {data[:_PRESCAN_BYTES].decode('latin-1')}"
    )
    for charset in charsets:
        try:
            # On the web, Latin-1 and ASCII are aliases for their superset, Windows-1252.
            codec = (
                "cp1252"
                if codecs.lookup(charset).name in ("iso8859-1", "ascii")
                else charset
            )
            return data.decode(codec, "replace").encode(errors="replace").decode()
        except (LookupError, ValueError):
            continue
    return data.decode(errors="replace")
