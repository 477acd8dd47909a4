"""Read and write web archives in the WARC format (ISO 28500), one row per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.task_files import write_atomically, read_chunks
from shelfcast.llm.tasks import BATCH_BYTES, Batches, Columns, map_batches

Headers = Sequence[tuple[str, str]]

# A record's file path, offset and raw bytes.
PlacedRecord = tuple[str, int, bytes]

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_DECOMPRESS_CHUNK_BYTES = 1 << 14
_HEAD = re.compile(rb"WARC/\d+\.\d+\r?\n((?:[^\r\n]+\r?\n)*)\r?\n")
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_BOUNDARY = re.compile(rb"[\r\n]*(?=WARC/\d|\Z)")
_NEXT_RECORD = re.compile(rb"(?<=\n)WARC/\d+\.\d+\r?\n")
_NEXT_MEMBER = re.compile(re.escape(_GZIP_MAGIC))

# How far the reader looks ahead for the end of a header, or for the next record after corrupt data.
_LOOKAHEAD_BYTES = 4 << 20

# Row size limit. The reader does not try to buffer a block whose declared length exceeds it.
_MAX_ROW_BYTES = 2**31 - 1

_WHOLE_FILE_BYTES = 64 << 20


@dataclass(frozen=True)
class Record:
    headers: Headers
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> Record:
        """Parse ``data``, raising ``ValueError`` unless it is exactly one complete record."""
        header_match = _HEAD.match(data)
        length_match = header_match and _CONTENT_LENGTH.search(header_match[1])
        if not length_match:
            raise ValueError("no WARC header with a length")
        end = header_match.end() + int(length_match[1])
        if end > len(data) or data[end:].strip(b"\r\n"):
            raise ValueError("the block does not have its declared length")
        return cls(parse_headers(header_match[1]), data[header_match.end() : end])

    def to_bytes(self) -> bytes:
        """Serialize the record with a computed ``Content-Length`` and no trailing separator."""
        fields = [
            field for field in self.headers if field[0].lower() != "content-length"
        ]
        lines = [f"{name}: {' '.join(value.splitlines())}" for name, value in fields]
        header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(self.block)}"])
        return header.encode() + _BLANK_LINE + self.block


def parse_headers(raw_headers: bytes) -> list[tuple[str, str]]:
    """Parse header fields, preserving order and duplicates and unfolding continuation lines."""
    fields: list[tuple[str, str]] = []
    for raw_line in raw_headers.splitlines():
        try:
            line = raw_line.decode()
        except UnicodeDecodeError:
            line = raw_line.decode("latin-1")
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(declared_digest: str | None, data: bytes) -> bool | None:
    """Verify a base32 or hex digest. Return ``None`` if it is missing or its algorithm unknown."""
    algorithm, _, expected = (
        (declared_digest or "").lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    if len(expected) == 2 * len(actual) and not expected.endswith("="):
        return expected == actual.hex()
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def read_warc(
    spark: SparkSession, path: str, *, whole_file_bytes: int = _WHOLE_FILE_BYTES
) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``file``, ``offset`` and raw ``record`` bytes.

    For gzipped files, the offset points to the record's gzip member. Corrupt byte ranges are also
    returned as records, which later fail to parse, and reading resumes after them.

    Spark loads files of up to ``whole_file_bytes`` in full. Tasks stream larger files through
    Arrow's file systems, so memory usage scales with the largest record, not the largest file.
    Both read paths produce the same rows.
    """
    schema = "file string, offset bigint, record binary"
    return map_warc(
        spark, path, lambda *row: [row], schema, whole_file_bytes=whole_file_bytes
    )


def map_warc(
    spark: SparkSession,
    path: str,
    record_to_rows: Callable[[str, int, bytes], Iterable[tuple]],
    schema: str,
    *,
    whole_file_bytes: int = _WHOLE_FILE_BYTES,
) -> DataFrame:
    """Flat-map each :func:`read_warc` row with ``record_to_rows`` in the worker that reads it."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for records in _read_file_records(batches):
            if rows := [row for record in records for row in record_to_rows(*record)]:
                yield list(zip(*rows))

    # Filtering on file metadata prunes the file listing, so no tasks launch for excluded files.
    files_df = spark.read.format("binaryFile").load(path)
    file_size = F.col("_metadata.file_size")
    small_files_df = files_df.filter(file_size <= whole_file_bytes).select(
        "path", "content"
    )
    large_files_df = files_df.filter(file_size > whole_file_bytes).select(
        "path", "_metadata.file_path"
    )
    input_df = small_files_df.unionByName(large_files_df, allowMissingColumns=True)
    return map_batches(input_df, process_partition, schema)


def write_warc(
    records_df: DataFrame, path: str, *, records_per_file: int = 20_000
) -> None:
    """Write each non-null ``record`` to uncompressed WARC files in the new folder ``path``.

    Spark's text writer passes bytes through unchanged and only commits files from successful tasks.
    """
    non_null_df = records_df.filter(F.col("record").isNotNull()).select(
        F.col("record").cast("string")
    )
    writer = non_null_df.write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, lineSep=_BLANK_LINE.decode())


class GzipWriter:
    """Writes each of a task's records as a separate gzip member to allow random access.

    Files are named ``<stem>-<number><suffix>`` under ``uri`` and roll over at ``file_bytes``.
    """

    def __init__(self, uri: str, stem: str, suffix: str, file_bytes: int) -> None:
        self._uri = uri
        self._stem = stem
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._content, self._n_files = bytearray(), 0

    def add(self, record: bytes) -> tuple[str, int, int]:
        """Append a record and return the file name, offset and length of its gzip member."""
        if len(self._content) >= self._file_bytes:
            self.finish_file()
        offset = len(self._content)
        self._content += gzip.compress(record + _BLANK_LINE, compresslevel=6, mtime=0)
        return self._name(), offset, len(self._content) - offset

    def finish_file(self) -> None:
        if self._content:
            write_atomically(f"{self._uri}/{self._name()}", self._content)
            self._content, self._n_files = bytearray(), self._n_files + 1

    def _name(self) -> str:
        return f"{self._stem}-{self._n_files:04d}{self._suffix}"


def split_records(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each record in a file, regardless of chunk boundaries."""
    buffer = _StreamBuffer(chunks)
    if not buffer.fill(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
        yield from _read_uncompressed_records(buffer)
    while buffer.fill(1):
        offset = buffer.offset
        for _, record in _read_uncompressed_records(
            _StreamBuffer(_decompress_member(buffer))
        ):
            yield offset, record


class _StreamBuffer:
    """Read-ahead buffer holding a stream's unconsumed bytes, starting at ``offset``."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._chunks = iter(chunks)
        self._data = bytearray()
        self.offset = 0

    def fill(self, n_bytes: int) -> bytearray:
        """Fill the buffer to at least ``n_bytes``, or until the stream ends, and return it."""
        while (
            len(self._data) < n_bytes
            and (chunk := next(self._chunks, None)) is not None
        ):
            self._data += chunk
        return self._data

    def take(self, n_bytes: int) -> bytes:
        consumed = bytes(memoryview(self._data)[:n_bytes])
        del self._data[:n_bytes]
        self.offset += len(consumed)
        return consumed

    def take_damage(self, resync_pattern: re.Pattern[bytes]) -> bytes:
        """Consume corrupt bytes up to the next match, or one chunk if no match is within range."""
        match = resync_pattern.search(
            self.fill(2 * _LOOKAHEAD_BYTES), 1, 2 * _LOOKAHEAD_BYTES
        )
        return self.take(match.start() if match else _LOOKAHEAD_BYTES)


def _read_uncompressed_records(buffer: _StreamBuffer) -> Iterator[tuple[int, bytes]]:
    while buffer.fill(1):
        offset = buffer.offset
        if separator := _match_record_separator(buffer):
            yield offset, buffer.take(separator.start())
            buffer.take(separator.end() - separator.start())
        else:
            yield offset, buffer.take_damage(_NEXT_RECORD)


def _match_record_separator(buffer: _StreamBuffer) -> re.Match[bytes] | None:
    """Match the blank lines after the next record, provided it ends at its declared length."""
    header_match = _HEAD.match(buffer.fill(_LOOKAHEAD_BYTES), 0, _LOOKAHEAD_BYTES)
    length_match = header_match and _CONTENT_LENGTH.search(header_match[1])
    if (
        not length_match
        or (end := header_match.end() + int(length_match[1])) > _MAX_ROW_BYTES
    ):
        return None
    data = buffer.fill(end + _LOOKAHEAD_BYTES)
    return (
        _BOUNDARY.match(data, end, end + _LOOKAHEAD_BYTES) if end <= len(data) else None
    )


def _decompress_member(buffer: _StreamBuffer) -> Iterator[bytes]:
    """Decompress the next gzip member. Bytes that cannot be decompressed are yielded unchanged.

    Decompressing a truncated member overruns into the next one before failing. The last few
    megabytes therefore stay buffered, so the search for the next member can start before them.
    """
    decompressor = zlib.decompressobj(wbits=31)
    pending = bytearray()
    bytes_read = 0
    with suppress(zlib.error):
        while not decompressor.eof and len(buffer.fill(bytes_read + 1)) > bytes_read:
            if len(pending) >= _LOOKAHEAD_BYTES:
                yield pending
                buffer.take(bytes_read)
                pending, bytes_read = bytearray(), 0
            compressed = buffer.fill(bytes_read + _DECOMPRESS_CHUNK_BYTES)[
                bytes_read : bytes_read + _DECOMPRESS_CHUNK_BYTES
            ]
            pending += decompressor.decompress(compressed)
            bytes_read += len(compressed)
    if decompressor.eof:
        buffer.take(bytes_read - len(decompressor.unused_data))
        yield pending
    else:
        yield buffer.take_damage(_NEXT_MEMBER)


def _read_file_records(batches: Batches) -> Iterator[list[PlacedRecord]]:
    for batch in batches:
        for path, content, uri in zip(batch["path"].to_pylist(), *batch.columns[1:]):
            chunks = (
                [content.as_buffer()] if content.is_valid else read_chunks(uri.as_py())
            )
            rows, n_bytes = [], 0
            for offset, record in split_records(chunks):
                rows.append((path, offset, record))
                n_bytes += len(record)
                if n_bytes >= BATCH_BYTES:
                    yield rows
                    rows, n_bytes = [], 0
            yield rows
