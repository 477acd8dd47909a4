"""Binary format for token files: a sequence of blocks, each containing complete documents.

A block consists of a header, the per-document ids, id validity flags and value counts, and then
the control bytes and data bytes of all values. All integers are little-endian.

Each value takes one to four data bytes, and each control byte encodes the lengths of four values,
starting from its lowest two bits. This is the Stream VByte layout of Lemire, Kurz and Rupp (2018).
Storing lengths separately from data allows vectorized decoding with one lookup per control byte.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_MAGIC = b"SVB1"

# Magic, start offset (in values), document count, value count, data size, CRC-32 of the body.
_HEADER = struct.Struct("<4sQIQQI")

# Lookup tables by control byte: which of the 16 bytes of its four 32-bit values are stored.
_LENGTH_CODES = np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3
_STORED_BYTE_MASKS = (np.arange(4) <= _LENGTH_CODES[:, :, None]).reshape(256, 16)


@dataclass(frozen=True)
class Block:
    """Documents with concatenated ``values``. ``start`` counts the values in earlier blocks."""

    start: int
    doc_ids: np.ndarray
    has_id: np.ndarray
    lengths: np.ndarray
    values: np.ndarray

    def to_bytes(self) -> bytes:
        control, data = encode_values(self.values)
        index = (
            self.doc_ids.astype("<i8"),
            self.has_id.astype(bool),
            self.lengths.astype("<u4"),
        )
        body = b"".join(section.tobytes() for section in (*index, control, data))
        sizes = len(self.doc_ids), len(self.values), len(data)
        return _HEADER.pack(_MAGIC, self.start, *sizes, zlib.crc32(body)) + body


def read_blocks(content: memoryview) -> Iterator[Block]:
    """Yield the blocks in a file, raising ``ValueError`` on a truncated or corrupt block."""
    while len(content):
        if len(content) < _HEADER.size or bytes(content[:4]) != _MAGIC:
            raise ValueError("not the start of a token block")
        _, start, n_docs, n_values, n_bytes, checksum = _HEADER.unpack_from(content)
        section_ends = np.cumsum(
            [8 * n_docs, n_docs, 4 * n_docs, (n_values + 3) // 4, n_bytes]
        )
        body = content[_HEADER.size : _HEADER.size + section_ends[-1]]
        if len(body) < section_ends[-1] or zlib.crc32(body) != checksum:
            raise ValueError(f"the token block that starts at {start} is damaged")
        doc_ids, has_id, lengths, control, data = np.split(
            np.frombuffer(body, np.uint8), section_ends[:-1]
        )
        values = decode_values(control, data, n_values)
        yield Block(
            start,
            doc_ids.view("<i8").copy(),
            has_id.view(bool),
            lengths.view("<u4"),
            values,
        )
        content = content[_HEADER.size + section_ends[-1] :]


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as control bytes and data bytes, zero-padding the last group of four."""
    padded = np.pad(values.astype("<u4", copy=False), (0, -len(values) % 4))
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode_values(control: np.ndarray, data: np.ndarray, n_values: int) -> np.ndarray:
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    return decoded.view("<u4")[:n_values]
