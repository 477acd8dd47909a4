"""Tokenize a batch of UTF-8 texts into words without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import lengths_to_offsets

_SPACE = ord(" ")

# Tables for ``bytes.translate`` that map word delimiters to a space.
# Split on ASCII whitespace only.
WHITESPACE_SPLIT_TABLE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
# Split on any non-alphanumeric ASCII character, and lowercase A-Z.
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """A tokenized batch. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray
    _edges: np.ndarray
    _text_starts: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], split_table: bytes) -> Words:
        joined = b" ".join(texts).translate(split_table)
        is_word_byte = np.frombuffer(joined, np.uint8) != _SPACE
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        values = binary_array(
            joined.translate(None, b" "), lengths_to_offsets(edges[1::2] - edges[::2])
        )
        return cls(values, np.searchsorted(edges[::2], text_starts), edges, text_starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def byte_spans(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word spans to start and end byte offsets within their source texts."""
        text_offsets = self._text_starts[self.text_of(start)]
        return (
            self._edges[2 * start] - text_offsets,
            self._edges[2 * end - 1] - text_offsets,
        )


def binary_array(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from ``data`` split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
