"""An FM-index over the words of one shard. All methods are vectorized over arrays of queries."""

from __future__ import annotations

import numpy as np

from shelfcast.llm.arrays import lengths_to_offsets, concat_ranges
from shelfcast.llm.suffix_array import suffix_array

# Sentinel that terminates the indexed sequence and left-pads short patterns.
NO_SYMBOL = 0

_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_LOWER_BIT_MASKS = _BIT_MASKS - np.uint64(1)


class BitVector:
    """A packed bit vector with a cumulative popcount for each 64-bit word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & _BIT_MASKS[positions & 63] != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        lower_bits = self._words[word_idx] & _LOWER_BIT_MASKS[positions & 63]
        return self._ones_before[word_idx] + np.bitwise_count(lower_bits)


class WaveletTree:
    """Supports symbol rank queries, using one bit-vector rank per bit of the symbol.

    Uses the wavelet matrix layout, which needs no node pointers: the nodes of each level share
    one bit vector, with all left children stored before all right children.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels: list[tuple[int, BitVector, int]] = []
        for level in reversed(range((alphabet_size - 1).bit_length())):
            is_right = symbols & (1 << level) != 0
            left = np.compress(~is_right, symbols)
            right = np.compress(is_right, symbols)
            self._levels.append((1 << level, BitVector(is_right), len(left)))
            symbols = np.concatenate((left, right))
        self._leaves = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaves[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, vector, n_left in self._levels:
            is_right = vector[positions]
            ones = vector.rank(positions)
            symbols += bit * is_right
            positions = np.where(is_right, n_left + ones, positions - ones)
        return symbols, positions - self._leaves[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, vector, n_left in self._levels:
            ones = vector.rank(positions)
            positions = np.where(symbols & bit, n_left + ones, positions - ones)
        return positions


class FMIndex:
    """Finds patterns in a sequence of symbols ranging from 1 to ``alphabet_size - 1``.

    Stores the Burrows-Wheeler transform in a wavelet tree, along with a sampled suffix array
    containing only the positions that are multiples of ``sample_every``.
    """

    def __init__(
        self, symbols: np.ndarray, alphabet_size: int, sample_every: int = 16
    ) -> None:
        text = np.append(symbols, NO_SYMBOL).astype(np.min_scalar_type(alphabet_size))
        suffixes, _ = suffix_array(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffixes - 1], alphabet_size)
        self._first_row = lengths_to_offsets(np.bincount(text, minlength=alphabet_size))
        is_sampled = suffixes % sample_every == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index in ``patterns`` and the start position of every match."""
        low, high = self._search_backwards(patterns)
        return np.repeat(np.arange(len(patterns)), high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _search_backwards(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array interval of the suffixes that start with each pattern."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self._size)
        active = np.arange(len(patterns))
        for column in patterns.T[::-1]:
            active = active[
                (column[active] != NO_SYMBOL) & (low[active] < high[active])
            ]
            symbols = column[active]
            for bound in (low, high):
                bound[active] = self._first_row[symbols] + self._preceding.rank(
                    symbols, bound[active]
                )
        return low, high

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by applying LF-mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
