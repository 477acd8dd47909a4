"""Suffix array construction within a single task, using prefix doubling."""

from __future__ import annotations

import numpy as np

from shelfcast.llm.arrays import mark_run_starts


def suffix_array(
    symbols: np.ndarray, depth: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix start positions in sorted order, and the suffix rank at each position.

    If ``depth`` is set, only that many leading symbols are compared, and two suffixes share a rank
    if and only if those match. Symbols are non-negative integers, and end of input sorts first.
    """
    n = len(symbols)
    depth = n if depth is None else depth
    position_bits = (n + 1).bit_length()
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = max(1, min(depth, (63 - position_bits) // symbol_bits))
    padded = np.concatenate(
        (symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64))
    )
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + n]

    order = np.arange(n)
    tied = np.arange(n)
    rank = np.zeros(n + 1, np.int64)
    while True:
        keys, starts = _sort_by_key(keys, order[tied], position_bits)
        is_run_start = mark_run_starts(keys)
        order[tied] = starts
        rank[starts] = np.maximum.accumulate((tied + 1) * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        if prefix_length >= depth or not len(tied):
            return order, rank[:n]
        step = min(prefix_length, depth - prefix_length)
        starts = order[tied]
        keys = rank[starts] << position_bits | rank[np.minimum(starts + step, n)]
        prefix_length += step


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs by key, packed into int64 when they fit (several times faster than argsort)."""
    if int(keys.max(initial=0)).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)
