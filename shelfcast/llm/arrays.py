"""NumPy helpers for ragged arrays: many short runs stored contiguously in one flat array."""

from __future__ import annotations

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order.

    For large integers, sorting is faster than the hashing used by ``np.unique``.
    """
    sorted_values = np.sort(values)
    return sorted_values[mark_run_starts(sorted_values)]


def find_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the ascending ``sorted_array``, or -1 if not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]
