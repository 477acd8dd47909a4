"""Split texts into segments of consecutive byte windows that share an anchor.

A window's anchor (minimizer) is its shorter, fixed-length substring with the lowest hash. It
depends only on the window's content, so identical windows have the same anchor at the same offset
wherever they occur. Adjacent windows usually share an anchor, giving about one per twelve bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import lengths_to_offsets, distinct

# Small enough for the working arrays to fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class AnchoredSegments:
    """Each segment's text index and its start, anchor and end offsets into ``data``."""

    data: np.ndarray
    text_starts: np.ndarray
    text: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray
    anchor_hash: np.ndarray


def anchor_length(window_size: int) -> int:
    """Return the anchor length for a window size.

    Anchors must be long enough to be rare in unrelated texts, yet short enough for many windows to
    share one.
    """
    return max(1, window_size * 9 // 16)


def find_anchored_segments(
    texts: Sequence[bytes], window_size: int
) -> AnchoredSegments:
    """Assign every window to exactly one segment. Segments never cross text boundaries."""
    anchor_len = anchor_length(window_size)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    data = np.frombuffer(b"".join([*texts, bytes(2 * window_size + 8)]), np.uint8)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    change_points, anchors, prev_anchor = [], [], -1
    for batch_start in range(0, text_offsets[-1] + 1, _WINDOWS_PER_BATCH):
        n_candidates = (
            min(_WINDOWS_PER_BATCH, text_offsets[-1] + 1 - batch_start)
            + window_size
            - anchor_len
        )
        batch = uint64_view[
            batch_start : batch_start + n_candidates + anchor_len
        ].copy()
        hashes = _hash(
            [
                batch[offset : offset + n_candidates]
                for offset in _load_offsets(anchor_len)
            ],
            anchor_len,
        )
        window_anchors = batch_start + _sliding_argmin(
            hashes, window_size - anchor_len + 1
        )
        change_idx = np.flatnonzero(np.diff(window_anchors, prepend=prev_anchor) != 0)
        change_points.append(batch_start + change_idx)
        anchors.append(window_anchors[change_idx])
        prev_anchor = window_anchors[-1]
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    window_start_limits = np.maximum(
        text_offsets[1:] - window_size + 1, text_offsets[:-1]
    )
    boundaries = distinct(
        np.concatenate((change_points, text_offsets, window_start_limits))
    )
    text_idx = np.searchsorted(text_offsets, boundaries[:-1], "right") - 1
    valid_idx = np.flatnonzero(boundaries[:-1] < window_start_limits[text_idx])
    starts = boundaries[valid_idx]
    ends = boundaries[valid_idx + 1] + window_size - 1
    segment_anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
    # Rehash, because anchor selection biases the upper 32 bits of the hash towards low values.
    hashes = _hash(
        [
            _hash(
                [uint64_view[segment_anchors + i] for i in _load_offsets(anchor_len)],
                anchor_len,
            )
        ],
        8,
    )
    return AnchoredSegments(
        data,
        text_offsets[:-1],
        text_idx[valid_idx],
        starts,
        segment_anchors,
        ends,
        hashes,
    )


def _load_offsets(length: int) -> list[int]:
    """Return the offsets of the 8-byte reads needed to cover ``length`` bytes."""
    return [*range(0, length - 8, 8), max(length - 8, 0)]


def _hash(chunks: Sequence[np.ndarray], length: int) -> np.ndarray:
    hashes = np.zeros(len(chunks[0]), np.uint64)
    for chunk in chunks:
        hashes ^= chunk if length >= 8 else chunk & np.uint64((1 << 8 * length) - 1)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return each sliding window's argmin by the upper 32 bits, breaking ties by lowest index."""
    keys = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & _LOW_32_MASK).view(np.int64)
