"""Near-duplicate detection with SimHash, using a grid over segment popcounts to find candidates.

Each fingerprint is split into segments, whose popcounts form the coordinates of a point. Flipping a
bit moves that point by one step, so the Manhattan distance between two points never exceeds the
Hamming distance between their fingerprints. Two points within distance ``d`` share a grid cell at
most ``ceil(d / 2)`` steps from each, so only fingerprints that share a cell are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.llm.components import connected_components, union_sets
from shelfcast.llm.expressions import pack_row_struct, text_bytes, unpack_row_struct
from shelfcast.llm.scratch import materialize_to_scratch
from shelfcast.llm.tasks import Batches, Columns, annotate, as_list, map_batches
from shelfcast.operators.frames import union_by_name
from shelfcast.operators.lookups import Lookup
from shelfcast.operators.ranking import first_per_key

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 60_000

# Bits per segment, from the coarsest grid to the finest.
_SEGMENT_WIDTHS = (4, 2, 1)


def group_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_limit: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``root`` and ``component_id`` per row.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``root`` is the representative
    fingerprint of a connected component, and ``component_id`` is its smallest ``doc_id`` (null only
    if all its ids are null). Texts without words, including null, get fingerprint 0 and are linked
    like any other. Duplicate rows are preserved.

    Fingerprints are deduplicated before grid assignment. A cell with more than ``cell_limit``
    distinct fingerprints falls back to a finer grid, which affects performance but not the result.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive, and max_distance not negative"
        )
    hashed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    fingerprinted = materialize_to_scratch(
        annotate(
            hashed,
            [text_bytes()],
            fingerprint_fn,
            "fingerprint bigint",
            keep=["doc_id", "text_hash"],
        )
    )
    vertices = materialize_to_scratch(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = link_fingerprints(vertices.select("fingerprint"), max_distance, cell_limit)
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = vertices.join(roots, "fingerprint", "left")
    with_roots = materialize_to_scratch(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_ids = materialize_to_scratch(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    labelled = materialize_to_scratch(
        Lookup(["root"], component_ids).apply(with_roots.drop("first_id"))
    )
    return Lookup(["fingerprint"], labelled).apply(fingerprinted)


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by :func:`group_near_duplicates`.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by text hash.
    """
    groups = group_near_duplicates(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    canonical = first_per_key(
        groups, ["root"], [F.asc_nulls_last("doc_id"), "text_hash"]
    )
    canonical_keys = materialize_to_scratch(
        canonical.select(F.concat_ws(" ", "doc_id", "text_hash").alias("identity"))
    )
    rows = pack_row_struct(
        documents, identity=F.concat_ws(" ", "doc_id", F.xxhash64("text"))
    )
    # Duplicate rows are dropped map-side before the shuffle, which the join then reuses.
    deduplicated = first_per_key(rows, ["identity"], ["identity"])
    return unpack_row_struct(deduplicated.join(canonical_keys, "identity", "left_semi"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_limit: int
) -> DataFrame:
    """Return edges ``(a, b)`` giving distinct fingerprints the same components as all close pairs.

    Fingerprints in a skewed cell are retried on the next finer grid, where close pairs again share
    a cell. The finest grid uses individual bits, so its cells are small by construction.
    """
    edges = []
    for width in _SEGMENT_WIDTHS:
        neighbours = _neighbouring_cells(
            _segment_popcounts(F.col("fingerprint"), width),
            width,
            (max_distance + 1) // 2,
        )
        cells = fingerprints.select(F.explode(neighbours).alias("cell"), "fingerprint")
        skewed = (
            None
            if width == _SEGMENT_WIDTHS[-1]
            else _find_skewed_cells(cells, cell_limit)
        )
        non_skewed = cells if skewed is None else skewed.not_matching(cells)
        link_fn = partial(_link_within_cells, width, max_distance)
        partitioned = non_skewed.repartition("cell").sortWithinPartitions("cell")
        edges.append(map_batches(partitioned, link_fn, "a bigint, b bigint"))
        if skewed is None:
            break
        fingerprints = materialize_to_scratch(
            skewed.matching(cells).select("fingerprint").distinct()
        )
    return union_by_name(edges)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(as_list(texts)):
        words = text.lower().split()
        width = min(shingle_words, len(words))
        n_shingles = len(words) - width + 1 if words else 0
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
            shifted = (
                words[start + i : start + i + _SHINGLES_PER_BATCH] for i in range(width)
            )
            shingles = map(b" ".join, zip(*shifted))
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
        majority_bits[row] = 2 * bit_counts > n_shingles
    return [np.packbits(majority_bits, bitorder="little").view("<i8")]


def _repeat_per_segment(value: int, width: int) -> int:
    """Return a signed 64-bit integer with ``value`` repeated in each segment."""
    pattern = sum(value << shift for shift in range(0, 64, width))
    return pattern - (pattern >> 63 << 64)


def _segment_popcounts(fingerprint: Column, width: int) -> Column:
    """Map a fingerprint to its grid point by replacing each segment with its popcount."""
    if width == 1:
        return fingerprint
    low_bit_mask = F.lit(_repeat_per_segment(1, width))
    planes = [
        F.shiftrightunsigned(fingerprint, i).bitwiseAND(low_bit_mask)
        for i in range(width)
    ]
    if width == 2:
        # Add bitwise: the top segment carries into the sign bit, so arithmetic could overflow.
        low, high = planes
        return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    return sum(planes[1:], planes[0])


def _neighbouring_cells(point: Column, width: int, radius: int) -> Column:
    """Return the grid cells within Manhattan distance ``radius`` of ``point``."""

    def expand_cell(cell: Column) -> Column:
        neighbours = [cell]
        for shift in range(0, 64, width):
            count = F.shiftrightunsigned(cell, shift).bitwiseAND((1 << width) - 1)
            for new_count in (
                F.greatest(count - 1, F.lit(0)),
                F.least(count + 1, F.lit(width)),
            ):
                neighbours.append(
                    cell.bitwiseXOR(F.shiftleft(count.bitwiseXOR(new_count), shift))
                )
        return F.array(*neighbours)

    cells = F.array(point)
    for _ in range(radius):
        cells = F.array_distinct(F.flatten(F.transform(cells, expand_cell)))
    return cells


def _find_skewed_cells(cells: DataFrame, cell_limit: int) -> Lookup | None:
    skewed = materialize_to_scratch(
        cells.groupBy("cell").count().filter(F.col("count") > cell_limit).select("cell")
    )
    return None if skewed.isEmpty() else Lookup(["cell"], skewed)


def _link_within_cells(
    width: int, max_distance: int, batches: Batches
) -> Iterator[Columns]:
    """Yield edges from rows sorted by cell, buffering each batch's last cell until complete."""
    cells = fingerprints = np.empty(0, np.int64)
    for batch in filter(len, batches):
        cells = np.concatenate((cells, batch["cell"].to_numpy()))
        fingerprints = np.concatenate((fingerprints, batch["fingerprint"].to_numpy()))
        n_complete = np.searchsorted(cells, cells[-1])
        yield _spanning_edges(
            cells[:n_complete], fingerprints[:n_complete], width, max_distance
        )
        cells = cells[n_complete:]
        fingerprints = fingerprints[n_complete:]
    yield _spanning_edges(cells, fingerprints, width, max_distance)


def _spanning_edges(
    cells: np.ndarray, signed_fingerprints: np.ndarray, width: int, max_distance: int
) -> Columns:
    """Compare fingerprints within each cell and return at most one edge per row, to its root."""
    fingerprints = signed_fingerprints.view(np.uint64)
    segments = fingerprints[:, None] >> np.arange(0, 64, width, dtype=np.uint64)
    points = np.bitwise_count(segments & np.uint64((1 << width) - 1)).astype(np.int8)
    n_following = np.searchsorted(cells, cells, "right") - np.arange(len(cells)) - 1
    parent = np.arange(len(cells))
    left = np.flatnonzero(n_following)
    lag = 1
    while len(left):
        candidates = left[
            np.abs(points[left] - points[left + lag]).sum(axis=1) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + lag])
            <= max_distance
        ]
        union_sets(parent, matches, matches + lag)
        left, lag = left[n_following[left] > lag], lag + 1
    non_roots = np.flatnonzero(parent != np.arange(len(cells)))
    return signed_fingerprints[non_roots], signed_fingerprints[parent[non_roots]]
