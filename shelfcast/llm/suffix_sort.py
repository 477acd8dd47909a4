"""Distributed sample sort of suffixes.

A suffix record starts with a ``key`` (its leading bytes) and its source ``doc``, both big-endian
so that records compare as raw bytes. Sampled splitters range-partition the records into buckets,
and each bucket is sorted by multikey quicksort on eight-byte tokens.

Each splitter is an actual suffix, the last in its bucket. It is replicated to the next bucket, so
comparing across the boundary needs no extra shuffle. Splitters include the document id, so a
passage shared by many documents is spread over many buckets, which avoids skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfcast.llm.arrays import lengths_to_offsets, concat_ranges
from shelfcast.llm.blocks import ROUTED_BLOCK_SCHEMA, Exchange, take, unpack
from shelfcast.llm.ordering import add_running_totals
from shelfcast.llm.scratch import ScratchTable, choose_partition_count
from shelfcast.llm.tasks import (
    Batches,
    Columns,
    as_list,
    map_batches,
    split_batches_by_bytes,
)

_SAMPLES_PER_BUCKET = 64

# Caps the collected and broadcast splitters at about 100 MB. Past this limit, buckets get larger.
_MAX_BUCKETS = 1 << 20
_ROUTING_BATCH_SIZE = 2 << 20


@dataclass(frozen=True)
class SortedBucket:
    """Suffixes sorted by key, preceded by the last suffix of the previous bucket, if any.

    ``heads`` marks the first suffix of each key. ``is_own`` is false only for the replicated one.
    """

    suffixes: np.ndarray
    heads: np.ndarray
    is_own: np.ndarray

    def has_earlier_copy(self) -> np.ndarray:
        """Return a mask of the suffixes whose key also occurs in a document with a smaller id."""
        doc_ids = self.suffixes["doc"].astype(np.uint64)
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(self.heads))
        return doc_ids > min_doc_ids[np.cumsum(self.heads) - 1]


def suffix_dtype(key_bytes: int) -> np.dtype:
    """Build the suffix dtype: token-aligned key, sortable document id, row hash and position."""
    key = ("key", np.uint8, (key_bytes + -key_bytes % 8,))
    return np.dtype([key, ("doc", ">u8"), ("owner", "<i8"), ("position", "<u4")])


def sort_suffixes(
    blocks: DataFrame,
    dtype: np.dtype,
    visit: Callable[[SortedBucket], Iterable[Columns]],
    schema: str,
    bucket_suffixes: int,
) -> DataFrame:
    """Sort a materialized table of ``n_suffixes`` and packed ``block``; ``visit`` each bucket."""
    spark = blocks.sparkSession
    total = blocks.agg(F.sum("n_suffixes")).first()[0] or 0
    n_buckets = choose_partition_count(
        spark, total, max(bucket_suffixes // 8, 1), bucket_suffixes
    )
    splitters = _choose_splitters(blocks, dtype, total, min(n_buckets, _MAX_BUCKETS))
    broadcast_splitters = spark.sparkContext.broadcast(splitters.tobytes())
    exchange = Exchange(dtype, len(splitters) + 1)

    def route_to_buckets(batches: Batches) -> Iterator[Columns]:
        upper_bounds = _binary_sort_keys(
            np.frombuffer(broadcast_splitters.value, dtype)
        )
        for batch in split_batches_by_bytes(batches, _ROUTING_BATCH_SIZE):
            suffixes = _concat_preserving_dtype(
                [unpack(block, dtype) for block in as_list(batch["block"])]
            )
            yield exchange.route(
                suffixes, np.searchsorted(upper_bounds, _binary_sort_keys(suffixes))
            )

    def sort_bucket(bucket: int, records: np.ndarray) -> Iterable[Columns]:
        prev_splitter = np.frombuffer(broadcast_splitters.value, dtype)[:bucket][-1:]
        suffixes = _concat_preserving_dtype([prev_splitter, records])
        order, is_run_start = multikey_quicksort(
            suffixes["key"].view(">u8").astype(np.uint64)
        )
        return visit(
            SortedBucket(
                take(suffixes, order), is_run_start, order >= len(prev_splitter)
            )
        )

    routed = map_batches(blocks.select("block"), route_to_buckets, ROUTED_BLOCK_SCHEMA)
    return exchange.reduce(routed, sort_bucket, schema)


def multikey_quicksort(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic row order of ``tokens`` and a mask marking the first of equal rows.

    Each range is partitioned three ways around a pivot token: smaller and larger rows recurse at
    the same depth, equal rows at the next. Each step is vectorized across all unsorted ranges.
    """
    n, width = tokens.shape
    flat = tokens.ravel()
    rng = np.random.default_rng(0)
    order = np.empty(n, np.int64)
    is_run_start = np.zeros(n, bool)
    # For each unsorted row, the index in ``flat`` of its current comparison token.
    cursors = np.arange(n) * width
    start, size, depth = np.array([0]), np.array([n]), np.array([0])
    while len(cursors):
        current, offsets = flat.take(cursors), lengths_to_offsets(size)[:-1]
        a, b, c = (current[offsets + rng.integers(size)] for _ in range(3))
        median = np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c))
        pivot = np.repeat(median, size)
        smaller, larger = current < pivot, current > pivot
        n_smaller = np.add.reduceat(smaller, offsets, dtype=np.int64)
        n_larger = np.add.reduceat(larger, offsets, dtype=np.int64)

        equal = cursors.compress(~(smaller | larger)) + 1
        cursors = np.concatenate(
            (cursors.compress(smaller), equal, cursors.compress(larger))
        )
        start = np.concatenate((start, start + n_smaller, start + size - n_larger))
        size = np.concatenate((n_smaller, size - n_smaller - n_larger, n_larger))
        depth = np.concatenate((depth, depth + 1, depth))

        is_active = (size > 1) & (depth < width)
        done = np.flatnonzero(~is_active & (size > 0))
        active_rows = np.repeat(is_active, size)
        done_offsets = cursors.compress(~active_rows) - np.repeat(
            depth[done], size[done]
        )
        order[concat_ranges(start[done], size[done])] = done_offsets // width
        is_run_start[start[done]] = True
        cursors, start, size, depth = (
            cursors[active_rows],
            start[is_active],
            size[is_active],
            depth[is_active],
        )
    return order, is_run_start


def _choose_splitters(
    blocks: DataFrame, dtype: np.dtype, total: int, n_buckets: int
) -> np.ndarray:
    """Pick evenly spaced splitters from a sample sorted in Spark, collecting only the splitters."""
    if n_buckets == 1:
        return np.empty(0, dtype)
    stride = min(_SAMPLES_PER_BUCKET, total // n_buckets)
    fraction = n_buckets * stride / total

    def sample_suffixes(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for block in as_list(batch["block"]):
                suffixes = unpack(block, dtype)
                rng = np.random.default_rng(xxh3_64_intdigest(block))
                sampled = np.flatnonzero(rng.random(len(suffixes)) < fraction)
                yield [[suffixes[i : i + 1].tobytes() for i in sampled]]

    with ScratchTable(
        map_batches(blocks.select("block"), sample_suffixes, "suffix binary")
    ) as sample:
        numbered = add_running_totals(sample, ["suffix"], F.lit(1))
    splitters = (
        numbered.filter((F.col("rows_before") + 1) % stride == 0)
        .select("suffix")
        .collect()
    )
    return np.frombuffer(b"".join(sorted(row.suffix for row in splitters)), dtype)


def _binary_sort_keys(suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's key and document id as a single byte string."""
    width = suffixes.dtype.fields["owner"][1]
    prefixes = suffixes.view(np.uint8).reshape(-1, suffixes.itemsize)[:, :width]
    return np.ascontiguousarray(prefixes).view(f"S{width}").ravel()


def _concat_preserving_dtype(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate arrays, keeping big-endian fields that ``np.concatenate`` would make native."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)
