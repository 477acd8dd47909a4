"""Shuffle large numbers of small fixed-width records as compressed blocks, not individual rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import mark_run_starts
from shelfcast.llm.tasks import Batches, Columns, map_batches

# Schema of the rows produced by :meth:`Exchange.route` and consumed by :meth:`Exchange.reduce`.
ROUTED_BLOCK_SCHEMA = "address int, block binary"

# Splitting a batch into more blocks than this would leave too few records per block.
_MAX_DIRECT_BUCKETS = 1024
_FORWARD_BATCH_BYTES = 32 << 20


def pack(records: np.ndarray) -> bytes:
    return zstandard.compress(records.tobytes(), 1)


def unpack(block: bytes, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(block), dtype)


def take(records: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``records[indices]``, copying raw bytes instead of individual fields."""
    return records.view(f"V{records.itemsize}").take(indices).view(records.dtype)


class Exchange:
    """Shuffles records of a single ``dtype`` into numbered buckets.

    With a high bucket count the shuffle has two stages, first to a bucket group and then to the
    target bucket, so that blocks stay large regardless of cluster size.
    """

    def __init__(self, dtype: np.dtype, n_buckets: int) -> None:
        self._dtype, self._n_buckets = dtype, n_buckets
        self._group = (
            1 if n_buckets <= _MAX_DIRECT_BUCKETS else math.ceil(math.sqrt(n_buckets))
        )
        self._parcel = np.dtype([("bucket", "<i4"), ("record", f"V{dtype.itemsize}")])

    def route(self, records: np.ndarray, keys: np.ndarray) -> Columns:
        """Pack records into blocks, routing each record to bucket ``key % n_buckets``."""
        buckets = keys % self._n_buckets
        if self._group == 1:
            return _pack_blocks(records, buckets)
        tagged_records = np.empty(len(records), self._parcel)
        tagged_records["bucket"], tagged_records["record"] = buckets, records.view(
            self._parcel["record"]
        )
        return _pack_blocks(tagged_records, buckets // self._group)

    def reduce(
        self,
        routed_df: DataFrame,
        reduce_fn: Callable[[int, np.ndarray], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Call ``reduce_fn`` with each bucket's id and all its records, one task per bucket."""

        def reduce_partition(batches: Batches) -> Iterator[Columns]:
            for bucket, data in _gather_by_address(batches, math.inf):
                yield from reduce_fn(bucket, np.frombuffer(data, self._dtype))

        routed_df = routed_df.select("address", "block")
        if self._group > 1:
            partition_id = F.col("address") * self._group + F.pmod(
                F.hash("block"), self._group
            )
            intermediate_df = routed_df.repartitionById(
                self._n_buckets + self._group, partition_id
            )
            routed_df = map_batches(intermediate_df, self._forward, ROUTED_BLOCK_SCHEMA)
        return map_batches(
            routed_df.repartitionById(self._n_buckets, "address"),
            reduce_partition,
            schema,
        )

    def _forward(self, batches: Batches) -> Iterator[Columns]:
        for _, data in _gather_by_address(batches, _FORWARD_BATCH_BYTES):
            tagged_records = np.frombuffer(data, self._parcel)
            yield _pack_blocks(tagged_records["record"], tagged_records["bucket"])


def _pack_blocks(records: np.ndarray, addresses: np.ndarray) -> Columns:
    """Group records by address and compress each group into one block."""
    sort_keys = addresses.astype(np.int64) << 32 | np.arange(len(records))
    sort_keys.sort()
    addresses, records = sort_keys >> 32, take(records, sort_keys & 0xFFFFFFFF)
    group_starts = np.flatnonzero(mark_run_starts(addresses))
    return addresses[group_starts], [
        pack(group) for group in np.split(records, group_starts)[1:]
    ]


def _gather_by_address(
    batches: Batches, max_bytes: float
) -> Iterator[tuple[int, bytearray]]:
    """Yield the decompressed records for each address in chunks of about ``max_bytes``."""
    rows = (
        (address, block.as_buffer())
        for batch in batches
        for address, block in zip(batch["address"].to_pylist(), batch["block"])
    )
    for address, blocks in groupby(rows, itemgetter(0)):
        buffer = bytearray()
        for _, block in blocks:
            if len(buffer) >= max_bytes:
                yield address, buffer
                buffer = bytearray()
            buffer += zstandard.decompress(block)
        yield address, buffer
