"""Intermediate tables for corpus jobs, which can be as large as the corpus itself.

They are written to the shared directory set by ``spark.checkpoint.dir``, so only the running step
has to be recomputed when an executor is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row can be several megabytes, so Parquet must check its buffer size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


class ScratchTable(scratch.ScratchTable):
    """A scratch table that uses stronger compression and cleans up its shuffle files."""

    def __init__(self, rows: DataFrame) -> None:
        with _shuffle_cleanup_enabled(rows.sparkSession):
            super().__init__(rows, **_LARGE_ROW_WRITE_OPTIONS)


def materialize_to_scratch(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table that persists until the application ends."""
    return ScratchTable(rows).rows


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(
    spark: SparkSession, total_size: int, min_size: int, max_size: int
) -> int:
    """Return the shuffle partition count, adjusted if partitions would be too small or large."""
    preferred_count = min(shuffle_partitions(spark), math.ceil(total_size / min_size))
    return max(1, preferred_count, math.ceil(total_size / max_size))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends, rather than on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
