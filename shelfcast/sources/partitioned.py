"""Write tables partitioned by week, or another low-cardinality column, without sorting."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 16

_lock = threading.Lock()

# One entry per active write, so the last concurrent write to finish restores its session's config.
_writing: list[SparkSession] = []


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers, one per partition, unless the session already sets a limit.

    By default, a task first sorts all its rows by partition, which spills on large inputs.
    """
    with _lock:
        owns_setting = (
            spark in _writing or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
            _writing.append(spark)
    try:
        yield
    finally:
        with _lock:
            if owns_setting:
                _writing.remove(spark)
                if spark not in _writing:
                    spark.conf.unset(_OPEN_FILES_SETTING)
