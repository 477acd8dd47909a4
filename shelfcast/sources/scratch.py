"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.filesystem import Location, TempFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the system temp directory."""
    configured = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application ends."""
    return _create_temp_folder(spark).path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create an empty folder for large temporary tables and delete it after the ``with`` block."""
    folder = _create_temp_folder(spark)
    try:
        yield folder.path
    finally:
        folder.remove()


class ScratchTable:
    """A DataFrame materialized as Parquet. A ``with`` block yields it and deletes it on exit.

    Unlike a checkpoint, a Parquet table gives the optimizer accurate size statistics and supports
    column pruning.
    """

    def __init__(self, rows: DataFrame, **options: object) -> None:
        self._folder = _create_temp_folder(rows.sparkSession)
        path = posixpath.join(self._folder.path, "rows")
        rows.write.options(**options).parquet(path)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        self._folder.remove()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate lineage, using a scratch table kept for the session."""
    return ScratchTable(rows).rows


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark estimates a table to be below ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = get_broadcast_threshold(rows.sparkSession)
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def with_known_size(rows: DataFrame) -> DataFrame:
    """Materialize an aggregate for accurate size statistics, unless it is already broadcastable.

    Spark estimates an aggregate's size from its input, which is often far too high. A join would
    then shuffle the other side, however large, before detecting that a broadcast was possible.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def _create_temp_folder(spark: SparkSession) -> TempFolder:
    folder = Location(spark, get_scratch_root(spark)).new_folder("shelfcast-")
    folder.remove_when_application_ends()
    return folder
