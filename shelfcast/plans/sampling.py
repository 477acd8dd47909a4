"""Samples and slices of the input data for experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import DEMAND
from shelfcast.operators.frames import align_columns, union_history_and_requests
from shelfcast.operators.positions import sample_exact, sample_keys, slice_rows
from shelfcast.sources.schemas import HISTORY, REQUESTS
from shelfcast.sources.tables import read_table


def sample_history(
    spark: SparkSession, data_dir: str, *, percent: float = 10.0, seed: int = 1234
) -> DataFrame:
    """Sample an exact percentage of history rows, deterministically for a given seed."""
    return sample_exact(read_table(spark, data_dir, HISTORY), "line_no", percent, seed)


def slice_history(
    spark: SparkSession,
    data_dir: str,
    *,
    skip: int | Sequence[int] = 0,
    take: int | None = None,
) -> DataFrame:
    """Read a slice of history in file order.

    ``skip`` is a number of leading rows or a list of 1-based row positions. Without ``skip`` and
    ``take``, the full history is read.
    """
    return slice_rows(read_table(spark, data_dir, HISTORY), "line_no", skip, take)


def sample_client_panel(
    spark: SparkSession, data_dir: str, *, percent: float = 10.0, seed: int = 1234
) -> DataFrame:
    """Sample clients with all their history and requests, preserving per-client statistics."""
    history = read_table(spark, data_dir, HISTORY)
    requests = read_table(spark, data_dir, REQUESTS)
    combined_df = union_history_and_requests(
        *align_columns(history, requests, keep=["line_no", "id", DEMAND])
    )
    return sample_keys(combined_df, "client_id", percent, seed)
