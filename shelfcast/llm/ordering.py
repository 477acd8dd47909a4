"""Compute global row numbers and running totals without shuffling to a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.scratch import materialize_to_scratch
from shelfcast.llm.tasks import Batches, Columns, map_batches
from shelfcast.operators.frames import create_literal_df


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], size: Column
) -> DataFrame:
    """Add ``rows_before`` and ``size_before``: the count and total ``size`` of all preceding rows.

    Rows are range-partitioned and sorted. Each task computes running totals within its partition,
    which are then offset by the totals of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = sorted_df.select("*", F.spark_partition_id().alias("part"))

    def add_local_totals(batches: Batches) -> Iterator[Columns]:
        n_rows = total_size = 0
        for batch in batches:
            offsets = total_size + lengths_to_offsets(batch["row_size"].to_numpy())
            yield [*batch.columns, n_rows + np.arange(len(batch)), offsets[:-1]]
            n_rows = n_rows + len(batch)
            total_size = offsets[-1]

    with_size = sorted_df.withColumn("row_size", size.cast("long"))
    schema = (
        StructType(list(with_size.schema))
        .add("rows_before", "long")
        .add("size_before", "long")
    )
    local_totals_df = materialize_to_scratch(
        map_batches(with_size, add_local_totals, schema)
    )
    global_totals_df = add_partition_offsets(
        local_totals_df, rows_before=F.lit(1), size_before=F.col("row_size")
    )
    return global_totals_df.select(*df.columns, "rows_before", "size_before")


def add_partition_offsets(df: DataFrame, **increments: Column) -> DataFrame:
    """Convert running totals within each partition (``part``) to global running totals.

    Each keyword argument maps a running-total column to its per-row increment. Only one row per
    partition is collected to the driver and broadcast.
    """
    partition_totals = sorted(
        df.groupBy("part").agg(*map(F.sum, increments.values())).collect()
    )
    offset_rows, running_totals = [], [0] * len(increments)
    for partition_id, *subtotals in partition_totals:
        offset_rows.append((partition_id, running_totals))
        running_totals = [
            total + subtotal for total, subtotal in zip(running_totals, subtotals)
        ]
    offsets_df = create_literal_df(
        df.sparkSession, offset_rows, "part int, earlier array<bigint>"
    )
    adjusted_cols = {
        name: F.col(name) + F.col("earlier")[i] for i, name in enumerate(increments)
    }
    return (
        df.join(F.broadcast(offsets_df), "part")
        .withColumns(adjusted_cols)
        .drop("earlier")
    )
