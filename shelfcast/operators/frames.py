"""DataFrame utilities for unions, column alignment and null handling."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, StructType

# Represents a missing value where null cannot be used. String columns store it as "-1".
SENTINEL = -1

_TASK_COUNT_UPPER_BOUND = 2**30

# A task can sort or group this many delivery rows in a few hundred megabytes of memory.
_ROWS_PER_TASK = 500_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a query plan literal, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    parsed = F.from_json(F.lit(records_json), ArrayType(struct_type))
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_literal_df(spark, [], schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_history_and_requests(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Union history and requests, identifying each row by ``side`` and ``row_id``."""
    sources = (("history", history, "line_no"), ("request", requests, "id"))
    return union_by_name(
        df.select(F.lit(side).alias("side"), F.col(id_col).alias("row_id"), "*").drop(
            id_col
        )
        for side, df, id_col in sources
    )


def add_up(rows: DataFrame, keys: Sequence[str], totals: Sequence[str]) -> DataFrame:
    """Sum the ``totals`` columns per key, preserving their names."""
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in totals))


def align_columns(
    left: DataFrame, right: DataFrame, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Drop columns that appear in only one of the DataFrames, except those in ``keep``."""
    drop_cols = set(left.columns).symmetric_difference(right.columns).difference(keep)
    return left.drop(*drop_cols), right.drop(*drop_cols)


def end_code_block(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without shuffling data or merging partitions.

    Spark compiles a chain of projections and broadcast joins into one method. The JVM does not
    JIT-compile methods over 8000 bytes, so they run interpreted at about a third of the speed.
    """
    return rows.coalesce(_TASK_COUNT_UPPER_BOUND)


def estimate_task_count(rows: DataFrame, *joined_dfs: DataFrame) -> int | None:
    """Estimate the task count for materialized ``rows``.

    Return ``None`` if Spark's minimum of one task per core is enough. Spark sizes tasks by
    compressed bytes, but a delivery row is many times larger in memory. Rows in ``joined_dfs``
    are counted too, because the same tasks process them.
    """
    n_tasks = math.ceil(sum(df.count() for df in (rows, *joined_dfs)) / _ROWS_PER_TASK)
    return (
        n_tasks if n_tasks > rows.sparkSession.sparkContext.defaultParallelism else None
    )


def fill_sentinel(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with the sentinel in the given numeric and string columns."""
    schema = rows.schema
    return rows.withColumns(
        {
            name: F.coalesce(name, _sentinel_literal(schema[name].dataType))
            for name in columns
        }
    )


def flag_sentinel(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a ``<column>_na`` indicator for each column: 1 if it equals the sentinel, else 0."""
    schema = rows.schema
    return rows.withColumns(
        {
            f"{name}_na": F.col(name)
            .eqNullSafe(_sentinel_literal(schema[name].dataType))
            .cast("int")
            for name in columns
        }
    )


def _sentinel_literal(dtype: DataType) -> Column:
    if not isinstance(dtype, (NumericType, StringType)):
        raise TypeError(
            f"a column of type {dtype.simpleString()} cannot hold the sentinel"
        )
    return F.lit(SENTINEL).cast(dtype.simpleString())
