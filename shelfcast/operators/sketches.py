"""Approximate aggregations using mergeable sketches, in one pass with fixed memory per group."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfcast.columns import WEEK
from shelfcast.functions.keys import all_not_null
from shelfcast.operators.periods import earlier_periods_window

# A HyperLogLog sketch with 2**k registers has a standard error of 1.04 / sqrt(2**k).
_TABLE_PRECISION = 15
_GROUP_PRECISION = 12

# Number of intermediate groups in the two-stage merge of table-level sketches.
_MERGE_GROUPS = 256


def estimate_distinct_keys(
    df: DataFrame, lookups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the key cardinality of each ``lookup``.

    ``n_rows`` counts the rows with no null key, and ``n_entries`` estimates their distinct keys.
    """
    partial_aggs, estimates = [], []
    for name, keys in lookups.items():
        keys_not_null = all_not_null(keys)
        sketch = F.hll_sketch_agg(
            F.when(keys_not_null, F.xxhash64(*keys)), _TABLE_PRECISION
        )
        partial_aggs += [
            F.count_if(keys_not_null).alias(f"{name}_rows"),
            sketch.alias(f"{name}_sketch"),
        ]
        estimates.append(
            F.struct(
                F.lit(name).alias("lookup"),
                F.coalesce(F.sum(f"{name}_rows"), F.lit(0)).alias("n_rows"),
                _estimate_cardinality(F.hll_union_agg(f"{name}_sketch")).alias(
                    "n_entries"
                ),
            )
        )
    merged = (
        _group_for_partial_merge(df)
        .agg(*partial_aggs)
        .agg(F.array(*estimates).alias("estimates"))
    )
    return merged.select(F.inline("estimates"))


def estimate_reach(df: DataFrame, key: str, member_col: str) -> DataFrame:
    """Estimate the distinct count of ``member_col`` per key and week.

    Returns ``n_rows`` with the weekly (``in_week``) and cumulative (``to_date``) estimates.
    """
    weekly = df.groupBy(key, WEEK).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(member_col, _GROUP_PRECISION).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        earlier_periods_window([key], gap=0)
    )
    return weekly.withColumn("sketch_to_date", cumulative_sketch).select(
        key,
        WEEK,
        "n_rows",
        _estimate_cardinality(F.col("sketch")).alias("in_week"),
        _estimate_cardinality(F.col("sketch_to_date")).alias("to_date"),
    )


def estimate_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float, *, with_share: bool = False
) -> DataFrame:
    """Return the heavy hitters of each column as ``key_name``, ``key_id`` and ``est_rows``.

    Includes every value that occurs in at least ``share`` of the rows, and none that occurs in
    less than half that share. The frequent-items sketch is sized to bound its error at an eighth
    of ``share``. ``with_share`` adds ``est_share``, each value's estimated fraction of the rows.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    max_items_tracked = F.lit(math.ceil(24 / share))
    top_k = F.lit(math.ceil(2 / share))
    sketches = _group_for_partial_merge(df).agg(
        F.count("*").alias("n_rows"),
        *(
            F.call_function(
                "approx_top_k_accumulate", F.col(name), max_items_tracked
            ).alias(name)
            for name in columns
        ),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    heavy_hitters = (
        sketches.unpivot("n_rows", list(columns), "key_name", "sketch")
        .groupBy("key_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias(
                "leaders"
            ),
        )
        .select("key_name", "n_rows", F.inline("leaders").alias("key_id", "est_rows"))
        .filter(
            F.col("key_id").isNotNull()
            & (F.col("est_rows") >= 0.75 * share * F.col("n_rows"))
        )
    )
    if with_share:
        heavy_hitters = heavy_hitters.withColumn(
            "est_share", F.col("est_rows") / F.col("n_rows")
        )
    return heavy_hitters.drop("n_rows")


def _group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Group rows into buckets by partition ID, so no single task has to merge every sketch."""
    return df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "merge_group"
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on insertion order. A self-union forces the
    # register-based estimator, which is unaffected by row order and duplicates.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
