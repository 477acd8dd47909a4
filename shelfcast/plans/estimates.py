"""Single-pass approximate statistics for profiling history that is too large for exact queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import DEMAND, HIERARCHY, LOOKUP_KEYS, WEEK
from shelfcast.operators.sketches import (
    estimate_distinct_keys,
    estimate_heavy_hitters,
    estimate_reach,
)
from shelfcast.sources.schemas import HISTORY
from shelfcast.sources.tables import read_table


def approx_weekly_product_medians(
    spark: SparkSession, data_dir: str, *, accuracy: int = 1_000
) -> DataFrame:
    """Estimate weekly median revenue and demand per product (relative rank error: 1/accuracy)."""
    demand = F.col(DEMAND).cast("double")
    return (
        read_table(spark, data_dir, HISTORY)
        .groupBy(WEEK, "product_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("sales_pesos").alias("n_pesos"),
            F.percentile_approx("sales_pesos", 0.5, accuracy).alias(
                "sales_pesos_median"
            ),
            F.percentile_approx(demand, 0.5, accuracy).alias("demand_median"),
        )
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct client counts for each product."""
    reach = estimate_reach(
        read_table(spark, data_dir, HISTORY), "product_id", "client_id"
    )
    return reach.withColumnsRenamed(
        {"in_week": "week_clients", "to_date": "clients_to_date"}
    )


def approx_lookup_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each statistics lookup table to help size a feature job."""
    return estimate_distinct_keys(read_table(spark, data_dir, HISTORY), LOOKUP_KEYS)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters among products, clients, routes and depots by share of history rows."""
    return estimate_heavy_hitters(
        read_table(spark, data_dir, HISTORY), HIERARCHY, share
    )
