"""Tables updated incrementally from the history stream. Late rows are never dropped."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import DEMAND, PAIR, WEEK
from shelfcast.functions.demand import log_mean
from shelfcast.functions.keys import all_not_null
from shelfcast.plans.inputs import read_dimensions
from shelfcast.sources.schemas import HISTORY
from shelfcast.sources.scratch import materialize
from shelfcast.streaming.runtime import TriggerConfig, StreamRun


def stream_prepare_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Enrich incoming history rows and append them to ``prepared_history``, partitioned by week."""
    dimensions = read_dimensions(spark, data_dir)
    # Materialize the client dimension so that it is cleaned once, not in every micro-batch.
    dimensions = replace(dimensions, clients=materialize(dimensions.clients))
    run = StreamRun(spark, output_dir, "prepared_history", pace)
    return run.append(run.read(data_dir, HISTORY), dimensions.enrich_history, [WEEK])


def stream_weekly_product_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert demand and revenue aggregates per week and product into ``weekly_product_totals``."""
    run = StreamRun(spark, output_dir, "weekly_product_totals", pace)
    keys = [WEEK, "product_id"]
    totals_df = (
        run.read(data_dir, HISTORY)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(DEMAND).alias("demand_sum"),
            F.min(DEMAND).alias("demand_min"),
            F.max(DEMAND).alias("demand_max"),
            F.avg(DEMAND).alias("demand_mean"),
            F.sum("sales_pesos").alias("sales_pesos"),
        )
    )
    return run.upsert(totals_df, keys)


def stream_pair_log_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the baseline estimate for each product-client pair into ``pair_log_means``."""
    run = StreamRun(spark, output_dir, "pair_log_means", pace)
    means_df = (
        run.read(data_dir, HISTORY)
        .filter(all_not_null(PAIR))
        .groupBy(*PAIR)
        .agg(
            F.count("*").alias("n_rows"),
            F.max(WEEK).alias("last_week"),
            log_mean().alias("log_mean"),
        )
    )
    return run.upsert(means_df, PAIR)
