"""Backtests that evaluate the simple forecasts on held-out weeks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import LOG_DEMAND, PAIR, WEEK
from shelfcast.functions.demand import rmse_from_mse, squared_error
from shelfcast.models.baseline import BaselineModel, grain_name
from shelfcast.operators.encoders import fit_mean_encoding, fit_week_median_encoding
from shelfcast.operators.evaluation import (
    ERROR_TOTALS,
    build_error_report,
    error_totals,
)
from shelfcast.operators.frames import add_up, union_by_name
from shelfcast.operators.joins import left_join
from shelfcast.operators.lags import (
    expanding_mean,
    overall_mean_before,
    compute_weekly_totals,
)
from shelfcast.operators.lookups import Lookup, aggregate_in_parts, apply_lookups
from shelfcast.operators.periods import (
    LAST_KNOWN_WEEK,
    split_train_test,
    with_all_periods,
)
from shelfcast.operators.ranking import top_per_key
from shelfcast.plans.inputs import read_labelled_history, read_products
from shelfcast.sources.schemas import DEPOTS
from shelfcast.sources.scratch import with_known_size
from shelfcast.sources.tables import read_table


def baseline_backtest(
    spark: SparkSession, data_dir: str, *, last_known_week: int = LAST_KNOWN_WEEK
) -> DataFrame:
    """Report the baseline's error on held-out weeks, by week and fallback level."""
    totals = _compute_baseline_errors(
        spark, data_dir, last_known_week, [WEEK, "level_no"]
    )
    return build_error_report(
        totals.select(WEEK, grain_name().alias("answered_by"), *ERROR_TOTALS)
    )


def error_by_segment(
    spark: SparkSession, data_dir: str, *, last_known_week: int = LAST_KNOWN_WEEK
) -> DataFrame:
    """Report the baseline's error and volume by state, by town and by brand."""
    totals = _compute_baseline_errors(
        spark, data_dir, last_known_week, ["depot_id", "product_id"]
    )
    totals = left_join(totals, read_table(spark, data_dir, DEPOTS), ["depot_id"])
    totals = left_join(totals, read_products(spark, data_dir), ["product_id"])
    segment_cols = ("segment_kind", "segment")
    by_segment = totals.unpivot(
        list(ERROR_TOTALS), ["state", "town", "brand"], *segment_cols
    )
    return build_error_report(add_up(by_segment, segment_cols, ERROR_TOTALS))


def worst_products_per_depot(
    spark: SparkSession,
    data_dir: str,
    *,
    last_known_week: int = LAST_KNOWN_WEEK,
    count: int = 10,
) -> DataFrame:
    """Return the top ``count`` products per depot by the baseline's total squared error."""
    totals = _compute_baseline_errors(
        spark, data_dir, last_known_week, ["depot_id", "product_id"]
    )
    # Round so that floating-point summation order does not break ties.
    totals = totals.withColumn("squared_error", F.round("squared_error", 6))
    worst = top_per_key(
        totals, ["depot_id"], [F.desc("squared_error"), "product_id"], count
    )
    return worst.select("depot_id", "place", "product_id", "n_rows", "squared_error")


def compare_simple_forecasts(
    spark: SparkSession, data_dir: str, *, last_known_week: int = LAST_KNOWN_WEEK
) -> DataFrame:
    """Evaluate five lookup-based forecasts on the same held-out weeks for baseline selection."""
    train_df, test_df = split_train_test(
        read_labelled_history(spark, data_dir), last_known_week
    )
    extra_lookups = [
        fit_week_median_encoding(train_df, LOG_DEMAND, PAIR, few_values=True),
        fit_mean_encoding(train_df, LOG_DEMAND, ["client_id"]),
    ]
    scored = BaselineModel.fit(train_df).with_levels(test_df, extra_lookups)
    fallbacks = {
        "global": ["level0_mean"],
        "product": ["level1_mean", "level0_mean"],
        "client": ["log_demand_mean", "level0_mean"],
        "pair": ["level2_mean", "level1_mean", "level0_mean"],
        "last_week": [
            "log_demand_median_week",
            "level2_mean",
            "level1_mean",
            "level0_mean",
        ],
    }
    rmsle_aggs = (
        rmse_from_mse(F.avg(squared_error(name))).alias(name) for name in fallbacks
    )
    return (
        scored.withColumns(
            {name: F.coalesce(*columns) for name, columns in fallbacks.items()}
        )
        .groupBy(WEEK)
        .agg(F.count("*").alias("n_rows"), *rmsle_aggs)
        .unpivot([WEEK, "n_rows"], list(fallbacks), "forecaster", "rmsle")
        .filter(F.col("rmsle").isNotNull())
        .select("forecaster", WEEK, "n_rows", "rmsle")
    )


def rolling_backtest(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = (1, 2)
) -> DataFrame:
    """Backtest the baseline for every past week and horizon, using one pass of weekly totals.

    This avoids refitting the model or joining individual deliveries. For each product-client pair
    and week, the sum of squared errors is ``n_rows * (variance + (prediction - mean) ** 2)``.
    """
    horizons = sorted(set(horizons))
    if not horizons or horizons[0] < 1:
        raise ValueError(f"expected horizons of at least one week, got {horizons!r}")
    history = read_labelled_history(spark, data_dir)
    n_rows = F.col("n_rows")
    pair_means = F.array(*(expanding_mean(PAIR, horizon) for horizon in horizons))
    parts = aggregate_in_parts(history, PAIR, _aggregate_by_pair_and_week)
    pair_stats = union_by_name(part.withColumn("pair", pair_means) for part in parts)
    predictions = apply_lookups(pair_stats, _build_weekly_fallbacks(history, horizons))
    per_horizon = F.arrays_zip(
        F.lit(horizons).alias("horizon"), "pair", "product", "global"
    )
    bias = F.coalesce("pair", "product", "global") - F.col("total") / n_rows

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, n_rows).otherwise(0))

    has_pair_mean = F.col("pair").isNotNull()
    has_product_mean = F.col("product").isNotNull()
    total_squared_error = F.sum(n_rows * (F.col("variance") + bias * bias))
    return (
        predictions.select(WEEK, "n_rows", "total", "variance", F.inline(per_horizon))
        .filter(F.col("global").isNotNull())
        .groupBy(WEEK, "horizon")
        .agg(
            count_rows_where(has_pair_mean).alias("n_pair"),
            count_rows_where(~has_pair_mean & has_product_mean).alias("n_product"),
            count_rows_where(~has_product_mean).alias("n_global"),
            rmse_from_mse(total_squared_error / F.sum(n_rows)).alias("rmsle"),
        )
    )


def _aggregate_by_pair_and_week(history: DataFrame) -> DataFrame:
    return history.groupBy(*PAIR, WEEK).agg(
        F.count("*").alias("n_rows"),
        F.sum(LOG_DEMAND).alias("total"),
        F.var_pop(LOG_DEMAND).alias("variance"),
    )


def _build_weekly_fallbacks(
    history: DataFrame, horizons: Sequence[int]
) -> list[Lookup]:
    """Build weekly lookups of the ``product`` and ``global`` expanding means for each horizon."""
    weekly = with_known_size(compute_weekly_totals(history, ["product_id"]))
    product_means = F.array(
        *(expanding_mean(["product_id"], horizon) for horizon in horizons)
    )
    global_df = with_all_periods(add_up(weekly, [WEEK], ["n_rows", "total"])).select(
        WEEK, F.array(*map(overall_mean_before, horizons)).alias("global")
    )
    product_df = weekly.select("product_id", WEEK, product_means.alias("product"))
    return [Lookup(["product_id", WEEK], product_df), Lookup([WEEK], global_df)]


def _compute_baseline_errors(
    spark: SparkSession, data_dir: str, last_known_week: int, keys: Sequence[str]
) -> DataFrame:
    train_df, test_df = split_train_test(
        read_labelled_history(spark, data_dir), last_known_week
    )
    scored = BaselineModel.fit(train_df).predict(test_df)
    return error_totals(scored, keys)
