"""Jobs that compute historical statistics, standalone or as features on history and request rows.

Any job that takes keys also accepts product, depot and client attributes, such as ``brand``,
``state`` or ``client_name``. Only the dimension tables for the requested attributes are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import DEMAND, HIERARCHY, KEYS, LOG_DEMAND, PAIR, WEEK
from shelfcast.functions.demand import to_log
from shelfcast.models.features import LEVEL_FEATURES, load_hierarchy, save_hierarchy
from shelfcast.models.key_statistics import KeyStatistics
from shelfcast.operators.encoders import (
    fit_category_encoding,
    fit_mean_encoding,
    fit_week_median_encoding,
)
from shelfcast.operators.frames import union_history_and_requests, estimate_task_count
from shelfcast.operators.joins import require_keys
from shelfcast.operators.lags import fit_expanding_encodings, fit_lagged_median_encoding
from shelfcast.operators.lookups import apply_lookups
from shelfcast.operators.periods import list_periods
from shelfcast.plans.inputs import read_attribute_lookups, read_labelled_history
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import HISTORY, REQUESTS
from shelfcast.sources.scratch import materialize, temporary_folder
from shelfcast.sources.tables import read_table


def encode_mean(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str = "sales_pesos",
    keys: Sequence[str] = ("product_id", "route_id"),
) -> DataFrame:
    """Add the historical mean of ``measure`` by ``keys`` to every history and request row."""
    require_keys(keys)
    history, df = _read_encoding_inputs(spark, data_dir, keys)
    return fit_mean_encoding(history, measure, keys).apply(df)


def encode_week_median(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str = "sales_pesos",
    keys: Sequence[str] = ("product_id", "channel_id"),
    week: int | None = 8,
) -> DataFrame:
    """Add the per-key median of ``measure`` in ``week`` (the latest if ``None``) to all rows."""
    require_keys(keys)
    history, df = _read_encoding_inputs(spark, data_dir, keys)
    return fit_week_median_encoding(history, measure, keys, week).apply(df)


def encode_named_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "client_id",
    statistics: Sequence[str] = ("mean", "median", "count", "min", "max", "sum"),
    defaults: Sequence[float] | None = None,
) -> DataFrame:
    """Add the requested log demand statistics by ``column``, plus a missing-key indicator.

    Unseen categories get ``defaults``, one per statistic, or zeros if no defaults are given.
    """
    history, df = _read_encoding_inputs(spark, data_dir, [column])
    defaults = [0] * len(statistics) if defaults is None else defaults
    return fit_category_encoding(history, column, statistics, defaults).apply(df)


def encode_by_attributes(
    spark: SparkSession,
    data_dir: str,
    *,
    mean_keys: Sequence[str] = ("state", "product_id"),
    median_keys: Sequence[str] = ("client_name",),
    column: str = "brand",
    measure: str = LOG_DEMAND,
    week: int | None = None,
    statistics: Sequence[str] = ("mean", "median", "count"),
    defaults: Sequence[float] | None = None,
) -> DataFrame:
    """Add attribute-level statistics, which also cover products and clients with no history.

    The features are the mean of ``measure`` by ``mean_keys``, its median in ``week`` (the latest by
    default) by ``median_keys``, and its ``statistics`` by ``column``, where null is a separate
    category. The attribute columns are returned unchanged.
    """
    keys = list(dict.fromkeys([*mean_keys, *median_keys, column]))
    history, df = _read_encoding_inputs(spark, data_dir, keys)
    history = materialize(history.select(*dict.fromkeys([*keys, WEEK, measure])))
    defaults = [0] * len(statistics) if defaults is None else defaults
    is_low_cardinality = measure in (DEMAND, LOG_DEMAND)
    mean_encoding = fit_mean_encoding(history, measure, mean_keys)
    median_encoding = fit_week_median_encoding(
        history, measure, median_keys, week, few_values=is_low_cardinality
    )
    category_encoding = fit_category_encoding(
        history, column, statistics, defaults, measure
    )

    def build_prefix(key_cols: Sequence[str]) -> str:
        return "_".join(name.removesuffix("_id") for name in key_cols)

    encoded = category_encoding.apply(
        apply_lookups(df, [mean_encoding, median_encoding]).withColumn(
            "unfilled", F.col(column)
        )
    )
    return (
        encoded.withColumn(column, F.col("unfilled"))
        .withColumnRenamed(f"{measure}_mean", f"{build_prefix(mean_keys)}_mean")
        .withColumnRenamed(
            f"{measure}_median_week", f"{build_prefix(median_keys)}_median_week"
        )
        .drop("unfilled", *KEYS)
    )


def hierarchy_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write log demand lookups by product, then client, route and depot, partitioned by level."""
    return save_hierarchy(
        read_labelled_history(spark, data_dir), OutputFolder(spark, output_dir)
    )


def encode_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the mean and latest-week median of all four hierarchy levels to every request."""
    folder = OutputFolder(spark)
    save_hierarchy(read_labelled_history(spark, data_dir), folder)
    requests = read_table(spark, data_dir, REQUESTS)
    levels = load_hierarchy(folder)
    encoded = apply_lookups(
        requests,
        levels,
        estimate_task_count(requests, *(level.table for level in levels)),
    )
    return encoded.select("id", *LEVEL_FEATURES)


def global_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean and median log demand, used as fallbacks for unseen keys."""
    counts = (
        read_table(spark, data_dir, HISTORY)
        .groupBy(DEMAND)
        .agg(F.count("*").alias("times"), F.max(WEEK).alias("latest_week"))
    )
    # Only one row per distinct demand value remains, regardless of the size of history.
    return counts.agg(
        F.coalesce(F.sum("times"), F.lit(0)).alias("n_rows"),
        F.max("latest_week").alias("latest_week"),
        (F.sum(to_log() * F.col("times")) / F.sum("times")).alias("log_demand_mean"),
        F.percentile(to_log(), 0.5, F.col("times")).alias("log_demand_median"),
    )


def refresh_key_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weeks: Sequence[int] | None = None,
) -> DataFrame:
    """Load weeks incrementally into ``key_demand_counts``, then rewrite ``key_statistics``.

    By default all weeks are loaded, and the latest is then reloaded because it can still receive
    late-arriving data. Reloading a week replaces its previous counts. When loading multiple weeks,
    history is first partitioned by week in one pass, so each step reads only its own partition.
    """
    history = read_table(spark, data_dir, HISTORY)
    folder = OutputFolder(spark, output_dir)
    statistics = KeyStatistics(spark, folder.path("key_demand_counts"))
    statistics.create_if_missing(history)
    if weeks is None:
        available_weeks = list_periods(history)
        weeks = available_weeks + available_weeks[-1:]
    with temporary_folder(spark) as path:
        if len(weeks) > 1:
            filtered_df = history.filter(F.col(WEEK).isin(*weeks)).select(
                WEEK, *HIERARCHY, DEMAND
            )
            history = OutputFolder(spark, path).write("history", filtered_df, [WEEK])
        for week in weeks:
            statistics.add_week(history, week)
    return folder.write("key_statistics", statistics.read())


def expanding_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add expanding hierarchy means to each history row.

    Only earlier weeks are included, so any week can be used for training without target leakage.
    """
    history = read_labelled_history(spark, data_dir)
    encodings = fit_expanding_encodings(history)
    feature_cols = [name for encoding in encodings for name in encoding.defaults]
    return apply_lookups(history, encodings).select("line_no", WEEK, *feature_cols)


def recent_week_medians(
    spark: SparkSession, data_dir: str, *, lags: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Add the product-client pair's median log demand at each weekly lag."""
    history, df = _read_encoding_inputs(spark, data_dir, [*PAIR, WEEK])
    return fit_lagged_median_encoding(history, lags).apply(df).drop(*PAIR)


def _read_encoding_inputs(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the history to fit on, and the keys of all history and request rows to encode."""
    history = read_labelled_history(spark, data_dir)
    df = union_history_and_requests(history, read_table(spark, data_dir, REQUESTS))
    attribute_lookups = read_attribute_lookups(spark, data_dir, keys)
    history = apply_lookups(history, attribute_lookups)
    df = apply_lookups(df, attribute_lookups)
    return history, df.select("side", "row_id", *keys)
