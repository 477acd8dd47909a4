"""Target encoding: statistics fitted on historical data and joined to any DataFrame by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import DEMAND, HIERARCHY, LOG_DEMAND, WEEK
from shelfcast.functions.keys import all_not_null, count_non_null
from shelfcast.operators.frames import (
    SENTINEL,
    fill_sentinel,
    flag_sentinel,
    union_by_name,
)
from shelfcast.operators.joins import require_keys
from shelfcast.operators.lookups import Lookup, aggregate_in_parts
from shelfcast.operators.periods import latest_period
from shelfcast.operators.statistics import (
    FREQUENCY,
    VALUE,
    describe,
    flag_median_values,
    median_of_marked,
)
from shelfcast.sources.scratch import with_known_size

_LEVEL_STATISTICS = ("n_rows", "log_demand_mean", "log_demand_median_week")


@dataclass(frozen=True)
class CategoryEncoding:
    """A lookup that treats null as its own category and adds a missing-value indicator."""

    lookup: Lookup

    def apply(self, df: DataFrame) -> DataFrame:
        keys = self.lookup.keys
        return self.lookup.apply(flag_sentinel(fill_sentinel(df, keys), keys))


def fit_mean_encoding(history: DataFrame, measure: str, keys: Sequence[str]) -> Lookup:
    """Fit ``<measure>_mean``: the mean of ``measure`` grouped by ``keys``."""
    means = with_known_size(describe(history, keys, measure, ["mean"]))
    return Lookup(keys, means.withColumnRenamed("mean", f"{measure}_mean"))


def fit_week_median_encoding(
    history: DataFrame,
    measure: str,
    keys: Sequence[str],
    week: int | None = None,
    *,
    few_values: bool = False,
) -> Lookup:
    """Fit ``<measure>_median_week``: the median per key in one week (the latest by default)."""
    week_df = history.filter(
        F.col(WEEK) == (latest_period(history) if week is None else week)
    )
    medians = with_known_size(
        describe(week_df, keys, measure, ["median"], few_values=few_values)
    )
    return Lookup(keys, medians.withColumnRenamed("median", f"{measure}_median_week"))


def fit_category_encoding(
    history: DataFrame,
    column: str,
    statistics: Sequence[str],
    defaults: Sequence[float | None],
    measure: str = LOG_DEMAND,
) -> CategoryEncoding:
    """Fit ``<column>_<statistic>``: the given statistics of ``measure`` grouped by ``column``.

    ``defaults`` has one value per statistic, used for categories not seen in ``history``.
    """
    if len(defaults) != len(statistics):
        raise ValueError(
            f"{len(statistics)} statistics need as many defaults, got {defaults!r}"
        )
    filled = fill_sentinel(history, [column])
    few_values = measure in (DEMAND, LOG_DEMAND)
    stats_df = with_known_size(
        describe(filled, [column], measure, statistics, few_values=few_values)
    )
    feature_names = [f"{column}_{statistic}" for statistic in statistics]
    lookup_df = stats_df.toDF(column, *feature_names)
    return CategoryEncoding(
        Lookup([column], lookup_df, dict(zip(feature_names, defaults)))
    )


def compute_hierarchy_statistics(
    history: DataFrame, keys: Sequence[str] = HIERARCHY
) -> DataFrame:
    """Compute the mean and latest-week median of log demand at every hierarchy level.

    Level N groups by the first N keys and sets the rest to null. A row with a null key
    contributes only to the levels above that key.
    """
    require_keys(keys)
    latest_week_value = F.when(F.col(WEEK) == latest_period(history), F.col(LOG_DEMAND))
    values_df = history.withColumn(VALUE, latest_week_value)
    top_level = _aggregate_value_counts(
        values_df.filter(all_not_null(keys[:1])), keys[:1]
    ).repartition(keys[0])
    level_dfs = [_aggregate_nested_levels(top_level, keys[:1], first_level=1)]
    if len(keys) > 1:
        non_null_df = values_df.filter(all_not_null(keys[:2]))
        parts = aggregate_in_parts(
            non_null_df, keys[:2], partial(_aggregate_value_counts, keys=keys)
        )
        level_dfs += (
            _aggregate_nested_levels(totals, keys, first_level=2) for totals in parts
        )
    return union_by_name(level_dfs).select("level_no", *keys, *_LEVEL_STATISTICS)


def _aggregate_value_counts(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg_exprs = F.count("*").alias(FREQUENCY), F.sum(LOG_DEMAND).alias("total")
    return history.groupBy(*keys, VALUE).agg(*agg_exprs)


def _aggregate_nested_levels(
    totals: DataFrame, keys: Sequence[str], first_level: int
) -> DataFrame:
    """Aggregate ``first_level`` and deeper levels from value counts partitioned by its keys.

    A hot product-client pair sends only one row per route, depot and distinct demand to its task.
    """
    partition_keys = keys[:first_level]
    nested_keys = keys[first_level:]
    level_no = F.col("level_no")
    counts = (
        totals.withColumn(
            "level_no", F.explode(F.lit(list(range(first_level, len(keys) + 1))))
        )
        .withColumns(
            {key: F.when(level_no > keys.index(key), F.col(key)) for key in nested_keys}
        )
        .filter(count_non_null(keys) == level_no)
    )
    # Sorting is fastest with the highest-cardinality key first.
    return (
        flag_median_values(
            counts, [*reversed(partition_keys), *nested_keys, "level_no"]
        )
        .groupBy("level_no", *keys)
        .agg(F.sum(FREQUENCY), F.sum("total") / F.sum(FREQUENCY), median_of_marked())
        .toDF("level_no", *keys, *_LEVEL_STATISTICS)
    )


def build_level_lookup(stats_df: DataFrame, keys: Sequence[str]) -> Lookup:
    """Build a lookup from the :func:`compute_hierarchy_statistics` level grouped by ``keys``.

    The lookup appends ``level<N>_mean`` and ``level<N>_median_week``, defaulting to the sentinel.
    """
    column_mapping = {
        f"log_demand_{statistic}": f"level{len(keys)}_{statistic}"
        for statistic in ("mean", "median_week")
    }
    lookup_df = stats_df.select(*keys, *column_mapping).withColumnsRenamed(
        column_mapping
    )
    return Lookup(keys, lookup_df, dict.fromkeys(column_mapping.values(), SENTINEL))


def build_pair_lookup(levels: Sequence[Lookup], n_tasks: int | None = None) -> Lookup:
    """Merge the pair, route and depot lookups into a single lookup keyed by pair.

    ``levels`` come from :func:`build_level_lookup`. Each pair's row holds an array with the
    pair-level entry first, then each route's entry followed by its depot entries. The array size
    depends on the distribution network, not on the pair's number of deliveries.
    """
    *pair_keys, route, depot = levels[-1].keys
    entries = union_by_name(
        level.table.toDF(*level.keys, "mean", "median") for level in levels
    )
    partitioned = (
        entries.repartition(n_tasks, *pair_keys)
        if n_tasks
        else entries.repartition(*pair_keys)
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(route, depot, "mean", "median"))
    )
    lookup_df = (
        partitioned.groupBy(*pair_keys)
        .agg(sorted_entries.alias("entries"))
        .withColumns(
            {"routes": F.col("entries")[route], "depots": F.col("entries")[depot]}
        )
    )

    def unpack_entries(df: DataFrame) -> DataFrame:
        route_pos = F.col("route_at")
        remaining_depots = F.slice("depots", route_pos + 1, F.size("depots"))
        depot_pos = route_pos + F.array_position(remaining_depots, F.col(depot)).cast(
            "int"
        )
        depot_entry = F.get("entries", F.col("depot_at") - 1)
        is_match = (depot_entry[route] == F.col(route)) & (
            depot_entry[depot] == F.col(depot)
        )
        matches = (
            F.get("entries", 0),
            F.get("entries", route_pos - 1),
            F.when(is_match, depot_entry),
        )
        features = {
            name: entry[statistic]
            for level, entry in zip(levels, matches, strict=True)
            for name, statistic in zip(level.appended, ("mean", "median"))
        }
        return (
            df.withColumn(
                "route_at", F.array_position("routes", F.col(route)).cast("int")
            )
            .withColumn("depot_at", depot_pos)
            .withColumns(features)
            .drop("entries", "routes", "depots", "route_at", "depot_at")
        )

    defaults = {
        name: value for level in levels for name, value in level.defaults.items()
    }
    return Lookup(pair_keys, lookup_df, defaults, unpack=unpack_entries)
