"""Lag features, computed from earlier weeks to avoid target leakage.

History is always pre-aggregated to weekly totals or value counts. Window size therefore depends
on the number of weeks and routes per product-client pair, not on the number of deliveries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import HIERARCHY, LOG_DEMAND, PAIR, WEEK
from shelfcast.functions.keys import all_not_null
from shelfcast.operators.frames import SENTINEL, union_by_name
from shelfcast.operators.lookups import Lookup, aggregate_in_parts
from shelfcast.operators.periods import earlier_periods_window
from shelfcast.operators.statistics import count_values, describe_counts
from shelfcast.sources.scratch import with_known_size


def compute_weekly_totals(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count (``n_rows``) and sum of log demand (``total``) per key and week."""
    return history.groupBy(*keys, WEEK).agg(
        F.count("*").alias("n_rows"), F.sum(LOG_DEMAND).alias("total")
    )


def expanding_mean(keys: Sequence[str], gap: int = 1) -> Column:
    """Return each key's expanding mean up to ``gap`` weeks earlier, or null for null keys.

    Use on the output of :func:`compute_weekly_totals`.
    """
    window = earlier_periods_window(keys, gap)
    return F.when(
        all_not_null(keys), F.sum("total").over(window) / F.sum("n_rows").over(window)
    )


def overall_mean_before(gap: int) -> Column:
    """Return the global :func:`expanding_mean` for weekly totals with a ``periods`` array."""
    prior_periods = F.filter(
        "periods", lambda period: period[WEEK] <= F.col(WEEK).cast("bigint") - gap
    )

    def sum_field(name: str) -> Column:
        return F.aggregate(
            prior_periods[name], F.lit(0.0), lambda acc, value: acc + value
        )

    return F.try_divide(sum_field("total"), sum_field("n_rows"))


def fit_expanding_encodings(
    history: DataFrame, keys: Sequence[str] = HIERARCHY
) -> list[Lookup]:
    """Fit ``level<N>_count`` and ``level<N>_mean`` over all prior weeks for rows in ``history``.

    The first level is a small table. All deeper levels are partitioned by the first two keys, so
    they share one shuffle and one join.
    """
    top_level = with_known_size(compute_weekly_totals(history, keys[:1]))
    encodings = [_build_expanding_lookup(top_level, keys[:1], first_level=1)]
    if len(keys) > 1:
        encodings.append(
            _build_expanding_lookup(
                compute_weekly_totals(history, keys), keys, first_level=2
            )
        )
    return encodings


def _build_expanding_lookup(
    weekly_totals: DataFrame, keys: Sequence[str], first_level: int
) -> Lookup:
    features, defaults = {}, {}
    for level in range(first_level, len(keys) + 1):
        prefix = keys[:level]
        count = F.when(
            all_not_null(prefix), F.sum("n_rows").over(earlier_periods_window(prefix))
        )
        features |= {
            f"level{level}_count": count,
            f"level{level}_mean": expanding_mean(prefix),
        }
        defaults |= {f"level{level}_count": 0, f"level{level}_mean": SENTINEL}
    lookup_df = weekly_totals.withColumns(features).select(*keys, WEEK, *features)
    return Lookup([*keys, WEEK], lookup_df, defaults, match_nulls=True)


def fit_lagged_median_encoding(
    history: DataFrame, lags: Sequence[int], keys: Sequence[str] = PAIR
) -> Lookup:
    """Fit ``lag<K>_median``: the median log demand per key exactly K weeks before a row's week."""
    if not lags or min(lags) < 1:
        raise ValueError(f"expected lags of at least one week, got {lags!r}")
    group_keys = [*keys, WEEK]
    count_fn = partial(count_values, keys=group_keys, value=LOG_DEMAND)
    parts = aggregate_in_parts(history.filter(all_not_null(keys)), keys, count_fn)
    lag_cols = {lag: f"lag{lag}_median" for lag in lags}
    lookup_df = union_by_name(
        _compute_lagged_medians(counts, keys, lag_cols) for counts in parts
    )
    return Lookup(group_keys, lookup_df, dict.fromkeys(lag_cols.values(), SENTINEL))


def _compute_lagged_medians(
    counts: DataFrame, keys: Sequence[str], lag_cols: Mapping[int, str]
) -> DataFrame:
    medians = describe_counts(counts, [*keys, WEEK], ["median"], few_values=True)
    return (
        medians.withColumn("lag", F.explode(F.lit(list(lag_cols))))
        .groupBy(*keys, F.try_add(WEEK, "lag").alias(WEEK))
        .agg(
            *(
                F.max(F.when(F.col("lag") == lag, F.col("median"))).alias(name)
                for lag, name in lag_cols.items()
            )
        )
    )


def smooth_weekly_means(
    history: DataFrame, keys: Sequence[str], weight: float
) -> DataFrame:
    """Exponentially smooth weekly means per key into ``n_weeks``, ``last_week`` and ``level``.

    The level is initialized to the first week's mean and updated for each later week with data,
    using ``weight`` as the smoothing factor. The recurrence is unrolled into a weighted sum.
    """
    if not 0 < weight <= 1:
        raise ValueError(f"weight must be above 0 and at most 1, got {weight}")
    window = Window.partitionBy(*keys).orderBy(F.desc(WEEK))
    decay = F.pow(1 - weight, F.row_number().over(window) - 1)
    is_first_week = F.lead(WEEK).over(window).isNull()
    return (
        compute_weekly_totals(history.filter(all_not_null(keys)), keys)
        .withColumn("share", decay * F.when(is_first_week, 1.0).otherwise(weight))
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("n_weeks"),
            F.max(WEEK).alias("last_week"),
            F.sum(F.col("share") * F.col("total") / F.col("n_rows")).alias("level"),
        )
    )
