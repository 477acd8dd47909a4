"""Summary statistics for multiple measures in wide format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import left_join, require_keys
from shelfcast.operators.statistics import FREQUENCY, count_values, describe_counts

SUMMARY_STATISTICS = ("count", "sum", "min", "max", "median", "mean")

_SINGLE_PASS_AGGREGATES = {
    "count": F.count,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "mean": F.avg,
}


def summarize(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Compute ``<measure>_<statistic>`` columns per key for every measure. Medians are exact."""
    require_keys(keys)
    if not measures:
        raise ValueError("expected at least one measure")
    stats_df = df.groupBy(*keys).agg(
        *(
            agg_func(measure).alias(f"{measure}_{name}")
            for measure in measures
            for name, agg_func in _SINGLE_PASS_AGGREGATES.items()
        )
    )
    stat_cols = [
        f"{measure}_{name}" for measure in measures for name in SUMMARY_STATISTICS
    ]
    medians = _compute_medians(df, keys, measures)
    return left_join(stats_df, medians, keys, match_nulls=True).select(
        *keys, *stat_cols
    )


def _compute_medians(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    # Pre-aggregate to limit the unpivot fan-out. Units and monetary amounts are correlated, so
    # few distinct rows remain.
    distinct_rows = df.groupBy(*keys, *measures).agg(F.count("*").alias(FREQUENCY))
    as_doubles = distinct_rows.withColumns(
        {name: F.col(name).cast("double") for name in measures}
    )
    unpivoted = as_doubles.unpivot(
        [*keys, FREQUENCY], list(measures), "measure", "amount"
    )
    group_keys = [*keys, "measure"]
    medians = describe_counts(
        count_values(unpivoted, group_keys, "amount", FREQUENCY), group_keys, ["median"]
    )
    return medians.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("measure") == name, F.col("median"))).alias(
                f"{name}_median"
            )
            for name in measures
        )
    )
