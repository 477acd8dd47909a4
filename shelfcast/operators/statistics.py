"""Exact grouped statistics, including medians, for groups of any size.

Spark's ``median`` keeps all distinct values of a group in the memory of one task. This module
first reduces a table to *value counts*: one row per group and distinct value. That step uses
partial aggregation before the shuffle and distributes skewed groups by value. Unlike medians, value
counts can also be stored, merged and rolled up to coarser groups. The median is then located using
cumulative frequencies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import left_join, require_keys
from shelfcast.sources.scratch import fits_broadcast, with_known_size

# Non-key columns of a value counts table.
VALUE = "value"
FREQUENCY = "times"

# Each log-scale bin has a relative width of about 1 / _BIN_RESOLUTION.
_BIN_RESOLUTION = 4096


def count_values(
    rows: DataFrame, keys: Sequence[str], value: str, times: str | None = None
) -> DataFrame:
    """Count each value per key, including nulls. ``times`` is an optional weight column."""
    frequency = F.count("*") if times is None else F.sum(times)
    return rows.groupBy(*keys, F.col(value).alias(VALUE)).agg(
        frequency.alias(FREQUENCY)
    )


def describe_counts(
    counts: DataFrame,
    keys: Sequence[str],
    statistics: Sequence[str],
    *,
    few_values: bool = False,
) -> DataFrame:
    """Compute the requested statistics per key from value counts, ignoring null values.

    The median is the mean of the two middle values. Unless the counts are small enough to
    broadcast, each group is first narrowed to its median bins. Pass ``few_values`` to skip binning
    for a low-cardinality measure, such as demand in whole units, whose distinct count does not
    scale with the row count.
    """
    require_keys(keys)
    require_statistics(statistics)
    if "median" not in statistics:
        return _aggregate(counts, keys, statistics)
    if not few_values:
        counts = with_known_size(counts)
    if few_values or fits_broadcast(counts):
        return _aggregate(flag_median_values(counts, keys), keys, statistics)
    medians = compute_median_by_bins(counts, keys)
    other_stats = [name for name in statistics if name != "median"]
    if not other_stats:
        return medians
    stats_df = left_join(
        _aggregate(counts, keys, other_stats), medians, keys, match_nulls=True
    )
    return stats_df.select(*keys, *statistics)


def describe(
    rows: DataFrame,
    keys: Sequence[str],
    measure: str,
    statistics: Sequence[str],
    *,
    few_values: bool = False,
) -> DataFrame:
    """Compute statistics of a measure from unaggregated rows. See :func:`describe_counts`."""
    if {"median", "nunique"}.intersection(statistics):
        counts = count_values(rows, keys, measure)
    else:
        counts = rows.select(
            *keys, F.col(measure).alias(VALUE), F.lit(1).cast("long").alias(FREQUENCY)
        )
    return describe_counts(counts, keys, statistics, few_values=few_values)


def flag_median_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add an ``is_middle`` flag to value counts, true for the one or two middle values per key.

    A value's count may be split across multiple rows.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(VALUE)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = counts.withColumns(
        {
            "n_below": F.sum(_non_null_frequency()).over(running_window)
            - _non_null_frequency(),
            "n_values": F.sum(_non_null_frequency()).over(full_window),
        }
    )
    return ranked.withColumn("is_middle", _spans_median_rank(F.col("n_below")))


def median_of_marked() -> Column:
    """Return the median aggregate expression for rows flagged by :func:`flag_median_values`."""
    return F.avg(F.when(F.col("is_middle"), F.col(VALUE)))


def compute_median_by_bins(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` per key for a high-cardinality measure, such as revenue."""
    is_middle = _spans_median_rank(F.col("n_below"))
    flagged = _rank_in_bins(counts, keys, is_middle).withColumn("is_middle", is_middle)
    return _aggregate(flagged, keys, ["median"])


def compute_quantiles_by_bins(
    counts: DataFrame, keys: Sequence[str], **shares: float
) -> DataFrame:
    """Compute ``n_values`` and one nearest-rank quantile column per entry in ``shares``, per key.

    Each quantile is the value at 1-based ascending rank ``ceil(share * n_values)``, so it is
    never interpolated.
    """
    if not all(0 < share <= 1 for share in shares.values()):
        raise ValueError(f"shares must be above 0 and at most 1, got {shares}")
    n_below, spans_rank = F.col("n_below"), {}
    for name, share in shares.items():
        # Use Decimal to avoid floating-point error: as a double, 0.1 is slightly above a tenth.
        rank = F.ceil(F.col("n_values") * F.lit(Decimal(str(share))))
        spans_rank[name] = rank.between(n_below + 1, n_below + _non_null_frequency())
    quantiles = (
        F.max(F.when(spans_rank[name], F.col(VALUE))).alias(name) for name in shares
    )
    ranked = _rank_in_bins(counts, keys, reduce(or_, spans_rank.values()))
    return ranked.groupBy(*keys).agg(F.max("n_values").alias("n_values"), *quantiles)


def _rank_in_bins(
    counts: DataFrame, keys: Sequence[str], rank_filter: Column
) -> DataFrame:
    """Return the counts in bins matching ``rank_filter``, with ``n_below`` and ``n_values``.

    Values are grouped into narrow log-scale bins. The bins are ranked first, and then only the
    values in matching bins are ranked. This avoids sending all values of a group to one task.
    """
    value = F.col(VALUE).cast("double")
    bin_id = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BIN_RESOLUTION)
    binned = counts.withColumn("band", bin_id)
    target_bins = (
        flag_median_values(count_values(binned, keys, "band", FREQUENCY), keys)
        .filter(rank_filter)
        .select(*keys, F.col(VALUE).alias("band"), "n_below", "n_values")
    )
    candidates = left_join(
        binned, target_bins, [*keys, "band"], match_nulls=True
    ).filter(F.col("n_values").isNotNull())
    bin_window = Window.partitionBy(*keys, "band").orderBy(VALUE)
    n_below = (
        F.col("n_below")
        + F.sum(_non_null_frequency()).over(bin_window)
        - _non_null_frequency()
    )
    return candidates.withColumn("n_below", n_below)


def require_statistics(statistics: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``statistics`` is empty or has a name not in :data:`STATISTICS`."""
    if not statistics or not STATISTICS.keys() >= set(statistics):
        raise ValueError(f"expected some of {sorted(STATISTICS)}, got {statistics!r}")


def _aggregate(
    counts: DataFrame, keys: Sequence[str], statistics: Sequence[str]
) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(STATISTICS[name]().alias(name) for name in statistics)
    )


def _non_null_frequency() -> Column:
    return F.when(F.col(VALUE).isNotNull(), F.col(FREQUENCY)).otherwise(0)


def _spans_median_rank(n_below: Column) -> Column:
    return F.col("n_values").between(2 * n_below, 2 * (n_below + _non_null_frequency()))


def _count() -> Column:
    return F.sum(_non_null_frequency())


def _sum() -> Column:
    return F.sum(F.col(VALUE) * F.col(FREQUENCY))


def _sample_variance() -> Column:
    value = F.col(VALUE).cast("double")
    sum_sq_dev = F.sum(value * value * F.col(FREQUENCY)) - _sum() * F.try_divide(
        _sum(), _count()
    )
    sum_sq_dev = F.when(
        F.min(VALUE) < F.max(VALUE), F.greatest(sum_sq_dev, F.lit(0.0))
    ).otherwise(0.0)
    return F.when(_count() > 1, F.try_divide(sum_sq_dev, _count() - 1))


# Supported statistics by name, as aggregate expressions over value counts.
STATISTICS: dict[str, Callable[[], Column]] = {
    "count": _count,
    "sum": _sum,
    "min": lambda: F.min(VALUE),
    "max": lambda: F.max(VALUE),
    "median": median_of_marked,
    "mean": lambda: F.try_divide(_sum(), _count()),
    "var": _sample_variance,
    "std": lambda: F.sqrt(_sample_variance()),
    "nunique": lambda: F.count(VALUE),
}
