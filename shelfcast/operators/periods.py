"""Time-based splits and windows over periods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.columns import WEEK

# Default weeks for fitting encodings and training the model. All others are used for validation.
ENCODE_WEEKS = (3, 4, 5)
FIT_WEEKS = (6, 7)

# Default backtest cutoff. Later weeks are held out.
LAST_KNOWN_WEEK = 7


def split_periods(
    df: DataFrame, periods: Sequence[int], period_col: str = WEEK
) -> tuple[DataFrame, DataFrame]:
    """Split into rows in ``periods`` and all remaining rows, including those with a null period."""
    in_periods = F.col(period_col).isin(list(periods))
    return df.filter(in_periods), df.filter(~in_periods | F.col(period_col).isNull())


def split_train_test(
    df: DataFrame, cutoff: int, period_col: str = WEEK
) -> tuple[DataFrame, DataFrame]:
    """Split into rows up to and including the ``cutoff`` period, and rows after it."""
    is_train = F.col(period_col) <= cutoff
    return df.filter(is_train), df.filter(~is_train)


def require_disjoint(*splits: Sequence[int]) -> None:
    """Raise if a period appears in more than one split, which would cause target leakage."""
    all_periods = [period for periods in splits for period in set(periods)]
    if len(all_periods) != len(set(all_periods)):
        raise ValueError(f"a period is in more than one of {splits}")


def split_name(
    splits: Mapping[str, Sequence[int]], rest: str, period_col: str = WEEK
) -> Column:
    """Return the name of the split containing each row's period, defaulting to ``rest``."""
    require_disjoint(*splits.values())
    cases = (
        F.when(F.col(period_col).isin(list(periods)), name)
        for name, periods in splits.items()
    )
    return F.coalesce(*cases, F.lit(rest))


def latest_period(df: DataFrame, period_col: str = WEEK) -> Column:
    """Return the latest period in ``df`` as a scalar subquery."""
    return df.agg(F.max(period_col)).scalar()


def list_periods(df: DataFrame, period_col: str = WEEK) -> list[int]:
    """Return the distinct periods in ``df`` in ascending order."""
    return sorted(row[period_col] for row in df.select(period_col).distinct().collect())


def earlier_periods_window(
    keys: Sequence[str], gap: int = 1, period_col: str = WEEK
) -> WindowSpec:
    """Return a window over rows with the same keys that are at least ``gap`` periods earlier.

    Use it on per-period totals rather than delivery-level rows, since one task processes each key.
    """
    window = Window.partitionBy(*keys).orderBy(F.col(period_col).cast("bigint"))
    return window.rangeBetween(Window.unboundedPreceding, -gap)


def with_all_periods(period_df: DataFrame) -> DataFrame:
    """Add ``periods``, an array of all input rows, to a DataFrame with one row per period."""
    all_periods = period_df.agg(F.collect_list(F.struct(*period_df.columns)))
    return period_df.withColumn("periods", all_periods.scalar())
