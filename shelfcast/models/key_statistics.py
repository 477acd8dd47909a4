"""Per-key demand statistics, updated incrementally by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import DEMAND, HIERARCHY, WEEK
from shelfcast.functions.demand import to_log
from shelfcast.operators.frames import fill_sentinel
from shelfcast.operators.statistics import (
    FREQUENCY,
    VALUE,
    count_values,
    describe_counts,
)
from shelfcast.sources.stored import StoredTable

_KEY = ("key_name", "key_id")


class KeyStatistics:
    """Demand value counts for each product, client, route and depot, partitioned by week.

    Unlike medians, the counts are additive across weeks, and exact medians can be derived from them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._counts = StoredTable(spark, path, partition_by=[WEEK])

    def create_if_missing(self, history: DataFrame) -> None:
        self._counts.create_if_missing(_count_weekly_values(history).schema)

    def add_week(self, history: DataFrame, week: int) -> None:
        """Compute value counts for one week of history and overwrite that week's partition."""
        self._counts.replace_partitions(
            _count_weekly_values(history.filter(F.col(WEEK) == week)), [week]
        )

    def read(self) -> DataFrame:
        """Return the count, mean and median of log demand per key. Null keys use the sentinel."""
        counts_df = count_values(
            self._counts.read(), _KEY, VALUE, FREQUENCY
        ).withColumn(VALUE, to_log(VALUE))
        stats_df = describe_counts(
            counts_df, _KEY, ["count", "mean", "median"], few_values=True
        )
        return stats_df.toDF(*_KEY, "n_rows", "log_demand_mean", "log_demand_median")


def _count_weekly_values(history: DataFrame) -> DataFrame:
    unpivoted_df = fill_sentinel(history, HIERARCHY).unpivot(
        [WEEK, DEMAND], list(HIERARCHY), *_KEY
    )
    return count_values(unpivoted_df, [WEEK, *_KEY], DEMAND)
