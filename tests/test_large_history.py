"""Tests that task counts scale with row counts on a large history without changing results."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.lookups import aggregate_in_parts
from shelfcast.plans import (
    backtests,
    backtests_sql,
    encoding,
    encoding_sql,
    preparation,
    preparation_sql,
)
from shelfcast.sources.booked_history import BookedHistory
from shelfcast.sources.schemas import HISTORY
from shelfcast.sources.tables import read_table
from shelfcast.streaming import revisions, revisions_sql
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    get_physical_plan,
    recording_writes,
    rows_of,
    rows_per_task,
    session_settings,
)


def test_only_hot_keys_are_aggregated_before_shuffle(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    with rows_per_task(2_000):
        regular_keys_df, hot_keys_df = aggregate_in_parts(
            df, ["key"], lambda part_df: part_df.groupBy("key").count()
        )
    assert rows_of(hot_keys_df) == [(None, 10_000)]
    assert get_physical_plan(regular_keys_df).count("Exchange") == 1
    partition_sizes = [
        n
        for _, n in regular_keys_df.groupBy(F.spark_partition_id())
        .sum("count")
        .collect()
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) <= 2_000


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (encoding.recent_week_medians, encoding_sql.RECENT_WEEK_MEDIANS),
        (encoding.hierarchy_lookups, encoding_sql.HIERARCHY_LOOKUPS),
        (preparation.prepare_tables, preparation_sql.PREPARED_TABLES),
        (backtests.rolling_backtest, backtests_sql.ROLLING_BACKTEST),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_sizes_partitions_by_row_count(spark, medium_dir, job, sql):
    with rows_per_task(5_000), recording_writes() as written:
        result_df = job(spark, medium_dir)
    assert "REPARTITION_BY_NUM" in "".join(
        [get_physical_plan(result_df), *(plan for _, plan in written)]
    )
    assert_matches_sql(result_df, medium_dir, sql)


def test_joining_few_requests_to_large_hierarchy_sizes_partitions_by_both_sides(
    spark, medium_dir
):
    with rows_per_task(15_000), session_settings(spark, NO_BROADCAST_CONF):
        encoded_df = encoding.encode_hierarchy(spark, medium_dir)
        assert get_physical_plan(encoded_df).count("REPARTITION_BY_NUM") == 4
        assert_matches_sql(
            encoded_df, medium_dir, encoding_sql.REQUEST_HIERARCHY_FEATURES
        )


def test_history_is_written_by_week_without_sorting(spark, small_dir, tmp_path):
    history_df = read_table(spark, small_dir, HISTORY)
    booked_history = BookedHistory(spark, str(tmp_path))
    settings_before = spark.conf.getAll
    booked_history.book(history_df)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.getAll == settings_before
    weekly_counts = [
        rows_of(df.groupBy("week_num").count())
        for df in (booked_history.read(), history_df)
    ]
    assert weekly_counts[0] == weekly_counts[1]


def test_history_totals_are_aggregated_and_bucketed_in_one_shuffle(spark, small_dir):
    with rows_per_task(1_000), recording_writes() as written:
        totals_df = revisions.stream_revised_totals(
            spark, small_dir, rows_per_bucket=200
        )
    (plan,) = [plan for _, plan in written if "demand_history" in plan]
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 1
    assert_matches_sql(totals_df, small_dir, revisions_sql.REVISED_TOTALS)
