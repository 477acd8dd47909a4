"""Tests for features built from statistics that are too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from shelfcast.models.features import FeatureModel, _compute_category_statistics
from shelfcast.operators.lookups import Lookup, apply_lookups, apply_nested_lookups
from shelfcast.plans.preparation import stage_enriched_history
from shelfcast.sources.outputs import OutputFolder
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_table,
    get_physical_plan,
    rows_per_task,
    session_settings,
)


@pytest.fixture(scope="module")
def history(spark, awkward_dir):
    return stage_enriched_history(awkward_dir, OutputFolder(spark))


@pytest.fixture(scope="module")
def model(spark, history):
    return FeatureModel.fit(history.filter("week_num <= 5"), OutputFolder(spark))


def test_attribute_columns_are_pruned_before_shuffle(spark, history, model):
    # Exclude client -1: it has a name, unlike the null client IDs that are filled with -1.
    history = history.filter("NOT client_id <=> -1")
    expected = model.transform(history).toArrow()
    with rows_per_task(len(expected) // 9), session_settings(spark, NO_BROADCAST_CONF):
        encoded_df = model.transform(history)
        scans = [
            line
            for line in get_physical_plan(encoded_df).splitlines()
            if "FileScan" in line
        ]
        (history_scan,) = [scan for scan in scans if "line_no" in scan]
        assert not [
            name for name in ("brand", "town", "client_name") if name in history_scan
        ]
        assert_same_table(encoded_df, expected)


def test_attributes_that_vary_within_an_id_are_preserved_per_row(spark, history, model):
    is_even = F.col("line_no") % 2 == 0
    varied_df = history.withColumns(
        {n: F.when(is_even, F.col(n)) for n in ("town", "client_name")}
    )
    expected = model.transform(varied_df).toArrow()
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_same_table(model.transform(varied_df), expected)


def test_large_input_joins_all_client_statistics_in_one_shuffle(spark, history, model):
    history = history.filter("NOT client_id <=> -1")
    with rows_per_task(history.count() // 3), session_settings(
        spark, NO_BROADCAST_CONF
    ):
        plan = get_physical_plan(model.transform(history))
    assert len(re.findall(r"Exchange hashpartitioning\(.*client_id", plan)) == 1


def test_nested_lookups_distribute_hot_keys_and_match_sequential_joins(spark):
    line_no = F.col("line_no")
    key_a = F.when(line_no % 2 == 0, 0).when(line_no % 97 > 0, line_no % 50)
    key_b = F.when(line_no % 3 > 0, 0).when(line_no % 89 > 0, line_no % 11)
    keys = {
        "a": key_a,
        "b": key_b,
        "c": F.when(line_no % 7 > 0, line_no % 7).cast("int"),
    }
    df = spark.range(30_000).toDF("line_no").withColumns(keys)
    subset_df = df.filter("line_no < 200 AND line_no % 5 > 0 OR line_no = 10")
    lookups = [
        Lookup(
            join_keys,
            subset_df.groupBy(*join_keys).agg(F.sum("line_no").alias(name)),
            {name: -1},
        )
        for name, join_keys in {
            "by_a": ["a"],
            "by_b": ["b", "a"],
            "by_c": ["a", "b", "c"],
        }.items()
    ]
    joined_df = apply_nested_lookups(df, lookups, list(keys), n_tasks=20)
    assert_same_table(joined_df, apply_lookups(df, lookups))
    assert (
        max(n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect())
        < 6_000
    )


def test_client_statistics_on_large_history_size_partitions_by_row_count(history):
    with rows_per_task(history.count() // 3):
        stats_df = _compute_category_statistics(history)
    partition_keys = re.findall(
        r"hashpartitioning\((\w+)#.*REPARTITION_BY_NUM", get_physical_plan(stats_df)
    )
    assert sorted(partition_keys) == ["client_id", "client_name"]
    assert_same_table(stats_df, _compute_category_statistics(history))


def test_large_lookup_is_prefiltered_by_join_keys_of_small_input(spark):
    lookup_df = spark.range(20_000).selectExpr(
        "id % 100 AS a", "id DIV 100 AS b", "id AS value"
    )
    df = spark.range(300).selectExpr("nullif(id % 120, 7) AS a", "id % 50 AS b")
    lookup = Lookup(["a", "b"], lookup_df, {"value": -1})
    filtered_lookup = lookup.narrowed_to(df, ["a", "b"])
    assert filtered_lookup.table.count() < 2_000
    assert_same_table(filtered_lookup.apply(df), lookup.apply(df))


def test_prefiltered_statistics_produce_same_features_for_small_input(
    spark, history, model
):
    small_df = history.filter("NOT client_id <=> -1 AND line_no % 23 = 0")
    expected = model.transform(small_df).toArrow()
    with rows_per_task(100), session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": 500}
    ):
        encoded_df = model.transform(small_df)
        assert "bit_or" in get_physical_plan(encoded_df)
        assert_same_table(encoded_df, expected)
