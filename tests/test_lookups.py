"""Tests that lookup joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.lookups import Lookup, apply_lookups, compute_salt_count
from shelfcast.operators.ranking import top_per_key
from shelfcast.sources.scratch import materialize, with_known_size
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_table,
    get_physical_plan,
    rows_of,
    session_settings,
    table,
)

N_ROWS = 60_000
WIDE_SHUFFLE_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def skewed_rows(spark):
    """Build a DataFrame where a third of the rows have key 7 and another third have a null key."""
    remainder = F.col("id") % 3
    key = F.when(remainder == 0, 7).when(remainder == 1, F.col("id") % 5000).cast("int")
    return spark.range(N_ROWS, numPartitions=32).withColumn("key", key)


def make_lookup_df(spark):
    keys = [7, None, *range(0, 5000, 2)]
    return table(
        spark, [(key, f"value of {key}") for key in keys], "key bigint, value string"
    )


def test_unmatched_keys_get_defaults_and_null_keys_do_not_match(spark):
    df = table(spark, [(1, 10), (2, 11), (3, None)], "id int, key int")
    lookup_df = table(
        spark, [(10, 5, "a"), (None, 6, "b")], "key int, n bigint, text string"
    )
    result_df = Lookup(["key"], lookup_df, {"n": 0}).apply(df)
    assert rows_of(result_df) == [(1, 10, 5, "a"), (2, 11, 0, None), (3, None, 0, None)]
    assert dict(result_df.dtypes)["n"] == "bigint"


def test_duplicate_lookup_keys_produce_one_row_per_match(spark):
    lookup_df = table(spark, [(0, "a"), (0, "b")], "id bigint, text string")
    assert rows_of(Lookup(["id"], lookup_df).apply(spark.range(2))) == [
        (0, "a"),
        (0, "b"),
        (1, None),
    ]


@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(spark, match_nulls):
    df = skewed_rows(spark)
    lookup_df = make_lookup_df(spark)
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if match_nulls else df.key == lookup_df.key
    )
    expected_df = df.join(lookup_df, join_condition, "left").select(
        "id", df.key, "value"
    )
    is_matched = F.col("value").isNotNull()
    lookup = Lookup(["key"], lookup_df, match_nulls=match_nulls)
    with session_settings(spark, NO_BROADCAST_CONF):
        assert "salt" in get_physical_plan(lookup.apply(df))
        assert_same_table(lookup.apply(df), expected_df)
        assert_same_table(
            lookup.matching(df), expected_df.filter(is_matched).drop("value")
        )
        assert_same_table(
            lookup.not_matching(df), expected_df.filter(~is_matched).drop("value")
        )


@pytest.mark.parametrize("id_name", ["line_no", "not_an_id"])
def test_hot_keys_are_distributed_across_partitions(spark, id_name):
    def get_max_partition_size(joined_df):
        partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("count")
        )
        return max(n_rows for _, n_rows, _ in partition_stats_df.collect())

    df = skewed_rows(spark).withColumnRenamed("id", id_name)
    counts_df = skewed_rows(spark).groupBy("key").count()
    with session_settings(spark, WIDE_SHUFFLE_CONF):
        unsalted_max_rows = get_max_partition_size(df.join(counts_df, "key", "left"))
        salted_max_rows = get_max_partition_size(Lookup(["key"], counts_df).apply(df))
    assert unsalted_max_rows >= N_ROWS / 3
    assert salted_max_rows <= N_ROWS / 10


def test_salt_count_scales_with_key_frequency():
    assert [
        compute_salt_count(fraction, 8000) for fraction in (1 / 8000, 0.01, 1 / 3)
    ] == [4, 512, 8000]


def test_uniformly_distributed_keys_are_not_salted(spark):
    df = spark.range(N_ROWS).withColumn("key", F.col("id"))
    with session_settings(spark, NO_BROADCAST_CONF):
        assert "salt" not in get_physical_plan(
            Lookup(["key"], make_lookup_df(spark)).apply(df)
        )


def test_small_aggregate_with_known_size_is_broadcast_without_shuffle(spark):
    df = materialize(spark.range(N_ROWS).withColumn("key", F.col("id") % 3))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        totals_df = df.groupBy("key").agg(F.sum("id").alias("total"))
        assert "SortMergeJoin" in get_physical_plan(
            Lookup(["key"], totals_df).apply(df)
        )
        plan = get_physical_plan(Lookup(["key"], with_known_size(totals_df)).apply(df))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_long_lookup_chain_preserves_column_order(spark):
    lookups = [
        Lookup(["id"], spark.range(2).withColumn(f"c{n}", F.lit(n))) for n in range(10)
    ]
    assert rows_of(apply_lookups(spark.range(1), lookups)) == [(0, *range(10))]


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_key(skewed_rows(spark), ["key"], ["id"], 2)
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]
    assert rows_of(top_df.filter("key = 7")) == [(0, 7, 1), (3, 7, 2)]


@pytest.mark.parametrize("keys", [[], "id"])
def test_lookup_requires_non_empty_key_list(spark, keys):
    with pytest.raises(ValueError, match="non-empty list"):
        Lookup(keys, spark.range(1))


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("threshold", ["16", "4k"])
def test_rows_that_cannot_match_are_prefiltered_before_shuffle(
    spark, match_nulls, threshold
):
    df = skewed_rows(spark)
    lookup_df = materialize(df.filter("id % 2 = 0").select("key").distinct())
    renamed_df = lookup_df.toDF("twin")
    join_condition = (
        df.key.eqNullSafe(renamed_df.twin) if match_nulls else df.key == renamed_df.twin
    )
    lookup = Lookup(["key"], lookup_df, match_nulls=match_nulls)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for join_type, filter_rows in (
            ("left_semi", lookup.matching),
            ("left_anti", lookup.not_matching),
        ):
            filtered_df = filter_rows(df)
            downstream_plan, prefilter_join, _ = get_physical_plan(
                filtered_df
            ).partition("BroadcastHashJoin")
            assert prefilter_join and "SortMergeJoin" in downstream_plan
            assert_same_table(
                filtered_df, df.join(renamed_df, join_condition, join_type)
            )
