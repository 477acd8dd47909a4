"""Tests for column alignment, sentinel filling, and splitting and filtering by period."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.frames import align_columns, fill_sentinel, flag_sentinel
from shelfcast.operators.periods import latest_period, split_name, split_periods
from tests.support import rows_of, table


def test_align_columns_keeps_shared_columns_in_original_order(spark):
    first_df = table(spark, [], "a int, only_first int, b int, label int")
    second_df = table(spark, [], "b int, only_second int, a int")
    aligned_dfs = align_columns(first_df, second_df, keep=["label"])
    assert [df.columns for df in aligned_dfs] == [["a", "b", "label"], ["b", "a"]]


def test_fills_and_flags_nulls_in_numeric_and_string_columns(spark):
    rows = [(None, None, None, None), (1, 2**53 + 1, 0.0, "x")]
    df = table(spark, rows, "id int, key bigint, weight double, name string")
    columns = ["key", "weight", "name"]
    assert rows_of(flag_sentinel(fill_sentinel(df, columns), columns)) == [
        (1, 2**53 + 1, 0.0, "x", 0, 0, 0),
        (None, -1, -1.0, "-1", 1, 1, 1),
    ]


def test_fill_sentinel_rejects_unsupported_types(spark):
    with pytest.raises(TypeError, match="boolean"):
        fill_sentinel(table(spark, [], "flag boolean"), ["flag"])


@pytest.mark.parametrize("listed", [[], [3], [3, 5, 40]])
def test_period_split_is_disjoint_and_complete(spark, listed):
    weeks = [2, 3, 3, 5, 9, None]
    selected_df, remaining_df = split_periods(
        table(spark, [(w,) for w in weeks], "week_num int"), listed
    )
    assert rows_of(selected_df) == [(week,) for week in weeks if week in listed]
    assert rows_of(remaining_df) == [(week,) for week in weeks if week not in listed]


def test_rejects_overlapping_splits(spark):
    with pytest.raises(ValueError, match="more than one"):
        split_name({"encode": [3, 4], "fit": [4, 5]}, rest="validate")


def test_latest_period_is_global_not_per_key(spark):
    df = table(spark, [(1, 3), (1, 4), (2, 3)], "key int, week_num int")
    assert rows_of(df.filter(F.col("week_num") == latest_period(df))) == [(1, 4)]
