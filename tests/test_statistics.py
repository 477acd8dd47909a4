"""Compare grouped statistics with Python's standard library, covering both median algorithms."""

import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.operators.statistics import (
    STATISTICS,
    compute_median_by_bins,
    compute_quantiles_by_bins,
    count_values,
    describe,
)
from shelfcast.operators.summary import summarize
from tests.support import NO_BROADCAST_CONF, rows_of, session_settings, table

REFERENCE_AGGREGATES = {
    "count": len,
    "sum": sum,
    "min": min,
    "max": max,
    "median": statistics.median,
    "mean": statistics.fmean,
    "var": lambda values: statistics.variance(values) if len(values) > 1 else None,
    "std": lambda values: statistics.stdev(values) if len(values) > 1 else None,
    "nunique": lambda values: len(set(values)),
}

GROUPS = {
    None: [5.0, 7.0],
    1: [0.1, 0.1, 0.1],
    2: [4.0],
    3: [None, 1.0, 2.0, 2.0, 9.0, 9.0, 9.0],
    4: [-0.0, 0.0, -1e9, 1e9, None],
    5: [100.0, 100.001, 100.002, 100.003],
    6: [None, None],
}

amounts = st.one_of(
    st.none(),
    st.floats(-1e300, 1e300),
    st.floats(99.99, 100.01),
    st.integers(-2, 2).map(float),
)


@pytest.mark.parametrize("few_values", [True, False])
def test_all_statistics_match_python_reference(spark, few_values):
    rows = [(key, value) for key, values in GROUPS.items() for value in values]
    df = table(spark, rows, "key int, amount double")
    stat_names = list(STATISTICS)
    with session_settings(spark, NO_BROADCAST_CONF):
        result = describe(
            df, ["key"], "amount", stat_names, few_values=few_values
        ).collect()
    assert {row.key for row in result} == set(GROUPS)
    for row in result:
        values = [value for value in GROUPS[row.key] if value is not None]
        for name in STATISTICS:
            is_defined = values or name in ("count", "nunique")
            expected = REFERENCE_AGGREGATES[name](values) if is_defined else None
            expected_approx = (
                None if expected is None else pytest.approx(expected, rel=1e-5)
            )
            assert row[name] == expected_approx, (row.key, name)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(amounts, min_size=1, max_size=12), min_size=10, max_size=30))
def test_binned_median_is_exact(spark, groups):
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    counts_df = count_values(
        table(spark, rows, "key int, amount double"), ["key"], "amount"
    )
    non_null_groups = [
        [value for value in values if value is not None] for values in groups
    ]
    expected = [
        statistics.median(values) if values else None for values in non_null_groups
    ]
    assert rows_of(compute_median_by_bins(counts_df, ["key"])) == list(
        enumerate(expected)
    )


def test_median_of_high_cardinality_group(spark):
    df = spark.range(200_000).select(
        F.lit(1).alias("key"), (F.col("id") / 100).alias("amount")
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        assert rows_of(describe(df, ["key"], "amount", ["median"])) == [(1, 999.995)]


def test_summary_preserves_integer_precision(spark):
    large_int = 2**53 + 1
    df = table(
        spark,
        [(None, large_int), (None, 2), (None, 4), (1, None)],
        "key int, units bigint",
    )
    assert rows_of(summarize(df, ["key"], ["units"]).drop("units_mean")) == [
        (1, 0, None, None, None, None),
        (None, 3, large_int + 6, 2, large_int, 4.0),
    ]


@pytest.mark.parametrize("names", [[], ["mode"]])
def test_describe_rejects_empty_or_unknown_statistics(spark, names):
    with pytest.raises(ValueError, match="expected some of"):
        describe(spark.range(1), ["id"], "id", names)


def test_quantiles_use_nearest_rank_method(spark):
    rows = [(size, n / 1e6 - 2) for size in (1, 10, 11, 30) for n in range(1, size + 1)]
    rows += [(0, value) for value in (None, 4.0, 4.0, 4.0, -4.0)]
    counts_df = count_values(table(spark, rows, "key int, x double"), ["key"], "x")
    ranks_by_size = {1: (1, 1), 10: (1, 9), 11: (2, 10), 30: (3, 27)}
    expected = [
        (size, size, *(n / 1e6 - 2 for n in ranks))
        for size, ranks in ranks_by_size.items()
    ]
    quantiles_df = compute_quantiles_by_bins(counts_df, ["key"], low=0.1, high=0.9)
    assert rows_of(quantiles_df) == [(0, 4, -4, 4), *expected]
