"""Tests for slicing and sampling: exact sizes, uniformity and independence from partitioning."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.positions import (
    OrderedValues,
    sample_exact,
    sample_keys,
    slice_rows,
)
from shelfcast.plans.inputs_sql import KEYS, SIDES
from shelfcast.plans.sampling import sample_client_panel, sample_history, slice_history
from shelfcast.sources.schemas import HISTORY
from shelfcast.sources.tables import read_table
from tests.support import assert_same_table, get_physical_plan, rows_of, run_sql, table

_rng = random.Random(3)
IDS = sorted(
    {-(2**63), 2**63 - 1, *range(-20, 20), *range(10**9, 10**9 + 300, 3)}
    | {_rng.randrange(-(2**63), 2**63) for _ in range(200)}
)


@pytest.fixture(scope="module")
def ids(spark):
    shuffled = random.Random(4).sample(IDS, len(IDS))
    return table(spark, [(value,) for value in shuffled], "id bigint")


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_values(df):
    return [value for (value,) in rows_of(df)]


def test_ordered_values_returns_value_at_each_position(ids):
    values_by_position = OrderedValues(ids, F.col("id")).at(range(len(IDS) + 2))
    assert values_by_position == dict(enumerate(IDS, start=1))


@pytest.mark.parametrize(
    ("skip", "take"),
    [(0, None), (0, 0), (0, 1), (150, 60), (5, None), (300, 999), (999, 1)],
)
def test_slice_selects_rows_by_position(ids, skip, take):
    sliced_df = slice_rows(ids, "id", skip, take)
    assert collect_values(sliced_df) == IDS[skip:][:take]
    assert "Exchange" not in get_physical_plan(sliced_df)


@pytest.mark.parametrize("take", [None, 1, 3, 200])
def test_slice_skips_listed_positions(ids, take):
    skip = [5, 1, 4, 4, 170, len(IDS), 9999]
    remaining_ids = [
        value for position, value in enumerate(IDS, start=1) if position not in skip
    ]
    assert collect_values(slice_rows(ids, "id", skip, take)) == remaining_ids[:take]


def test_slice_skips_large_list_of_positions(spark):
    sparse_df = spark.range(200_000).selectExpr(
        "id + 1 AS position", "7 * id + id % 3 AS line_no"
    )
    skip = random.Random(5).sample(range(1, 200_001), 20_000)
    skipped_df = sparse_df.exceptAll(slice_rows(sparse_df, "line_no", skip))
    assert collect_values(skipped_df.select("position")) == sorted(skip)


@pytest.mark.parametrize(("skip", "take"), [(-1, 1), (0, -1), ([0], 1)])
def test_slice_rejects_invalid_arguments(ids, skip, take):
    with pytest.raises(ValueError):
        slice_rows(ids, "id", skip, take)


@pytest.mark.parametrize("percent", [0, 0.1, 10, 33.3, 100])
def test_sample_has_exact_size(ids, percent):
    sampled_ids = collect_values(sample_exact(ids, "id", percent, seed=1))
    assert (
        len(sampled_ids) == len(set(sampled_ids)) == math.ceil(len(IDS) * percent / 100)
    )


def test_sample_depends_on_seed_but_not_partitioning(ids):
    sampled_ids = collect_values(sample_exact(ids, "id", 20, seed=1))
    assert (
        collect_values(sample_exact(ids.repartition(5), "id", 20, seed=1))
        == sampled_ids
    )
    assert collect_values(sample_exact(ids, "id", 20, seed=2)) != sampled_ids


def test_sample_of_empty_table_is_empty(ids):
    assert sample_exact(ids.limit(0), "id", 10, seed=1).collect() == []


def test_history_sample_is_uniform_across_weeks_and_positions(spark, data_dir):
    history_rows = rows_of(read_table(spark, data_dir, HISTORY))
    sampled_rows = set(rows_of(sample_history(spark, data_dir)))
    assert sampled_rows <= set(history_rows)
    assert len(sampled_rows) == len(history_rows) - 9 * len(history_rows) // 10
    population_counts = Counter()
    sample_counts = Counter()
    for position, row in enumerate(history_rows):
        strata = [("week", row[1]), ("tenth", 10 * position // len(history_rows))]
        population_counts.update(strata)
        sample_counts.update(strata if row in sampled_rows else [])
    for stratum, size in population_counts.items():
        assert abs(sample_counts[stratum] - size / 10) <= 1.5 * math.sqrt(size) + 1


def test_panel_includes_all_rows_of_sampled_clients_from_both_tables(spark, data_dir):
    panel = sample_client_panel(spark, data_dir).toArrow()
    expected_sql = f"""
        WITH {SIDES} SELECT side, row_id, {KEYS}, adj_demand FROM sides
        WHERE client_id IN (SELECT client_id FROM panel)"""
    assert_same_table(panel, run_sql(data_dir, expected_sql, panel=panel))
    all_clients_sql = (
        f"WITH {SIDES} SELECT DISTINCT client_id FROM sides WHERE client_id IS NOT NULL"
    )
    n_clients = run_sql(data_dir, all_clients_sql).num_rows
    assert (
        abs(len(panel["client_id"].unique()) - n_clients / 10)
        <= 1.5 * math.sqrt(n_clients) + 1
    )


def test_key_sampling_is_independent_of_other_rows(ids):
    sampled_ids = collect_values(sample_keys(ids, "id", 50, seed=1))
    assert collect_values(sample_keys(ids.filter("id > 0"), "id", 50, 1)) == [
        v for v in sampled_ids if v > 0
    ]
    assert collect_values(sample_keys(ids, "id", 100, seed=1)) == IDS
    assert collect_values(sample_keys(ids, "id", 0, seed=1)) == []


def test_slice_history_applies_only_specified_bounds(spark, medium_dir):
    line_nos = run_sql(medium_dir, "SELECT line_no FROM demand_history ORDER BY 1")[
        0
    ].to_pylist()
    for options, expected in (
        ({}, line_nos),
        ({"skip": 5}, line_nos[5:]),
        ({"take": 5}, line_nos[:5]),
    ):
        result = slice_history(spark, medium_dir, **options).select("line_no").toArrow()
        assert sorted(result[0].to_pylist()) == expected
