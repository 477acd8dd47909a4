"""Tests for encoders and features: a worked example, missing and unseen keys, and label leakage."""

import math
import re
from dataclasses import replace

import pytest

from shelfcast.models.features import FEATURES, MODEL_INPUTS, FeatureModel
from shelfcast.plans import encoding, features
from shelfcast.plans.preparation import stage_enriched_history
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.scratch import fits_broadcast
from tests import made_up
from tests.support import (
    assert_same_table,
    get_physical_plan,
    rows_of,
    session_settings,
)

LN_2 = math.log(2)


def to_log2_units(row, *columns):
    """Convert log demand columns to units of ln 2, leaving the -1 sentinel unchanged."""
    return [
        -1 if row[column] == -1 else round(row[column] / LN_2, 3) for column in columns
    ]


@pytest.fixture(scope="module")
def worked_requests(spark, worked_example_dir):
    return sorted(features.build_features(spark, worked_example_dir).collect())


def test_model_has_61_inputs_and_52_features():
    assert (len(set(MODEL_INPUTS)), len(set(FEATURES))) == (61, 52)


def test_hierarchy_means_span_all_weeks(worked_requests):
    columns = [f"level{level}_mean" for level in (1, 2, 3, 4)]
    assert [to_log2_units(row, *columns) for row in worked_requests] == [
        [3.2, 4, 3.667, 2],
        [3.2, -1, -1, -1],
        [2, 2, 2, 2],
        [-1, -1, -1, -1],
    ]


def test_hierarchy_medians_use_global_latest_week(worked_requests):
    columns = [f"level{level}_median_week" for level in (1, 2, 3, 4)]
    assert [to_log2_units(row, *columns) for row in worked_requests] == [
        [5, 6, 7, -1],
        [5, -1, -1, -1],
        [-1, -1, -1, -1],
        [-1, -1, -1, -1],
    ]


def test_unseen_category_uses_priors_and_is_not_flagged_missing(worked_requests):
    product_stats = [
        (
            *to_log2_units(row, "product_id_mean", "product_id_median"),
            row.product_id_count,
        )
        for row in worked_requests
    ]
    assert product_stats == [(3.2, 3, 5), (3.2, 3, 5), (2, 2, 1), (3, 2.5, 0)]
    assert {row.product_id_na for row in worked_requests} == {0}


def test_flags_unlisted_product_but_not_product_without_weight(worked_requests):
    flags = [
        (row.weight, row.weight_na, row.brand, row.brand_na)
        for row in worked_requests[2:]
    ]
    assert flags == [(0, 0, "ZUV", 0), (-1, 1, "-1", 1)]
    assert not any(None in row for row in worked_requests)


@pytest.mark.parametrize(
    ("job", "changed_from", "compared_up_to"),
    [(features.holdout_features, 6, 99), (encoding.expanding_week_features, 7, 7)],
)
def test_future_labels_and_sales_do_not_leak_into_features(
    spark, awkward_dir, tmp_path, job, changed_from, compared_up_to
):
    tables = made_up.make_edge_case_tables()
    tables["demand_history"] = [
        row if row[1] < changed_from else (*row[:7], 900, 900.0, 90, 90.0, 810)
        for row in tables["demand_history"]
    ]
    original_df, modified_df = (
        job(spark, data_dir).filter(f"week_num <= {compared_up_to}").drop("log_demand")
        for data_dir in (awkward_dir, made_up.write_tables(tmp_path, tables))
    )
    assert_same_table(modified_df, original_df)


def test_encode_mean_accepts_custom_measure_and_keys(spark, worked_example_dir):
    result_df = encoding.encode_mean(
        spark, worked_example_dir, measure="adj_demand", keys=["client_id"]
    )
    means_df = result_df.select("client_id", "adj_demand_mean").distinct()
    assert rows_of(means_df) == [(10, 33.8), (11, 0.0), (12, None)]


@pytest.mark.parametrize(
    ("week", "medians"),
    [(4, [7, 3, None]), (None, [31, None, None]), (8, [None, None, None])],
)
def test_week_median_is_joined_to_rows_from_all_weeks(
    spark, worked_example_dir, week, medians
):
    result_df = encoding.encode_week_median(
        spark, worked_example_dir, measure="adj_demand", keys=["product_id"], week=week
    )
    rows = result_df.collect()
    assert len(rows) == 10
    assert {row[2:] for row in rows} == set(enumerate(medians, start=1))


def test_each_named_statistic_has_its_own_default(spark, worked_example_dir):
    result_df = encoding.encode_named_stats(
        spark,
        worked_example_dir,
        column="product_id",
        statistics=["max", "count"],
        defaults=[9, 8],
    )
    assert rows_of(result_df.drop("side", "row_id").distinct()) == [
        (1, 0, pytest.approx(7 * LN_2), 5),
        (2, 0, pytest.approx(2 * LN_2), 1),
        (3, 0, 9, 8),
    ]
    with pytest.raises(ValueError, match="as many defaults"):
        encoding.encode_named_stats(spark, worked_example_dir, defaults=[0])


@pytest.mark.parametrize("job", [encoding.encode_mean, encoding.encode_week_median])
def test_empty_key_list_raises_before_reading_data(job):
    with pytest.raises(ValueError, match="non-empty list"):
        job(None, "nowhere", keys=[])


def test_large_statistics_tables_require_two_shuffle_joins(spark, small_dir):
    history_df = stage_enriched_history(small_dir, OutputFolder(spark))
    model = FeatureModel.fit(history_df, OutputFolder(spark))
    # Only per-client statistics grow with the data. Simulate that by shrinking the other tables.
    model = replace(
        model,
        levels=[
            replace(model.levels[0], table=model.levels[0].table.limit(5)),
            *model.levels[1:],
        ],
        categories={
            n: t if "client" in n else t.limit(5) for n, t in model.categories.items()
        },
    )
    expected = model.transform(history_df).toArrow()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        large_tables = [
            model.levels[1].table,
            *map(model.categories.get, ["client_id", "client_name"]),
        ]
        assert not any(map(fits_broadcast, large_tables))
        encoded_df = model.transform(history_df)
        assert (
            len(
                re.findall(
                    "SortMergeJoin|ShuffledHashJoin", get_physical_plan(encoded_df)
                )
            )
            == 2
        )
        assert_same_table(encoded_df, expected)


def test_encoders_accept_dimension_attributes_and_read_only_required_tables(
    spark, tmp_path
):
    def write_inputs_with(dimension):
        tables = made_up.make_example_tables()
        required_tables = {
            name: tables[name]
            for name in ("demand_history", "demand_requests", dimension)
        }
        return made_up.write_tables(tmp_path / dimension, required_tables)

    def collect_requests(encoded_df):
        return [row[2:] for row in rows_of(encoded_df.filter("side = 'request'"))]

    by_state_df = encoding.encode_mean(
        spark, write_inputs_with("depot_towns"), keys=["state"]
    )
    assert (
        collect_requests(by_state_df)
        == [("COSTA", pytest.approx(2.5 * (1 + 7 + 31 + 3) / 4))] * 4
    )
    by_name_df = encoding.encode_week_median(
        spark,
        write_inputs_with("client_directory"),
        measure="adj_demand",
        keys=["client_name"],
        week=5,
    )
    assert collect_requests(by_name_df) == [
        ("LA ESQUINA", 79),
        (None, None),
        *[("LA ESQUINA", 79)] * 2,
    ]
    by_brand_df = encoding.encode_named_stats(
        spark,
        write_inputs_with("product_catalog"),
        column="brand",
        statistics=["count"],
    )
    assert collect_requests(by_brand_df) == [
        ("QEL", 0, 5),
        ("QEL", 0, 5),
        ("ZUV", 0, 1),
        ("-1", 1, 0),
    ]
