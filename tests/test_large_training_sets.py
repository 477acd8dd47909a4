"""Tests for shuffles and intermediate reads and writes in the boosted model's jobs."""

from unittest import mock
from shelfcast.plans import features, features_sql
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
)


def enriched_history(spark):
    """Build synthetic deliveries with many clients but few products, routes and depots."""
    base_df = spark.range(30_000, numPartitions=2).selectExpr(
        "id AS line_no",
        "int(3 + id % 7) AS week_num",
        "id % 3 AS depot_id",
        "1L AS channel_id",
        "nullif(id % 4, 3) AS route_id",
        "if(id % 97 = 0, NULL, xxhash64(id DIV 3 % 6000)) AS client_id",
        "id % 5 AS product_id",
        "ln(1 + id % 11) AS log_demand",
    )
    attribute_exprs = (
        *(f"string(product_id % 2) AS {name}" for name in ("short_name", "brand")),
        *(
            f"product_id / 2 AS {name}"
            for name in ("weight", "pieces", "weight_per_piece")
        ),
        *(f"string(nullif(depot_id, 1)) AS {name}" for name in ("town", "state")),
        "string(client_id) AS client_name",
    )
    return materialize(base_df.selectExpr("*", *attribute_exprs))


def test_correlation_job_stages_only_required_weeks_and_columns(spark, awkward_dir):
    folder = OutputFolder(spark)
    with mock.patch.object(features, "OutputFolder", return_value=folder):
        correlations_df = features.feature_target_correlation(spark, awkward_dir)
    staged_df = folder.read("enriched_history")
    assert {row.week_num for row in staged_df.collect()} == {3, 4, 5, 6, 7}
    assert not [
        name for name in staged_df.columns if name.startswith(("sales", "returns"))
    ]
    assert_matches_sql(
        correlations_df, awkward_dir, features_sql.FEATURE_TARGET_CORRELATION
    )
