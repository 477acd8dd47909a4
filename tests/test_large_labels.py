"""Tests for joining large datasets to their labels."""

import pytest
from shelfcast.plans import features, features_sql
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    recording_writes,
    rows_per_task,
    session_settings,
)


def test_training_matrix_joins_labels_only_in_final_result(spark, awkward_dir):
    with rows_per_task(300), session_settings(spark, NO_BROADCAST_CONF):
        with recording_writes() as written:
            matrix_df = features.training_matrix(spark, awkward_dir)
        assert not [plan for _, plan in written if "hashpartitioning(line_no" in plan]
        assert_matches_sql(matrix_df, awkward_dir, features_sql.TRAINING_MATRIX)
