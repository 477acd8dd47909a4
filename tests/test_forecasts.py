"""Tests for effects model accuracy relative to the baseline, and for blend weight fitting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.demand import squared_error
from shelfcast.models.baseline import BaselineModel
from shelfcast.models.blend import fit_blend_weight
from shelfcast.models.effects import EffectsModel
from shelfcast.operators.periods import split_train_test
from shelfcast.plans.inputs import read_labelled_history
from shelfcast.sources.schemas import REQUESTS
from shelfcast.sources.tables import read_table
from tests.support import table

EXPECTED_EXAMPLE_FORECAST = [
    (0, pytest.approx(15), "pair"),
    (1, pytest.approx(2**3.2 - 1), "product"),
    (2, pytest.approx(3), "pair"),
    (3, pytest.approx(7), "global"),
]


def test_effects_model_outperforms_baseline_on_unseen_pairs(spark, medium_dir):
    train_df, test_df = split_train_test(read_labelled_history(spark, medium_dir), 7)
    unseen_pairs_df = test_df.join(train_df, ["product_id", "client_id"], "left_anti")
    effects_mse, baseline_mse = (
        model.fit(train_df)
        .predict(unseen_pairs_df)
        .agg(F.avg(squared_error()))
        .first()[0]
        for model in (EffectsModel, BaselineModel)
    )
    assert effects_mse < 0.9 * baseline_mse


@pytest.mark.parametrize(("label", "weight"), [(1.5, 0.25), (9.0, 1.0), (0.0, 0.0)])
def test_blend_weight_minimizes_error_within_unit_interval(spark, label, weight):
    scored_df = table(
        spark, [(1.0, 3.0, label)], "base double, other double, log_demand double"
    )
    assert fit_blend_weight(scored_df, "base", "other") == weight
