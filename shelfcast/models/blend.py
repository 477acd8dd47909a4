"""Blend two forecasts on the log scale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LOG_DEMAND

# Fallback for when the two forecasts are identical, so every weight gives the same error.
EQUAL_WEIGHT = 0.5


def fit_blend_weight(scored_df: DataFrame, base_col: str, other_col: str) -> float:
    """Return the weight of ``other_col`` in [0, 1] that minimizes the blend's squared error.

    The error is quadratic in the weight, so a single aggregation gives the closed-form solution.
    """
    prediction_diff = F.col(other_col) - F.col(base_col)
    residual = F.col(LOG_DEMAND) - F.col(base_col)
    optimal_weight = F.try_divide(
        F.sum(prediction_diff * residual), F.sum(prediction_diff * prediction_diff)
    )
    weight = scored_df.agg(optimal_weight).first()[0]
    return EQUAL_WEIGHT if weight is None else min(max(weight, 0.0), 1.0)


def blend(base_col: str, other_col: str, weight: float) -> Column:
    """Return the weighted mean of two predictions, clamped to their range against rounding error."""
    mean = (1 - weight) * F.col(base_col) + weight * F.col(other_col)
    return F.greatest(
        F.least(base_col, other_col), F.least(mean, F.greatest(base_col, other_col))
    )
