"""Forecast error metrics for rows that have both a prediction and a label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import DEMAND
from shelfcast.functions.demand import rmse_from_mse, squared_error, to_units

ERROR_TOTALS = ("n_rows", "squared_error", "actual_units", "forecast_units")


def error_totals(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :data:`ERROR_TOTALS` per group. They are additive across groups and micro-batches.

    A model with no history produces no predictions, in which case the result is empty.
    """
    totals = predictions.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.sum(squared_error()).alias("squared_error"),
        F.sum(DEMAND).alias("actual_units"),
        F.sum(to_units()).alias("forecast_units"),
    )
    return totals.filter(F.col("squared_error").isNotNull())


def build_error_report(totals: DataFrame) -> DataFrame:
    """Replace the sum of squared errors with ``rmsle``."""
    rmsle = rmse_from_mse(F.col("squared_error") / F.col("n_rows"))
    return totals.withColumn("squared_error", rmsle).withColumnRenamed(
        "squared_error", "rmsle"
    )
