"""Log-scale transforms and error metrics for averaging, modelling and scoring demand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.columns import DEMAND, LOG_DEMAND, PREDICTION

# Errors below this threshold are floating-point noise from averaging equal values.
ZERO_TOLERANCE = 1e-9


def to_log(units: Column | str = DEMAND) -> Column:
    """Return ln(1 + units), which keeps rare large orders from dominating."""
    return F.log1p(units)


def to_units(log_value: Column | str = PREDICTION) -> Column:
    """Invert :func:`to_log` without rounding or clipping."""
    return F.expm1(log_value)


def clip_to_zero(units: Column) -> Column:
    """Clip negative values and floating-point noise to 0, preserving nulls."""
    return F.when(units < ZERO_TOLERANCE, 0.0).otherwise(units)


def log_mean(units: Column | str = DEMAND) -> Column:
    """Aggregate a group to its mean on the log scale, converted back to units."""
    return to_units(F.avg(to_log(units)))


def squared_error(
    prediction_col: str = PREDICTION, label_col: str = LOG_DEMAND
) -> Column:
    """Return the squared difference between the prediction and the label."""
    error = F.col(prediction_col) - F.col(label_col)
    return error * error


def rmse_from_mse(mean_squared_error: Column) -> Column:
    """Convert MSE to RMSE. On the log scale this equals the RMSLE of the units."""
    rmse = F.sqrt(mean_squared_error)
    return F.when(rmse < ZERO_TOLERANCE, 0.0).otherwise(rmse)
