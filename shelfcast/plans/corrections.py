"""Jobs that apply revisions to stored history and update the forecasts derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import DEMAND, PAIR
from shelfcast.models.baseline import BaselineModel
from shelfcast.operators.revisions import apply_revisions
from shelfcast.sources.booked_history import BookedHistory
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import HISTORY, REQUESTS, REVISIONS
from shelfcast.sources.scratch import ScratchTable
from shelfcast.sources.stored import KeyedTable
from shelfcast.sources.tables import read_table

# Relative tolerance for forecast differences caused by floating-point summation order.
_FLOAT_TOLERANCE = 1e-12


def upsert_history_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all revisions into the ``booked_history`` table and return it.

    The first run writes history partitioned by week. Later runs rewrite only the weeks that have
    new revisions.
    """
    history = BookedHistory(
        spark, OutputFolder(spark, output_dir).path("booked_history")
    )
    if not history.exists():
        history.book(read_table(spark, data_dir, HISTORY))
    history.apply(read_table(spark, data_dir, REVISIONS))
    return history.read()


def reforecast_after_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the published baseline forecast using revised history.

    The ``published_forecast`` table stores each request's forecast before and after revisions.
    Only new or changed forecasts are upserted. Withdrawn requests remain in the table but are
    excluded from the result.
    """
    history = read_table(spark, data_dir, HISTORY)
    requests = read_table(spark, data_dir, REQUESTS)
    path = OutputFolder(spark, output_dir).path("published_forecast")
    published = KeyedTable(spark, path, ["id"])
    units = F.col("demanda_uni_equil")
    answered_by = F.col("answered_by")
    before_cols = [
        units.alias("forecast_before"),
        answered_by.alias("answered_by_before"),
    ]
    after_cols = [units.alias("forecast_after"), answered_by.alias("answered_by_after")]
    original = BaselineModel.fit(history).forecast(requests)
    if published.exists():
        original = _get_changed_forecasts(original, published.read(), "before")
    published.upsert(original.select("id", *before_cols, *after_cols))

    revised = apply_revisions(history, read_table(spark, data_dir, REVISIONS))
    # Materialize because the model scans history once per level and revisions are costly to apply.
    with ScratchTable(revised.select(*PAIR, DEMAND)) as train_df:
        changed = _get_changed_forecasts(
            BaselineModel.fit(train_df).forecast(requests), published.read(), "after"
        )
        published.upsert(
            changed.select("id", "forecast_before", "answered_by_before", *after_cols)
        )
    return published.read().join(requests.select("id"), "id", "left_semi")


def _get_changed_forecasts(
    forecast: DataFrame, published: DataFrame, suffix: str
) -> DataFrame:
    """Return forecasts that are new or differ from the published columns ending in ``suffix``."""
    units = F.col("demanda_uni_equil")
    published_units = F.col(f"forecast_{suffix}")
    same_units = units.eqNullSafe(published_units) | (
        F.abs(units - published_units) <= _FLOAT_TOLERANCE * units
    )
    is_unchanged = same_units & (F.col("answered_by") == F.col(f"answered_by_{suffix}"))
    return forecast.join(published, "id", "left").filter(
        ~F.coalesce(is_unchanged, F.lit(False))
    )
