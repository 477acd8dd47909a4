"""Idempotent pipeline that ingests delivered files and revisions, then publishes a forecast."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.demand import clip_to_zero, to_units
from shelfcast.models.baseline import BaselineModel, grain_name
from shelfcast.operators.frames import union_by_name
from shelfcast.plans.ingestion import load_feed
from shelfcast.plans.inputs import read_delivered_lines
from shelfcast.session import run_concurrently
from shelfcast.sources.booked_history import DELIVERED, REVISED, BookedHistory
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import HISTORY, REQUESTS, REVISIONS
from shelfcast.sources.tables import read_table


def deliveries_to_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new files and revisions into ``booked_history``, and forecast all requests from it.

    Requests come from the requests table, plus any delivered requests with a new ID. Each forecast
    includes the number of rows averaged, and how many of them came from files and from revisions.
    Also writes the ``forecast`` file, and every rejected line with its reason to ``quarantine``.

    Each step commits independently and skips data it has already processed. Reruns on the same
    directory are therefore incremental, arrival order does not matter, and an interrupted run
    loses no data.
    """
    folder = OutputFolder(spark, output_dir)
    lines = read_delivered_lines(spark, data_dir)
    history = BookedHistory(spark, folder.path("booked_history"))
    steps = [partial(load_feed, lines, feed, folder) for feed in ("history", "request")]
    if not history.exists():
        steps.append(partial(history.book, read_table(spark, data_dir, HISTORY)))
    history_feed, request_feed, *_ = run_concurrently(spark, *steps)
    history.add_deliveries(history_feed)
    history.apply(read_table(spark, data_dir, REVISIONS))

    table_requests = read_table(spark, data_dir, REQUESTS)
    file_requests = (
        request_feed.accepted()
        .join(table_requests, "id", "left_anti")
        .select(*REQUESTS.names)
    )
    requests = _union_with_labels("origin", table=table_requests, file=file_requests)
    rejected = [
        request_feed.quarantined(),
        request_feed.clashing(table_requests, REQUESTS.name),
    ]
    quarantine = _union_with_labels(
        "feed", history=history_feed.quarantined(), request=union_by_name(rejected)
    )

    outcome = F.col("outcome")
    count_conditions = {
        "n_delivered": outcome == DELIVERED,
        "n_revised": outcome.isin(*REVISED),
    }
    predictions = BaselineModel.fit(history.read(), **count_conditions).predict(
        requests
    )
    units = clip_to_zero(to_units()).alias("demanda_uni_equil")
    forecasts = predictions.select(
        "id",
        "origin",
        units,
        grain_name().alias("answered_by"),
        "n_rows",
        *count_conditions,
    )
    forecasts, _ = run_concurrently(
        spark,
        partial(folder.write, "forecast_answers", forecasts),
        partial(folder.write, "quarantine", quarantine),
    )
    folder.write_forecast("forecast", forecasts)
    return forecasts


def _union_with_labels(label_col: str, **tables: DataFrame) -> DataFrame:
    return union_by_name(
        df.withColumn(label_col, F.lit(label)) for label, df in tables.items()
    )
