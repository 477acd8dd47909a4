"""Build enriched tables and labels from the five raw inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import DEMAND, MEASURES, WEEK
from shelfcast.operators.dimensions import Dimensions, first_client_names
from shelfcast.operators.frames import union_history_and_requests, estimate_task_count
from shelfcast.operators.labels import target_table
from shelfcast.operators.periods import (
    ENCODE_WEEKS,
    FIT_WEEKS,
    split_name,
    split_periods,
)
from shelfcast.plans.inputs import (
    ALL_ROWS,
    RowRange,
    read_dimensions,
    read_labelled_history,
    read_products,
)
from shelfcast.session import run_concurrently
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import CLIENTS, REQUESTS
from shelfcast.sources.tables import read_table

ENRICHED_HISTORY = "enriched_history"
ENRICHED_REQUESTS = "enriched_requests"
TARGET = "target"


def stage_prepared_tables(
    data_dir: str, folder: OutputFolder, rows: RowRange = ALL_ROWS
) -> None:
    """Write enriched history and its labels (both partitioned by week) and enriched requests."""
    spark = folder.spark
    dimensions = read_dimensions(spark, data_dir)
    history = read_labelled_history(spark, data_dir, rows)
    requests = rows.read(spark, data_dir, REQUESTS)
    run_concurrently(
        spark,
        partial(_write_enriched_history, history, dimensions, folder),
        partial(folder.write, TARGET, target_table(history), [WEEK]),
        partial(folder.write, ENRICHED_REQUESTS, dimensions.enrich(requests)),
    )


def stage_enriched_history(
    data_dir: str,
    folder: OutputFolder,
    *,
    with_sales: bool = True,
    weeks: Sequence[int] | None = None,
) -> DataFrame:
    """Write only the enriched history, for jobs that do not score requests.

    No feature uses sales or returns, so feature-only jobs can drop them with ``with_sales=False``.
    Pass ``weeks`` to avoid shuffling and writing weeks the job does not need.
    """
    history = read_labelled_history(folder.spark, data_dir)
    if weeks is not None:
        history = split_periods(history, weeks)[0]
    if not with_sales:
        history = history.drop(*(name for name in MEASURES if name != DEMAND))
    return _write_enriched_history(
        history, read_dimensions(folder.spark, data_dir), folder
    )


def _write_enriched_history(
    history: DataFrame, dimensions: Dimensions, folder: OutputFolder
) -> DataFrame:
    """Join history to the dimension tables and write it partitioned by week.

    Joining a large client table sorts the rows in each task, so tasks must be kept small.
    """
    enriched = dimensions.enrich_history(history, estimate_task_count(history))
    return folder.write(ENRICHED_HISTORY, enriched, [WEEK])


def prepare_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows: RowRange = ALL_ROWS,
) -> DataFrame:
    """Add product, depot and client attributes to history and requests, and derive the labels.

    Writes ``enriched_history``, ``enriched_requests`` and ``target``, and returns the union of
    the first two.
    """
    folder = OutputFolder(spark, output_dir)
    stage_prepared_tables(data_dir, folder, rows)
    return union_history_and_requests(
        folder.read(ENRICHED_HISTORY), folder.read(ENRICHED_REQUESTS)
    )


def parse_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the short name, brand, weight and piece count from each product name."""
    return read_products(spark, data_dir)


def clean_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clients, keeping the first entry per id, and normalize whitespace in names."""
    clients = first_client_names(read_table(spark, data_dir, CLIENTS))
    return clients.select("client_id", "client_name", "line_no")


def staged_csv_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the enriched requests as CSV for a downstream process and read them back."""
    enriched = read_dimensions(spark, data_dir).enrich(
        read_table(spark, data_dir, REQUESTS)
    )
    folder = OutputFolder(spark, output_dir)
    name = f"{ENRICHED_REQUESTS}_csv"
    folder.write_csv(name, enriched)
    return folder.read_csv(name, enriched.schema)


def staged_target_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labels as CSV and read them back using schema inference."""
    target = target_table(read_labelled_history(spark, data_dir))
    folder = OutputFolder(spark, output_dir)
    name = f"{TARGET}_csv"
    folder.write_csv(name, target)
    # Cast back to the original types: schema inference picks the narrowest type that fits, which
    # would vary with the size of history.
    inferred = folder.read_csv(name, has_text=False)
    return inferred.select(
        *(F.col(column).cast(dtype) for column, dtype in target.dtypes)
    )


def split_target_by_weeks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encode_weeks: Sequence[int] = ENCODE_WEEKS,
    fit_weeks: Sequence[int] = FIT_WEEKS,
) -> DataFrame:
    """Split the labels by week into encoding, training and validation sets.

    Writes ``target_splits``, partitioned by ``split_name``.
    """
    split = split_name({"encode": encode_weeks, "fit": fit_weeks}, rest="validate")
    labels = target_table(read_labelled_history(spark, data_dir)).withColumn(
        "split_name", split
    )
    return OutputFolder(spark, output_dir).write(
        "target_splits", labels, ["split_name"]
    )
