"""Streaming scoring with a persisted model.

The first run against an output folder fits the model and saves it there. Later runs reload it,
so all rows in an output are scored by the same model.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import LOG_DEMAND, WEEK
from shelfcast.functions.demand import to_log
from shelfcast.models.baseline import BaselineModel
from shelfcast.models.boosting import BoostedModel, BoostSettings
from shelfcast.models.features import FeatureModel
from shelfcast.operators.dimensions import Dimensions
from shelfcast.operators.evaluation import build_error_report, error_totals
from shelfcast.operators.frames import create_empty_df
from shelfcast.operators.periods import (
    ENCODE_WEEKS,
    FIT_WEEKS,
    LAST_KNOWN_WEEK,
    split_train_test,
)
from shelfcast.plans.boosting import training_sets
from shelfcast.plans.features import SCORING_STATISTICS
from shelfcast.plans.inputs import read_dimensions
from shelfcast.plans.preparation import stage_enriched_history
from shelfcast.session import run_concurrently
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import HISTORY, REQUESTS
from shelfcast.sources.scratch import ScratchTable, fits_broadcast, temporary_folder
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import read_table
from shelfcast.streaming.runtime import TriggerConfig, StreamRun, add_to_totals

_DIMENSION_TABLES = tuple(field.name for field in fields(Dimensions))


def stream_baseline_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming requests with a persisted baseline and append to ``baseline_scores``."""
    run = StreamRun(spark, output_dir, "baseline_scores", pace)
    read_history = partial(read_table, spark, data_dir, HISTORY)
    model = _load_or_fit_baseline(run.folder, "baseline_model", read_history)
    return run.append(run.read(data_dir, REQUESTS), model.forecast)


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    last_known_week: int = LAST_KNOWN_WEEK,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track a frozen baseline's error per week and depot in ``error_totals`` as demand arrives."""
    run = StreamRun(spark, output_dir, "error_totals", pace)
    keys = [WEEK, "depot_id"]
    model = _load_or_fit_baseline(
        run.folder,
        "frozen_baseline_model",
        lambda: split_train_test(read_table(spark, data_dir, HISTORY), last_known_week)[
            0
        ],
    )
    stream_df = run.read(data_dir, HISTORY)
    test_df = split_train_test(stream_df, last_known_week)[1].withColumn(
        LOG_DEMAND, to_log()
    )

    def compute_errors(df: DataFrame) -> DataFrame:
        return error_totals(model.predict(df), keys)

    # Score each micro-batch as a static DataFrame so that hot keys can be salted.
    # The persisted totals table holds the aggregation state.
    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        add_to_totals(totals_table, compute_errors(batch_df), keys, batch_id)

    totals_table = StoredTable(spark, run.table_path)
    totals_table.create_if_missing(
        compute_errors(create_empty_df(spark, test_df.schema)).schema
    )
    run.for_each_batch(test_df, update_totals)
    return build_error_report(totals_table.read())


def stream_boosted_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: BoostSettings = BoostSettings(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming requests into ``boosted_scores`` with a saved model and feature statistics."""
    run = StreamRun(spark, output_dir, "boosted_scores", pace)
    scorer_folder = run.folder.subfolder("boosted_scorer")
    if not BoostedModel.is_saved(scorer_folder):
        _save_scorer(data_dir, scorer_folder, settings)
    dimensions = Dimensions(*map(scorer_folder.read, _DIMENSION_TABLES))
    feature_model = FeatureModel.load(scorer_folder.subfolder(SCORING_STATISTICS))
    model = BoostedModel.load(scorer_folder)

    def score_batch(requests_df: DataFrame) -> DataFrame:
        batch_resources.close()
        enriched_df = dimensions.enrich(requests_df)
        if not (fits_broadcast(dimensions.clients) or requests_df.isEmpty()):
            # Materialize the batch, or each feature pass would repeat the shuffle by client.
            enriched_df = batch_resources.enter_context(ScratchTable(enriched_df))
        return model.forecast(feature_model.transform(enriched_df))

    with ExitStack() as batch_resources:
        return run.append(run.read(data_dir, REQUESTS), score_batch)


def _load_or_fit_baseline(
    folder: OutputFolder, name: str, read_history: Callable[[], DataFrame]
) -> BaselineModel:
    if folder.has(name):
        return BaselineModel.load(folder, name)
    return BaselineModel.fit(read_history()).save(folder, name)


def _save_scorer(data_dir: str, folder: OutputFolder, settings: BoostSettings) -> None:
    """Build and save all scoring artifacts. The model is saved last as the completion marker."""
    spark = folder.spark
    dimensions = read_dimensions(spark, data_dir)
    with temporary_folder(spark) as path:
        history = stage_enriched_history(
            data_dir, OutputFolder(spark, path), with_sales=False
        )
        datasets = training_sets(history, ENCODE_WEEKS, FIT_WEEKS)
        model, *_ = run_concurrently(
            spark,
            partial(BoostedModel.fit, *datasets, settings),
            partial(FeatureModel.fit, history, folder.subfolder(SCORING_STATISTICS)),
            *(
                partial(folder.write, name, getattr(dimensions, name))
                for name in _DIMENSION_TABLES
            ),
        )
    model.save(folder)
