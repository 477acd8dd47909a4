"""Build the boosted model's feature tables and profile them before training."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import LOG_DEMAND, WEEK
from shelfcast.models.boosting import input_array
from shelfcast.models.features import FEATURES, MODEL_INPUTS, FeatureModel
from shelfcast.operators.frames import SENTINEL, union_by_name
from shelfcast.operators.joins import left_join
from shelfcast.operators.labels import attach_labels, target_table
from shelfcast.operators.periods import (
    ENCODE_WEEKS,
    FIT_WEEKS,
    require_disjoint,
    split_name,
    split_periods,
)
from shelfcast.plans.preparation import (
    ENRICHED_HISTORY,
    ENRICHED_REQUESTS,
    TARGET,
    stage_enriched_history,
    stage_prepared_tables,
)
from shelfcast.session import run_concurrently
from shelfcast.sources.outputs import OutputFolder

SCORING_STATISTICS = "scoring_statistics"
HISTORY_FEATURES = "history_features"
REQUEST_FEATURES = "request_features"
EARLY_STATISTICS = "early_statistics"
EARLY_FEATURES = "early_features"
HOLDOUT_FEATURES = "holdout_features"

# Feature tables are the largest outputs, and Snappy compresses their repeated values poorly.
_CODEC = "zstd"

# Correlations below this magnitude are treated as floating-point error.
_NEGLIGIBLE_CORRELATION = 1e-9


def fit_scoring_statistics(
    folder: OutputFolder, weeks: Sequence[int] | None = None
) -> FeatureModel:
    """Fit the statistics used to score requests on the enriched history in ``folder``.

    Counts over all weeks are higher than those seen during training. Use ``weeks`` to restrict
    history to a period of the same length as the encoding weeks.
    """
    history = folder.read(ENRICHED_HISTORY)
    encoding_df = history if weeks is None else split_periods(history, weeks)[0]
    return FeatureModel.fit(encoding_df, folder.subfolder(SCORING_STATISTICS))


def encode_requests(
    folder: OutputFolder, weeks: Sequence[int] | None = None
) -> DataFrame:
    """Compute features for the enriched requests in ``folder``."""
    return fit_scoring_statistics(folder, weeks).transform(
        folder.read(ENRICHED_REQUESTS)
    )


def encode_holdout(
    history: DataFrame,
    folder: OutputFolder,
    encode_weeks: Sequence[int],
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Fit statistics on ``encode_weeks`` and compute features for the rest of enriched history.

    A row's own label never leaks into its features, so the result is safe to train on.
    For ``keep``, see :meth:`FeatureModel.transform`.
    """
    encoding_df, holdout_df = split_periods(history, encode_weeks)
    return FeatureModel.fit(encoding_df, folder.subfolder(EARLY_STATISTICS)).transform(
        holdout_df, keep=keep
    )


def stage_full_features(folder: OutputFolder) -> None:
    """Fit statistics on all history and write the history and request feature tables."""
    model = fit_scoring_statistics(folder)
    history = folder.read(ENRICHED_HISTORY)
    requests = folder.read(ENRICHED_REQUESTS)
    run_concurrently(
        folder.spark,
        lambda: folder.write(
            HISTORY_FEATURES, model.transform(history), compression=_CODEC
        ),
        lambda: folder.write(
            REQUEST_FEATURES, model.transform(requests), compression=_CODEC
        ),
    )


def stage_holdout_features(folder: OutputFolder, encode_weeks: Sequence[int]) -> None:
    """Fit statistics on ``encode_weeks`` and write features for the encoding and holdout weeks."""
    encoding_df, holdout_df = split_periods(folder.read(ENRICHED_HISTORY), encode_weeks)
    model = FeatureModel.fit(encoding_df, folder.subfolder(EARLY_STATISTICS))
    run_concurrently(
        folder.spark,
        lambda: folder.write(
            HOLDOUT_FEATURES, model.transform(holdout_df), compression=_CODEC
        ),
        lambda: folder.write(
            EARLY_FEATURES, model.transform(encoding_df), compression=_CODEC
        ),
    )


def build_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the boosted model's 52 statistical features for each request, using all history.

    Writes the statistics, ``history_features`` and ``request_features``, and returns the last.
    """
    folder = OutputFolder(spark, output_dir)
    stage_prepared_tables(data_dir, folder)
    stage_full_features(folder)
    return folder.read(REQUEST_FEATURES)


def holdout_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encode_weeks: Sequence[int] = ENCODE_WEEKS,
) -> DataFrame:
    """Build training data by joining statistics from ``encode_weeks`` to the other labelled weeks.

    Writes the statistics, ``early_features`` and ``holdout_features``, and returns the last.
    """
    folder = OutputFolder(spark, output_dir)
    stage_enriched_history(data_dir, folder)
    stage_holdout_features(folder, encode_weeks)
    return folder.read(HOLDOUT_FEATURES)


def training_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    encode_weeks: Sequence[int] = ENCODE_WEEKS,
    fit_weeks: Sequence[int] = FIT_WEEKS,
) -> DataFrame:
    """Return each holdout row's stored label and an array of its 61 inputs in model order."""
    split_col = split_name({"encode": encode_weeks, "fit": fit_weeks}, rest="validate")
    folder = OutputFolder(spark)
    history = stage_enriched_history(data_dir, folder)
    encoding_df, holdout_df = split_periods(history, encode_weeks)
    model, target = run_concurrently(
        spark,
        partial(FeatureModel.fit, encoding_df, folder.subfolder(EARLY_STATISTICS)),
        partial(folder.write, TARGET, target_table(history), [WEEK]),
    )
    # Joining labels by id requires a shuffle, so do it before the features widen the rows.
    labelled_df = attach_labels(holdout_df, split_periods(target, encode_weeks)[1])
    return model.transform(labelled_df, stored=holdout_df).select(
        "line_no",
        split_col.alias("split_name"),
        F.col(LOG_DEMAND).alias("label"),
        input_array().alias("features"),
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    encode_weeks: Sequence[int] = ENCODE_WEEKS,
    fit_weeks: Sequence[int] = FIT_WEEKS,
) -> DataFrame:
    """Compute per-feature summary statistics for the training rows and the requests to score."""
    folder = OutputFolder(spark)
    stage_prepared_tables(data_dir, folder)
    train_df, requests_df = run_concurrently(
        spark,
        partial(_encode_fit_weeks, folder, encode_weeks, fit_weeks),
        partial(encode_requests, folder),
    )
    datasets = {"fit": train_df, "request": requests_df}
    non_sentinel_value = F.when(F.col("value") != SENTINEL, F.col("value"))
    return union_by_name(
        _unpivot_features(df, FEATURES)
        .groupBy("feature_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("value") == SENTINEL).alias("n_sentinel"),
            F.avg(non_sentinel_value).alias("mean_value"),
            F.min(non_sentinel_value).alias("min_value"),
            F.max(non_sentinel_value).alias("max_value"),
        )
        .select(F.lit(side).alias("side"), _feature_name(FEATURES), "*")
        .drop("feature_no")
        for side, df in datasets.items()
    )


def feature_target_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    encode_weeks: Sequence[int] = ENCODE_WEEKS,
    fit_weeks: Sequence[int] = FIT_WEEKS,
) -> DataFrame:
    """Correlate each model input with log demand over ``fit_weeks``; null if either is constant."""
    folder = OutputFolder(spark)
    stage_enriched_history(
        data_dir, folder, with_sales=False, weeks=[*encode_weeks, *fit_weeks]
    )
    train_df = _encode_fit_weeks(folder, encode_weeks, fit_weeks)
    unpivoted_df = _unpivot_features(train_df, MODEL_INPUTS, LOG_DEMAND)
    stddev_product = F.stddev_pop("value") * F.stddev_pop(LOG_DEMAND)
    pearson = F.try_divide(F.covar_pop("value", LOG_DEMAND), stddev_product)
    both_vary = (F.min("value") < F.max("value")) & (
        F.min(LOG_DEMAND) < F.max(LOG_DEMAND)
    )
    correlation = F.when(F.abs(pearson) < _NEGLIGIBLE_CORRELATION, 0.0).otherwise(
        pearson
    )
    correlations_df = unpivoted_df.groupBy("feature_no").agg(
        F.count("*").alias("n_rows"),
        F.when(both_vary, correlation).alias("correlation"),
    )
    feature_index_df = spark.range(len(MODEL_INPUTS), numPartitions=1).toDF(
        "feature_no"
    )
    result_df = left_join(feature_index_df, correlations_df, ["feature_no"]).fillna(
        {"n_rows": 0}
    )
    return result_df.select(_feature_name(MODEL_INPUTS), "n_rows", "correlation")


def _encode_fit_weeks(
    folder: OutputFolder, encode_weeks: Sequence[int], fit_weeks: Sequence[int]
) -> DataFrame:
    require_disjoint(encode_weeks, fit_weeks)
    history = split_periods(folder.read(ENRICHED_HISTORY), [*encode_weeks, *fit_weeks])[
        0
    ]
    return encode_holdout(history, folder, encode_weeks)


def _unpivot_features(
    rows: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot features by index. The exploded rows are partially aggregated before the shuffle."""
    return rows.select(
        *id_cols, F.posexplode(input_array(features)).alias("feature_no", "value")
    )


def _feature_name(features: Sequence[str]) -> Column:
    return F.get(F.lit(list(features)), F.col("feature_no").cast("int")).alias(
        "feature"
    )
