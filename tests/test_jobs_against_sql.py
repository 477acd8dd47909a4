"""Compare every job that can be expressed in SQL with its reference query, row by row."""

import pytest

from shelfcast.plans import (
    backtests,
    backtests_sql,
    corrections,
    corrections_sql,
    delivery_run,
    delivery_run_sql,
    encoding,
    encoding_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    sampling,
    sampling_sql,
)
from shelfcast.streaming import (
    history,
    history_sql,
    revisions,
    revisions_sql,
    scoring,
    scoring_sql,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    get_physical_plan,
    recording_writes,
    session_settings,
)

SQL_BY_JOB = {
    preparation.prepare_tables: preparation_sql.PREPARED_TABLES,
    preparation.parse_product_names: preparation_sql.PRODUCT_ATTRIBUTES,
    preparation.clean_clients: preparation_sql.CLEAN_CLIENTS,
    preparation.staged_csv_reload: preparation_sql.RELOADED_REQUESTS,
    preparation.staged_target_reload: preparation_sql.TARGET,
    preparation.split_target_by_weeks: preparation_sql.TARGET_SPLITS,
    ingestion.ingest_history_csv: ingestion_sql.ACCEPTED_HISTORY,
    ingestion.ingest_requests_csv: ingestion_sql.ACCEPTED_REQUESTS,
    ingestion.ingest_clients_csv: ingestion_sql.ACCEPTED_CLIENTS,
    ingestion.csv_delivery_report: ingestion_sql.DELIVERY_REPORT,
    ingestion.merge_new_clients: ingestion_sql.MERGED_CLIENTS,
    corrections.upsert_history_revisions: corrections_sql.REVISED_HISTORY,
    corrections.reforecast_after_revisions: corrections_sql.FORECAST_BEFORE_AND_AFTER,
    delivery_run.deliveries_to_forecast: delivery_run_sql.FORECAST_AFTER_DELIVERIES,
    sampling.slice_history: sampling_sql.HISTORY_SLICE,
    quality.request_coverage: quality_sql.REQUEST_COVERAGE,
    quality.unmatched_dimension_keys: quality_sql.UNMATCHED_DIMENSION_KEYS,
    quality.client_name_conflicts: quality_sql.CLIENT_NAME_CONFLICTS,
    quality.history_quality_by_week: quality_sql.HISTORY_QUALITY_BY_WEEK,
    reports.weekly_product_summary: reports_sql.WEEKLY_PRODUCT_SUMMARY,
    reports.demand_by_geography: reports_sql.DEMAND_BY_GEOGRAPHY,
    reports.brand_weekly_volume: reports_sql.BRAND_WEEKLY_VOLUME,
    reports.return_rates: reports_sql.RETURN_RATES,
    reports.top_products_per_state: reports_sql.TOP_PRODUCTS_PER_STATE,
    encoding.encode_mean: encoding_sql.MEAN_BY_PRODUCT_AND_ROUTE,
    encoding.encode_week_median: encoding_sql.WEEK_MEDIAN_BY_PRODUCT_AND_CHANNEL,
    encoding.encode_named_stats: encoding_sql.STATISTICS_BY_CLIENT,
    encoding.encode_by_attributes: encoding_sql.STATISTICS_BY_ATTRIBUTES,
    encoding.hierarchy_lookups: encoding_sql.HIERARCHY_LOOKUPS,
    encoding.encode_hierarchy: encoding_sql.REQUEST_HIERARCHY_FEATURES,
    encoding.global_priors: encoding_sql.GLOBAL_PRIORS,
    encoding.refresh_key_statistics: encoding_sql.KEY_STATISTICS,
    encoding.expanding_week_features: encoding_sql.EXPANDING_WEEK_FEATURES,
    encoding.recent_week_medians: encoding_sql.RECENT_WEEK_MEDIANS,
    features.build_features: features_sql.REQUEST_FEATURES,
    features.holdout_features: features_sql.HOLDOUT_FEATURES,
    features.training_matrix: features_sql.TRAINING_MATRIX,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.feature_target_correlation: features_sql.FEATURE_TARGET_CORRELATION,
    backtests.baseline_backtest: backtests_sql.BASELINE_BACKTEST,
    backtests.rolling_backtest: backtests_sql.ROLLING_BACKTEST,
    backtests.error_by_segment: backtests_sql.ERROR_BY_SEGMENT,
    backtests.worst_products_per_depot: backtests_sql.WORST_PRODUCTS_PER_DEPOT,
    backtests.compare_simple_forecasts: backtests_sql.SIMPLE_FORECAST_ERRORS,
    history.stream_prepare_history: history_sql.PREPARED_HISTORY,
    history.stream_weekly_product_totals: history_sql.WEEKLY_PRODUCT_TOTALS,
    history.stream_pair_log_means: history_sql.PAIR_LOG_MEANS,
    revisions.stream_latest_revisions: revisions_sql.LATEST_REVISIONS,
    revisions.stream_revised_totals: revisions_sql.REVISED_TOTALS,
    revisions.stream_daily_revision_counts: revisions_sql.DAILY_REVISION_COUNTS,
    scoring.stream_baseline_scoring: scoring_sql.BASELINE_SCORES,
    scoring.stream_error_monitor: scoring_sql.ERROR_BY_WEEK_AND_DEPOT,
}

OPTIONS_BY_JOB = {sampling.slice_history: {"skip": 1_000, "take": 10_000}}

JOBS_WITH_FALLBACK = [
    delivery_run.deliveries_to_forecast,
    encoding.encode_by_attributes,
    preparation.prepare_tables,
    preparation.split_target_by_weeks,
    corrections.upsert_history_revisions,
    corrections.reforecast_after_revisions,
    sampling.slice_history,
    quality.request_coverage,
    encoding.encode_week_median,
    encoding.encode_named_stats,
    encoding.global_priors,
    encoding.refresh_key_statistics,
    features.build_features,
    features.feature_target_correlation,
    history.stream_prepare_history,
    history.stream_pair_log_means,
    revisions.stream_revised_totals,
    scoring.stream_baseline_scoring,
]

UNSCALABLE_OPERATORS = ["CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas"]


CASES = [
    *((job, "small_dir") for job in SQL_BY_JOB),
    *((job, "awkward_dir") for job in SQL_BY_JOB),
    *((job, "no_history_dir") for job in JOBS_WITH_FALLBACK),
]


def run_job(spark, job, data_dir, settings, written):
    """Run a job in a new session; return its rows and the plans for its writes and result."""
    session = spark.newSession()
    with session_settings(session, settings):
        result = job(session, data_dir, **OPTIONS_BY_JOB.get(job, {}))
        write_plans = [
            plan for write_session, plan in list(written) if write_session is session
        ]
        return result.toArrow(), "\n".join([*write_plans, get_physical_plan(result)])


@pytest.fixture(scope="module")
def runs(request, spark, background):
    """Run all selected cases concurrently, with broadcasts disabled for the edge-case tables."""
    selected_cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_a_job_matches_its_sql
    ]
    settings = {"awkward_dir": NO_BROADCAST_CONF}
    get_data_dir = request.getfixturevalue
    with recording_writes() as written:
        yield {
            (job, tables): background.submit(
                run_job,
                spark,
                job,
                get_data_dir(tables),
                settings.get(tables, {}),
                written,
            )
            for job, tables in selected_cases
        }


@pytest.mark.parametrize(("job", "tables"), CASES)
def test_a_job_matches_its_sql(request, runs, job, tables):
    rows, plan = runs[job, tables].result()
    assert_matches_sql(rows, request.getfixturevalue(tables), SQL_BY_JOB[job])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if tables == "awkward_dir":
        assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "job",
    [
        backtests.baseline_backtest,
        backtests.error_by_segment,
        backtests.worst_products_per_depot,
        backtests.compare_simple_forecasts,
        scoring.stream_error_monitor,
    ],
)
def test_backtest_returns_no_rows_without_known_weeks(spark, awkward_dir, job):
    assert job(spark, awkward_dir, last_known_week=0).collect() == []
