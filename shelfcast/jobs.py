"""Registry of the jobs available from the command line, keyed by name."""

from shelfcast.plans import (
    backtests,
    boosting,
    corrections,
    delivery_run,
    encoding,
    estimates,
    features,
    forecast_run,
    forecasts,
    ingestion,
    preparation,
    quality,
    reports,
    sampling,
    staged,
    tuning,
)
from shelfcast.streaming import history, revisions, scoring

_JOB_FUNCTIONS = (
    preparation.prepare_tables,
    preparation.parse_product_names,
    preparation.clean_clients,
    preparation.staged_csv_reload,
    preparation.staged_target_reload,
    preparation.split_target_by_weeks,
    ingestion.ingest_history_csv,
    ingestion.ingest_requests_csv,
    ingestion.ingest_clients_csv,
    ingestion.csv_delivery_report,
    ingestion.quarantined_lines,
    ingestion.merge_new_clients,
    corrections.upsert_history_revisions,
    corrections.reforecast_after_revisions,
    delivery_run.deliveries_to_forecast,
    sampling.sample_history,
    sampling.slice_history,
    sampling.sample_client_panel,
    quality.request_coverage,
    quality.unmatched_dimension_keys,
    quality.client_name_conflicts,
    quality.history_quality_by_week,
    reports.weekly_product_summary,
    reports.demand_by_geography,
    reports.brand_weekly_volume,
    reports.return_rates,
    reports.top_products_per_state,
    estimates.approx_weekly_product_medians,
    estimates.approx_product_reach,
    estimates.approx_lookup_sizes,
    estimates.approx_heavy_keys,
    encoding.encode_mean,
    encoding.encode_week_median,
    encoding.encode_named_stats,
    encoding.encode_by_attributes,
    encoding.hierarchy_lookups,
    encoding.encode_hierarchy,
    encoding.global_priors,
    encoding.refresh_key_statistics,
    encoding.expanding_week_features,
    encoding.recent_week_medians,
    features.build_features,
    features.holdout_features,
    features.training_matrix,
    features.feature_drift,
    features.feature_target_correlation,
    forecasts.baseline_forecast,
    forecasts.forecast_intervals,
    forecasts.baseline_tables,
    forecasts.hierarchy_fallback_forecast,
    forecasts.depot_load_plan,
    forecasts.smoothed_pair_levels,
    forecasts.product_client_effects,
    forecasts.effects_forecast,
    backtests.baseline_backtest,
    backtests.rolling_backtest,
    backtests.error_by_segment,
    backtests.worst_products_per_depot,
    backtests.compare_simple_forecasts,
    history.stream_prepare_history,
    history.stream_weekly_product_totals,
    history.stream_pair_log_means,
    revisions.stream_latest_revisions,
    revisions.stream_revised_totals,
    revisions.stream_daily_revision_counts,
    scoring.stream_baseline_scoring,
    scoring.stream_error_monitor,
    scoring.stream_boosted_scoring,
    boosting.boosted_forecast,
    boosting.boost_validation_scores,
    boosting.boost_learning_curve,
    boosting.boost_tree_nodes,
    boosting.boost_gain_importance,
    tuning.boost_parameter_search,
    tuning.boost_feature_pruning,
    tuning.boost_rolling_backtest,
    tuning.blend_boost_and_baseline,
    staged.stage_model_inputs,
    staged.train_from_staged,
    staged.score_from_staged,
    staged.forecast_from_staged,
    forecast_run.forecast_run,
    forecast_run.forecast_run_resumable,
)

JOBS = {job.__name__: job for job in _JOB_FUNCTIONS}
