"""Check every job that can be expressed in SQL against its DuckDB reference query."""

import pytest

from routerisk.plans import (
    dashboard,
    dashboard_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    forecasting,
    forecasting_sql,
    incremental,
    incremental_sql,
    intake,
    intake_sql,
    monitoring,
    monitoring_sql,
    training,
    training_sql,
)
from tests.support import assert_matches_sql

REFERENCE_QUERIES = {
    intake.ingest_payment_files: intake_sql.PARSED_PAYMENT_LINES,
    intake.profile_payments: intake_sql.PAYMENT_PROFILE,
    intake.type_counts: intake_sql.TYPE_COUNTS,
    intake.hourly_volume: intake_sql.HOURLY_VOLUME,
    intake.amount_histogram: intake_sql.AMOUNT_HISTOGRAM,
    intake.amount_box_stats: intake_sql.AMOUNT_BOX_STATS,
    intake.payment_quality_report: intake_sql.PAYMENT_QUALITY,
    features.build_feature_table: features_sql.FEATURE_TABLE,
    features.time_features: features_sql.TIME_FEATURES,
    features.cell_load: features_sql.CELL_LOAD,
    features.stress_score: features_sql.STRESS_SCORE,
    features.stress_thresholds: features_sql.STRESS_THRESHOLDS,
    features.volume_spike_ratio: features_sql.VOLUME_SPIKE_RATIO,
    features.amount_channel_deviation: features_sql.AMOUNT_CHANNEL_DEVIATION,
    features.rolling_failure_rate: features_sql.ROLLING_FAILURE_RATE,
    features.provider_load: features_sql.PROVIDER_LOAD,
    features.feature_checks: features_sql.FEATURE_CHECKS,
    features.model_input: features_sql.MODEL_INPUT,
    features.frozen_model_input: features_sql.FROZEN_MODEL_INPUT,
    features.compare_stress_settings: features_sql.STRESS_UNDER_SETTINGS,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.roc_auc_weighted: evaluation_sql.WEIGHTED_ROC_AUC,
    evaluation.model_comparison: evaluation_sql.MODEL_COMPARISON,
    evaluation.high_risk_rates: evaluation_sql.HIGH_RISK_RATES,
    evaluation.high_risk_rates_by_route: evaluation_sql.HIGH_RISK_RATES_BY_ROUTE,
    evaluation.alert_threshold_sweep: evaluation_sql.ALERT_THRESHOLD_SWEEP,
    evaluation.score_calibration: evaluation_sql.SCORE_CALIBRATION,
    evaluation.model_disagreement: evaluation_sql.MODEL_DISAGREEMENT,
    dashboard.refresh_dashboard: dashboard_sql.DASHBOARD_PANELS,
    dashboard.forecast_file_round_trip: dashboard_sql.FORECAST_AS_LOADED,
    dashboard.risk_kpis: dashboard_sql.RISK_KPIS,
    dashboard.risk_by_route: dashboard_sql.RISK_BY_ROUTE,
    dashboard.risk_by_window: dashboard_sql.RISK_BY_WINDOW,
    dashboard.filter_options: dashboard_sql.FILTER_OPTIONS,
    dashboard.filter_forecast: dashboard_sql.FILTERED_FORECAST,
    dashboard.forecast_by_severity: dashboard_sql.FORECAST_BY_SEVERITY,
    dashboard.alert_messages: dashboard_sql.ALERT_MESSAGES,
    dashboard.high_risk_alerts: dashboard_sql.HIGH_RISK_ALERTS,
    monitoring.backfill_daily_stress: monitoring_sql.DAILY_STRESS,
    monitoring.risk_hotspots: monitoring_sql.RISK_HOTSPOTS,
    monitoring.risk_subtotals: monitoring_sql.RISK_SUBTOTALS,
    monitoring.dated_volume_spikes: monitoring_sql.DATED_VOLUME_SPIKES,
    monitoring.sustained_risk_episodes: monitoring_sql.SUSTAINED_RISK_EPISODES,
    monitoring.rising_timeouts: monitoring_sql.RISING_TIMEOUTS,
    monitoring.provider_bottlenecks: monitoring_sql.PROVIDER_BOTTLENECKS,
    monitoring.top_amount_anomalies: monitoring_sql.TOP_AMOUNT_ANOMALIES,
    monitoring.recipient_exposure: monitoring_sql.RECIPIENT_EXPOSURE,
    monitoring.routing_share_drift: monitoring_sql.ROUTING_SHARE_DRIFT,
    monitoring.shared_provider_groups: monitoring_sql.SHARED_PROVIDER_GROUPS,
    monitoring.link_utilisation: monitoring_sql.LINK_UTILISATION,
    incremental.merge_payment_corrections: incremental_sql.CORRECTED_PAYMENTS,
    incremental.maintain_cell_load: incremental_sql.CORRECTED_CELL_LOAD,
    incremental.upsert_current_forecast: incremental_sql.CURRENT_FORECAST,
    incremental.stream_ingest_payments: incremental_sql.LANDED_PAYMENTS,
    incremental.stream_route_stress: incremental_sql.ROUTE_STRESS,
    incremental.stream_route_health: incremental_sql.ROUTE_HEALTH,
    incremental.stream_provider_load: incremental_sql.SLIDING_PROVIDER_LOAD,
    incremental.stream_alert_feed: incremental_sql.DISTINCT_ALERTS,
    incremental.stream_model_quality: incremental_sql.DAILY_MODEL_QUALITY,
    forecasting.reason_and_action: forecasting_sql.REASON_AND_ACTION,
    forecasting.route_forecast: forecasting_sql.ROUTE_FORECAST,
    forecasting.route_forecast_main_provider: forecasting_sql.MAIN_PROVIDER_FORECAST,
    forecasting.forecast_risk_changes: forecasting_sql.FORECAST_RISK_CHANGES,
    forecasting.forecast_vs_outcomes: forecasting_sql.FORECAST_VS_OUTCOMES,
    training.label_distribution: training_sql.LABEL_DISTRIBUTION,
    training.stress_band_baseline: training_sql.STRESS_BAND_BASELINE,
}


@pytest.mark.parametrize("data", ["month_dir", "empty_dir", "unruly_dir"])
@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    if data == "unruly_dir":
        request.getfixturevalue("as_if_large")
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_QUERIES[job])
