"""Differential tests: each Spark job against DuckDB SQL that states the same result, on the small table set and
on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from ironwatch.plans import alerting, dashboard, engines, feedback, notify, recommend, registry, state
from tests.conftest import compare_with_sql

CASES = {
    "prediction_upsert": (state.prediction_upsert, state.PREDICTION_UPSERT_SQL),
    "alert_upsert": (state.alert_upsert, state.ALERT_UPSERT_SQL),
    "snapshot_upsert": (state.snapshot_upsert, state.SNAPSHOT_UPSERT_SQL),
    "recommendation_upsert": (state.recommendation_upsert, state.RECOMMENDATION_UPSERT_SQL),
    "review_feedback_upsert": (state.review_feedback_upsert, state.REVIEW_FEEDBACK_UPSERT_SQL),
    "latest_risk_by_machine": (state.latest_risk_by_machine, state.LATEST_RISK_BY_MACHINE_SQL),
    "rul_level_only": (state.rul_level_only, state.RUL_LEVEL_ONLY_SQL),
    "latest_rul_by_machine": (state.latest_rul_by_machine, state.LATEST_RUL_BY_MACHINE_SQL),
    "latest_recommendation_by_alert": (state.latest_recommendation_by_alert,
                                       state.LATEST_RECOMMENDATION_BY_ALERT_SQL),
    "overview_counts": (dashboard.overview_counts, dashboard.OVERVIEW_COUNTS_SQL),
    "risk_level_distribution": (dashboard.risk_level_distribution, dashboard.RISK_LEVEL_DISTRIBUTION_SQL),
    "alert_type_distribution": (dashboard.alert_type_distribution, dashboard.ALERT_TYPE_DISTRIBUTION_SQL),
    "priority_distribution": (dashboard.priority_distribution, dashboard.PRIORITY_DISTRIBUTION_SQL),
    "review_label_distribution": (dashboard.review_label_distribution, dashboard.REVIEW_LABEL_DISTRIBUTION_SQL),
    "top_risk_machines": (dashboard.top_risk_machines, dashboard.TOP_RISK_MACHINES_SQL),
    "latest_predictions": (dashboard.latest_predictions, dashboard.LATEST_PREDICTIONS_SQL),
    "latest_alerts": (dashboard.latest_alerts, dashboard.LATEST_ALERTS_SQL),
    "latest_recommendations": (dashboard.latest_recommendations, dashboard.LATEST_RECOMMENDATIONS_SQL),
    "high_risk_alerts": (dashboard.high_risk_alerts, dashboard.HIGH_RISK_ALERTS_SQL),
    "machine_risk_trend": (dashboard.machine_risk_trend, dashboard.MACHINE_RISK_TREND_SQL),
    "risk_trend_5m": (dashboard.risk_trend_5m, dashboard.RISK_TREND_5M_SQL),
    "alerts_per_hour": (dashboard.alerts_per_hour, dashboard.ALERTS_PER_HOUR_SQL),
    "alerts_by_status": (dashboard.alerts_by_status, dashboard.ALERTS_BY_STATUS_SQL),
    "risk_history": (dashboard.risk_history, dashboard.RISK_HISTORY_SQL),
    "recommendations_lookup": (dashboard.recommendations_lookup, dashboard.RECOMMENDATIONS_LOOKUP_SQL),
    "fallback_risk_score": (alerting.fallback_risk_score, alerting.FALLBACK_RISK_SCORE_SQL),
    "rul_risk_score": (alerting.rul_risk_score, alerting.RUL_RISK_SCORE_SQL),
    "service_risk_level": (alerting.service_risk_level, alerting.SERVICE_RISK_LEVEL_SQL),
    "threshold_alerts": (alerting.threshold_alerts, alerting.THRESHOLD_ALERTS_SQL),
    "consecutive_risk_alerts": (alerting.consecutive_risk_alerts, alerting.CONSECUTIVE_RISK_ALERTS_SQL),
    "speed_fluctuation_3x_alerts": (alerting.speed_fluctuation_3x_alerts, alerting.SPEED_FLUCTUATION_3X_ALERTS_SQL),
    "temperature_rise_3x_alerts": (alerting.temperature_rise_3x_alerts, alerting.TEMPERATURE_RISE_3X_ALERTS_SQL),
    "model_and_pattern_alerts": (alerting.model_and_pattern_alerts, alerting.MODEL_AND_PATTERN_ALERTS_SQL),
    "webhook_targets_active": (notify.webhook_targets_active, notify.WEBHOOK_TARGETS_ACTIVE_SQL),
    "webhook_route": (notify.webhook_route, notify.WEBHOOK_ROUTE_SQL),
    "webhook_delivery_log": (notify.webhook_delivery_log, notify.WEBHOOK_DELIVERY_LOG_SQL),
    "webhook_config_list": (notify.webhook_config_list, notify.WEBHOOK_CONFIG_LIST_SQL),
    "case_library_build": (recommend.case_library_build, recommend.CASE_LIBRARY_BUILD_SQL),
    "nearest_case_match": (recommend.nearest_case_match, recommend.NEAREST_CASE_MATCH_SQL),
    "review_label_map": (feedback.review_label_map, feedback.REVIEW_LABEL_MAP_SQL),
    "nearest_window_join": (feedback.nearest_window_join, feedback.NEAREST_WINDOW_JOIN_SQL),
    "alert_review_job": (feedback.alert_review_job, feedback.ALERT_REVIEW_JOB_SQL),
    "mark_alerts_reviewed": (feedback.mark_alerts_reviewed, feedback.MARK_ALERTS_REVIEWED_SQL),
    "review_label_export": (feedback.review_label_export, feedback.REVIEW_LABEL_EXPORT_SQL),
    "cmapss_text_parse": (engines.cmapss_text_parse, engines.CMAPSS_TEXT_PARSE_SQL),
    "cmapss_sensor_extract": (engines.cmapss_sensor_extract, engines.CMAPSS_SENSOR_EXTRACT_SQL),
    "rul_truth_read": (engines.rul_truth_read, engines.RUL_TRUTH_READ_SQL),
    "cmapss_rul_labels": (engines.cmapss_rul_labels, engines.CMAPSS_RUL_LABELS_SQL),
    "test_rul_labels": (engines.test_rul_labels, engines.TEST_RUL_LABELS_SQL),
    "model_registry_state": (registry.model_registry_state, registry.MODEL_REGISTRY_STATE_SQL),
    "active_model": (registry.active_model, registry.ACTIVE_MODEL_SQL),
    "models_by_status": (registry.models_by_status, registry.MODELS_BY_STATUS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    fn, sql = CASES[name]
    tables_dir = small_dir if which == "small" else odd_dir
    compare_with_sql(fn(spark, tables_dir), sql, tables_dir)
