"""The named jobs. Each is a function of ``(spark, data_dir)`` that returns a DataFrame."""

from __future__ import annotations

from runlytics.plans import (
    alerts,
    efficiency,
    environment,
    feeds,
    intake,
    model,
    scoring,
    summaries,
)

JOBS = {
    "session_efficiency_windows": efficiency.session_efficiency_windows,
    "global_efficiency_windows": efficiency.global_efficiency_windows,
    "session_band_overview": efficiency.session_band_overview,
    "latest_efficiency": efficiency.latest_efficiency,
    "efficiency_feed": efficiency.efficiency_feed,
    "cardiac_drift": efficiency.cardiac_drift,
    "session_summaries": summaries.session_summaries,
    "summary_bands": summaries.summary_bands,
    "recent_summaries": summaries.recent_summaries,
    "history_buckets": summaries.history_buckets,
    "history_means": summaries.history_means,
    "list_history_sessions": summaries.list_history_sessions,
    "clean_points": feeds.clean_points,
    "tracking_feed": feeds.tracking_feed,
    "route_panel": feeds.route_panel,
    "newest_tracking_entries": feeds.newest_tracking_entries,
    "fixed_expectation_ticks": alerts.fixed_expectation_ticks,
    "current_environment": environment.current_environment,
    "points_with_current_environment": environment.points_with_current_environment,
    "environment_asof_points": environment.environment_asof_points,
    "hourly_environment_rows": environment.hourly_environment_rows,
    "hourly_environment_points": environment.hourly_environment_points,
    "replay_environment_events": environment.replay_environment_events,
    "environment_event_bodies": environment.environment_event_bodies,
    "route_wire_events": intake.route_wire_events,
    "ingest_wire_events": intake.ingest_wire_events,
    "intake_session_summaries": intake.intake_session_summaries,
    "merge_event_channels": intake.merge_event_channels,
    "intake_quarantine": intake.intake_quarantine,
    "training_rows_clean": model.training_rows_clean,
    "split_training_runs": model.split_training_runs,
    "train_fatigue_model": model.train_fatigue_model,
    "fatigue_threshold": model.fatigue_threshold,
    "regression_metrics": model.regression_metrics,
    "validate_fatigue_model": model.validate_fatigue_model,
    "feature_importances": model.feature_importances,
    "prediction_report": model.prediction_report,
    "runner_fatigue_thresholds": model.runner_fatigue_thresholds,
    "retrain_on_recorded_runs": model.retrain_on_recorded_runs,
    "score_without_model": scoring.score_without_model,
    "live_fatigue_scoring": scoring.live_fatigue_scoring,
    "metrics_feed": scoring.metrics_feed,
    "heart_rate_panel": scoring.heart_rate_panel,
    "latest_alert_label": scoring.latest_alert_label,
    "sustained_fatigue_ticks": scoring.sustained_fatigue_ticks,
    "alert_status_at": scoring.alert_status_at,
    "fatigue_alert_episodes": scoring.fatigue_alert_episodes,
    "session_fatigue_report": scoring.session_fatigue_report,
    "history_index": scoring.history_index,
}
