"""Every job by name, for command-line runs and tests."""

from roadimpact.plans import (crash_jobs, feed_jobs, impact_jobs, model_jobs, panel_jobs, revision_jobs, run_jobs,
                              study_jobs)
from roadimpact.streaming import crashes as crash_streams
from roadimpact.streaming import feed as feed_streams

JOBS = {
    "crash_events": crash_jobs.crash_events,
    "crash_quarantine": crash_jobs.crash_quarantine,
    "direction_words": crash_jobs.direction_words,
    "crash_sensor_match": crash_jobs.crash_sensor_match,
    "case_sensor_times": crash_jobs.case_sensor_times,
    "nearest_sensor": crash_jobs.nearest_sensor,
    "match_counts_by_radius": crash_jobs.match_counts_by_radius,
    "secondary_crashes": crash_jobs.secondary_crashes,
    "preview_topn": crash_jobs.preview_topn,
    "csv_roundtrip": crash_jobs.csv_roundtrip,
    "csv_parquet_report": crash_jobs.csv_parquet_report,
    "readings_upsert": feed_jobs.readings_upsert,
    "readings_compact": feed_jobs.readings_compact,
    "readings_quarantine": feed_jobs.readings_quarantine,
    "clean_nonfinite": feed_jobs.clean_nonfinite,
    "readings_5min": feed_jobs.readings_5min,
    "calendar_parts": feed_jobs.calendar_parts,
    "ordered_index": feed_jobs.ordered_index,
    "crash_window": impact_jobs.crash_window,
    "window_counts": impact_jobs.window_counts,
    "time_relation": impact_jobs.time_relation,
    "crash_time_flag": impact_jobs.crash_time_flag,
    "event_align": impact_jobs.event_align,
    "impact_delta": impact_jobs.impact_delta,
    "impact_profile": impact_jobs.impact_profile,
    "recovery_time": impact_jobs.recovery_time,
    "impact_top_negative": impact_jobs.impact_top_negative,
    "delta_histogram": impact_jobs.delta_histogram,
    "recovery_histogram": impact_jobs.recovery_histogram,
    "delta_quantiles": impact_jobs.delta_quantiles,
    "recovery_quantiles": impact_jobs.recovery_quantiles,
    "sensor_impact_summary": impact_jobs.sensor_impact_summary,
    "impact_by_condition": impact_jobs.impact_by_condition,
    "impact_by_distance": impact_jobs.impact_by_distance,
    "impact_by_severity": impact_jobs.impact_by_severity,
    "impact_by_hour": impact_jobs.impact_by_hour,
    "impact_by_weekday": impact_jobs.impact_by_weekday,
    "recovery_survival": impact_jobs.recovery_survival,
    "crash_lost_traffic": impact_jobs.crash_lost_traffic,
    "traffic_disruptions": impact_jobs.traffic_disruptions,
    "crash_coverage": run_jobs.crash_coverage,
    "impact_run": run_jobs.impact_run,
    "impact_revisions": revision_jobs.impact_revisions,
    "crash_queue_reach": impact_jobs.crash_queue_reach,
    "crash_net_effect": impact_jobs.crash_net_effect,
    "crash_risk_by_traffic": impact_jobs.crash_risk_by_traffic,
    "asof_check": impact_jobs.asof_check,
    "corr_input": study_jobs.corr_input,
    "corr_input_approx": study_jobs.corr_input_approx,
    "pearson_corr": study_jobs.pearson_corr,
    "spearman_corr": study_jobs.spearman_corr,
    "corr_pvalues": study_jobs.corr_pvalues,
    "event_study": study_jobs.event_study,
    "study_profile": study_jobs.study_profile,
    "event_matrix": study_jobs.event_matrix,
    "matrix_center": study_jobs.matrix_center,
    "did_cells": study_jobs.did_cells,
    "risk_features": study_jobs.risk_features,
    "risk_zscore": study_jobs.risk_zscore,
    "risk_clusters": study_jobs.risk_clusters,
    "exploratory_report": study_jobs.exploratory_report,
    "ml_table_build": model_jobs.ml_table_build,
    "feature_vectors": model_jobs.feature_vectors,
    "value_regression": model_jobs.value_regression,
    "value_regression_metrics": model_jobs.value_regression_metrics,
    "value_regression_numeric": model_jobs.value_regression_numeric,
    "traffic_forecast": model_jobs.traffic_forecast,
    "impact_forecast": model_jobs.impact_forecast,
    "panel_to_long": panel_jobs.panel_to_long,
    "half_year_key": panel_jobs.half_year_key,
    "panel_index_split": panel_jobs.panel_index_split,
    "crash_window_panel": panel_jobs.crash_window_panel,
    "readings_stream_ingest": feed_streams.readings_stream_ingest,
    "stream_5min_flow": feed_streams.stream_5min_flow,
    "stream_crash_windows": feed_streams.stream_crash_windows,
    "stream_impact_delta": feed_streams.stream_impact_delta,
    "stream_crash_match": crash_streams.stream_crash_match,
}
