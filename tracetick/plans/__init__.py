"""Jobs over a stored trace, each ``(spark, data_dir, **params) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable


def catalog() -> dict[str, Callable]:
    """Every batch job by name (streaming jobs take source folders; see ``tracetick.streaming``)."""
    from tracetick.plans import analysis, events, facts, jobs, parts, series

    return {
        "cluster_usage_series": series.cluster_usage_series,
        "time_grid": series.time_grid_job,
        "tick_samples": series.tick_samples,
        "usage_at_instant": series.usage_at_instant,
        "active_records_at": series.active_records_at,
        "job_usage_series": series.job_usage_series,
        "usage_series_by_part": series.usage_series_by_part,
        "part_lookup": series.part_lookup,
        "union_series_runs": series.union_series_runs,
        "multi_step_series": series.multi_step_series,
        "machine_usage_series": series.machine_usage_series,
        "job_usage_series_all_jobs": series.job_usage_series_all_jobs,
        "concurrent_records_series": series.concurrent_records_series,
        "window_usage_series": series.window_usage_series,
        "folder_usage_series": series.folder_usage_series,
        "clean_series": series.clean_series_job,
        "cluster_usage_series_resume": series.cluster_usage_series_resume,
        "part_index_build": parts.part_index_build,
        "part_index_from_files": parts.part_index_build_from_files,
        "usage_csv_to_table": parts.usage_csv_to_table,
        "part_index_reload": parts.part_index_reload,
        "part_overlaps": parts.part_overlaps_job,
        "job_time_bounds": parts.job_time_bounds_job,
        "part_coverage_gaps": parts.part_coverage_gaps,
        "late_record_audit": parts.late_record_audit,
        "invalid_interval_report": parts.invalid_interval_report,
        "part_index_upsert": parts.part_index_upsert,
        "job_part_counts": jobs.job_part_counts,
        "distinct_jobs": jobs.distinct_jobs_job,
        "job_catalog_build": jobs.job_catalog_build,
        "job_catalog_merge": jobs.job_catalog_merge,
        "job_rollup_by_part": jobs.job_rollup_by_part,
        "job_rollup_total": jobs.job_rollup_total,
        "job_snapshot_rollup": jobs.job_snapshot_rollup,
        "job_extract_export": jobs.job_extract_export,
        "job_tick_snapshots": jobs.job_tick_snapshots,
        "job_lifetime_stats": jobs.job_lifetime_stats,
        "job_cpu_seconds": jobs.job_cpu_seconds,
        "job_peak_usage": jobs.job_peak_usage,
        "top_jobs_at_peak": jobs.top_jobs_at_peak,
        "series_percentiles": analysis.series_percentiles,
        "peak_ticks_topk": analysis.peak_ticks_topk,
        "daily_usage_summary": analysis.daily_usage_summary,
        "empty_tick_runs": analysis.empty_tick_runs,
        "disk_metric_gaps": analysis.disk_metric_gaps,
        "cluster_cpu_ewma": analysis.cluster_cpu_ewma,
        "hourly_cpu_load": analysis.hourly_cpu_load,
        "task_runs": analysis.task_runs_job,
        "job_cpu_percentiles": analysis.job_cpu_percentiles,
        "approx_distinct_jobs_daily": analysis.approx_distinct_jobs_daily,
        "approx_job_cpu_quantiles": analysis.approx_job_cpu_quantiles,
        "heavy_hitter_jobs": analysis.heavy_hitter_jobs,
        "sampled_cluster_series": analysis.sampled_cluster_series,
        "cluster_cpu_forecast": analysis.cluster_cpu_forecast,
        "usage_anomaly_scores": analysis.usage_anomaly_scores,
        "machine_anomaly_scores": analysis.machine_anomaly_scores,
        "job_profile_clusters": analysis.job_profile_clusters,
        "duplicate_record_report": analysis.duplicate_record_report,
        "usage_dedup": analysis.usage_dedup,
        "null_metric_profile": analysis.null_metric_profile,
        "duration_histogram": analysis.duration_histogram_job,
        "usage_day_partitioned_write": analysis.usage_day_partitioned_write,
        "usage_csv_ingest": analysis.usage_csv_ingest,
        "logical_job_recurrence": events.logical_job_recurrence,
        "job_state_latest": events.job_state_latest,
        "machine_capacity_history": events.machine_capacity_history,
        "job_outcome_usage": events.job_outcome_usage,
        "scheduling_class_series": events.scheduling_class_series,
        "user_usage_ranking": events.user_usage_ranking,
        "machine_utilization_series": events.machine_utilization_series,
        "job_machine_components": events.job_machine_components,
        "job_outcome_classifier": events.job_outcome_classifier,
        "usage_fact_build": facts.usage_fact_build,
        "cluster_headroom_series": facts.cluster_headroom_series,
        "neighbour_interference": facts.neighbour_interference,
        "job_wait_report": facts.job_wait_report,
    }
