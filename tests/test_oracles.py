"""Each job against a DuckDB statement of what it returns, on sf0.01 and the odd tables.

The statements use plain range joins and window functions, independent of
the Spark plans, so agreement checks the plans rather than restating them.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, duck
from tracetick.plans import analysis, events, facts, jobs, parts, series

CASES = [
    ("cluster_usage_series", series.cluster_usage_series, series.CLUSTER_USAGE_SERIES_SQL.format(step=600_000_000)),
    ("time_grid", series.time_grid_job, series.TIME_GRID_SQL),
    ("tick_samples", series.tick_samples, series.TICK_SAMPLES_SQL),
    ("usage_at_instant", series.usage_at_instant, series.USAGE_AT_INSTANT_SQL),
    ("active_records_at", series.active_records_at, series.ACTIVE_RECORDS_AT_SQL),
    ("job_usage_series", series.job_usage_series, series.JOB_USAGE_SERIES_SQL),
    ("usage_series_by_part", series.usage_series_by_part, series.USAGE_SERIES_BY_PART_SQL),
    ("part_lookup", series.part_lookup, series.PART_LOOKUP_SQL),
    ("union_series_runs", series.union_series_runs, series.UNION_SERIES_RUNS_SQL),
    ("multi_step_series", series.multi_step_series, series.MULTI_STEP_SERIES_SQL),
    ("machine_usage_series", series.machine_usage_series, series.MACHINE_USAGE_SERIES_SQL),
    ("job_usage_series_all_jobs", series.job_usage_series_all_jobs, series.JOB_USAGE_SERIES_ALL_JOBS_SQL),
    ("concurrent_records_series", series.concurrent_records_series, series.CONCURRENT_RECORDS_SERIES_SQL),
    ("window_usage_series", series.window_usage_series, series.WINDOW_USAGE_SERIES_SQL),
    ("clean_series", series.clean_series_job, series.CLEAN_SERIES_SQL),
    ("cluster_usage_series_resume", series.cluster_usage_series_resume, series.CLUSTER_USAGE_SERIES_SQL.format(step=600_000_000)),
    ("part_index_build", parts.part_index_build, parts.PART_INDEX_BUILD_SQL),
    ("part_index_reload", parts.part_index_reload, parts.PART_INDEX_RELOAD_SQL),
    ("part_overlaps", parts.part_overlaps_job, parts.PART_OVERLAPS_SQL),
    ("job_time_bounds", parts.job_time_bounds_job, parts.JOB_TIME_BOUNDS_SQL),
    ("late_record_audit", parts.late_record_audit, parts.LATE_RECORD_AUDIT_SQL),
    ("invalid_interval_report", parts.invalid_interval_report, parts.INVALID_INTERVAL_REPORT_SQL),
    ("part_coverage_gaps", parts.part_coverage_gaps, parts.PART_COVERAGE_GAPS_SQL),
    ("part_index_upsert", parts.part_index_upsert, parts.PART_INDEX_BUILD_SQL),
    ("job_part_counts", jobs.job_part_counts, jobs.JOB_PART_COUNTS_SQL),
    ("distinct_jobs", jobs.distinct_jobs_job, jobs.DISTINCT_JOBS_SQL),
    ("job_catalog_build", jobs.job_catalog_build, jobs.JOB_CATALOG_SQL),
    ("job_catalog_merge", jobs.job_catalog_merge, jobs.JOB_CATALOG_SQL),
    ("job_rollup_by_part", jobs.job_rollup_by_part, jobs.JOB_ROLLUP_BY_PART_SQL),
    ("job_rollup_total", jobs.job_rollup_total, jobs.JOB_ROLLUP_TOTAL_SQL),
    ("job_snapshot_rollup", jobs.job_snapshot_rollup, jobs.JOB_SNAPSHOT_ROLLUP_SQL),
    ("job_extract_export", jobs.job_extract_export, jobs.JOB_EXTRACT_EXPORT_SQL),
    ("job_tick_snapshots", jobs.job_tick_snapshots, jobs.JOB_TICK_SNAPSHOTS_SQL),
    ("job_lifetime_stats", jobs.job_lifetime_stats, jobs.JOB_LIFETIME_STATS_SQL),
    ("job_cpu_seconds", jobs.job_cpu_seconds, jobs.JOB_CPU_SECONDS_SQL),
    ("job_peak_usage", jobs.job_peak_usage, jobs.JOB_PEAK_USAGE_SQL),
    ("top_jobs_at_peak", jobs.top_jobs_at_peak, jobs.TOP_JOBS_AT_PEAK_SQL),
    ("series_percentiles", analysis.series_percentiles, analysis.SERIES_PERCENTILES_SQL),
    ("peak_ticks_topk", analysis.peak_ticks_topk, analysis.PEAK_TICKS_TOPK_SQL),
    ("daily_usage_summary", analysis.daily_usage_summary, analysis.DAILY_USAGE_SUMMARY_SQL),
    ("empty_tick_runs", analysis.empty_tick_runs, analysis.EMPTY_TICK_RUNS_SQL),
    ("disk_metric_gaps", analysis.disk_metric_gaps, analysis.DISK_METRIC_GAPS_SQL),
    ("hourly_cpu_load", analysis.hourly_cpu_load, analysis.HOURLY_CPU_LOAD_SQL),
    ("task_runs", analysis.task_runs_job, analysis.TASK_RUNS_SQL),
    ("job_cpu_percentiles", analysis.job_cpu_percentiles, analysis.JOB_CPU_PERCENTILES_SQL),
    ("duplicate_record_report", analysis.duplicate_record_report, analysis.DUPLICATE_RECORD_REPORT_SQL),
    ("usage_dedup", analysis.usage_dedup, analysis.USAGE_DEDUP_SQL),
    ("null_metric_profile", analysis.null_metric_profile, analysis.NULL_METRIC_PROFILE_SQL),
    ("duration_histogram", analysis.duration_histogram_job, analysis.DURATION_HISTOGRAM_SQL),
    ("usage_day_partitioned_write", analysis.usage_day_partitioned_write, analysis.USAGE_DAY_PARTITIONED_WRITE_SQL),
    ("logical_job_recurrence", events.logical_job_recurrence, events.LOGICAL_JOB_RECURRENCE_SQL),
    ("job_state_latest", events.job_state_latest, events.JOB_STATE_LATEST_SQL),
    ("job_outcome_usage", events.job_outcome_usage, events.JOB_OUTCOME_USAGE_SQL),
    ("scheduling_class_series", events.scheduling_class_series, events.SCHEDULING_CLASS_SERIES_SQL),
    ("user_usage_ranking", events.user_usage_ranking, events.USER_USAGE_RANKING_SQL),
    ("machine_utilization_series", events.machine_utilization_series, events.MACHINE_UTILIZATION_SERIES_SQL),
    ("usage_fact_build", facts.usage_fact_build, facts.USAGE_FACT_BUILD_SQL),
    ("cluster_headroom_series", facts.cluster_headroom_series, facts.CLUSTER_HEADROOM_SERIES_SQL),
    ("neighbour_interference", facts.neighbour_interference, facts.NEIGHBOUR_INTERFERENCE_SQL),
    ("job_wait_report", facts.job_wait_report, facts.JOB_WAIT_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, data_dir, name, job, sql):
    con = duck(data_dir)
    assert_same(job(spark, data_dir), con, sql)
