"""Physical plans of the main jobs: no nested-loop or cartesian joins, no Python.

Pairing records with ticks must stay a generator, not a range join, and every
expression must stay in the JVM.
"""

from __future__ import annotations

import os

import pytest

from tracetick.operators.quality import bad_lines, good_lines, parse_usage_lines
from tracetick.plans import analysis, events, facts, jobs, parts, series
from tracetick.sources.usage import read_usage_lines

JOBS = [
    series.time_grid_job,
    series.tick_samples,
    series.usage_at_instant,
    series.usage_series_by_part,
    series.part_lookup,
    series.union_series_runs,
    series.multi_step_series,
    series.machine_usage_series,
    series.job_usage_series_all_jobs,
    series.concurrent_records_series,
    parts.part_overlaps_job,
    parts.late_record_audit,
    parts.invalid_interval_report,
    jobs.job_part_counts,
    jobs.job_rollup_total,
    jobs.job_lifetime_stats,
    jobs.job_cpu_seconds,
    jobs.job_peak_usage,
    analysis.series_percentiles,
    analysis.daily_usage_summary,
    analysis.empty_tick_runs,
    analysis.cluster_cpu_ewma,
    analysis.hourly_cpu_load,
    analysis.task_runs_job,
    analysis.job_cpu_percentiles,
    analysis.heavy_hitter_jobs,
    analysis.duplicate_record_report,
    analysis.null_metric_profile,
    events.logical_job_recurrence,
    events.job_outcome_usage,
    events.scheduling_class_series,
    events.user_usage_ranking,
    events.machine_utilization_series,
    facts.cluster_headroom_series,
    facts.neighbour_interference,
    facts.job_wait_report,
]

FORBIDDEN = ["NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_nested_loop_or_python(spark, job):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = job(spark, data)._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{job.__name__} plans {word}"


def test_each_line_is_split_once(spark):
    """A filter on the reason must not repeat the parsing for each of its conditions."""
    lines = read_usage_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    for part in (good_lines, bad_lines):
        plan = part(parse_usage_lines(lines))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(") == 1
