"""Cases that are easy to get wrong: long chains and runs, stopped jobs, traces without bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracetick.operators.components import connected_components
from tracetick.operators.graph import job_components
from tracetick.operators.quality import parse_usage_lines
from tracetick.operators.runs import RUN_BLOCK, flagged_runs
from tracetick.operators.series import append_series
from tracetick.plans import analysis, events, facts, jobs, series
from tracetick.sources.usage import read_usage


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 400).selectExpr("id * 7919 % 400 as a", "(id + 1) * 7919 % 400 as b")
    assert connected_components(links).select("component").distinct().count() == 1
    usage = spark.createDataFrame([(j, m) for j in range(300) for m in (j, j + 1)] + [(999, None)], "job_id long, machine_id long")
    assert {(r["component"], r["count"]) for r in job_components(usage).groupBy("component").count().collect()} == {(0, 300), (999, 1)}


@pytest.mark.parametrize("length", [200, 3 * RUN_BLOCK])
def test_run_over_block_boundaries(spark, length):
    first = RUN_BLOCK - 96
    ticks = spark.range(5 * RUN_BLOCK).selectExpr("id as time_stamp")
    found = flagged_runs(ticks, F.col("time_stamp").between(first, first + length), 1).collect()
    assert [tuple(r) for r in found] == [(first, first + length, length + 1)]


def test_only_one_carriage_return_is_stripped(spark):
    good = ",".join(["1"] * 20)
    lines = [good + "\r", good + "\r\r", "1\r" + good[1:], good + "\n"]
    rows = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file string, line_no long, line string")
    assert [r["reason"] is None for r in parse_usage_lines(rows).orderBy("line_no").collect()] == [True, False, False, False]


def test_trace_without_bounds(spark, data_dir, tmp_path):
    path = str(tmp_path)
    usage = read_usage(spark, data_dir).limit(5).withColumn("end_time", F.lit(None).cast("long"))
    usage.write.parquet(f"{path}/task_usage.parquet")
    for name in ("job_events", "machine_events"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    for job in (
        jobs.job_snapshot_rollup, jobs.job_peak_usage, jobs.job_tick_snapshots, series.union_series_runs,
        series.multi_step_series, events.scheduling_class_series, events.machine_utilization_series,
    ):
        found = job(spark, path)
        assert found.count() == 0
        assert found.columns == job(spark, data_dir).columns
    assert {tuple(r)[:2] for r in analysis.series_percentiles(spark, path).collect()} == {("cpu", 0), ("memory", 0)}


def test_leftover_of_a_stopped_chunk_is_not_read(spark, data_dir, tmp_path):
    usage, work = read_usage(spark, data_dir), str(tmp_path / "work")
    with pytest.raises(series.StopRequested):
        series.resumable_usage_series(spark, usage, 600_000_000, work, ticks_per_chunk=2000, stop_after_chunks=1)
    # What a stop between commit and rename leaves behind.
    spark.read.parquet(f"{work}/chunks/k=000000").write.parquet(f"{work}/chunks/k=000001._staging-made-up")
    done = series.resumable_usage_series(spark, usage, 600_000_000, work)
    assert done.count() == done.select("time_stamp").distinct().count()
    assert done.count() == series.cluster_usage_series(spark, data_dir).count()


def test_merge_stopped_before_its_catalog(spark, data_dir, tmp_path, monkeypatch):
    usage, table = read_usage(spark, data_dir).select("part", "job_id", "start_time"), str(tmp_path)
    parts = sorted(r[0] for r in usage.select("part").distinct().collect())
    rows = {p: usage.where(F.col("part") == p) for p in parts[:3]}
    jobs.merge_job_catalog(spark, table, rows[parts[0]].union(rows[parts[1]]))
    with monkeypatch.context() as stop:
        stop.setattr(jobs, "catalog_from_day_counts", lambda counts: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.merge_job_catalog(spark, table, rows[parts[0]].limit(1))
    merged = jobs.merge_job_catalog(spark, table, rows[parts[2]])
    stored = jobs._newest_by_part(jobs._merges(spark, f"{table}/contrib"))
    assert sorted(merged.collect()) == sorted(jobs.catalog_from_day_counts(stored).collect())
    assert stored.where(F.col("part") == parts[0]).agg(F.sum("n_records")).first()[0] == 1


def test_appended_series_keep_every_row(spark):
    one = spark.createDataFrame([(1, 2.0)], "time_stamp long, x double")
    assert append_series(one, one.select("x", "time_stamp"), one).count() == 3


def test_series_of_a_folder_of_raw_files(spark, tmp_path):
    # Made-up usage lines: times, a job, then the same value in every other column.
    def line(start, end, job, value):
        return ",".join([str(start), str(end), str(job), *["1"] * 2, *[str(value)] * 15])

    files, index = tmp_path / "files", str(tmp_path / "index")
    files.mkdir()
    (files / "a.csv").write_bytes(f"{line(0, 1_200_000_000, 7, 1)}\r\n{line(0, 600_000_000, 8, 2)}\n".encode())
    (files / "b.csv").write_bytes(f"header\n\n{line(600_000_000, '1800000000.0', 8, 4)}\n{line(0, 1, 7, 'NaN')}".encode())
    want = {("all", 0, 3.0), ("all", 600_000_000, 5.0), ("all", 1_200_000_000, 4.0)}
    want |= {("7", 0, 1.0), ("7", 600_000_000, 1.0), ("7", 1_200_000_000, None)}
    for _ in range(2):
        found = series.folder_usage_series(spark, str(files), job_id=7, index_dir=index)
        assert {(r["scope"], r["time_stamp"], r["sum_mean_cpu_usage"]) for r in found.collect()} == want
    # A saved index is used as it is: a file that it doesn't know leaves the grid unchanged.
    (files / "c.csv").write_text(line(0, 6_000_000_000, 9, 1))
    assert series.folder_usage_series(spark, str(files), job_id=7, index_dir=index).count() == 6


def test_jobs_on_an_empty_trace(spark, data_dir, tmp_path):
    for table in ("task_usage", "job_events", "machine_events"):
        spark.read.parquet(f"{data_dir}/{table}.parquet").where("false").write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (
        analysis.sampled_cluster_series, analysis.cluster_cpu_forecast, analysis.usage_anomaly_scores, analysis.machine_anomaly_scores,
        facts.usage_fact_build, facts.cluster_headroom_series, facts.neighbour_interference, facts.job_wait_report,
    ):
        found = job(spark, str(tmp_path))
        assert found.columns == job(spark, data_dir).columns and found.count() == 0
