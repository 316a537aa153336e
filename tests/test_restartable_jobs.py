"""Streaming and restartable jobs: restarts neither lose nor repeat input.

The tests land the stored tables as files themselves, run a stream over part
of them, land the rest, and restart from the same checkpoint.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracetick.operators.events import job_states
from tracetick.operators.grid import trace_grid
from tracetick.operators.jobs import job_catalog
from tracetick.operators.parts import part_index
from tracetick.operators.series import usage_series
from tracetick.plans import analysis, series
from tracetick.sources.usage import read_job_events, read_usage
from tracetick.streaming import jobs as S

US = 1_000_000


def _land(usage, dest, names):
    usage.where(F.col("part").isin(names)).write.mode("append").partitionBy("part").parquet(dest)


def _same(a, b, cols):
    x = a.select(*cols)
    y = b.select(*cols)
    return x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """task_usage landed in two waves, and the paths for each stream."""
    import os

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    usage = read_usage(spark, data)
    names = sorted(r[0] for r in usage.select("part").distinct().collect())
    base = tmp_path_factory.mktemp("stream")
    return data, usage, names, base


def _two_waves(landed, run):
    data, usage, names, base = landed
    tag = run.__name__
    src, table, ckpt = str(base / f"{tag}-src"), str(base / f"{tag}-table"), str(base / f"{tag}-ckpt")
    # Late files first: the second half of the trace lands before the first.
    _land(usage, src, names[len(names) // 2:])
    run(src, table, ckpt)
    _land(usage, src, names[: len(names) // 2])
    first = run(src, table, ckpt)
    again = run(src, table, ckpt)
    return usage, first, again


def test_stream_series_equals_batch(spark, landed):
    def series_stream(src, table, ckpt):
        return S.stream_usage_series(spark, src, table, ckpt, files_per_batch=7)

    usage, got, again = _two_waves(landed, series_stream)
    grid = trace_grid(usage, 600 * US)
    assert grid.lo == S.STREAM_ORIGIN_US
    want = usage_series(spark, usage, grid, include_empty=False)
    assert _same(got, want, want.columns)
    assert _same(again, want, want.columns)


def test_stream_catalog_equals_batch(spark, landed):
    def catalog_stream(src, table, ckpt):
        return S.stream_job_catalog(spark, src, table, ckpt, files_per_batch=9)

    usage, got, again = _two_waves(landed, catalog_stream)
    want = job_catalog(usage)
    assert _same(got, want, want.columns) and _same(again, want, want.columns)


def test_stream_part_index_equals_batch(spark, landed):
    def index_stream(src, table, ckpt):
        return S.stream_part_index(spark, src, table, ckpt, files_per_batch=5)

    usage, got, _ = _two_waves(landed, index_stream)
    want = part_index(usage)
    assert _same(got, want, want.columns)


def test_stream_hourly_load_equals_batch(spark, landed):
    def hourly_stream(src, table, ckpt):
        return S.stream_hourly_load(spark, src, table, ckpt, files_per_batch=11)

    usage, got, _ = _two_waves(landed, hourly_stream)
    want = analysis.hourly_load(usage)
    rows_got = {r["hour_start"]: (r["avg_cpu"], r["avg_memory"]) for r in got.collect()}
    rows_want = {r["hour_start"]: (r["avg_cpu"], r["avg_memory"]) for r in want.collect()}
    assert rows_got.keys() == rows_want.keys()
    for h, (c, m) in rows_want.items():
        assert abs(rows_got[h][0] - c) <= 1e-9 * max(1.0, abs(c))
        assert abs(rows_got[h][1] - m) <= 1e-9 * max(1.0, abs(m))


def test_batch_that_runs_again_changes_nothing(spark, landed, tmp_path):
    usage, names = landed[1], landed[2]
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    _land(usage, src, names)
    S.stream_job_catalog(spark, src, table, ckpt, files_per_batch=7)
    # Without its commit mark, the last batch counts as failed after it was written.
    commits = tmp_path / "ckpt" / "commits"
    last = max(int(f.name) for f in commits.iterdir() if f.name.isdigit())
    for mark in (commits / str(last), commits / f".{last}.crc"):
        mark.unlink(missing_ok=True)
    rows = spark.read.parquet(table).count()
    again = S.stream_job_catalog(spark, src, table, ckpt, files_per_batch=7)
    assert spark.read.parquet(table).count() > rows
    want = job_catalog(usage)
    assert _same(again, want, want.columns)


def test_stream_without_files_is_empty(spark, tmp_path):
    (tmp_path / "src").mkdir()
    got = S.stream_part_index(spark, str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "c"))
    assert got.columns == ["part", "start_s", "end_s"] and got.count() == 0


def test_stream_job_state_ignores_repeats_and_order(spark, landed, tmp_path):
    data = landed[0]
    events = read_job_events(spark, data)
    src = str(tmp_path / "events")
    # Later events land first, and every event is sent twice.
    events.where("event_time > 1000000000000").write.parquet(src + "/a")
    events.write.parquet(src + "/b")
    got = S.stream_job_state(spark, src + "/*", str(tmp_path / "t"), str(tmp_path / "c"))
    want = job_states(events).select("job_id", "state", "state_time", "n_submits")
    assert _same(got, want, want.columns)


def test_stream_ingest_equals_batch(spark, landed, tmp_path):
    from tracetick.sources.usage import read_usage_lines

    data = landed[0]
    lines = read_usage_lines(spark, data)
    src = str(tmp_path / "lines")
    lines.repartition("file").write.partitionBy("file").parquet(src)
    got = S.stream_usage_ingest(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"))
    again = S.stream_usage_ingest(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"))
    want = analysis.usage_csv_ingest(spark, data, str(tmp_path / "batch"))
    cols = want.columns
    assert _same(got, want, cols) and _same(again, want, cols)


def test_resumed_series_equals_uninterrupted(spark, landed, tmp_path):
    usage = landed[1]
    work = str(tmp_path / "resume")
    with pytest.raises(series.StopRequested):
        series.resumable_usage_series(spark, usage, 600 * US, work, ticks_per_chunk=500, stop_after_chunks=2)
    with pytest.raises(series.StopRequested):
        series.resumable_usage_series(spark, usage, 600 * US, work, ticks_per_chunk=500, stop_after_chunks=3)
    done = series.resumable_usage_series(spark, usage, 600 * US, work, ticks_per_chunk=500)
    grid = trace_grid(usage, 600 * US)
    want = usage_series(spark, usage, grid)
    assert done.count() == grid.n_ticks
    assert _same(done, want, want.columns)
    rerun = series.resumable_usage_series(spark, usage, 600 * US, work, ticks_per_chunk=500)
    assert _same(rerun, want, want.columns)


def test_stream_series_ticks_on_fixed_origin(spark, tmp_path):
    from tracetick.schema import USAGE_TABLE_SCHEMA

    def rec(part, start_s, end_s, cpu):
        row = {f.name: None for f in USAGE_TABLE_SCHEMA.fields}
        row.update(part=part, start_time=start_s * US, end_time=end_s * US, job_id=1, mean_cpu_usage=cpu)
        return tuple(row[f.name] for f in USAGE_TABLE_SCHEMA.fields)

    # Made-up records: one before the origin (900 s), one late file revising tick 1500 s.
    first = [rec("a", 200, 400, 1.0), rec("a", 1400, 1600, 2.0)]
    late = [rec("b", 1500, 1501, 4.0), rec("b", 1500, 1500, 8.0)]
    src = str(tmp_path / "src")
    spark.createDataFrame(first, USAGE_TABLE_SCHEMA).write.partitionBy("part").parquet(src)
    S.stream_usage_series(spark, src, str(tmp_path / "t"), str(tmp_path / "c"))
    spark.createDataFrame(late, USAGE_TABLE_SCHEMA).write.mode("append").partitionBy("part").parquet(src)
    got = S.stream_usage_series(spark, src, str(tmp_path / "t"), str(tmp_path / "c"))
    cpu = {r["time_stamp"] // US: r["sum_mean_cpu_usage"] for r in got.collect()}
    assert cpu == {300: 1.0, 1500: 6.0}


def test_many_small_files_are_one_batch(spark, tmp_path):
    from tracetick.schema import USAGE_TABLE_SCHEMA

    # Made-up records, one in each of 40 files.
    us = 1_000_000
    given = {"start_time": 1400 * us, "end_time": 1600 * us, "mean_cpu_usage": 1.0}
    rows = [tuple((given | {"part": f"p{i}"}).get(f.name) for f in USAGE_TABLE_SCHEMA.fields) for i in range(40)]
    spark.createDataFrame(rows, USAGE_TABLE_SCHEMA).write.partitionBy("part").parquet(str(tmp_path / "src"))
    found = S.stream_usage_series(spark, str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "c")).collect()
    assert [(r["time_stamp"], r["sum_mean_cpu_usage"]) for r in found] == [(1500 * us, 40.0)]
    assert spark.read.parquet(str(tmp_path / "t")).select("batch").distinct().count() == 1
