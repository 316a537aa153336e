"""Hand-worked cases and laws of the tick series, part index and catalogs.

The small tables here are built by the tests: eight records in three files
covering both interval boundaries, a zero-length record, an overlap, a gap
and NULL bounds.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracetick.operators.grid import Grid, explode_ticks, time_grid, trace_grid
from tracetick.operators.jobs import job_catalog
from tracetick.operators.parts import (
    coverage_gaps,
    job_time_bounds,
    number_parts,
    part_index,
    part_overlaps,
    parts_at_ticks,
)
from tracetick.operators.series import series_by_part, usage_at, usage_series
from tracetick.schema import USAGE_TABLE_SCHEMA

S = 1_000_000


def _record(part, start, end, job, cpu, disk):
    row = {f.name: None for f in USAGE_TABLE_SCHEMA.fields}
    row.update(
        part=part,
        start_time=None if start is None else start * S,
        end_time=None if end is None else end * S,
        job_id=job,
        task_index=1,
        machine_id=7,
        mean_cpu_usage=cpu,
        mean_disk_io_time=disk,
    )
    return tuple(row[f.name] for f in USAGE_TABLE_SCHEMA.fields)


EDGE_ROWS = [
    _record("p0", 600, 900, 1, 0.5, 0.25),
    _record("p0", 700, 800, 2, 0.25, None),
    _record("p0", 700, 700, 1, 8.0, 8.0),
    _record("p1", 750, 1000, 1, 0.125, None),
    _record("p1", 910, 990, 2, 4.0, 1.0),
    _record("p2", 1100, 1300, 3, 1.0, None),
    _record("p2", 1100, None, 3, 16.0, 16.0),
    _record("p2", None, 1200, 3, 32.0, 32.0),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, USAGE_TABLE_SCHEMA)


def _by_tick(df, col):
    return {r["time_stamp"] // S: r[col] for r in df.collect()}


def test_grid_from_bounds(edge):
    grid = trace_grid(edge, 100 * S)
    assert (grid.lo, grid.hi, grid.n_ticks) == (600 * S, 1300 * S, 7)


def test_cluster_series_hand_worked(spark, edge):
    grid = trace_grid(edge, 100 * S)
    s = usage_series(spark, edge, grid)
    assert _by_tick(s, "sum_mean_cpu_usage") == {
        600: 0.5, 700: 0.75, 800: 0.625, 900: 0.125, 1000: None, 1100: 1.0, 1200: 1.0
    }
    assert _by_tick(s, "sum_mean_disk_io_time") == {
        600: 0.25, 700: 0.25, 800: 0.25, 900: None, 1000: None, 1100: None, 1200: None
    }


def test_job_series_uses_cluster_grid(spark, edge):
    grid = trace_grid(edge, 100 * S)
    s = usage_series(spark, edge, grid, job_id=2)
    assert _by_tick(s, "sum_mean_cpu_usage") == {
        600: None, 700: 0.25, 800: None, 900: None, 1000: None, 1100: None, 1200: None
    }
    absent = usage_series(spark, edge, grid, job_id=99)
    assert absent.count() == 7
    assert absent.where(F.col("sum_mean_cpu_usage").isNotNull()).count() == 0


def test_parts_covering_ticks(spark, edge):
    grid = trace_grid(edge, 100 * S)
    cover = {}
    for r in parts_at_ticks(spark, edge, grid).collect():
        cover.setdefault(r["time_stamp"] // S, set()).add(r["part"])
    assert cover == {
        600: {"p0"}, 700: {"p0"}, 800: {"p0", "p1"}, 900: {"p1"}, 1000: {None},
        1100: {"p2"}, 1200: {"p2"},
    }


def test_series_by_part_splits_overlap(spark, edge):
    grid = trace_grid(edge, 100 * S)
    rows = series_by_part(spark, edge, grid, parts_at_ticks(spark, edge, grid)).collect()
    assert len(rows) == 8
    at_800 = {r["part"]: r["sum_mean_cpu_usage"] for r in rows if r["time_stamp"] == 800 * S}
    assert at_800 == {"p0": 0.5, "p1": 0.125}


def test_part_index_overlaps_and_job_bounds(spark, edge):
    idx = {r["part"]: r for r in part_overlaps(part_index(edge)).collect()}
    assert (idx["p0"]["start_s"], idx["p0"]["end_s"], idx["p0"]["overlaps_next"]) == (600.0, 900.0, True)
    assert (idx["p1"]["start_s"], idx["p1"]["end_s"], idx["p1"]["overlaps_next"]) == (750.0, 1000.0, False)
    assert (idx["p2"]["start_s"], idx["p2"]["end_s"], idx["p2"]["overlaps_next"]) == (1100.0, 1300.0, None)
    numbered = {r["part"]: r["part_idx"] for r in number_parts(part_index(edge)).collect()}
    assert numbered == {"p0": 0, "p1": 1, "p2": 2}
    jb = {r["part"]: (r["start_s"], r["end_s"]) for r in job_time_bounds(edge, 2).collect()}
    assert jb == {"p0": (700.0, 800.0), "p1": (910.0, 990.0), "p2": (None, None)}
    gaps = [(r["gap_start_s"], r["gap_end_s"]) for r in coverage_gaps(part_index(edge)).collect()]
    assert gaps == [(1000.0, 1100.0)]


def test_catalog_counts(edge):
    cat = {r["job_id"]: (r["n_records"], r["n_running_days"]) for r in job_catalog(edge).collect()}
    assert cat == {1: (3, 1), 2: (2, 1), 3: (3, 1)}


def test_usage_at_is_one_row_even_when_empty(edge):
    assert usage_at(edge, 1000 * S).collect()[0]["sum_mean_cpu_usage"] is None
    assert usage_at(edge, 700 * S).collect()[0]["sum_mean_cpu_usage"] == 0.75


def test_explode_matches_brute_force_on_random_intervals(spark):
    import random

    rng = random.Random(5)
    rows = []
    for i in range(400):
        a = rng.randint(-50, 3000)
        b = a + rng.choice([-30, 0, 1, 7, 100, 999, 5000])
        rows.append((i, a, b))
    # A NULL bound never matches.
    rows.append((999, None, 50))
    df = spark.createDataFrame(rows, "id long, start_time long, end_time long")
    grid = Grid(0, 2900, 37)
    got = sorted((r["id"], r["time_stamp"]) for r in explode_ticks(df, grid).collect())
    ticks = list(range(0, 2900, 37))
    want = sorted(
        (i, t) for i, a, b in rows if a is not None for t in ticks if a <= t < b
    )
    assert got == want


def test_long_records_are_chunked_not_truncated(spark):
    df = spark.createDataFrame([(1, 0, 10_000_000)], "id long, start_time long, end_time long")
    grid = Grid(0, 10_000_000, 1_000)
    assert explode_ticks(df, grid).count() == 10_000


def test_series_row_count_law(spark, data_dir):
    from tracetick.sources.usage import read_usage

    usage = read_usage(spark, data_dir)
    for step in (600 * S, 3_600 * S):
        grid = trace_grid(usage, step)
        assert time_grid(spark, grid).count() == grid.n_ticks
        assert usage_series(spark, usage, grid).count() == -(-(grid.hi - grid.lo) // step)


def test_job_series_add_up_to_cluster(spark, data_dir):
    from tracetick.operators.series import keyed_series
    from tracetick.sources.usage import read_usage

    usage = read_usage(spark, data_dir)
    grid = trace_grid(usage, 600 * S)
    cluster = usage_series(spark, usage, grid, include_empty=False)
    per_job = keyed_series(usage, grid, ["job_id"]).groupBy("time_stamp").agg(
        F.sum("sum_mean_cpu_usage").alias("x")
    )
    joined = cluster.join(per_job, "time_stamp", "full")
    bad = joined.where(
        ~F.coalesce(F.abs(F.col("x") - F.col("sum_mean_cpu_usage")) < 1e-9, (F.col("x").isNull() & F.col("sum_mean_cpu_usage").isNull()))
    )
    assert bad.count() == 0


def test_regrouping_parts_does_not_change_series(spark, data_dir):
    from tracetick.sources.usage import read_usage

    usage = read_usage(spark, data_dir)
    grid = trace_grid(usage, 600 * S)
    regrouped = usage.withColumn("part", F.lit("one-file"))
    a = usage_series(spark, usage, grid).exceptAll(usage_series(spark, regrouped, grid))
    assert a.count() == 0


def test_series_plan_has_no_nested_loop_or_python(spark, data_dir):
    from tracetick.sources.usage import read_usage

    usage = read_usage(spark, data_dir)
    grid = trace_grid(usage, 600 * S)
    plan = usage_series(spark, usage, grid)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    scan = usage_series(spark, usage, grid)._jdf.queryExecution().sparkPlan().toString()
    assert "IsNotNull(start_time)" in scan or "isnotnull(start_time" in scan


def test_flagged_runs_match_brute_force(spark):
    import random

    from tracetick.operators import runs as R

    rng = random.Random(11)
    step = 10
    ticks = list(range(0, 30_000, step))
    flags = [rng.random() < 0.7 for _ in ticks]
    # Force a run that spans several pairing blocks.
    for i in range(500, 1800):
        flags[i] = True
    df = spark.createDataFrame(list(zip(ticks, flags)), "time_stamp long, f boolean")
    old = R.RUN_BLOCK
    R.RUN_BLOCK = 256
    try:
        got = sorted(tuple(r) for r in R.flagged_runs(df, F.col("f"), step).collect())
    finally:
        R.RUN_BLOCK = old
    want, cur = [], None
    for t, f in zip(ticks, flags):
        if f and cur is None:
            cur = t
        if not f and cur is not None:
            want.append((cur, t - step, (t - step - cur) // step + 1))
            cur = None
    if cur is not None:
        want.append((cur, ticks[-1], (ticks[-1] - cur) // step + 1))
    assert got == sorted(want)
