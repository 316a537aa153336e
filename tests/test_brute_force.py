"""Jobs with no SQL statement, checked against brute force, bounds or round trips."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from tracetick.operators.grid import trace_grid
from tracetick.operators.jobs import job_catalog
from tracetick.operators.runs import ewma
from tracetick.operators.series import usage_series
from tracetick.operators.stats import dense_ranks
from tracetick.plans import analysis, events, jobs, parts
from tracetick.sources.usage import read_job_events, read_machine_events, read_usage, read_usage_lines

S = 1_000_000


def _sequential_ewma(values, alpha):
    out, y = [], None
    for x in values:
        if x is not None:
            y = x if y is None else alpha * x + (1 - alpha) * y
        out.append(y)
    return out


def test_ewma_matches_sequential_recurrence(spark, data_dir):
    usage = read_usage(spark, data_dir)
    grid = trace_grid(usage, 600 * S)
    series = usage_series(spark, usage, grid, metrics=["mean_cpu_usage"])
    got = ewma(series, "sum_mean_cpu_usage", 0.1, grid.lo, grid.step, "ewma_cpu").orderBy("time_stamp").collect()
    xs = [r["sum_mean_cpu_usage"] for r in got]
    want = _sequential_ewma(xs, 0.1)
    assert len(got) == grid.n_ticks
    for r, w in zip(got, want):
        if w is None:
            assert r["ewma_cpu"] is None
        else:
            assert math.isclose(r["ewma_cpu"], w, rel_tol=1e-9, abs_tol=1e-12)


def test_ewma_carries_over_long_empty_stretch(spark):
    # Made-up series: values only at the start and far past several blocks.
    rows = [(t, None) for t in range(0, 2000)]
    rows[3] = (3, 2.0)
    rows[5] = (5, 4.0)
    rows[1500] = (1500, 1.0)
    df = spark.createDataFrame(rows, "time_stamp long, x double")
    got = ewma(df, "x", 0.1, 0, 1, "y").orderBy("time_stamp").collect()
    want = _sequential_ewma([r[1] for r in rows], 0.1)
    assert [r["y"] for r in got][:3] == [None, None, None]
    for r, w in zip(got, want):
        assert (r["y"] is None and w is None) or math.isclose(r["y"], w, rel_tol=1e-12)


def _union_find_components(edges, jobs_all):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for j, m in edges:
        a, b = find(("j", j)), find(("m", m))
        if a != b:
            parent[a] = b
    groups = {}
    for j in jobs_all:
        groups.setdefault(find(("j", j)), []).append(j)
    return {j: min(g) for g in groups.values() for j in g}


def test_components_match_union_find(spark, data_dir):
    usage = read_usage(spark, data_dir)
    edges = [(r[0], r[1]) for r in usage.where("machine_id IS NOT NULL").select("job_id", "machine_id").distinct().collect()]
    jobs_all = [r[0] for r in usage.select("job_id").distinct().collect()]
    want = _union_find_components(edges, jobs_all)
    got = {r["job_id"]: r["component"] for r in events.job_machine_components(spark, data_dir).collect()}
    assert got == want


TIME_RE = re.compile(r"^[+-]?[0-9]+(\.0)?$")
ID_RE = re.compile(r"^[+-]?[0-9]+$")
NUM_RE = re.compile(r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$")


def _python_reason(line: str) -> str | None:
    text = line[:-1] if line.endswith("\r") else line
    fields = [f.strip() for f in text.split(",")]
    if text.strip() == "":
        return "blank"
    if fields[0] == "start_time":
        return "header"
    if len(fields) != 20:
        return "field_count"
    for i, f in enumerate(fields):
        if f == "":
            continue
        pat = TIME_RE if i < 2 else ID_RE if i < 5 else NUM_RE
        if not pat.match(f):
            return "bad_value"
        if i < 5 and abs(int(float(f))) >= 2**63:
            return "bad_value"
    return None


def test_ingest_matches_python_parser(spark, data_dir):
    out = analysis.usage_csv_ingest(spark, data_dir)
    lines = read_usage_lines(spark, data_dir).collect()
    want_good = {(r["file"], r["line_no"]) for r in lines if _python_reason(r["line"]) is None}
    got_good = {(r["file"], r["line_no"]) for r in out.select("file", "line_no").collect()}
    assert got_good == want_good
    # Every line lands in exactly one output.
    quarantine_path = out.inputFiles()[0].rsplit("/records/", 1)[0] + "/quarantine"
    bad = spark.read.parquet(quarantine_path)
    want_bad = {(r["file"], r["line_no"], _python_reason(r["line"])) for r in lines if _python_reason(r["line"])}
    got_bad = {(r["file"], r["line_no"], r["reason"]) for r in bad.collect()}
    assert got_bad == want_bad
    assert len(got_good) + len(got_bad) == len(lines)


def test_ingest_values_round_trip(spark, data_dir):
    out = analysis.usage_csv_ingest(spark, data_dir)
    lines = {(r["file"], r["line_no"]): r["line"] for r in read_usage_lines(spark, data_dir).collect()}
    for r in out.limit(200).collect():
        text = lines[(r["file"], r["line_no"])].rstrip("\r")
        fields = [f.strip() for f in text.split(",")]
        start = fields[0]
        assert r["start_time"] == (int(float(start)) if start else None)
        cpu = fields[5]
        assert (r["mean_cpu_usage"] is None) == (cpu == "")
        if cpu:
            assert math.isclose(r["mean_cpu_usage"], float(cpu), rel_tol=1e-6)


def test_capacity_history_matches_replay(spark, data_dir):
    ev = read_machine_events(spark, data_dir).dropDuplicates().collect()
    by_machine = {}
    for r in ev:
        by_machine.setdefault(r["machine_id"], []).append(r)
    want = {}
    for m, rows in by_machine.items():
        rows.sort(key=lambda r: (r["event_time"], r["event_type"],
                                 (r["cpus"] is not None, r["cpus"] or 0),
                                 (r["memory"] is not None, r["memory"] or 0),
                                 (r["platform_id"] is not None, r["platform_id"] or "")))
        state = {"cpus": None, "memory": None, "platform_id": None, "present": None}
        times = sorted({r["event_time"] for r in rows})
        for r in rows:
            for k in ("cpus", "memory", "platform_id"):
                if r[k] is not None:
                    state[k] = r[k]
            state["present"] = r["event_type"] != 1
            want[(m, r["event_time"])] = dict(state)
        for i, t in enumerate(times):
            want[(m, t)]["valid_to"] = times[i + 1] if i + 1 < len(times) else None
    got = {(r["machine_id"], r["valid_from"]): r for r in events.machine_capacity_history(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g["present"], g["cpus"], g["memory"], g["platform_id"], g["valid_to"]) == (
            w["present"], w["cpus"], w["memory"], w["platform_id"], w["valid_to"])


def test_approx_distinct_jobs_within_bound(spark, data_dir):
    usage = read_usage(spark, data_dir).where("start_time IS NOT NULL")
    exact = {r[0]: r[1] for r in usage.groupBy(F.floor(F.col("start_time") / 86_400_000_000).alias("d")).agg(F.countDistinct("job_id")).collect()}
    est = {r["trace_day"]: r["n_jobs_est"] for r in analysis.approx_distinct_jobs_daily(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for d, e in exact.items():
        assert abs(est[d] - e) <= max(1, 0.05 * e)


def test_approx_quantiles_within_rank_bound(spark, data_dir):
    usage = read_usage(spark, data_dir)
    vals = {}
    for r in usage.select("job_id", "mean_cpu_usage").collect():
        x = r["mean_cpu_usage"]
        vals.setdefault(r["job_id"], [])
        if x is not None and not math.isnan(x):
            vals[r["job_id"]].append(x)
    for r in analysis.approx_job_cpu_quantiles(spark, data_dir).collect():
        v = sorted(vals[r["job_id"]])
        n = len(v)
        assert r["n_values"] == n
        if n == 0:
            assert r["p50_est"] is None and r["p95_est"] is None
            continue
        for q, est in ((0.5, r["p50_est"]), (0.95, r["p95_est"])):
            rank = math.ceil(q * n)
            e = 0.01 * n + 1
            lo = v[max(1, math.floor(rank - e)) - 1]
            hi = v[min(n, math.ceil(rank + e)) - 1]
            assert lo <= est <= hi


def test_heavy_hitters_bounds(spark, data_dir):
    usage = read_usage(spark, data_dir)
    n = usage.count()
    counts = {r[0]: r[1] for r in usage.groupBy("job_id").count().collect()}
    got = {r["job_id"]: r["n_records_est"] for r in analysis.heavy_hitter_jobs(spark, data_dir).collect()}
    for j, c in counts.items():
        if c >= 0.01 * n:
            assert j in got
        if c < 0.009 * n:
            assert j not in got
    for j, e in got.items():
        assert abs(e - counts[j]) <= 0.001 * n


def test_sampled_series_with_full_fraction_is_exact(spark, data_dir):
    full = analysis.sampled_cluster_series(spark, data_dir, fraction=1.0)
    usage = read_usage(spark, data_dir)
    grid = trace_grid(usage, 600 * S)
    exact = usage_series(spark, usage, grid, include_empty=False)
    diff = full.select(exact.columns).exceptAll(exact)
    assert diff.count() == 0


def test_part_index_upsert_resent_and_reordered(spark, data_dir, tmp_path):
    usage = read_usage(spark, data_dir)
    names = sorted(r[0] for r in usage.select("part").distinct().collect())
    want = sorted(tuple(r) for r in parts.build_part_index(usage).collect())
    a = parts.part_index_upsert(spark, data_dir, [F.col("part").isin(x) for x in (names[1::2], names[::2], names[:3])], str(tmp_path / "a"))
    b = parts.part_index_upsert(spark, data_dir, [F.col("part").isin(names[::-1])], str(tmp_path / "b"))
    assert sorted(tuple(r) for r in a.collect()) == want
    assert sorted(tuple(r) for r in b.collect()) == want


def test_job_catalog_merge_resent(spark, data_dir, tmp_path):
    usage = read_usage(spark, data_dir)
    names = sorted(r[0] for r in usage.select("part").distinct().collect())
    want = sorted(tuple(r) for r in job_catalog(usage).collect())
    got = jobs.job_catalog_merge(spark, data_dir, [F.col("part").isin(x) for x in (names[:5], names, names[2:7])], str(tmp_path / "c"))
    assert sorted(tuple(r) for r in got.collect()) == want


def test_job_state_independent_of_batches(spark, data_dir, tmp_path):
    a = events.job_state_latest(spark, data_dir, [[0], [1], [0, 1]], str(tmp_path / "a"))
    b = events.job_state_latest(spark, data_dir, [[1, 0]], str(tmp_path / "b"))
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def test_usage_csv_round_trip(spark, data_dir, tmp_path):
    from tracetick.sources.usage import read_usage_csv
    from tracetick.schema import RECORD_COLUMNS

    usage = read_usage(spark, data_dir)
    out = str(tmp_path / "csv")
    (usage.repartition("part").write.partitionBy("part").option("header", "false")
        .option("nullValue", "").csv(out))
    # Flatten: one file per part, named by the part, as the usage files are.
    flat = tmp_path / "flat"
    flat.mkdir()
    import glob
    import shutil

    for d in glob.glob(out + "/part=*"):
        name = d.split("part=", 1)[1]
        files = sorted(glob.glob(d + "/*.csv"))
        with open(flat / name, "wb") as w:
            for f in files:
                with open(f, "rb") as r:
                    shutil.copyfileobj(r, w)
    back = read_usage_csv(spark, str(flat))
    cols = RECORD_COLUMNS + ["part"]
    # NaN is written as "NaN" and read back as NaN; compare as multisets.
    assert back.select(cols).exceptAll(usage.select(cols)).count() == 0
    assert usage.select(cols).exceptAll(back.select(cols)).count() == 0
    a = sorted(tuple(r) for r in parts.part_index_from_csv(spark, str(flat)).collect())
    b = sorted(tuple(r) for r in parts.build_part_index(usage).collect())
    assert a == b


def test_job_outcome_classifier_scores_held_out_jobs(spark, data_dir):
    out = events.job_outcome_classifier(spark, data_dir)
    rows = out.collect()
    assert rows, "some jobs end in FAIL, KILL or FINISH"
    assert all(0.0 <= r["p_fail_or_kill"] <= 1.0 for r in rows)
    assert {r["label"] for r in rows} <= {0.0, 1.0}


def test_profile_clusters_cover_every_job(spark, data_dir):
    got = analysis.job_profile_clusters(spark, data_dir)
    n_jobs = read_usage(spark, data_dir).select("job_id").distinct().count()
    assert got.count() == n_jobs
    assert got.where(F.col("cluster").isNull()).count() == 0


def test_forecast_and_anomaly_cover_every_tick(spark, data_dir):
    usage = read_usage(spark, data_dir)
    n = trace_grid(usage, 600 * S).n_ticks
    assert analysis.cluster_cpu_forecast(spark, data_dir).count() == n
    scores = analysis.usage_anomaly_scores(spark, data_dir)
    assert scores.count() == n
    assert scores.where("score IS NOT NULL AND abs(score) > 3 AND NOT is_anomaly").count() == 0


def test_job_events_reader_types(spark, data_dir):
    ev = read_job_events(spark, data_dir)
    assert dict(ev.dtypes)["event_type"] == "int"
    assert dict(ev.dtypes)["job_id"] == "bigint"


@pytest.mark.parametrize("k", [1, 3])
def test_peak_topk_is_a_prefix(spark, data_dir, k):
    ten = analysis.peak_ticks_topk(spark, data_dir).orderBy("rank_no").collect()
    few = analysis.peak_ticks_topk(spark, data_dir, k=k).orderBy("rank_no").collect()
    assert [tuple(r) for r in few] == [tuple(r) for r in ten[:k]]


def test_series_by_part_adds_up_to_cluster(spark, data_dir):
    from tracetick.operators.parts import parts_at_ticks
    from tracetick.operators.series import series_by_part

    usage = read_usage(spark, data_dir)
    grid = trace_grid(usage, 600 * S)
    by_part = series_by_part(spark, usage, grid, parts_at_ticks(spark, usage, grid))
    summed = by_part.groupBy("time_stamp").agg(F.sum("sum_mean_cpu_usage").alias("x"))
    cluster = usage_series(spark, usage, grid)
    rows = {r["time_stamp"]: r["sum_mean_cpu_usage"] for r in cluster.collect()}
    for r in summed.collect():
        a, b = r["x"], rows[r["time_stamp"]]
        assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    assert summed.count() == len(rows)


def test_window_series_reads_only_needed_files(spark, data_dir, tmp_path):
    import glob
    import shutil

    from tracetick.plans import series as P

    usage = read_usage(spark, data_dir)
    out = str(tmp_path / "csv")
    (usage.repartition("part").write.partitionBy("part").option("header", "false")
        .option("nullValue", "").csv(out))
    flat = tmp_path / "flat"
    flat.mkdir()
    for d in glob.glob(out + "/part=*"):
        with open(flat / d.split("part=", 1)[1], "wb") as w:
            for f in sorted(glob.glob(d + "/*.csv")):
                with open(f, "rb") as r:
                    shutil.copyfileobj(r, w)
    index = parts.part_index_from_csv(spark, str(flat))
    got = P.window_series_from_files(spark, str(flat), index)
    lo, hi = 1_000_000 * S, 1_086_400 * S
    full = usage_series(spark, usage, trace_grid(usage, 600 * S))
    want = full.where((F.col("time_stamp") >= lo) & (F.col("time_stamp") < hi))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    needed = {r["part"] for r in index.where((F.col("start_s") < hi / S) & (F.col("end_s") >= lo / S)).collect()}
    opened = {f.rsplit("/", 1)[1] for f in got.inputFiles()}
    assert opened == needed
    assert len(needed) < index.count()


def test_usage_csv_reader_short_long_and_malformed_rows(spark, tmp_path):
    from tracetick.sources.usage import read_usage_csv

    # Made-up usage files: a full row, a short row, a long row and a bad token.
    good = "600000000,900000000,7,1,42," + ",".join(["0.5"] * 15)
    short = "600000000,900000000,7"
    long = good + ",99,100"
    bad = "600000000,9x00,7,1,42," + ",".join(["0.25"] * 15)
    (tmp_path / "part-00000-of-00002.csv").write_text(good + "\n" + short + "\n")
    (tmp_path / "part-00001-of-00002.csv").write_text(long + "\n" + bad + "\n")
    rows = {(r["part"], r["start_time"], r["end_time"], r["task_index"], r["sampled_cpu_usage"]) for r in read_usage_csv(spark, str(tmp_path)).collect()}
    assert ("part-00000-of-00002.csv", 600000000, 900000000, 1, 0.5) in rows
    assert ("part-00000-of-00002.csv", 600000000, 900000000, None, None) in rows
    assert ("part-00001-of-00002.csv", 600000000, 900000000, 1, 0.5) in rows
    assert ("part-00001-of-00002.csv", 600000000, None, 1, 0.25) in rows
    only_first = read_usage_csv(spark, str(tmp_path), parts=["part-00000-of-00002.csv"])
    assert {r["part"] for r in only_first.collect()} == {"part-00000-of-00002.csv"}


def test_job_extract_outputs_are_ordered_per_file(spark, data_dir, tmp_path):
    import glob

    import pyarrow.parquet as pq

    out = str(tmp_path / "extract")
    got = jobs.job_extract_export(spark, data_dir, job_id=6251930417, out=out)
    folders = glob.glob(out + "/job_id=6251930417/part=*")
    n_parts = read_usage(spark, data_dir).where("job_id = 6251930417").select("part").distinct().count()
    assert len(folders) == n_parts
    total = 0
    for folder in folders:
        values = []
        for f in sorted(glob.glob(folder + "/*.parquet")):
            values += pq.read_table(f, columns=["st"]).column("st").to_pylist()
        total += len(values)
        keys = [(v is not None, v if v is not None else 0.0) for v in values]
        assert keys == sorted(keys)
    assert total == got.count()


def test_saved_index_reload_truncates_and_keeps_line_order(spark, tmp_path):
    from tracetick.sources.usage import read_part_index

    # Made-up saved index: bare bounds in seconds, one file per line order.
    (tmp_path / "index.csv").write_text("600.9,5611.2\n-1.5,7.0\n,\n5011.0,\n")
    got = [tuple(r) for r in read_part_index(spark, str(tmp_path / "index.csv")).orderBy("part_idx").collect()]
    assert got == [
        (0, 600.9, 5611.2, 600_000_000, 5_611_000_000),
        (1, -1.5, 7.0, -1_000_000, 7_000_000),
        (2, None, None, None, None),
        (3, 5011.0, None, 5_011_000_000, None),
    ]


def test_dense_ranks_over_ranges(spark):
    # A third of the rows share one value; others are unique, repeated, NULL or NaN.
    values = [0.0] * 300 + [float(i % 170) ** 2 for i in range(600)] + [None, None, math.nan, -1.5]
    table = spark.createDataFrame(list(enumerate(values)), "id long, x double")
    order = lambda x: (1, 0.0) if x is None else (0, -math.inf if x != x else -x)
    places = {x: i for i, x in enumerate(sorted({order(x) for x in values}), 1)}
    for ranges in (1, 7, 256):
        got = {r["id"]: r["rank"] for r in dense_ranks(table, "x", "rank", ranges).collect()}
        assert got == {i: places[order(x)] for i, x in enumerate(values)}
    assert dense_ranks(table.where("false"), "x", "rank").count() == 0
