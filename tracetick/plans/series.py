"""Series jobs over a stored trace: the cluster series and its variants.

Each job takes ``(spark, data_dir)`` plus parameters and returns a
DataFrame. Jobs whose product is a file write it to ``out`` (a fresh folder
under the session's checkpoint root when not given) and return what they
wrote, read back, so the caller sees the published result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracetick.functions.metrics import zero_if_missing
from tracetick.functions.time import to_seconds
from tracetick.operators.grid import (
    Grid,
    active_at,
    explode_ticks,
    explode_ticks_multi,
    sample_at_ticks,
    seconds,
    time_grid,
    trace_grid,
)
from tracetick.operators.parts import part_bounds, part_index, parts_at_ticks, parts_meeting
from tracetick.operators.series import (
    activity_series,
    keyed_series,
    series_by_part,
    usage_at,
    usage_series,
)
from tracetick.schema import SERIES_METRICS, USAGE_COLUMNS, sum_name
from tracetick.session import fresh_dir, join
from tracetick.sources.sinks import publish, write_csv
from tracetick.sources.usage import read_usage, read_usage_files

SERIES_SCHEMA = T.StructType(
    [T.StructField(sum_name(m), T.DoubleType(), True) for m in SERIES_METRICS]
    + [T.StructField("time_stamp", T.LongType(), True)]
)

SERIES_COLUMNS = [f.name for f in SERIES_SCHEMA.fields]


def _grid(usage: DataFrame, step_s: int) -> Grid | None:
    return trace_grid(usage, seconds(step_s))


def read_series_csv(spark: SparkSession, path: str, schema: T.StructType = SERIES_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).option("header", "false").csv(path)


def cluster_usage_series(
    spark: SparkSession, data_dir: str, step_s: int = 600, out: str | None = None
) -> DataFrame:
    """Flagship: cluster-wide sums of five metrics at every tick of the trace's grid.

    Bounds come from the data (one small aggregate); the series is one plan
    with one shuffle. The result is written as headerless CSV ordered by
    tick, tick last, NULL as an empty field, and read back.
    """
    usage = read_usage(spark, data_dir)
    series = usage_series(spark, usage, _grid(usage, step_s))
    out = out or fresh_dir(spark, "cluster_usage_series")
    write_csv(series, out, order_by=["time_stamp"])
    return read_series_csv(spark, out)


def time_grid_job(spark: SparkSession, data_dir: str, step_s: int = 600) -> DataFrame:
    """The regular grid of ticks spanning the trace."""
    usage = read_usage(spark, data_dir)
    return time_grid(spark, _grid(usage, step_s))


def tick_samples(spark: SparkSession, data_dir: str, step_s: int = 600) -> DataFrame:
    """Every record paired with each grid tick inside its interval."""
    usage = read_usage(spark, data_dir)
    grid = _grid(usage, step_s)
    if grid is None:
        return usage.withColumn("time_stamp", F.lit(None).cast("long")).limit(0)
    return sample_at_ticks(usage, grid).select(*USAGE_COLUMNS, "time_stamp")


def usage_at_instant(spark: SparkSession, data_dir: str, t_us: int = 1_209_600_000_000) -> DataFrame:
    """The five cluster sums at one instant; exactly one row."""
    return usage_at(read_usage(spark, data_dir), t_us)


def active_records_at(spark: SparkSession, data_dir: str, t_us: int = 1_209_600_000_000) -> DataFrame:
    """All records in progress at one instant (filter pushed into the scan)."""
    return active_at(read_usage(spark, data_dir), t_us).select(*USAGE_COLUMNS)


def job_usage_series(
    spark: SparkSession,
    data_dir: str,
    job_id: int = 6251930417,
    step_s: int = 600,
    out: str | None = None,
) -> DataFrame:
    """One job's five sums on the cluster-wide grid, written under the job's folder."""
    usage = read_usage(spark, data_dir)
    series = usage_series(spark, usage, _grid(usage, step_s), job_id=job_id)
    out = out or fresh_dir(spark, "job_usage_series")
    path = join(out, str(int(job_id)), f"{seconds(step_s)}_us")
    write_csv(series, path, order_by=["time_stamp"])
    return read_series_csv(spark, path)


def usage_series_by_part(spark: SparkSession, data_dir: str, step_s: int = 600) -> DataFrame:
    """Per tick and covering file, the partial sums that file contributes."""
    usage = read_usage(spark, data_dir)
    grid = _grid(usage, step_s)
    if grid is None:
        return series_by_part(spark, usage, None, None)
    covering = parts_at_ticks(spark, usage, grid)
    return series_by_part(spark, usage, grid, covering)


def part_lookup(spark: SparkSession, data_dir: str, step_s: int = 600) -> DataFrame:
    """For each tick, the files whose time range covers it (NULL where none)."""
    usage = read_usage(spark, data_dir)
    grid = _grid(usage, step_s)
    if grid is None:
        return spark.createDataFrame([], "time_stamp long, part string")
    return parts_at_ticks(spark, usage, grid)


def union_series_runs(
    spark: SparkSession, data_dir: str, job_id: int = 6251930417, step_s: int = 600
) -> DataFrame:
    """The cluster series and one job's series appended, labelled by ``scope``."""
    usage = read_usage(spark, data_dir)
    return scoped_series(spark, usage, _grid(usage, step_s), job_id)


def scoped_series(spark: SparkSession, usage: DataFrame, grid: Grid | None, job_id: int) -> DataFrame:
    """The series of all records (``scope`` is ``all``) and of one job, on one grid.

    Both series come from one scan and one aggregate: the job's sums are
    conditional sums next to the cluster's, and the two are then unpivoted
    into labelled rows, so every tick appears once per scope.
    """
    grid = grid or Grid(0, 0, seconds(1))
    is_job = F.col("job_id") == F.lit(int(job_id))
    ticks = explode_ticks(usage.select("start_time", "end_time", "job_id", *SERIES_METRICS), grid)
    empty = time_grid(spark, grid).select(
        F.lit(None).cast("long").alias("job_id"),
        *[F.lit(None).cast("float").alias(m) for m in SERIES_METRICS],
        "time_stamp",
    )
    both = ticks.select("job_id", *SERIES_METRICS, "time_stamp").unionByName(empty)
    sums = both.groupBy("time_stamp").agg(
        *[F.sum(F.col(m).cast("double")).alias(f"all_{m}") for m in SERIES_METRICS],
        *[F.sum(F.when(is_job, F.col(m).cast("double"))).alias(f"job_{m}") for m in SERIES_METRICS],
    )
    scopes = F.explode(
        F.array(
            F.struct(F.lit("all").alias("scope"), *[F.col(f"all_{m}").alias(sum_name(m)) for m in SERIES_METRICS]),
            F.struct(F.lit(str(int(job_id))).alias("scope"), *[F.col(f"job_{m}").alias(sum_name(m)) for m in SERIES_METRICS]),
        )
    )
    return sums.select("time_stamp", scopes.alias("s")).select(
        "s.scope", *[F.col(f"s.{sum_name(m)}").alias(sum_name(m)) for m in SERIES_METRICS], "time_stamp"
    )


def multi_step_series(
    spark: SparkSession, data_dir: str, steps_s: Sequence[int] = (300, 600, 3_600, 36_000)
) -> DataFrame:
    """The cluster series at several steps on shared bounds, one result.

    One scan and one aggregate serve every step: each record generates the
    ticks of every grid (``step_s`` is a grouping key), and the empty ticks of
    each grid are unioned in.
    """
    usage = read_usage(spark, data_dir).select("start_time", "end_time", *SERIES_METRICS)
    base = _grid(usage, steps_s[0]) or Grid(0, 0, seconds(steps_s[0]))
    steps = [seconds(s) for s in steps_s]
    ticks = explode_ticks_multi(usage, base.lo, base.hi, steps).select("step", *SERIES_METRICS, "time_stamp")
    empties = None
    for st in steps:
        e = time_grid(spark, base.with_step(st)).select(
            F.lit(st).cast("bigint").alias("step"),
            *[F.lit(None).cast("float").alias(m) for m in SERIES_METRICS],
            "time_stamp",
        )
        empties = e if empties is None else empties.unionByName(e)
    sums = ticks.unionByName(empties).groupBy("step", "time_stamp").agg(
        *[F.sum(F.col(m).cast("double")).alias(sum_name(m)) for m in SERIES_METRICS]
    )
    return sums.select(
        (F.col("step") / F.lit(1_000_000)).cast("long").alias("step_s"), *SERIES_COLUMNS
    )


def machine_usage_series(spark: SparkSession, data_dir: str, step_s: int = 600) -> DataFrame:
    """Per machine and tick: the five sums and the number of active records."""
    usage = read_usage(spark, data_dir)
    grid = _grid(usage, step_s)
    cols = ["machine_id", *[sum_name(m) for m in SERIES_METRICS], "n_records", "time_stamp"]
    if grid is None:
        return spark.createDataFrame([], "machine_id long, " + ", ".join(
            f"{sum_name(m)} double" for m in SERIES_METRICS) + ", n_records long, time_stamp long")
    on_machine = usage.where(F.col("machine_id").isNotNull())
    return keyed_series(on_machine, grid, ["machine_id"], count_records="n_records").select(*cols)


def job_usage_series_all_jobs(spark: SparkSession, data_dir: str, step_s: int = 600) -> DataFrame:
    """Per job and tick, the five sums of every job at once (active job-ticks only)."""
    usage = read_usage(spark, data_dir)
    grid = _grid(usage, step_s)
    cols = ["job_id", *SERIES_COLUMNS]
    if grid is None:
        return spark.createDataFrame([], "job_id long, " + ", ".join(
            f"{sum_name(m)} double" for m in SERIES_METRICS) + ", time_stamp long")
    return keyed_series(usage, grid, ["job_id"]).select(*cols)


def concurrent_records_series(spark: SparkSession, data_dir: str, step_s: int = 600) -> DataFrame:
    """At each tick: active records, jobs, tasks and machines; zeros when empty."""
    usage = read_usage(spark, data_dir)
    return activity_series(spark, usage, _grid(usage, step_s))


def window_usage_series(
    spark: SparkSession,
    data_dir: str,
    window_s: tuple[int, int] = (1_000_000, 1_086_400),
    step_s: int = 600,
    index_dir: str | None = None,
) -> DataFrame:
    """The cluster series over one time window, using only files that reach it.

    The part index (one row per file) names the files whose
    ``[min start, max end]`` meets the window; only their records count, with
    the window's time predicate pushed to the scan. Grid bounds still come from
    the whole trace, so ticks line up with the full series.

    ``index_dir`` keeps the index between calls: it is written there if the
    folder is missing and read from there afterwards, without a scan of the
    whole table.
    """
    usage = read_usage(spark, data_dir)
    index_dir = index_dir or fresh_dir(spark, "part_bounds")
    publish(spark, part_bounds(usage), index_dir)
    index = spark.read.parquet(index_dir)
    grid = trace_grid(None, seconds(step_s), index=index.select(
        to_seconds("min_start").alias("start_s"), to_seconds("max_end").alias("end_s")))
    lo_us, hi_us = window_s[0] * 1_000_000, window_s[1] * 1_000_000
    wanted = parts_meeting(index, lo_us, hi_us).select("part")
    if grid is None:
        return spark.createDataFrame([], SERIES_SCHEMA)
    first, end = grid.restricted(lo_us, hi_us)
    sub = Grid(first, end, grid.step) if end > first else None
    records = usage.join(wanted, "part", "left_semi").where(
        (F.col("start_time") < F.lit(hi_us)) & (F.col("end_time") > F.lit(first))
    )
    return usage_series(spark, records, sub)


def window_series_from_files(
    spark: SparkSession,
    csv_dir: str,
    index: DataFrame,
    window_s: tuple[int, int] = (1_000_000, 1_086_400),
    step_s: int = 600,
) -> DataFrame:
    """The cluster series over one window, opening only the usage files it needs.

    ``index`` is a part index of the folder (``part, start_s, end_s``, as
    built by ``part_index_build``). The grid comes from the index's overall
    bounds; the files whose ``[start_s, end_s]`` meets the window are read by
    name, and no other file is opened.
    """
    from tracetick.sources.usage import read_usage_csv

    grid = trace_grid(None, seconds(step_s), index=index)
    lo_us, hi_us = window_s[0] * 1_000_000, window_s[1] * 1_000_000
    wanted = index.where(
        (F.col("start_s") < F.lit(hi_us / 1e6)) & (F.col("end_s") >= F.lit(lo_us / 1e6))
    ).select("part")
    names = sorted(r["part"] for r in wanted.collect())
    if grid is None or not names:
        return spark.createDataFrame([], SERIES_SCHEMA)
    first, end = grid.restricted(lo_us, hi_us)
    sub = Grid(first, end, grid.step) if end > first else None
    records = read_usage_csv(spark, csv_dir, parts=names).where(
        (F.col("start_time") < F.lit(hi_us)) & (F.col("end_time") > F.lit(first))
    )
    return usage_series(spark, records, sub)


def folder_usage_series(
    spark: SparkSession,
    usage_dir: str,
    job_id: int = 6251930417,
    step_s: int = 600,
    index_dir: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """The cluster series and one job's series straight from a folder of raw usage files.

    Lines that don't fit the usage layout are left out. The folder's part index
    is saved under ``index_dir`` and gives the grid; an index that is already
    there is used as it is, so later series of the same folder read the files
    only once. The series are written under ``out``, one folder per ``scope``
    (``all`` or the job's id).
    """
    usage = read_usage_files(spark, usage_dir)
    index_dir = index_dir or fresh_dir(spark, "part_index")
    publish(spark, part_index(usage), index_dir)
    grid = trace_grid(None, seconds(step_s), index=spark.read.parquet(index_dir))
    out = out or fresh_dir(spark, "folder_usage_series")
    scoped_series(spark, usage, grid, job_id).write.partitionBy("scope").parquet(out)
    schema = T.StructType([T.StructField("scope", T.StringType()), *SERIES_SCHEMA.fields])
    return spark.read.schema(schema).parquet(out).select(*schema.names)


def clean_series(series: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace NULL or NaN sums by 0.0, add ``time_s`` and sort by tick."""
    cols = list(cols) if cols is not None else [c for c in series.columns if c.startswith("sum_")]
    return series.select(
        *[zero_if_missing(c).alias(c) if c in cols else F.col(c) for c in series.columns],
        to_seconds("time_stamp").alias("time_s"),
    ).orderBy("time_stamp")


def clean_series_job(
    spark: SparkSession, data_dir: str, step_s: int = 600, out: str | None = None
) -> DataFrame:
    """The cluster series cleaned (missing sums as 0.0, ``time_s`` added), written by tick."""
    usage = read_usage(spark, data_dir)
    cleaned = clean_series(usage_series(spark, usage, _grid(usage, step_s)))
    out = out or fresh_dir(spark, "clean_series")
    write_csv(cleaned, out)
    schema = T.StructType(SERIES_SCHEMA.fields + [T.StructField("time_s", T.DoubleType(), True)])
    return read_series_csv(spark, out, schema)


# DuckDB statement of the cluster series, as a plain range join over the grid.
# It states what the series returns independently of the tick-generation plan.
CLUSTER_USAGE_SERIES_SQL = """
WITH b AS (
  SELECT min(start_time) - min(start_time) % 1000000 AS lo,
         max(end_time) - max(end_time) % 1000000 AS hi
  FROM task_usage
), g AS (
  SELECT unnest(range(lo, hi, {step})) AS time_stamp FROM b
)
SELECT CAST(sum(u.mean_cpu_usage) AS DOUBLE) AS sum_mean_cpu_usage,
       CAST(sum(u.canonical_memory_usage) AS DOUBLE) AS sum_canonical_memory_usage,
       CAST(sum(u.assignment_memory) AS DOUBLE) AS sum_assignment_memory,
       CAST(sum(u.mean_disk_io_time) AS DOUBLE) AS sum_mean_disk_io_time,
       CAST(sum(u.mean_local_disk_space) AS DOUBLE) AS sum_mean_local_disk_space,
       g.time_stamp
FROM g LEFT JOIN task_usage u
  ON u.start_time <= g.time_stamp AND g.time_stamp < u.end_time
GROUP BY g.time_stamp
"""


# ---------------------------------------------------------------------------
# Restartable cluster series.


class StopRequested(RuntimeError):
    """Raised by ``resumable_usage_series`` when asked to stop early (for drills)."""


def resumable_usage_series(
    spark: SparkSession,
    usage: DataFrame,
    step: int,
    work_dir: str,
    ticks_per_chunk: int | None = None,
    stop_after_chunks: int | None = None,
) -> DataFrame:
    """The cluster series, computed in tick chunks that survive stops and restarts.

    Progress lives in ``work_dir``: a manifest fixing the grid and its chunks
    (written once, so a restart uses the same; by default at most 16 chunks,
    however many ticks there are), one published folder per finished
    chunk of ticks, and the final series. Each chunk reads only records that
    can reach its ticks (the time predicate goes to the scan) and is
    published all-or-nothing, so a stop at any moment loses at most the chunk
    in flight and never leaves a partial chunk visible. A restart skips
    published chunks; the final series is published once from the chunks,
    and restarting a finished job changes nothing.
    """
    import json

    from tracetick.sources.sinks import path_exists, publish, read_text_file, write_text_file

    final = join(work_dir, "final")
    if path_exists(spark, join(final, "_SUCCESS")) or path_exists(spark, final):
        return spark.read.parquet(final).select(*SERIES_COLUMNS)
    manifest_path = join(work_dir, "manifest.json")
    text = read_text_file(spark, manifest_path)
    if text is None:
        grid = trace_grid(usage, step)
        manifest = {"empty": True}
        if grid:
            size = ticks_per_chunk or max(1024, -(-grid.n_ticks // 16))
            manifest = {"lo": grid.lo, "hi": grid.hi, "step": step, "ticks_per_chunk": size}
        write_text_file(spark, manifest_path, json.dumps(manifest))
    else:
        manifest = json.loads(text)
    if manifest.get("empty"):
        publish(spark, spark.createDataFrame([], SERIES_SCHEMA), final)
        return spark.read.parquet(final)
    grid = Grid(manifest["lo"], manifest["hi"], manifest["step"])
    span = manifest["ticks_per_chunk"] * grid.step
    paths = [join(work_dir, "chunks", f"k={k:06d}") for k in range(-(-grid.n_ticks // manifest["ticks_per_chunk"]))]
    done = 0
    for k, path in enumerate(paths):
        if path_exists(spark, path):
            continue
        if stop_after_chunks is not None and done >= stop_after_chunks:
            raise StopRequested(f"stopped before chunk {k}")
        first = grid.lo + k * span
        end = min(grid.hi, first + span)
        records = usage.where((F.col("start_time") < F.lit(end)) & (F.col("end_time") > F.lit(first)))
        chunk = usage_series(spark, records, Grid(first, end, grid.step))
        publish(spark, chunk, path)
        done += 1
    # By name: an attempt that was stopped may have left its own folder beside them.
    chunks = spark.read.schema(SERIES_SCHEMA).parquet(*paths)
    publish(spark, chunks.repartitionByRange("time_stamp").sortWithinPartitions("time_stamp"), final)
    return spark.read.parquet(final).select(*SERIES_COLUMNS)


def cluster_usage_series_resume(
    spark: SparkSession, data_dir: str, step_s: int = 600, work_dir: str | None = None
) -> DataFrame:
    """The cluster series as a restartable job; re-running with the same ``work_dir`` resumes."""
    work_dir = work_dir or fresh_dir(spark, "cluster_usage_series_resume")
    return resumable_usage_series(spark, read_usage(spark, data_dir), seconds(step_s), work_dir)


# DuckDB statements of the series jobs (default parameters), over views named
# after the tables. Each states the result with a plain range join on the
# grid, independent of the tick-generation plan above.
TRACE_GRID_CTE = """
b AS (
  SELECT min(start_time) - min(start_time) % 1000000 AS lo,
         max(end_time) - max(end_time) % 1000000 AS hi
  FROM task_usage
),
g AS (SELECT unnest(range(lo, hi, {step})) AS time_stamp FROM b)
"""

FIVE_SUMS_SQL = """
       CAST(sum(u.mean_cpu_usage) AS DOUBLE) AS sum_mean_cpu_usage,
       CAST(sum(u.canonical_memory_usage) AS DOUBLE) AS sum_canonical_memory_usage,
       CAST(sum(u.assignment_memory) AS DOUBLE) AS sum_assignment_memory,
       CAST(sum(u.mean_disk_io_time) AS DOUBLE) AS sum_mean_disk_io_time,
       CAST(sum(u.mean_local_disk_space) AS DOUBLE) AS sum_mean_local_disk_space"""

TIME_GRID_SQL = "WITH " + TRACE_GRID_CTE.format(step=600_000_000) + "SELECT time_stamp FROM g"

TICK_SAMPLES_SQL = (
    "WITH " + TRACE_GRID_CTE.format(step=600_000_000)
    + "SELECT u.*, g.time_stamp FROM g JOIN task_usage u"
    " ON u.start_time <= g.time_stamp AND g.time_stamp < u.end_time"
)

USAGE_AT_INSTANT_SQL = (
    "SELECT" + FIVE_SUMS_SQL + ", CAST(1209600000000 AS BIGINT) AS time_stamp FROM task_usage u"
    " WHERE u.start_time <= 1209600000000 AND 1209600000000 < u.end_time"
)

ACTIVE_RECORDS_AT_SQL = (
    "SELECT * FROM task_usage WHERE start_time <= 1209600000000 AND 1209600000000 < end_time"
)

JOB_USAGE_SERIES_SQL = (
    "WITH " + TRACE_GRID_CTE.format(step=600_000_000)
    + "SELECT" + FIVE_SUMS_SQL + ", g.time_stamp FROM g LEFT JOIN"
    " (SELECT * FROM task_usage WHERE job_id = 6251930417) u"
    " ON u.start_time <= g.time_stamp AND g.time_stamp < u.end_time GROUP BY g.time_stamp"
)

PART_LOOKUP_SQL = (
    "WITH " + TRACE_GRID_CTE.format(step=600_000_000) + """,
p AS (SELECT part, min(start_time) AS s, max(end_time) AS e FROM task_usage GROUP BY part)
SELECT g.time_stamp, p.part FROM g LEFT JOIN p ON p.s <= g.time_stamp AND g.time_stamp < p.e"""
)

USAGE_SERIES_BY_PART_SQL = (
    "WITH " + TRACE_GRID_CTE.format(step=600_000_000) + """,
p AS (SELECT part, min(start_time) AS s, max(end_time) AS e FROM task_usage GROUP BY part),
c AS (SELECT g.time_stamp, p.part FROM g LEFT JOIN p ON p.s <= g.time_stamp AND g.time_stamp < p.e)
SELECT""" + FIVE_SUMS_SQL + """, c.time_stamp, c.part
FROM c LEFT JOIN task_usage u
  ON u.part = c.part AND u.start_time <= c.time_stamp AND c.time_stamp < u.end_time
GROUP BY c.time_stamp, c.part"""
)

UNION_SERIES_RUNS_SQL = (
    "SELECT 'all' AS scope, * FROM (" + CLUSTER_USAGE_SERIES_SQL.format(step=600_000_000) + ")"
    " UNION ALL SELECT '6251930417' AS scope, * FROM (" + JOB_USAGE_SERIES_SQL + ")"
)

MULTI_STEP_SERIES_SQL = " UNION ALL ".join(
    f"SELECT CAST({s} AS BIGINT) AS step_s, * FROM ("
    + CLUSTER_USAGE_SERIES_SQL.format(step=s * 1_000_000) + ")"
    for s in (300, 600, 3_600, 36_000)
)

MACHINE_USAGE_SERIES_SQL = (
    "WITH " + TRACE_GRID_CTE.format(step=600_000_000)
    + "SELECT u.machine_id," + FIVE_SUMS_SQL + ", count(*) AS n_records, g.time_stamp"
    " FROM g JOIN task_usage u ON u.start_time <= g.time_stamp AND g.time_stamp < u.end_time"
    " WHERE u.machine_id IS NOT NULL GROUP BY u.machine_id, g.time_stamp"
)

JOB_USAGE_SERIES_ALL_JOBS_SQL = (
    "WITH " + TRACE_GRID_CTE.format(step=600_000_000)
    + "SELECT u.job_id," + FIVE_SUMS_SQL + ", g.time_stamp"
    " FROM g JOIN task_usage u ON u.start_time <= g.time_stamp AND g.time_stamp < u.end_time"
    " GROUP BY u.job_id, g.time_stamp"
)

CONCURRENT_RECORDS_SERIES_SQL = (
    "WITH " + TRACE_GRID_CTE.format(step=600_000_000)
    + """SELECT g.time_stamp, count(u.job_id) AS n_records, count(DISTINCT u.job_id) AS n_jobs,
       count(DISTINCT CASE WHEN u.task_index IS NOT NULL THEN (u.job_id, u.task_index) END) AS n_tasks,
       count(DISTINCT u.machine_id) AS n_machines
FROM g LEFT JOIN task_usage u ON u.start_time <= g.time_stamp AND g.time_stamp < u.end_time
GROUP BY g.time_stamp"""
)

WINDOW_USAGE_SERIES_SQL = (
    "SELECT * FROM (" + CLUSTER_USAGE_SERIES_SQL.format(step=600_000_000) + ")"
    " WHERE time_stamp >= 1000000000000 AND time_stamp < 1086400000000"
)

CLEAN_SERIES_SQL = (
    "SELECT " + ", ".join(
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}"
        for c in [sum_name(m) for m in SERIES_METRICS]
    )
    + ", time_stamp, time_stamp / 1000000 AS time_s FROM ("
    + CLUSTER_USAGE_SERIES_SQL.format(step=600_000_000) + ")"
)

# Good raw lines as typed records; the series over them are plain range joins.
FOLDER_USAGE_SERIES_SQL = """
WITH f AS (
  SELECT file, list_transform(string_split(regexp_replace(line, '\\r$', ''), ','), lambda x: trim(x, ' ')) AS v
  FROM usage_lines
), u AS (
  SELECT file, TRY_CAST(regexp_replace(v[1], '\\.0$', '') AS BIGINT) AS s, TRY_CAST(regexp_replace(v[2], '\\.0$', '') AS BIGINT) AS e,
         TRY_CAST(v[3] AS BIGINT) AS job, """ + ", ".join(
    f"TRY_CAST(nullif(v[{USAGE_COLUMNS.index(m) + 1}], '') AS FLOAT) AS {m}" for m in SERIES_METRICS
) + """
  FROM f WHERE len(v) = 20
    AND len(list_filter(v[1:2], lambda x: x <> '' AND (NOT regexp_full_match(x, '[+-]?[0-9]+(\\.0)?')
                                                  OR TRY_CAST(regexp_replace(x, '\\.0$', '') AS BIGINT) IS NULL))) = 0
    AND len(list_filter(v[3:5], lambda x: x <> '' AND (NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL))) = 0
    AND len(list_filter(v[6:20], lambda x: x <> '' AND NOT regexp_full_match(x, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?'))) = 0
), b AS (
  SELECT min(s) - min(s) % 1000000 AS lo, max(e) - max(e) % 1000000 AS hi FROM u
), g AS (
  SELECT scope, time_stamp FROM (SELECT unnest(range(lo, hi, 600000000)) AS time_stamp FROM b), (VALUES ('all'), ('6251930417')) AS c(scope)
)
SELECT scope, """ + ", ".join(f"CAST(sum({m}) AS DOUBLE) AS sum_{m}" for m in SERIES_METRICS) + """, time_stamp
FROM g LEFT JOIN u ON s <= time_stamp AND time_stamp < e AND (scope = 'all' OR job = 6251930417)
GROUP BY scope, time_stamp
"""
