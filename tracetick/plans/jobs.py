"""Job jobs: extracts, roll-ups, catalogs and per-job usage statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracetick.functions.metrics import zero_if_missing
from tracetick.functions.time import to_seconds
from tracetick.operators.grid import Grid, active_at, explode_ticks, seconds, trace_grid
from tracetick.operators.jobs import (
    catalog_from_day_counts,
    distinct_jobs,
    for_job,
    job_counts,
    job_cpu_share,
    job_extract,
    job_lifetime,
    job_peak,
    job_rollup,
    job_rollup_series,
)
from tracetick.schema import METRICS, USAGE_COLUMNS, sum_name
from tracetick.session import fresh_dir, join
from tracetick.sources.sinks import list_names, next_version, path_exists, write_by_job
from tracetick.sources.usage import read_usage


def job_part_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of each job in each file."""
    return job_counts(read_usage(spark, data_dir))


def distinct_jobs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job id present anywhere in the trace."""
    return distinct_jobs(read_usage(spark, data_dir))


def job_catalog_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Catalog every job (records, running days); also write per-file job counts.

    Both tables come from one cached pass of (part, job, day) counts, the
    smallest form both can be rolled up from.
    """
    usage = read_usage(spark, data_dir)
    from tracetick.functions.time import trace_day

    pieces = (
        usage.groupBy("part", "job_id", trace_day("start_time").alias("trace_day"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    out = out or fresh_dir(spark, "job_catalog")
    pieces.write.parquet(join(out, "pieces"))
    stored = spark.read.parquet(join(out, "pieces"))
    stored.groupBy("part", "job_id").agg(F.sum("n_records").cast("long").alias("n_records")).write.parquet(
        join(out, "job_part_counts")
    )
    catalog_from_day_counts(stored).write.parquet(join(out, "catalog"))
    return spark.read.parquet(join(out, "catalog"))


def job_rollup_by_part(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per file and job: task/machine entry counts and sums of all 15 metrics."""
    rollup = job_rollup(read_usage(spark, data_dir), by=("part",))
    out = out or fresh_dir(spark, "job_rollup_by_part")
    rollup.write.parquet(out)
    return spark.read.parquet(out)


def job_rollup_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job over the whole trace: the same counts and sums."""
    return job_rollup(read_usage(spark, data_dir), by=())


def job_snapshot_rollup(
    spark: SparkSession, data_dir: str, step_s: int = 300, out: str | None = None
) -> DataFrame:
    """Snapshot every job each tick, roll it up, stamp, fill missing sums, sort.

    Snapshots are never materialized one by one: the records generate their
    (tick) rows and one aggregate by (tick, job) rolls up every snapshot.
    """
    usage = read_usage(spark, data_dir)
    grid = trace_grid(usage, seconds(step_s)) or Grid(0, 0, seconds(step_s))
    cols = ["job_id", "n_task_index", "n_machine_id", *[sum_name(m) for m in METRICS], "time_stamp"]
    rolled = job_rollup_series(usage, grid).select(
        "job_id",
        "n_task_index",
        "n_machine_id",
        *[zero_if_missing(sum_name(m)).alias(sum_name(m)) for m in METRICS],
        "time_stamp",
        to_seconds("time_stamp").alias("time_s"),
    )
    out = out or fresh_dir(spark, "job_snapshot_rollup")
    rolled.orderBy("time_stamp", "job_id").write.parquet(out)
    return spark.read.parquet(out).select(*cols, "time_s")


def job_extract_export(
    spark: SparkSession, data_dir: str, job_id: int = 6251930417, out: str | None = None
) -> DataFrame:
    """Export one job's records, times in seconds: one folder per job, one output per file.

    The output folder is new for every run, so an input is never overwritten.
    The rows are read back from what was written (folder names restore
    ``job_id`` and ``part``).
    """
    extract = job_extract(read_usage(spark, data_dir), job_id)
    out = out or fresh_dir(spark, "job_extract")
    write_by_job(extract, out, sort_col="st", fmt="parquet")
    cols = extract.columns
    back = spark.read.parquet(out)
    return back.select(*[F.col(c).cast(extract.schema[c].dataType) for c in cols])


def job_tick_snapshots(
    spark: SparkSession,
    data_dir: str,
    job_id: int = 6251930417,
    step_s: int = 300,
    out: str | None = None,
) -> DataFrame:
    """Snapshot one job every tick; one output folder per tick under the job's folder.

    The job's records generate their ticks; the write partitions by tick, so
    each active tick gets its own output (``time_stamp=<µs>``) and inactive
    ticks get none. The rows are range-partitioned on (tick, start) into one
    partition per core: an adaptive merge of a small shuffle into one task
    would otherwise leave that task creating every tick's folder, and a
    crowded tick is split over several tasks rather than written by one.
    """
    usage = read_usage(spark, data_dir)
    grid = trace_grid(usage, seconds(step_s)) or Grid(0, 0, seconds(step_s))
    out = out or fresh_dir(spark, "job_tick_snapshots")
    path = join(out, str(int(job_id)))
    snaps = explode_ticks(for_job(usage, job_id), grid).select(*USAGE_COLUMNS, "time_stamp")
    writers = max(1, min(spark.sparkContext.defaultParallelism, grid.n_ticks))
    (
        snaps.repartitionByRange(writers, "time_stamp", F.col("start_time").asc_nulls_first())
        .write.partitionBy("time_stamp")
        .parquet(path)
    )
    return snaps


def job_lifetime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: first start, last end, records, tasks, machines and files spanned."""
    return job_lifetime(read_usage(spark, data_dir))


def job_cpu_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-weighted CPU and memory per job and the job's share of all CPU."""
    return job_cpu_share(read_usage(spark, data_dir))


def job_peak_usage(spark: SparkSession, data_dir: str, step_s: int = 600) -> DataFrame:
    """Per job: peak per-tick CPU, the first tick reaching it, and active ticks."""
    usage = read_usage(spark, data_dir)
    grid = trace_grid(usage, seconds(step_s)) or Grid(0, 0, seconds(step_s))
    return job_peak(usage, grid)


def top_jobs_at_peak(spark: SparkSession, data_dir: str, step_s: int = 600, k: int = 10) -> DataFrame:
    """The ``k`` jobs using the most CPU at the cluster's peak CPU tick.

    The peak tick comes from the cluster series (one row per tick); then only
    the records active at that tick are read again, with the instant pushed
    to the scan, and summed per job.
    """
    from tracetick.operators.series import usage_series

    usage = read_usage(spark, data_dir)
    grid = trace_grid(usage, seconds(step_s))
    series = usage_series(spark, usage, grid, metrics=["mean_cpu_usage"], include_empty=False)
    peak = (
        series.where(F.col("sum_mean_cpu_usage").isNotNull())
        .orderBy(F.col("sum_mean_cpu_usage").desc(), F.col("time_stamp").asc())
        .first()
    )
    schema = "rank_no int, job_id long, time_stamp long, job_cpu double, share double"
    if peak is None:
        return spark.createDataFrame([], schema)
    t, total = int(peak["time_stamp"]), float(peak["sum_mean_cpu_usage"])
    per_job = (
        active_at(usage.select("start_time", "end_time", "job_id", "mean_cpu_usage"), t)
        .groupBy("job_id")
        .agg(F.sum(F.col("mean_cpu_usage").cast("double")).alias("job_cpu"))
        .where(F.col("job_cpu").isNotNull())
    )
    top = per_job.orderBy(F.col("job_cpu").desc(), F.col("job_id").asc()).limit(k)
    w = Window.orderBy(F.col("job_cpu").desc(), F.col("job_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank_no"),
        "job_id",
        F.lit(t).cast("long").alias("time_stamp"),
        "job_cpu",
        (F.col("job_cpu") / F.lit(total)).alias("share"),
    )


# ---------------------------------------------------------------------------
# Incremental catalog: per-file contributions stored once per file name.


def merge_job_catalog(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of whole files into the catalog kept under ``table``.

    Each merge ``m`` stores its files' (job, day, count) contributions under
    ``contrib/m=<m>``; a file's contribution is the one from the newest merge
    that holds it, so a re-sent file replaces its earlier contribution and
    nothing is written over. The catalog version ``catalog/v=<m>`` covers all
    merges up to ``m``. Only the jobs that later merges touch (in their new or
    the replaced contributions) are recomputed. A merge that was stopped before
    its catalog was written is therefore made up for by the next one.
    """
    from tracetick.functions.time import trace_day

    contrib_path, catalog_path = join(table, "contrib"), join(table, "catalog")
    covered, _ = next_version(spark, catalog_path)
    _, m = next_version(spark, contrib_path, "m=")
    incoming = batch.groupBy("part", "job_id", trace_day("start_time").alias("trace_day")).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    incoming.write.parquet(join(contrib_path, f"m={m}"))
    merges = _merges(spark, contrib_path)
    newest = _newest_by_part(merges)
    touched = None
    if covered is not None:
        later = merges.where(F.col("m") > covered)
        replaced = _newest_by_part(merges.where(F.col("m") <= covered)).join(later.select("part").distinct(), "part", "left_semi")
        touched = later.select("job_id").unionByName(replaced.select("job_id")).distinct()
        newest = newest.join(touched, "job_id", "left_semi")
    catalog = catalog_from_day_counts(newest)
    if touched is not None:
        old = spark.read.parquet(join(catalog_path, f"v={covered}"))
        catalog = old.join(touched, "job_id", "left_anti").unionByName(catalog)
    path = join(catalog_path, f"v={m}")
    catalog.write.parquet(path)
    return spark.read.parquet(path)


def _merges(spark: SparkSession, contrib_path: str) -> DataFrame:
    """The contributions of all finished merges, with their number ``m``."""
    names = [n for n in list_names(spark, contrib_path) if n.startswith("m=")]
    paths = [join(contrib_path, n) for n in names if path_exists(spark, join(contrib_path, n, "_SUCCESS"))]
    return spark.read.option("basePath", contrib_path).parquet(*paths)


def _newest_by_part(merges: DataFrame) -> DataFrame:
    """Each file's contribution from the newest merge that holds it."""
    newest = merges.groupBy("part").agg(F.max("m").alias("m"))
    return merges.join(newest, ["part", "m"], "left_semi").drop("m")


def job_catalog_merge(
    spark: SparkSession,
    data_dir: str,
    batches: Sequence[Column] | None = None,
    table: str | None = None,
) -> DataFrame:
    """Keep the job catalog current as batches of files arrive, some re-sent.

    Each of ``batches`` is a condition on ``part`` that chooses the files of a batch.
    """
    usage = read_usage(spark, data_dir)
    if batches is None:
        first = F.crc32("part") % 2 == 0
        batches = [first, ~first, first]
    table = table or fresh_dir(spark, "job_catalog_table")
    catalog = None
    for chosen in batches:
        catalog = merge_job_catalog(spark, table, usage.where(chosen))
    return catalog




# DuckDB statements of the job jobs (default parameters).
JOB_PART_COUNTS_SQL = "SELECT part, job_id, count(*) AS n_records FROM task_usage GROUP BY part, job_id"

DISTINCT_JOBS_SQL = "SELECT DISTINCT job_id FROM task_usage"

JOB_CATALOG_SQL = """
SELECT job_id, count(*) AS n_records,
       count(DISTINCT CAST(floor(start_time / 86400000000) AS BIGINT)) AS n_running_days
FROM task_usage GROUP BY job_id
"""

_ROLLUP_SUMS_SQL = ", ".join(
    f"CAST(sum({m}) AS DOUBLE) AS sum_{m}" for m in METRICS
)

JOB_ROLLUP_BY_PART_SQL = (
    "SELECT job_id, count(task_index) AS n_task_index, count(machine_id) AS n_machine_id, "
    + _ROLLUP_SUMS_SQL + ", part FROM task_usage GROUP BY part, job_id"
)

JOB_ROLLUP_TOTAL_SQL = (
    "SELECT job_id, count(task_index) AS n_task_index, count(machine_id) AS n_machine_id, "
    + _ROLLUP_SUMS_SQL + " FROM task_usage GROUP BY job_id"
)

JOB_SNAPSHOT_ROLLUP_SQL = """
WITH b AS (
  SELECT min(start_time) - min(start_time) % 1000000 AS lo,
         max(end_time) - max(end_time) % 1000000 AS hi FROM task_usage
), g AS (SELECT unnest(range(lo, hi, 300000000)) AS time_stamp FROM b),
r AS (
  SELECT u.job_id, count(u.task_index) AS n_task_index, count(u.machine_id) AS n_machine_id, """ + ", ".join(
    f"sum(u.{m}) AS s_{m}" for m in METRICS
) + """, g.time_stamp
  FROM g JOIN task_usage u ON u.start_time <= g.time_stamp AND g.time_stamp < u.end_time
  GROUP BY u.job_id, g.time_stamp
)
SELECT job_id, n_task_index, n_machine_id, """ + ", ".join(
    f"CASE WHEN s_{m} IS NULL OR isnan(s_{m}) THEN 0.0 ELSE CAST(s_{m} AS DOUBLE) END AS sum_{m}"
    for m in METRICS
) + """, time_stamp, time_stamp / 1000000 AS time_s FROM r
"""

JOB_EXTRACT_EXPORT_SQL = (
    "SELECT start_time / 1000000 AS st, end_time / 1000000 AS et, "
    + ", ".join(c for c in USAGE_COLUMNS if c not in ("start_time", "end_time"))
    + " FROM task_usage WHERE job_id = 6251930417"
)

JOB_TICK_SNAPSHOTS_SQL = """
WITH b AS (
  SELECT min(start_time) - min(start_time) % 1000000 AS lo,
         max(end_time) - max(end_time) % 1000000 AS hi FROM task_usage
), g AS (SELECT unnest(range(lo, hi, 300000000)) AS time_stamp FROM b)
SELECT u.*, g.time_stamp FROM g JOIN task_usage u
  ON u.start_time <= g.time_stamp AND g.time_stamp < u.end_time
WHERE u.job_id = 6251930417
"""

JOB_LIFETIME_STATS_SQL = """
SELECT job_id, min(start_time) / 1000000 AS first_start_s, max(end_time) / 1000000 AS last_end_s,
       count(*) AS n_records, count(DISTINCT task_index) AS n_tasks,
       count(DISTINCT machine_id) AS n_machines, count(DISTINCT part) AS n_parts
FROM task_usage GROUP BY job_id
"""

JOB_CPU_SECONDS_SQL = """
WITH j AS (
  SELECT job_id,
    coalesce(sum(CASE WHEN start_time < end_time AND NOT isnan(mean_cpu_usage)
        THEN mean_cpu_usage * ((end_time - start_time) / 1000000) END), 0.0) AS cpu_seconds,
    coalesce(sum(CASE WHEN start_time < end_time AND NOT isnan(canonical_memory_usage)
        THEN canonical_memory_usage * ((end_time - start_time) / 1000000) END), 0.0) AS memory_seconds
  FROM task_usage GROUP BY job_id
)
SELECT job_id, cpu_seconds, memory_seconds, cpu_seconds / sum(cpu_seconds) OVER () AS share_cpu FROM j
"""

JOB_PEAK_USAGE_SQL = """
WITH b AS (
  SELECT min(start_time) - min(start_time) % 1000000 AS lo,
         max(end_time) - max(end_time) % 1000000 AS hi FROM task_usage
), g AS (SELECT unnest(range(lo, hi, 600000000)) AS time_stamp FROM b),
t AS (
  SELECT u.job_id, g.time_stamp, sum(u.mean_cpu_usage) AS job_cpu
  FROM g JOIN task_usage u ON u.start_time <= g.time_stamp AND g.time_stamp < u.end_time
  GROUP BY u.job_id, g.time_stamp
)
SELECT job_id, CAST(max(job_cpu) AS DOUBLE) AS peak_cpu,
       arg_min(time_stamp, (-job_cpu, time_stamp)) FILTER (WHERE job_cpu IS NOT NULL) AS peak_tick,
       count(*) AS n_active_ticks
FROM t GROUP BY job_id HAVING count(job_cpu) > 0
"""

TOP_JOBS_AT_PEAK_SQL = """
WITH b AS (
  SELECT min(start_time) - min(start_time) % 1000000 AS lo,
         max(end_time) - max(end_time) % 1000000 AS hi FROM task_usage
), g AS (SELECT unnest(range(lo, hi, 600000000)) AS time_stamp FROM b),
s AS (
  SELECT g.time_stamp, sum(u.mean_cpu_usage) AS cpu
  FROM g JOIN task_usage u ON u.start_time <= g.time_stamp AND g.time_stamp < u.end_time
  GROUP BY g.time_stamp
), p AS (
  SELECT time_stamp, cpu FROM s WHERE cpu IS NOT NULL ORDER BY cpu DESC, time_stamp LIMIT 1
), j AS (
  SELECT u.job_id, p.time_stamp, CAST(sum(u.mean_cpu_usage) AS DOUBLE) AS job_cpu, any_value(p.cpu) AS total
  FROM p JOIN task_usage u ON u.start_time <= p.time_stamp AND p.time_stamp < u.end_time
  GROUP BY u.job_id, p.time_stamp HAVING sum(u.mean_cpu_usage) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY job_cpu DESC, job_id) AS INTEGER) AS rank_no,
       job_id, time_stamp, job_cpu, job_cpu / total AS share
FROM j ORDER BY job_cpu DESC, job_id LIMIT 10
"""
