"""Analysis jobs: statistics of the series, per-job distributions, runs, models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracetick.functions.time import trace_day
from tracetick.operators.grid import Grid, seconds, trace_grid
from tracetick.operators.learn import (
    cluster_profiles,
    daily_anomaly_scores,
    job_profiles,
    seasonal_forecast,
)
from tracetick.operators.quality import (
    dedup_records,
    duplicate_records,
    duration_histogram,
    null_profile,
)
from tracetick.operators.runs import ewma, flagged_runs, task_runs
from tracetick.operators.series import activity_series, keyed_series, usage_series
from tracetick.operators.stats import approx_quantiles, frequent_keys, nearest_rank_percentiles
from tracetick.schema import HOUR_US, METRICS, SERIES_METRICS, USAGE_COLUMNS, sum_name
from tracetick.session import checkpoint_root, fresh_dir
from tracetick.sources.sinks import write_partitioned_by_day
from tracetick.sources.usage import read_usage


def _series(spark: SparkSession, data_dir: str, step_s: int = 600, metrics=SERIES_METRICS):
    usage = read_usage(spark, data_dir)
    grid = trace_grid(usage, seconds(step_s))
    return usage_series(spark, usage, grid, metrics=metrics), grid


def series_percentiles(spark: SparkSession, data_dir: str, step_s: int = 600) -> DataFrame:
    """Nearest-rank p50/p95/p99 and maximum of cluster CPU and memory over ticks."""
    series, _ = _series(spark, data_dir, step_s, ["mean_cpu_usage", "canonical_memory_usage"])
    long = series.select(
        "time_stamp",
        F.explode(
            F.array(
                F.struct(F.lit("cpu").alias("metric"), F.col("sum_mean_cpu_usage").alias("x")),
                F.struct(F.lit("memory").alias("metric"), F.col("sum_canonical_memory_usage").alias("x")),
            )
        ).alias("s"),
    ).select("s.metric", "s.x")
    # Both metrics have a row even if there is no tick.
    long = long.unionByName(spark.createDataFrame([("cpu", None), ("memory", None)], "metric string, x double"))
    stats = nearest_rank_percentiles(long, ["metric"], "x", [50, 95, 99], skip_nan=False)
    return stats.select(
        "metric", F.col("n_values").alias("n_ticks"), "p50", "p95", "p99", "max_value"
    )


def peak_ticks_topk(spark: SparkSession, data_dir: str, step_s: int = 600, k: int = 10) -> DataFrame:
    """The ``k`` ticks with the highest cluster CPU sum (ties to the earlier tick).

    A top-k is the feature here: ``orderBy().limit(k)`` plans a
    TakeOrderedAndProject that keeps k rows per task.
    """
    series, _ = _series(spark, data_dir, step_s, ["mean_cpu_usage", "canonical_memory_usage"])
    order = [F.col("sum_mean_cpu_usage").desc(), F.col("time_stamp").asc()]
    top = series.where(F.col("sum_mean_cpu_usage").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "time_stamp",
        "sum_mean_cpu_usage",
        "sum_canonical_memory_usage",
    )


def daily_usage_summary(spark: SparkSession, data_dir: str, step_s: int = 600) -> DataFrame:
    """Per trace day: ticks, empty ticks, mean and peak cluster CPU and memory."""
    series, _ = _series(spark, data_dir, step_s, ["mean_cpu_usage", "canonical_memory_usage"])
    cpu, mem = F.col("sum_mean_cpu_usage"), F.col("sum_canonical_memory_usage")
    return series.groupBy(trace_day("time_stamp").alias("trace_day")).agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.count(F.when(cpu.isNull(), 1)).alias("n_empty"),
        F.avg(cpu).alias("avg_cpu"),
        F.max(cpu).alias("max_cpu"),
        F.avg(mem).alias("avg_memory"),
        F.max(mem).alias("max_memory"),
    )


def empty_tick_runs(spark: SparkSession, data_dir: str, step_s: int = 600) -> DataFrame:
    """Stretches of consecutive ticks at which no record is active anywhere."""
    usage = read_usage(spark, data_dir)
    grid = trace_grid(usage, seconds(step_s))
    if grid is None:
        return spark.createDataFrame([], "run_start long, run_end long, n_ticks long")
    activity = activity_series(spark, usage, grid)
    return flagged_runs(activity, F.col("n_records") == 0, grid.step)


def disk_metric_gaps(spark: SparkSession, data_dir: str, step_s: int = 600) -> DataFrame:
    """Stretches of ticks where the disk I/O sum is missing but CPU is present."""
    series, grid = _series(spark, data_dir, step_s, ["mean_cpu_usage", "mean_disk_io_time"])
    if grid is None:
        return spark.createDataFrame([], "run_start long, run_end long, n_ticks long")
    flag = F.col("sum_mean_disk_io_time").isNull() & F.col("sum_mean_cpu_usage").isNotNull()
    return flagged_runs(series, flag, grid.step)


def cluster_cpu_ewma(spark: SparkSession, data_dir: str, step_s: int = 600, alpha: float = 0.1) -> DataFrame:
    """Exponentially smoothed cluster CPU, carried across empty ticks."""
    series, grid = _series(spark, data_dir, step_s, ["mean_cpu_usage"])
    if grid is None:
        return spark.createDataFrame([], "time_stamp long, sum_mean_cpu_usage double, ewma_cpu double")
    return ewma(series, "sum_mean_cpu_usage", alpha, grid.lo, grid.step, "ewma_cpu")


def hourly_load(usage: DataFrame) -> DataFrame:
    """Time-weighted CPU and memory per trace hour, from each record's overlap.

    Each valid record generates the hours it overlaps (the same chunked
    generation as ticks, on an hourly grid from hour 0) and contributes value
    times overlap seconds / 3600 to each.
    """
    s, e = F.col("start_time"), F.col("end_time")
    valid = usage.where(s < e).select("start_time", "end_time", "mean_cpu_usage", "canonical_memory_usage")
    first_h = F.floor(s / F.lit(HOUR_US)).cast("long")
    last_h = F.floor((e - F.lit(1)) / F.lit(HOUR_US)).cast("long")
    hours = valid.withColumn("_h", F.explode(F.sequence(first_h, last_h)))
    h0 = F.col("_h") * F.lit(HOUR_US)
    overlap = (F.least(e, h0 + F.lit(HOUR_US)) - F.greatest(s, h0)).cast("double") / F.lit(1e6)

    def part(c: str):
        x = F.col(c)
        return F.when(x.isNotNull() & ~F.isnan(x), x.cast("double") * overlap / F.lit(3600.0))

    return hours.groupBy("_h").agg(
        F.coalesce(F.sum(part("mean_cpu_usage")), F.lit(0.0)).alias("avg_cpu"),
        F.coalesce(F.sum(part("canonical_memory_usage")), F.lit(0.0)).alias("avg_memory"),
    ).select((F.col("_h") * F.lit(HOUR_US)).alias("hour_start"), "avg_cpu", "avg_memory")


def hourly_cpu_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average cluster CPU and memory load per trace hour, weighted by overlap."""
    return hourly_load(read_usage(spark, data_dir))


def task_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's records merged into continuous runs."""
    return task_runs(read_usage(spark, data_dir))


def job_cpu_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median, p95 and maximum of each job's mean CPU."""
    usage = read_usage(spark, data_dir)
    stats = nearest_rank_percentiles(usage, ["job_id"], "mean_cpu_usage", [50, 95])
    return stats.select("job_id", "n_values", "p50", "p95", F.col("max_value").alias("max_cpu"))


def approx_distinct_jobs_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct jobs starting records on each trace day."""
    usage = read_usage(spark, data_dir).where(F.col("start_time").isNotNull())
    return usage.groupBy(trace_day("start_time").alias("trace_day")).agg(
        F.approx_count_distinct("job_id", rsd).cast("long").alias("n_jobs_est")
    )


def approx_job_cpu_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and p95 of each job's mean CPU, with exact value counts."""
    usage = read_usage(spark, data_dir)
    q = approx_quantiles(usage, ["job_id"], "mean_cpu_usage", [0.5, 0.95])
    return q.select(
        "job_id",
        "n_values",
        F.col("_q")[0].cast("double").alias("p50_est"),
        F.col("_q")[1].cast("double").alias("p95_est"),
    )


def heavy_hitter_jobs(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Jobs that each produce at least ``min_share`` of all records."""
    return frequent_keys(read_usage(spark, data_dir), "job_id", min_share)


def sampled_cluster_series(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, step_s: int = 600, seed: int = 42
) -> DataFrame:
    """Preview of the cluster series from a Bernoulli sample of records, scaled up.

    Sampling is the feature: each record is kept with probability
    ``fraction`` and the sums are divided by it, an unbiased estimate of the
    full series. The grid comes from the full trace so ticks line up with the
    exact series; ``n_sampled`` tells how many records back each estimate.
    """
    usage = read_usage(spark, data_dir)
    grid = trace_grid(usage, seconds(step_s)) or Grid(0, 0, seconds(step_s))
    sample = usage.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    series = keyed_series(sample, grid, [], count_records="n_sampled")
    scale = 1.0 / float(fraction)
    return series.select(
        *[(F.col(sum_name(m)) * F.lit(scale)).alias(sum_name(m)) for m in SERIES_METRICS],
        "n_sampled",
        "time_stamp",
    )


def cluster_cpu_forecast(
    spark: SparkSession, data_dir: str, train_days: int = 21, step_s: int = 600
) -> DataFrame:
    """Forecast cluster CPU for the days after a training window from daily pattern and trend."""
    series, grid = _series(spark, data_dir, step_s, ["mean_cpu_usage"])
    from tracetick.schema import DAY_US

    train_end = (grid.lo if grid else 0) + train_days * DAY_US
    return seasonal_forecast(series, "sum_mean_cpu_usage", train_end, seconds(step_s))


def usage_anomaly_scores(spark: SparkSession, data_dir: str, step_s: int = 600) -> DataFrame:
    """Z-score of each tick's cluster CPU against its usual value at that time of day."""
    series, _ = _series(spark, data_dir, step_s, ["mean_cpu_usage"])
    return daily_anomaly_scores(series, "sum_mean_cpu_usage")


def machine_anomaly_scores(spark: SparkSession, data_dir: str, step_s: int = 600) -> DataFrame:
    """Z-score of each machine's per-tick CPU against that machine's daily pattern."""
    usage = read_usage(spark, data_dir)
    grid = trace_grid(usage, seconds(step_s)) or Grid(0, 0, seconds(step_s))
    per_machine = keyed_series(usage.where(F.col("machine_id").isNotNull()), grid, ["machine_id"], ["mean_cpu_usage"])
    return daily_anomaly_scores(per_machine, "sum_mean_cpu_usage", keys=["machine_id"])


def job_profile_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Workload classes: k-means over each job's usage profile."""
    # Each step of the clustering reads the profiles again.
    checkpoint_root(spark)
    profiles = job_profiles(read_usage(spark, data_dir)).checkpoint()
    return cluster_profiles(profiles, k=k).select(
        "job_id", "cluster", "avg_cpu", "avg_memory", "avg_disk", "duration_s", "n_records", "n_tasks"
    )


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records occurring more than once, with copy and file counts."""
    return duplicate_records(read_usage(spark, data_dir))


def usage_dedup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the usage table with each record once, attributed to its earliest file."""
    deduped = dedup_records(read_usage(spark, data_dir)).select(*USAGE_COLUMNS)
    out = out or fresh_dir(spark, "usage_dedup")
    deduped.write.parquet(out)
    return spark.read.parquet(out)


def null_metric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NaN counts of each of the 15 metrics."""
    return null_profile(read_usage(spark, data_dir))


def duration_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per duration bucket, all seven buckets present."""
    return duration_histogram(read_usage(spark, data_dir))


def usage_day_partitioned_write(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rewrite the usage table partitioned by trace day; read it back with ``trace_day``."""
    out = out or fresh_dir(spark, "usage_by_day")
    write_partitioned_by_day(read_usage(spark, data_dir), out)
    back = spark.read.parquet(out)
    return back.select(*USAGE_COLUMNS, F.col("trace_day").cast("long"))




def usage_csv_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse raw usage-file lines into typed records; quarantine lines that do not fit.

    Writes two tables, ``records`` and ``quarantine`` (file, line_no, line,
    reason), and returns the typed records. Each table parses the lines anew,
    which costs less than keeping all parsed lines on the executors.
    """
    from tracetick.operators.quality import bad_lines, good_lines, parse_usage_lines
    from tracetick.session import join
    from tracetick.sources.usage import read_usage_lines

    out = out or fresh_dir(spark, "usage_ingest")
    parsed = parse_usage_lines(read_usage_lines(spark, data_dir))
    good_lines(parsed).write.parquet(join(out, "records"))
    bad_lines(parsed).write.parquet(join(out, "quarantine"))
    return spark.read.parquet(join(out, "records"))


# DuckDB statements of the analysis jobs (default parameters).
_GRID_600_SQL = """b AS (
  SELECT min(start_time) - min(start_time) % 1000000 AS lo,
         max(end_time) - max(end_time) % 1000000 AS hi FROM task_usage
), g AS (SELECT unnest(range(lo, hi, 600000000)) AS time_stamp FROM b),
s AS (
  SELECT g.time_stamp, CAST(sum(u.mean_cpu_usage) AS DOUBLE) AS cpu,
         CAST(sum(u.canonical_memory_usage) AS DOUBLE) AS mem,
         CAST(sum(u.mean_disk_io_time) AS DOUBLE) AS disk, count(u.job_id) AS n
  FROM g LEFT JOIN task_usage u ON u.start_time <= g.time_stamp AND g.time_stamp < u.end_time
  GROUP BY g.time_stamp
)"""

SERIES_PERCENTILES_SQL = "WITH " + _GRID_600_SQL + """,
x AS (SELECT 'cpu' AS metric, cpu AS v FROM s WHERE cpu IS NOT NULL
      UNION ALL SELECT 'memory', mem FROM s WHERE mem IS NOT NULL),
r AS (SELECT metric, v, row_number() OVER (PARTITION BY metric ORDER BY v) AS rk,
             count(*) OVER (PARTITION BY metric) AS n FROM x)
SELECT metric, any_value(n) AS n_ticks,
       min(v) FILTER (WHERE 100 * rk >= 50 * n) AS p50,
       min(v) FILTER (WHERE 100 * rk >= 95 * n) AS p95,
       min(v) FILTER (WHERE 100 * rk >= 99 * n) AS p99,
       max(v) AS max_value
FROM r GROUP BY metric
"""

PEAK_TICKS_TOPK_SQL = "WITH " + _GRID_600_SQL + """
SELECT CAST(row_number() OVER (ORDER BY cpu DESC, time_stamp) AS INTEGER) AS rank_no,
       time_stamp, cpu AS sum_mean_cpu_usage, mem AS sum_canonical_memory_usage
FROM s WHERE cpu IS NOT NULL ORDER BY cpu DESC, time_stamp LIMIT 10
"""

DAILY_USAGE_SUMMARY_SQL = "WITH " + _GRID_600_SQL + """
SELECT CAST(floor(time_stamp / 86400000000) AS BIGINT) AS trace_day, count(*) AS n_ticks,
       count(*) FILTER (WHERE cpu IS NULL) AS n_empty, avg(cpu) AS avg_cpu, max(cpu) AS max_cpu,
       avg(mem) AS avg_memory, max(mem) AS max_memory
FROM s GROUP BY 1
"""

EMPTY_TICK_RUNS_SQL = "WITH " + _GRID_600_SQL + """,
f AS (SELECT time_stamp, time_stamp - 600000000 * row_number() OVER (ORDER BY time_stamp) AS k
      FROM s WHERE n = 0)
SELECT min(time_stamp) AS run_start, max(time_stamp) AS run_end, count(*) AS n_ticks FROM f GROUP BY k
"""

DISK_METRIC_GAPS_SQL = "WITH " + _GRID_600_SQL + """,
f AS (SELECT time_stamp, time_stamp - 600000000 * row_number() OVER (ORDER BY time_stamp) AS k
      FROM s WHERE disk IS NULL AND cpu IS NOT NULL)
SELECT min(time_stamp) AS run_start, max(time_stamp) AS run_end, count(*) AS n_ticks FROM f GROUP BY k
"""

HOURLY_CPU_LOAD_SQL = """
WITH v AS (
  SELECT * FROM task_usage WHERE start_time < end_time
), h AS (
  SELECT v.*, unnest(range(CAST(floor(start_time / 3600000000) AS BIGINT),
                           CAST(floor((end_time - 1) / 3600000000) AS BIGINT) + 1)) AS hr FROM v
), o AS (
  SELECT hr, mean_cpu_usage AS cpu, canonical_memory_usage AS mem,
         (least(end_time, (hr + 1) * 3600000000) - greatest(start_time, hr * 3600000000)) / 1000000 AS ov
  FROM h
)
SELECT hr * 3600000000 AS hour_start,
       coalesce(sum(CASE WHEN NOT isnan(cpu) THEN cpu * ov / 3600 END), 0.0) AS avg_cpu,
       coalesce(sum(CASE WHEN NOT isnan(mem) THEN mem * ov / 3600 END), 0.0) AS avg_memory
FROM o GROUP BY hr
"""

TASK_RUNS_SQL = """
WITH v AS (
  SELECT job_id, task_index, start_time, end_time FROM task_usage
  WHERE task_index IS NOT NULL AND start_time < end_time
), r AS (
  SELECT *, max(end_time) OVER w AS reach, row_number() OVER w0 AS rn FROM v
  WINDOW w0 AS (PARTITION BY job_id, task_index ORDER BY start_time, end_time),
         w AS (w0 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), k AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR start_time > reach THEN 1 ELSE 0 END)
            OVER (PARTITION BY job_id, task_index ORDER BY rn
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM r
)
SELECT job_id, task_index, min(start_time) AS run_start, max(end_time) AS run_end, count(*) AS n_records
FROM k GROUP BY job_id, task_index, run
"""

JOB_CPU_PERCENTILES_SQL = """
WITH x AS (
  SELECT job_id, CAST(mean_cpu_usage AS DOUBLE) AS v FROM task_usage
  WHERE mean_cpu_usage IS NOT NULL AND NOT isnan(mean_cpu_usage)
), r AS (
  SELECT job_id, v, row_number() OVER (PARTITION BY job_id ORDER BY v) AS rk,
         count(*) OVER (PARTITION BY job_id) AS n FROM x
), st AS (
  SELECT job_id, any_value(n) AS n_values, min(v) FILTER (WHERE 100 * rk >= 50 * n) AS p50,
         min(v) FILTER (WHERE 100 * rk >= 95 * n) AS p95, max(v) AS max_cpu FROM r GROUP BY job_id
)
SELECT j.job_id, coalesce(st.n_values, 0) AS n_values, st.p50, st.p95, st.max_cpu
FROM (SELECT DISTINCT job_id FROM task_usage) j LEFT JOIN st USING (job_id)
"""

DUPLICATE_RECORD_REPORT_SQL = """
SELECT start_time, end_time, job_id, task_index, machine_id, mean_cpu_usage, canonical_memory_usage,
       assignment_memory, unmapped_cache_usage, page_cache_usage, max_mem_usage, mean_disk_io_time,
       mean_local_disk_space, max_cpu_usage, max_disk_io_time, cpi, mai, sampling_portion, agg_type,
       sampled_cpu_usage, count(*) AS n_copies, count(DISTINCT part) AS n_parts
FROM task_usage GROUP BY ALL HAVING count(*) > 1
"""

USAGE_DEDUP_SQL = """
SELECT start_time, end_time, job_id, task_index, machine_id, mean_cpu_usage, canonical_memory_usage,
       assignment_memory, unmapped_cache_usage, page_cache_usage, max_mem_usage, mean_disk_io_time,
       mean_local_disk_space, max_cpu_usage, max_disk_io_time, cpi, mai, sampling_portion, agg_type,
       sampled_cpu_usage, min(part) AS part
FROM task_usage GROUP BY ALL
"""

NULL_METRIC_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS metric, count(*) AS n_rows, count(*) FILTER (WHERE {m} IS NULL) AS n_null,"
    f" count(*) FILTER (WHERE isnan({m})) AS n_nan FROM task_usage"
    for m in METRICS
)

DURATION_HISTOGRAM_SQL = """
WITH k AS (SELECT unnest(['null', 'inverted', 'zero', 'under_1m', '1m_5m', '5m_1h', 'over_1h']) AS bucket),
b AS (
  SELECT CASE WHEN start_time IS NULL OR end_time IS NULL THEN 'null'
              WHEN end_time - start_time < 0 THEN 'inverted'
              WHEN end_time - start_time = 0 THEN 'zero'
              WHEN end_time - start_time < 60000000 THEN 'under_1m'
              WHEN end_time - start_time <= 300000000 THEN '1m_5m'
              WHEN end_time - start_time <= 3600000000 THEN '5m_1h'
              ELSE 'over_1h' END AS bucket
  FROM task_usage
)
SELECT k.bucket, count(b.bucket) AS n_records FROM k LEFT JOIN b USING (bucket) GROUP BY k.bucket
"""

USAGE_DAY_PARTITIONED_WRITE_SQL = (
    "SELECT *, CAST(floor(start_time / 86400000000) AS BIGINT) AS trace_day FROM task_usage"
)
