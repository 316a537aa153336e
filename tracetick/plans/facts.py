"""Jobs that join usage with the state of jobs and machines at the time of each record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracetick.operators.events import first_attribute, job_outcomes
from tracetick.operators.grid import seconds, trace_grid
from tracetick.operators.machines import capacity_series, machine_versions, shared_intervals, with_values_at
from tracetick.operators.series import usage_series
from tracetick.schema import RECORD_COLUMNS, SCHEDULE, SUBMIT, USAGE_COLUMNS, sum_name
from tracetick.session import fresh_dir, join
from tracetick.sources.usage import read_job_events, read_machine_events, read_usage


def usage_fact_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The table that analyses start from: each valid record once, with its job and its machine's capacity.

    Writes ``facts`` and, for records without a valid interval, ``quarantine``;
    returns the facts. Owner and class are the job's first known ones, the
    outcome is its last terminal event's (RUNNING without one), and capacities
    are the machine's latest known ones when the record starts.
    """
    usage, events = read_usage(spark, data_dir), read_job_events(spark, data_dir)
    valid = F.coalesce(F.col("start_time") < F.col("end_time"), F.lit(False))
    out = out or fresh_dir(spark, "usage_facts")
    usage.where(~valid).select(*USAGE_COLUMNS).write.parquet(join(out, "quarantine"))

    records = usage.where(valid).select(*RECORD_COLUMNS).distinct()
    jobs = first_attribute(events, "user_name").join(first_attribute(events, "scheduling_class"), "job_id").join(job_outcomes(events), "job_id")
    facts = with_values_at(records, machine_versions(read_machine_events(spark, data_dir)), "start_time", ["cpus", "memory"])
    facts.join(jobs, "job_id", "left").select(
        *RECORD_COLUMNS, "user_name", "scheduling_class", F.coalesce("outcome", F.lit("RUNNING")).alias("outcome"), "cpus", "memory"
    ).write.parquet(join(out, "facts"))
    return spark.read.parquet(join(out, "facts"))


def cluster_headroom_series(spark: SparkSession, data_dir: str, step_s: int = 600) -> DataFrame:
    """Per tick, the capacity of all present machines, how much is used and assigned, and how much is free."""
    usage = read_usage(spark, data_dir)
    metrics = {"cpu_used": "mean_cpu_usage", "memory_used": "canonical_memory_usage", "memory_assigned": "assignment_memory"}
    grid = trace_grid(usage, seconds(step_s))
    used = usage_series(spark, usage, grid, list(metrics.values())).select(
        "time_stamp", *[F.col(sum_name(m)).alias(name) for name, m in metrics.items()]
    )
    if grid is None:
        held = used.select("time_stamp", F.lit(0).cast("long").alias("n_machines"), *[F.lit(0.0).alias(f"{c}_capacity") for c in ("cpu", "memory")])
    else:
        held = capacity_series(spark, machine_versions(read_machine_events(spark, data_dir)), grid)
    return held.join(used, "time_stamp").select(
        "time_stamp", "n_machines", "cpu_capacity", "memory_capacity", *metrics,
        (F.col("cpu_capacity") - F.col("cpu_used")).alias("cpu_free"),
        (F.col("memory_capacity") - F.col("memory_used")).alias("memory_free"),
    )


def neighbour_interference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, cycles per instruction while it has its machines to itself and while other jobs run there.

    A record counts as shared if any record of another job on the machine
    overlaps it. Repeated records count every time.
    """
    usage = read_usage(spark, data_dir).where(F.col("machine_id").isNotNull() & (F.col("start_time") < F.col("end_time")))
    sample = F.when(~F.isnan("cpi"), F.col("cpi").cast("double"))
    key = ["machine_id", "job_id", "start_time", "end_time"]
    intervals = usage.groupBy(key).agg(F.count(sample).alias("n"), F.sum(sample).alias("cpi"))
    kinds = intervals.join(shared_intervals(intervals), key)

    def of(column: str, shared: bool) -> Column:
        return F.sum(F.when(F.col("shared") == shared, F.col(column)))

    per_job = kinds.groupBy("job_id").agg(
        F.coalesce(of("n", False), F.lit(0)).alias("n_alone"), F.coalesce(of("n", True), F.lit(0)).alias("n_shared"),
        of("cpi", False).alias("alone"), of("cpi", True).alias("shared"),
    ).where(F.col("n_alone") + F.col("n_shared") > 0)
    means = per_job.select("job_id", "n_alone", "n_shared", *[
        F.when(F.col(f"n_{k}") > 0, F.col(k) / F.col(f"n_{k}")).alias(f"cpi_{k}") for k in ("alone", "shared")
    ])
    return means.withColumn("slowdown", F.when(F.col("cpi_alone") != 0, F.col("cpi_shared") / F.col("cpi_alone")))


#: Waits are first counted by the minute, to find where their percentiles lie.
_MINUTE = 60_000_000


def job_wait_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scheduling class, how long jobs wait between being submitted and being scheduled.

    A SUBMIT has a wait if a SCHEDULE is the job's next event of the two kinds.
    Percentiles are the exact waits at their rank.
    """
    events = read_job_events(spark, data_dir)
    in_order = Window.partitionBy("job_id").orderBy("event_time", "event_type")
    steps = (
        events.where((F.col("event_time") > 0) & F.col("event_type").isin(SUBMIT, SCHEDULE))
        .select("job_id", "event_time", "event_type").distinct()
        .withColumn("next", F.lead(F.struct("event_time", "event_type")).over(in_order))
    )
    waits = (
        steps.where(F.col("event_type") == SUBMIT)
        .select("job_id", F.when(F.col("next.event_type") == SCHEDULE, F.col("next.event_time") - F.col("event_time")).alias("wait"))
        .join(first_attribute(events, "scheduling_class"), "job_id")
        # Classes may be NULL, which no join finds.
        .select("scheduling_class", F.coalesce("scheduling_class", F.lit(-1)).alias("class"), "wait", F.floor(F.col("wait") / _MINUTE).alias("minute"))
    )
    totals = waits.groupBy("class", "scheduling_class").agg(
        F.count(F.lit(1)).alias("n_submits"), F.count("wait").alias("n_waits"), F.sum("wait").alias("total"), F.max("wait").alias("longest")
    )
    known = waits.where("wait is not null")
    minutes = known.groupBy("class", "minute").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("class").orderBy("minute")
    wanted = (
        minutes.withColumn("upto", F.sum("n").over(upto)).join(totals.select("class", "n_waits"), "class")
        .withColumn("percent", F.explode(F.array(F.lit(50), F.lit(95))))
        .withColumn("rank", F.floor((F.col("n_waits") * F.col("percent") + 99) / 100))
        .where("upto - n < rank and rank <= upto")
        .select("class", "minute", "percent", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))
    )
    within = Window.partitionBy("class", "minute").orderBy("wait")
    found = (
        known.join(wanted.select("class", "minute").distinct(), ["class", "minute"]).groupBy("class", "minute", "wait").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("upto", F.sum("n").over(within)).join(wanted, ["class", "minute"]).where("upto - n < rank and rank <= upto")
        .groupBy("class").agg(*[F.max(F.when(F.col("percent") == p, F.col("wait"))).alias(f"p{p}") for p in (50, 95)])
    )
    in_seconds = {"avg_wait_s": F.col("total") / F.col("n_waits"), "p50_wait_s": F.col("p50"), "p95_wait_s": F.col("p95"), "max_wait_s": F.col("longest")}
    return totals.join(found, "class", "left").select(
        "scheduling_class", "n_submits", "n_waits",
        *[F.when(F.col("n_waits") > 0, value / 1_000_000).alias(name) for name, value in in_seconds.items()],
    )


# DuckDB statements of these jobs (default parameters).
USAGE_FACT_BUILD_SQL = f"""
WITH r AS (
  SELECT DISTINCT {", ".join(RECORD_COLUMNS)} FROM task_usage WHERE start_time < end_time
), j AS (
  SELECT job_id,
         arg_min(user_name, (event_time, user_name)) FILTER (user_name IS NOT NULL) AS user_name,
         arg_min(scheduling_class, (event_time, scheduling_class)) FILTER (scheduling_class IS NOT NULL) AS scheduling_class,
         arg_max(event_type, (event_time, event_type)) FILTER (event_type IN (3, 4, 5, 6)) AS last_event
  FROM job_events GROUP BY job_id
), t AS (SELECT DISTINCT machine_id, start_time FROM r WHERE machine_id IS NOT NULL
), m AS (
  SELECT t.machine_id, t.start_time,
         arg_max(e.cpus, (e.event_time, e.event_type, e.cpus)) FILTER (e.cpus IS NOT NULL) AS cpus,
         arg_max(e.memory, (e.event_time, e.event_type, e.memory)) FILTER (e.memory IS NOT NULL) AS memory
  FROM t JOIN machine_events e ON e.machine_id = t.machine_id AND e.event_time <= t.start_time
  GROUP BY t.machine_id, t.start_time
)
SELECT r.*, j.user_name, j.scheduling_class,
       CASE j.last_event WHEN 3 THEN 'FAIL' WHEN 4 THEN 'FINISH' WHEN 5 THEN 'KILL' WHEN 6 THEN 'LOST' ELSE 'RUNNING' END AS outcome,
       m.cpus, m.memory
FROM r LEFT JOIN j ON j.job_id = r.job_id
LEFT JOIN m ON m.machine_id = r.machine_id AND m.start_time = r.start_time
"""

CLUSTER_HEADROOM_SERIES_SQL = """
WITH b AS (
  SELECT min(start_time) - min(start_time) % 1000000 AS lo, max(end_time) - max(end_time) % 1000000 AS hi FROM task_usage
), g AS (SELECT unnest(range(lo, hi, 600000000)) AS t FROM b
), u AS (
  SELECT g.t, sum(mean_cpu_usage::DOUBLE) AS cpu, sum(canonical_memory_usage::DOUBLE) AS mem, sum(assignment_memory::DOUBLE) AS assigned
  FROM g JOIN task_usage ON start_time <= g.t AND g.t < end_time GROUP BY g.t
), s AS (
  SELECT g.t, machine_id, arg_max(event_type, (event_time, event_type)) AS last_event,
         arg_max(cpus, (event_time, event_type, cpus)) FILTER (cpus IS NOT NULL) AS cpus,
         arg_max(memory, (event_time, event_type, memory)) FILTER (memory IS NOT NULL) AS memory
  FROM g JOIN machine_events ON event_time <= g.t GROUP BY g.t, machine_id
), c AS (
  SELECT t, count(*) AS n, sum(coalesce(cpus, 0)::DOUBLE) AS cpu, sum(coalesce(memory, 0)::DOUBLE) AS mem
  FROM s WHERE last_event <> 1 GROUP BY t
)
SELECT g.t AS time_stamp, coalesce(c.n, 0) AS n_machines, coalesce(c.cpu, 0) AS cpu_capacity, coalesce(c.mem, 0) AS memory_capacity,
       u.cpu AS cpu_used, u.mem AS memory_used, u.assigned AS memory_assigned,
       coalesce(c.cpu, 0) - u.cpu AS cpu_free, coalesce(c.mem, 0) - u.mem AS memory_free
FROM g LEFT JOIN u USING (t) LEFT JOIN c USING (t)
"""

NEIGHBOUR_INTERFERENCE_SQL = """
WITH v AS (SELECT * FROM task_usage WHERE machine_id IS NOT NULL AND start_time < end_time
), s AS (
  SELECT job_id, cpi::DOUBLE AS cpi, EXISTS (
    SELECT 1 FROM v o WHERE o.machine_id = v.machine_id AND o.job_id <> v.job_id AND o.start_time < v.end_time AND v.start_time < o.end_time
  ) AS shared
  FROM v WHERE cpi IS NOT NULL AND NOT isnan(cpi)
), j AS (
  SELECT job_id, count(*) FILTER (NOT shared) AS n_alone, count(*) FILTER (shared) AS n_shared,
         avg(cpi) FILTER (NOT shared) AS cpi_alone, avg(cpi) FILTER (shared) AS cpi_shared
  FROM s GROUP BY job_id
)
SELECT *, CASE WHEN cpi_alone <> 0 THEN cpi_shared / cpi_alone END AS slowdown FROM j
"""

JOB_WAIT_REPORT_SQL = """
WITH c AS (
  SELECT job_id, arg_min(scheduling_class, (event_time, scheduling_class)) FILTER (scheduling_class IS NOT NULL) AS scheduling_class
  FROM job_events GROUP BY job_id
), e AS (SELECT DISTINCT job_id, event_time, event_type FROM job_events WHERE event_time > 0 AND event_type IN (0, 1)
), n AS (
  SELECT *, lead(event_type) OVER w AS next_type, lead(event_time) OVER w AS next_time
  FROM e WINDOW w AS (PARTITION BY job_id ORDER BY event_time, event_type)
), s AS (
  SELECT scheduling_class, CASE WHEN next_type = 1 THEN (next_time - event_time) / 1e6 END AS wait
  FROM n JOIN c USING (job_id) WHERE event_type = 0
)
SELECT scheduling_class, count(*) AS n_submits, count(wait) AS n_waits, avg(wait) AS avg_wait_s,
       quantile_disc(wait, 0.5) AS p50_wait_s, quantile_disc(wait, 0.95) AS p95_wait_s, max(wait) AS max_wait_s
FROM s GROUP BY scheduling_class
"""
