"""Jobs that combine usage with job and machine lifecycle events.

Usage is always aggregated to one row per job (or per job and tick) before it
meets the event side, so the join never carries raw records of a hot job;
the event side is itself one row per job or per machine version.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracetick.operators.events import (
    capacity_events,
    combine_partials,
    capacity_history,
    first_attribute,
    job_outcomes,
    logical_recurrence,
    state_partials,
    states_from_partials,
)
from tracetick.operators.graph import job_components
from tracetick.operators.grid import Grid, explode_ticks, seconds, trace_grid
from tracetick.operators.jobs import job_usage_seconds
from tracetick.operators.learn import job_profiles, train_outcome_model
from tracetick.operators.machines import with_values_at
from tracetick.operators.stats import dense_ranks
from tracetick.schema import FAIL, FINISH, KILL, TERMINAL_EVENTS
from tracetick.session import checkpoint_root, fresh_dir, join
from tracetick.sources.sinks import next_version
from tracetick.sources.usage import read_job_events, read_machine_events, read_usage


def logical_job_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recurring job name: instances, first/last submit, failed and finished jobs."""
    return logical_recurrence(read_job_events(spark, data_dir))


def merge_job_states(spark: SparkSession, table: str, batch: DataFrame) -> str:
    """Upsert a batch of lifecycle events into the job state table under ``table``.

    The table stores per-job partial state (``state_partials``), which merges
    like the aggregates it holds: only the jobs the batch touches are
    re-combined with the batch's own partials, and every other row carries
    over. Repeated events change nothing (max, min and set semantics) and
    neither does arrival order. Each merge writes a new version folder,
    older versions stay intact, and the events themselves are not stored.
    """
    newest, free = next_version(spark, table)
    fresh = state_partials(batch)
    if newest is not None:
        stored = spark.read.parquet(join(table, f"v={newest}"))
        touched = fresh.select("job_id")
        merged = combine_partials(stored.join(touched, "job_id", "left_semi").unionByName(fresh))
        state = stored.join(touched, "job_id", "left_anti").unionByName(merged)
    else:
        state = fresh
    nxt = join(table, f"v={free}")
    state.write.parquet(nxt)
    return nxt


def job_state_latest(
    spark: SparkSession,
    data_dir: str,
    batches: Sequence[Iterable[int]] | None = None,
    table: str | None = None,
) -> DataFrame:
    """Maintain the job state table by upserting event batches.

    By default events arrive in three batches split by a hash of the row, the
    last one repeating the first, to exercise repeated and out-of-order input.
    """
    events = read_job_events(spark, data_dir)
    table = table or fresh_dir(spark, "job_state_table")
    bucket = F.pmod(F.xxhash64(*events.columns), F.lit(2))
    order = list(batches) if batches is not None else [[1], [0], [1]]
    last = None
    for b in order:
        last = merge_job_states(spark, table, events.where(bucket.isin(list(b))))
    return states_from_partials(spark.read.parquet(last))


def machine_capacity_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each machine's versioned capacity history, written as a table."""
    hist = capacity_history(read_machine_events(spark, data_dir))
    out = out or fresh_dir(spark, "machine_capacity_history")
    hist.write.parquet(out)
    return spark.read.parquet(out)


def job_outcome_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's final outcome joined with its usage totals."""
    usage = read_usage(spark, data_dir)
    cpu, mem = F.col("mean_cpu_usage"), F.col("canonical_memory_usage")
    totals = usage.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.avg(F.when(~F.isnan(cpu), cpu).cast("double")).alias("avg_cpu"),
        F.avg(mem.cast("double")).alias("avg_memory"),
        ((F.max("end_time") - F.min("start_time")).cast("double") / F.lit(1e6)).alias("duration_s"),
    )
    outcomes = job_outcomes(read_job_events(spark, data_dir))
    return totals.join(outcomes, "job_id", "left").select(
        "job_id",
        F.coalesce("outcome", F.lit("RUNNING")).alias("outcome"),
        "n_records",
        "avg_cpu",
        "avg_memory",
        "duration_s",
    )


def scheduling_class_series(spark: SparkSession, data_dir: str, step_s: int = 600) -> DataFrame:
    """Cluster CPU and memory per tick, split by each job's scheduling class.

    Usage is first summed per (job, tick); only then is each job's class
    attached (one row per job), and the rows are summed per (tick, class).
    """
    usage = read_usage(spark, data_dir)
    grid = trace_grid(usage, seconds(step_s)) or Grid(0, 0, seconds(step_s))
    per_job_tick = (
        explode_ticks(usage.select("start_time", "end_time", "job_id", "mean_cpu_usage", "canonical_memory_usage"), grid)
        .groupBy("job_id", "time_stamp")
        .agg(
            F.sum(F.col("mean_cpu_usage").cast("double")).alias("cpu"),
            F.sum(F.col("canonical_memory_usage").cast("double")).alias("mem"),
        )
    )
    classes = first_attribute(read_job_events(spark, data_dir), "scheduling_class")
    return (
        per_job_tick.join(classes, "job_id", "left")
        .groupBy("time_stamp", "scheduling_class")
        .agg(
            F.sum("cpu").alias("sum_mean_cpu_usage"),
            F.sum("mem").alias("sum_canonical_memory_usage"),
            F.count(F.lit(1)).alias("n_jobs"),
        )
    )


def user_usage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users ranked by the time-weighted CPU of their jobs (dense rank)."""
    checkpoint_root(spark)
    per_job = job_usage_seconds(read_usage(spark, data_dir))
    owners = first_attribute(read_job_events(spark, data_dir), "user_name").where(
        F.col("user_name").isNotNull()
    )
    per_user = per_job.join(owners, "job_id").groupBy("user_name").agg(
        F.count(F.lit(1)).alias("n_jobs"), F.sum("cpu_seconds").alias("cpu_seconds")
    )
    ranked = dense_ranks(per_user.checkpoint(), "cpu_seconds", "rank_no")
    return ranked.select("user_name", "n_jobs", "cpu_seconds", F.col("rank_no").cast("int"))


def machine_utilization_series(spark: SparkSession, data_dir: str, step_s: int = 600) -> DataFrame:
    """Per machine and tick: CPU used over the machine's CPU capacity at that tick.

    Capacity is looked up in the machine's history, so only machines and ticks
    with usage are touched.
    """
    usage = read_usage(spark, data_dir).where(F.col("machine_id").isNotNull())
    grid = trace_grid(read_usage(spark, data_dir), seconds(step_s)) or Grid(0, 0, seconds(step_s))
    per_tick = (
        explode_ticks(usage.select("start_time", "end_time", "machine_id", "mean_cpu_usage"), grid)
        .groupBy("machine_id", "time_stamp")
        .agg(F.sum(F.col("mean_cpu_usage").cast("double")).alias("cpu_sum"))
    )
    versions = capacity_events(read_machine_events(spark, data_dir)).withColumnRenamed("valid_from", "since")
    return with_values_at(per_tick, versions, "time_stamp", ["cpus"]).select(
        "time_stamp",
        "machine_id",
        "cpu_sum",
        F.col("cpus").cast("float").alias("cpus"),
        F.when(F.col("cpus") != 0, F.col("cpu_sum") / F.col("cpus").cast("double")).alias("utilization"),
    )


def job_machine_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the graph linking jobs to the machines they ran on."""
    return job_components(read_usage(spark, data_dir))


def job_outcome_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict FAIL/KILL versus FINISH from a job's usage profile (held-out jobs scored).

    Labels come from each job's latest terminal event; jobs without one, or
    ending LOST, are left out. Returns every labelled job with its held-out
    flag, predicted probability and prediction.
    """
    profiles = job_profiles(read_usage(spark, data_dir))
    events = read_job_events(spark, data_dir)
    term = F.col("event_type").isin(TERMINAL_EVENTS)
    last_term = events.groupBy("job_id").agg(
        F.max(F.when(term, F.struct("event_time", "event_type"))).alias("_t")
    ).select("job_id", F.col("_t.event_type").alias("_code"))
    labels = last_term.where(F.col("_code").isin(FAIL, KILL, FINISH)).select(
        "job_id", F.when(F.col("_code") == FINISH, 0.0).otherwise(1.0).alias("label")
    )
    # Each step of the training reads the profiles again.
    checkpoint_root(spark)
    data = profiles.join(labels, "job_id").checkpoint()
    feats = ["log_avg_cpu", "log_avg_memory", "log_avg_disk", "log_duration_s", "log_n_records", "log_n_tasks"]
    return train_outcome_model(data, feats)



# DuckDB statements of the event jobs.
LOGICAL_JOB_RECURRENCE_SQL = """
WITH e AS (SELECT DISTINCT * FROM job_events),
j AS (
  SELECT logical_job_name, job_id,
         min(event_time) FILTER (WHERE event_type = 0) AS fs,
         max(event_time) FILTER (WHERE event_type = 0) AS ls,
         max(CASE WHEN event_type = 3 THEN 1 ELSE 0 END) AS failed,
         max(CASE WHEN event_type = 4 THEN 1 ELSE 0 END) AS finished
  FROM e GROUP BY logical_job_name, job_id
)
SELECT logical_job_name, count(*) AS n_jobs, min(fs) AS first_submit, max(ls) AS last_submit,
       CAST(sum(failed) AS BIGINT) AS n_failed, CAST(sum(finished) AS BIGINT) AS n_finished
FROM j GROUP BY logical_job_name
"""

_EVENT_NAMES_SQL = "['SUBMIT', 'SCHEDULE', 'EVICT', 'FAIL', 'FINISH', 'KILL', 'LOST']"

JOB_STATE_LATEST_SQL = """
WITH e AS (SELECT DISTINCT * FROM job_events)
SELECT job_id,
       """ + _EVENT_NAMES_SQL + """[arg_max(event_type, (event_time, event_type)) + 1] AS state,
       max(event_time) AS state_time,
       arg_min(user_name, (-event_time, user_name)) FILTER (WHERE user_name IS NOT NULL) AS user_name,
       arg_min(scheduling_class, (-event_time, scheduling_class))
           FILTER (WHERE scheduling_class IS NOT NULL) AS scheduling_class,
       count(*) FILTER (WHERE event_type = 0) AS n_submits
FROM e GROUP BY job_id
"""

JOB_OUTCOME_USAGE_SQL = """
WITH t AS (
  SELECT job_id, """ + _EVENT_NAMES_SQL + """[arg_max(event_type, (event_time, event_type)) + 1] AS outcome
  FROM job_events WHERE event_type IN (3, 4, 5, 6) GROUP BY job_id
), u AS (
  SELECT job_id, count(*) AS n_records,
         avg(CASE WHEN NOT isnan(mean_cpu_usage) THEN mean_cpu_usage END) AS avg_cpu,
         avg(canonical_memory_usage) AS avg_memory,
         (max(end_time) - min(start_time)) / 1000000 AS duration_s
  FROM task_usage GROUP BY job_id
)
SELECT u.job_id, coalesce(t.outcome, 'RUNNING') AS outcome, n_records, avg_cpu, avg_memory, duration_s
FROM u LEFT JOIN t USING (job_id)
"""

_JOB_FIRST_SQL = """
SELECT job_id, arg_min({col}, (event_time, {col})) FILTER (WHERE {col} IS NOT NULL) AS {col}
FROM job_events GROUP BY job_id
"""

SCHEDULING_CLASS_SERIES_SQL = """
WITH b AS (
  SELECT min(start_time) - min(start_time) % 1000000 AS lo,
         max(end_time) - max(end_time) % 1000000 AS hi FROM task_usage
), g AS (SELECT unnest(range(lo, hi, 600000000)) AS time_stamp FROM b),
c AS (""" + _JOB_FIRST_SQL.format(col="scheduling_class") + """)
SELECT g.time_stamp, c.scheduling_class, CAST(sum(u.mean_cpu_usage) AS DOUBLE) AS sum_mean_cpu_usage,
       CAST(sum(u.canonical_memory_usage) AS DOUBLE) AS sum_canonical_memory_usage,
       count(DISTINCT u.job_id) AS n_jobs
FROM g JOIN task_usage u ON u.start_time <= g.time_stamp AND g.time_stamp < u.end_time
LEFT JOIN c ON c.job_id = u.job_id
GROUP BY g.time_stamp, c.scheduling_class
"""

USER_USAGE_RANKING_SQL = """
WITH o AS (""" + _JOB_FIRST_SQL.format(col="user_name") + """),
j AS (
  SELECT job_id, coalesce(sum(CASE WHEN start_time < end_time AND NOT isnan(mean_cpu_usage)
         THEN mean_cpu_usage * ((end_time - start_time) / 1000000) END), 0.0) AS cpu_seconds
  FROM task_usage GROUP BY job_id
), p AS (
  SELECT o.user_name, count(*) AS n_jobs, sum(cpu_seconds) AS cpu_seconds
  FROM j JOIN o USING (job_id) WHERE o.user_name IS NOT NULL GROUP BY o.user_name
)
SELECT user_name, n_jobs, cpu_seconds,
       CAST(dense_rank() OVER (ORDER BY cpu_seconds DESC) AS INTEGER) AS rank_no FROM p
"""

MACHINE_UTILIZATION_SERIES_SQL = """
WITH b AS (
  SELECT min(start_time) - min(start_time) % 1000000 AS lo,
         max(end_time) - max(end_time) % 1000000 AS hi FROM task_usage
), g AS (SELECT unnest(range(lo, hi, 600000000)) AS time_stamp FROM b),
m AS (
  SELECT g.time_stamp, u.machine_id, CAST(sum(u.mean_cpu_usage) AS DOUBLE) AS cpu_sum
  FROM g JOIN task_usage u ON u.start_time <= g.time_stamp AND g.time_stamp < u.end_time
  WHERE u.machine_id IS NOT NULL GROUP BY g.time_stamp, u.machine_id
), e AS (SELECT DISTINCT * FROM machine_events),
c0 AS (
  SELECT m.time_stamp, m.machine_id,
         arg_max({'t': e.event_type, 'c': e.cpus}, (e.event_time, e.event_type, e.cpus)) AS last_event
  FROM m JOIN e ON e.machine_id = m.machine_id AND e.event_time <= m.time_stamp
  GROUP BY m.time_stamp, m.machine_id
), c AS (
  SELECT time_stamp, machine_id, CASE WHEN last_event.t <> 1 THEN last_event.c END AS cpus FROM c0
)
SELECT m.time_stamp, m.machine_id, m.cpu_sum, c.cpus,
       CASE WHEN c.cpus <> 0 THEN m.cpu_sum / c.cpus END AS utilization
FROM m LEFT JOIN c USING (time_stamp, machine_id)
"""
