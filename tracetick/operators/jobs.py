"""Per-job extracts, roll-ups, counts and the job catalog.

All of these are hash aggregates keyed by job (and file or tick). Spark
combines partial aggregates map-side, so even the job that holds a large
share of all records reaches the final merge as one partial row per task,
never as a pile of raw records in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracetick.functions.time import to_seconds, trace_day
from tracetick.operators.grid import Grid, explode_ticks
from tracetick.schema import METRICS, sum_name


def for_job(usage: DataFrame, job_id: int) -> DataFrame:
    """One job's records."""
    return usage.where(F.col("job_id") == F.lit(int(job_id)))


def job_extract(usage: DataFrame, job_id: int) -> DataFrame:
    """All columns of one job's records, times in seconds as ``st`` and ``et``."""
    rest = [c for c in usage.columns if c not in ("start_time", "end_time")]
    return for_job(usage, job_id).select(
        to_seconds("start_time").alias("st"), to_seconds("end_time").alias("et"), *rest
    )


def rollup_aggs(metrics: Sequence[str] = METRICS) -> list[Column]:
    """Non-distinct counts of task and machine entries, then a double sum per metric."""
    return [
        F.count("task_index").alias("n_task_index"),
        F.count("machine_id").alias("n_machine_id"),
        *[F.sum(F.col(m).cast("double")).alias(sum_name(m)) for m in metrics],
    ]


def rollup_columns(metrics: Sequence[str] = METRICS) -> list[str]:
    return ["job_id", "n_task_index", "n_machine_id", *[sum_name(m) for m in metrics]]


def job_rollup(usage: DataFrame, by: Sequence[str] = ("part",), metrics: Sequence[str] = METRICS) -> DataFrame:
    """Per job (and ``by`` keys): counts of task and machine entries, 15 sums.

    Counts are of non-NULL values, not distinct ones; every record counts
    whatever its interval; a NaN makes its sum NaN.
    """
    return usage.groupBy(*by, "job_id").agg(*rollup_aggs(metrics)).select(
        *rollup_columns(metrics), *by
    )


def job_rollup_series(usage: DataFrame, grid: Grid, metrics: Sequence[str] = METRICS) -> DataFrame:
    """The roll-up of each job's records active at each tick (active job-ticks only)."""
    ticks = explode_ticks(
        usage.select("start_time", "end_time", "job_id", "task_index", "machine_id", *metrics), grid
    )
    return ticks.groupBy("time_stamp", "job_id").agg(*rollup_aggs(metrics)).select(
        *rollup_columns(metrics), "time_stamp"
    )


def job_counts(usage: DataFrame) -> DataFrame:
    """Records per job in each part, repeats included."""
    return usage.groupBy("part", "job_id").agg(F.count(F.lit(1)).alias("n_records"))


def distinct_jobs(usage: DataFrame) -> DataFrame:
    """The set of job ids in the trace."""
    return usage.select("job_id").distinct()


def job_day_counts(usage: DataFrame) -> DataFrame:
    """Records per job and trace day of their start (NULL day for a NULL start).

    This is the mergeable form of the catalog: counts add across files and
    days are a set, so per-file pieces combine without double counting.
    """
    return usage.groupBy("job_id", trace_day("start_time").alias("trace_day")).agg(
        F.count(F.lit(1)).alias("n_records")
    )


def catalog_from_day_counts(day_counts: DataFrame) -> DataFrame:
    """``job_id, n_records, n_running_days`` from (job, day, count) rows.

    The rows may be finer than (job, day), e.g. one per file as well, so
    days are counted distinct.
    """
    return day_counts.groupBy("job_id").agg(
        F.sum("n_records").cast("long").alias("n_records"),
        F.countDistinct("trace_day").alias("n_running_days"),
    )


def job_catalog(usage: DataFrame) -> DataFrame:
    """Each job with its record count and number of running days.

    A running day is a trace day on which one of its records starts. Counting
    goes through (job, day) first, so the distinct days of a hot job are
    combined like any other partial aggregate.
    """
    return catalog_from_day_counts(job_day_counts(usage))


def job_lifetime(usage: DataFrame) -> DataFrame:
    """Per job: first start, last end, and records, tasks, machines and files spanned."""
    return usage.groupBy("job_id").agg(
        to_seconds(F.min("start_time")).alias("first_start_s"),
        to_seconds(F.max("end_time")).alias("last_end_s"),
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("task_index").alias("n_tasks"),
        F.countDistinct("machine_id").alias("n_machines"),
        F.countDistinct("part").alias("n_parts"),
    )


def _weighted(metric: str) -> Column:
    """``metric * duration_s`` for a valid interval and a real value, else NULL."""
    s, e, x = F.col("start_time"), F.col("end_time"), F.col(metric)
    ok = s.isNotNull() & e.isNotNull() & (s < e) & x.isNotNull() & ~F.isnan(x)
    return F.when(ok, x.cast("double") * ((e - s).cast("double") / F.lit(1e6)))


def job_usage_seconds(usage: DataFrame) -> DataFrame:
    """Time-weighted CPU and memory per job: value times interval length in seconds."""
    return usage.groupBy("job_id").agg(
        F.coalesce(F.sum(_weighted("mean_cpu_usage")), F.lit(0.0)).alias("cpu_seconds"),
        F.coalesce(F.sum(_weighted("canonical_memory_usage")), F.lit(0.0)).alias("memory_seconds"),
    )


def job_cpu_share(usage: DataFrame) -> DataFrame:
    """Per job: CPU- and memory-seconds and the job's share of all CPU-seconds.

    The per-job table is stored once (a reliable checkpoint), the cluster
    total is a one-number aggregate of it, and the share is a division by that
    number: no join at all.
    """
    from tracetick.session import checkpoint_root

    checkpoint_root(usage.sparkSession)
    per_job = job_usage_seconds(usage).checkpoint()
    total = per_job.agg(F.sum("cpu_seconds")).first()[0]
    share = F.col("cpu_seconds") / F.lit(total) if total else F.lit(None).cast("double")
    return per_job.select("job_id", "cpu_seconds", "memory_seconds", share.alias("share_cpu"))


def job_peak(usage: DataFrame, grid: Grid) -> DataFrame:
    """Per job: largest per-tick CPU sum, the earliest tick reaching it, active ticks.

    The per-(job, tick) sums are reduced per job with a ``max_by``-style
    struct max: the largest CPU first, then the earliest tick via negation.
    """
    per_tick = (
        explode_ticks(usage.select("start_time", "end_time", "job_id", "mean_cpu_usage"), grid)
        .groupBy("job_id", "time_stamp")
        .agg(F.sum(F.col("mean_cpu_usage").cast("double")).alias("job_cpu"))
    )
    best = F.max(
        F.when(
            F.col("job_cpu").isNotNull(),
            F.struct(F.col("job_cpu").alias("cpu"), (-F.col("time_stamp")).alias("neg_t")),
        )
    )
    return (
        per_tick.groupBy("job_id")
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("n_active_ticks"))
        .where(F.col("_best").isNotNull())
        .select(
            "job_id",
            F.col("_best.cpu").alias("peak_cpu"),
            (-F.col("_best.neg_t")).alias("peak_tick"),
            "n_active_ticks",
        )
    )


__all__ = [
    "catalog_from_day_counts",
    "distinct_jobs",
    "for_job",
    "job_catalog",
    "job_counts",
    "job_cpu_share",
    "job_day_counts",
    "job_extract",
    "job_lifetime",
    "job_peak",
    "job_rollup",
    "job_rollup_series",
    "job_usage_seconds",
]
