"""Resource series: sums of usage metrics over the records active at each tick.

Point sampling, not bucketing: a record adds its full value to every tick it
covers and nothing to a tick it does not. Each sum skips NULLs on its own and
is NULL when no active record has a value, so an empty tick is a row of
NULLs. Repeated records count every time.

The whole series is one plan: records generate their ticks, the grid's own
ticks are unioned in with NULL metrics (so empty ticks survive), and one
``groupBy`` sums per tick. Partial sums are combined map-side, so the shuffle
carries about one row per tick per task whatever the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracetick.operators.grid import Grid, active_at, explode_ticks, time_grid
from tracetick.schema import SERIES_METRICS, sum_name


def _sums(metrics: Sequence[str]) -> list[Column]:
    return [F.sum(F.col(m).cast("double")).alias(sum_name(m)) for m in metrics]


def _series_columns(metrics: Sequence[str]) -> list[str]:
    return [sum_name(m) for m in metrics] + ["time_stamp"]


def usage_at(usage: DataFrame, t_us: int, metrics: Sequence[str] = SERIES_METRICS) -> DataFrame:
    """The metric sums at one instant; always exactly one row (a global aggregate)."""
    active = active_at(usage.select("start_time", "end_time", *metrics), t_us)
    return active.agg(*_sums(metrics)).withColumn("time_stamp", F.lit(int(t_us)).cast("long"))


def usage_series(
    spark: SparkSession,
    usage: DataFrame,
    grid: Grid | None,
    metrics: Sequence[str] = SERIES_METRICS,
    job_id: int | None = None,
    include_empty: bool = True,
) -> DataFrame:
    """Metric sums at every tick of ``grid``; one row per tick.

    ``grid`` comes from the whole trace; a ``job_id`` filter is applied only
    afterwards, so a job's series lines up with the cluster series and is
    NULL outside the job's lifetime.
    """
    cols = _series_columns(metrics)
    if grid is None:
        return spark.createDataFrame([], _series_schema(metrics))
    records = usage
    if job_id is not None:
        records = records.where(F.col("job_id") == F.lit(int(job_id)))
    ticks = explode_ticks(records.select("start_time", "end_time", *metrics), grid).drop(
        "start_time", "end_time"
    )
    if include_empty:
        empty = time_grid(spark, grid).select(
            *[F.lit(None).cast("float").alias(m) for m in metrics], "time_stamp"
        )
        ticks = ticks.select(*metrics, "time_stamp").unionByName(empty)
    return ticks.groupBy("time_stamp").agg(*_sums(metrics)).select(*cols)


def keyed_series(
    usage: DataFrame,
    grid: Grid,
    keys: Sequence[str],
    metrics: Sequence[str] = SERIES_METRICS,
    count_records: str | None = None,
) -> DataFrame:
    """Sums per tick and key, only for (tick, key) pairs with an active record.

    Keys are shuffled together with the tick, so a hot key (one job holding a
    large share of all records) still spreads over as many groups as it has
    ticks.
    """
    ticks = explode_ticks(usage.select("start_time", "end_time", *keys, *metrics), grid)
    aggs = _sums(metrics)
    if count_records:
        aggs.append(F.count(F.lit(1)).alias(count_records))
    return ticks.groupBy(*keys, "time_stamp").agg(*aggs)


def series_by_part(
    spark: SparkSession,
    usage: DataFrame,
    grid: Grid | None,
    covering: DataFrame,
    metrics: Sequence[str] = SERIES_METRICS,
) -> DataFrame:
    """Per tick and covering part, the partial sums that part contributes.

    ``covering`` is the (time_stamp, part) table of ``parts_at_ticks``; a tick
    no part covers keeps its single row with NULL part and NULL sums. The rows
    of one tick add up to the cluster series.
    """
    cols = _series_columns(metrics) + ["part"]
    if grid is None:
        return spark.createDataFrame([], _series_schema(metrics, with_part=True))
    partial = keyed_series(usage, grid, ["part"], metrics)
    return covering.join(partial, ["time_stamp", "part"], "left").select(*cols)


def _series_schema(metrics: Sequence[str], with_part: bool = False):
    from pyspark.sql import types as T

    fields = [T.StructField(sum_name(m), T.DoubleType(), True) for m in metrics]
    fields.append(T.StructField("time_stamp", T.LongType(), True))
    if with_part:
        fields.append(T.StructField("part", T.StringType(), True))
    return T.StructType(fields)


def activity_series(spark: SparkSession, usage: DataFrame, grid: Grid | None) -> DataFrame:
    """At each tick, how many records, jobs, tasks and machines are active.

    Empty ticks have zeros. Distinct counts are exact: Spark expands them into
    (tick, value) partial aggregates, so no tick's values meet in one buffer
    before the final merge.
    """
    if grid is None:
        return spark.createDataFrame(
            [], "time_stamp long, n_records long, n_jobs long, n_tasks long, n_machines long"
        )
    ticks = explode_ticks(
        usage.select("start_time", "end_time", "job_id", "task_index", "machine_id"), grid
    ).select(
        "time_stamp",
        F.lit(1).alias("_rec"),
        "job_id",
        F.when(F.col("task_index").isNotNull(), F.struct("job_id", "task_index")).alias("_task"),
        "machine_id",
    )
    empty = time_grid(spark, grid).select(
        "time_stamp",
        F.lit(None).cast("int").alias("_rec"),
        F.lit(None).cast("long").alias("job_id"),
        F.lit(None).cast("struct<job_id:bigint,task_index:bigint>").alias("_task"),
        F.lit(None).cast("long").alias("machine_id"),
    )
    return (
        ticks.unionByName(empty)
        .groupBy("time_stamp")
        .agg(
            F.count("_rec").alias("n_records"),
            F.countDistinct("job_id").alias("n_jobs"),
            F.countDistinct("_task").alias("n_tasks"),
            F.countDistinct("machine_id").alias("n_machines"),
        )
    )


def append_series(first: DataFrame, *more: DataFrame) -> DataFrame:
    """All rows of separately computed series of the same columns, repeated ones included."""
    return reduce(DataFrame.unionByName, more, first)
