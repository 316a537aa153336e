"""Machines over time: capacity as it stood at a moment, and who else was running.

A machine has few events, so its whole history fits into one row, and a record
finds the capacity of its time by an equi join on the machine. Sums over time
are running sums of changes: nothing is expanded to machines times ticks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracetick.operators.grid import Grid, time_grid
from tracetick.schema import MACHINE_REMOVE


def machine_versions(machine_events: DataFrame) -> DataFrame:
    """``machine_id, since, present, cpus, memory``: one row for each machine and event time.

    The event with the largest code at a time says whether the machine is
    present from then on. Each capacity is the latest one known: of several at
    one time, that of the largest code, then the largest value. Repeated events
    change nothing.
    """

    def known(col: str) -> Column:
        return F.max(F.when(F.col(col).isNotNull(), F.struct("event_type", col)))[col].alias(col)

    upto = Window.partitionBy("machine_id").orderBy("since")
    per_time = machine_events.groupBy("machine_id", F.col("event_time").alias("since")).agg(
        F.max("event_type").alias("event_type"), known("cpus"), known("memory")
    )
    return per_time.select(
        "machine_id", "since", (F.col("event_type") != MACHINE_REMOVE).alias("present"),
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in ("cpus", "memory")],
    )


def with_values_at(table: DataFrame, versions: DataFrame, time: str, columns: Sequence[str]) -> DataFrame:
    """The table with the ``columns`` of its machine's newest version at ``time``; NULL before the first one."""
    history = versions.groupBy("machine_id").agg(F.collect_list(F.struct("since", *columns)).alias("_history"))
    newest = F.array_max(F.filter("_history", lambda v: v["since"] <= F.col(time)))
    return table.join(history, "machine_id", "left").select(table["*"], *[newest[c].alias(c) for c in columns])


#: Ticks whose running sums one task computes.
TICKS_PER_BLOCK = 4096


def capacity_series(spark: SparkSession, versions: DataFrame, grid: Grid) -> DataFrame:
    """``time_stamp, n_machines, cpu_capacity, memory_capacity`` of all present machines at every tick."""
    there = F.col("present").cast("double")
    held = {"n_machines": there}
    for name, col in (("cpu_capacity", "cpus"), ("memory_capacity", "memory")):
        held[name] = there * F.coalesce(F.col(col).cast("double"), F.lit(0.0))
    in_order = Window.partitionBy("machine_id").orderBy("since")
    # A change counts from the first tick at or after it.
    late = F.greatest(F.col("since"), F.lit(grid.lo)) - grid.lo
    tick = F.lit(grid.lo) + F.ceil(late / F.lit(grid.step)) * grid.step
    changes = versions.select(tick.cast("long").alias("time_stamp"), *[
        (value - F.coalesce(F.lag(value).over(in_order), F.lit(0.0))).alias(name) for name, value in held.items()
    ]).where(F.col("time_stamp") < grid.hi)
    nothing = time_grid(spark, grid).select("time_stamp", *[F.lit(0.0).alias(name) for name in held])
    block = F.floor((F.col("time_stamp") - grid.lo) / (grid.step * TICKS_PER_BLOCK))
    per_tick = (
        changes.union(nothing).groupBy("time_stamp").agg(*[F.sum(name).alias(name) for name in held]).withColumn("_block", block)
    )
    # One row for each block of ticks, however many machines there are.
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_tick.groupBy("_block").agg(*[F.sum(name).alias(f"_{name}") for name in held]).select(
        "_block", *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0.0)).alias(f"_{name}") for name in held]
    )
    so_far = Window.partitionBy("_block").orderBy("time_stamp")
    sums = per_tick.join(starts, "_block").select(
        "time_stamp", *[(F.sum(name).over(so_far) + F.col(f"_{name}")).alias(name) for name in held]
    )
    return sums.withColumn("n_machines", F.col("n_machines").cast("long"))


#: Stretch of time whose starts and ends one task counts for a machine, in microseconds: six hours.
STRETCH = 6 * 3600 * 1_000_000


def shared_intervals(intervals: DataFrame) -> DataFrame:
    """Distinct ``machine_id, job_id, start_time, end_time`` with ``shared``: whether another job's interval overlaps.

    As many intervals overlap one as start before its end, less those that end
    by its start. Both are running counts over the machine's starts and ends;
    counted once for all jobs and once for the interval's own, they differ if
    another job is there. A busy machine's timeline is counted in stretches,
    each continuing from the totals of those before it. Intervals must not be
    empty or NULL.
    """
    key = ["machine_id", "job_id", "start_time", "end_time"]
    points = intervals.select(*key, F.posexplode(F.array("start_time", "end_time")).alias("is_end", "time")).select(
        *key, "is_end", "time", F.floor(F.col("time") / STRETCH).alias("stretch")
    )

    def with_counts(table: DataFrame, of: list[str], name: str) -> DataFrame:
        """Add how many of a group's intervals started before an end, or ended by a start."""
        started, ended = F.sum(1 - F.col("is_end")), F.sum("is_end")
        before = Window.partitionBy(of).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
        totals = points.groupBy(*of, "stretch").agg(started.alias("_started"), ended.alias("_ended")).select(
            *of, "stretch", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_started", "_ended")]
        )
        within = Window.partitionBy("machine_id", "stretch", *of[1:]).orderBy("time")
        earlier = F.coalesce(started.over(within.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("_started")
        by_now = ended.over(within.rangeBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("_ended")
        counted = table.join(totals, [*of, "stretch"]).withColumn(name, F.when(F.col("is_end") == 1, earlier).otherwise(-by_now))
        return counted.drop("_started", "_ended")

    counted = with_counts(with_counts(points, ["machine_id"], "_all"), ["machine_id", "job_id"], "_own")
    return counted.groupBy(key).agg((F.sum(F.col("_all") - F.col("_own")) > 0).alias("shared"))
