"""Job and machine lifecycle events: latest state, attributes, capacity history.

Event tables are small next to usage (one row per lifecycle change), but they
still grow with the trace, so every step is a keyed aggregate or a window
partitioned by job or machine; nothing orders a whole event table at once.
Exact repeated rows are dropped first: a repeated event is one event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracetick.schema import JOB_EVENT_NAMES, MACHINE_REMOVE, SUBMIT, TERMINAL_EVENTS


def event_name(code: Column) -> Column:
    """The name of a job event code (SUBMIT ... LOST), NULL for NULL or an unknown code."""
    out = None
    for i, name in enumerate(JOB_EVENT_NAMES):
        out = F.when(code == i, F.lit(name)) if out is None else out.when(code == i, F.lit(name))
    return out


def job_states(events: DataFrame) -> DataFrame:
    """Per job: latest event by time (ties to the larger code), owner, class, submits.

    ``user_name`` and ``scheduling_class`` come from the latest event that has
    one (ties to the smallest value); ``n_submits`` counts distinct SUBMIT
    events. Built from mergeable partials, so repeated events and arrival
    order do not matter.
    """
    return states_from_partials(state_partials(events))


def state_partials(events: DataFrame) -> DataFrame:
    """Per job, mergeable partial state: combining partials is the same as
    computing over the union of their events, in any order, with repeats.

    ``_s`` is the max (time, code); ``_u`` and ``_c`` are the min of
    (-time, value) over events with an owner or class; ``_subs`` is the set of
    distinct SUBMIT events.
    """
    u, c = F.col("user_name"), F.col("scheduling_class")
    submit = F.when(F.col("event_type") == SUBMIT, F.struct(*[F.col(x) for x in events.columns]))
    return events.groupBy("job_id").agg(
        F.max(F.struct("event_time", "event_type")).alias("_s"),
        F.min(F.when(u.isNotNull(), F.struct((-F.col("event_time")).alias("t"), u.alias("v")))).alias("_u"),
        F.min(F.when(c.isNotNull(), F.struct((-F.col("event_time")).alias("t"), c.alias("v")))).alias("_c"),
        F.collect_set(submit).alias("_subs"),
    )


def combine_partials(partials: DataFrame) -> DataFrame:
    """Merge several partial-state rows per job into one."""
    return partials.groupBy("job_id").agg(
        F.max("_s").alias("_s"),
        F.min("_u").alias("_u"),
        F.min("_c").alias("_c"),
        F.array_distinct(F.flatten(F.collect_list("_subs"))).alias("_subs"),
    )


def states_from_partials(partials: DataFrame) -> DataFrame:
    """The job state table from (merged) partial state."""
    return partials.select(
        "job_id",
        event_name(F.col("_s.event_type")).alias("state"),
        F.col("_s.event_time").alias("state_time"),
        F.col("_u.v").alias("user_name"),
        F.col("_c.v").alias("scheduling_class"),
        F.size("_subs").cast("long").alias("n_submits"),
    )


def first_attribute(events: DataFrame, col: str) -> DataFrame:
    """Per job: the value of ``col`` on its earliest event having one (ties: smallest)."""
    x = F.col(col)
    return events.groupBy("job_id").agg(
        F.min(F.when(x.isNotNull(), F.struct(F.col("event_time").alias("t"), x.alias("v"))))["v"].alias(col)
    )


def job_outcomes(events: DataFrame) -> DataFrame:
    """Per job: name of the latest terminal event (ties to the larger code), else RUNNING."""
    term = F.col("event_type").isin(TERMINAL_EVENTS)
    return events.groupBy("job_id").agg(
        F.max(F.when(term, F.struct("event_time", "event_type"))).alias("_t")
    ).select("job_id", F.coalesce(event_name(F.col("_t.event_type")), F.lit("RUNNING")).alias("outcome"))


def logical_recurrence(events: DataFrame) -> DataFrame:
    """Per logical job name: instances, first and last submit, failed and finished jobs.

    Per-job flags are computed first (one row per job and name), then rolled
    up by name, so a name with many instances is an ordinary aggregate.
    """
    from tracetick.schema import FAIL, FINISH

    ev = events.dropDuplicates()
    per_job = ev.groupBy("logical_job_name", "job_id").agg(
        F.min(F.when(F.col("event_type") == SUBMIT, F.col("event_time"))).alias("first_submit"),
        F.max(F.when(F.col("event_type") == SUBMIT, F.col("event_time"))).alias("last_submit"),
        F.max((F.col("event_type") == FAIL).cast("int")).alias("failed"),
        F.max((F.col("event_type") == FINISH).cast("int")).alias("finished"),
    )
    return per_job.groupBy("logical_job_name").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.min("first_submit").alias("first_submit"),
        F.max("last_submit").alias("last_submit"),
        F.sum("failed").cast("long").alias("n_failed"),
        F.sum("finished").cast("long").alias("n_finished"),
    )


def capacity_history(machine_events: DataFrame) -> DataFrame:
    """Versioned capacity per machine: one version per distinct event time.

    Events at one time apply in code order; ``present`` follows the last of
    them, and capacities carry the last non-NULL value seen so far. Windows
    are partitioned by machine, whose event list is short.
    """
    ev = machine_events.dropDuplicates()
    order = Window.partitionBy("machine_id").orderBy(
        "event_time", "event_type", F.col("cpus").asc_nulls_first(),
        F.col("memory").asc_nulls_first(), F.col("platform_id").asc_nulls_first()
    )
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = ev.select(
        "machine_id",
        "event_time",
        "event_type",
        F.last("cpus", ignorenulls=True).over(upto).alias("cpus"),
        F.last("memory", ignorenulls=True).over(upto).alias("memory"),
        F.last("platform_id", ignorenulls=True).over(upto).alias("platform_id"),
        F.row_number().over(order).alias("_seq"),
    )
    # The last event of each (machine, time) is the state after that time.
    per_time = filled.groupBy("machine_id", "event_time").agg(
        F.max(F.struct("_seq", "event_type", "cpus", "memory", "platform_id")).alias("_s")
    )
    w = Window.partitionBy("machine_id").orderBy("event_time")
    return per_time.select(
        "machine_id",
        F.col("event_time").alias("valid_from"),
        F.lead("event_time").over(w).alias("valid_to"),
        (F.col("_s.event_type") != MACHINE_REMOVE).alias("present"),
        F.col("_s.cpus").alias("cpus"),
        F.col("_s.memory").alias("memory"),
        F.col("_s.platform_id").alias("platform_id"),
    )


def capacity_events(machine_events: DataFrame) -> DataFrame:
    """Per machine and event time: the deciding event's CPUs, valid until the next time.

    The deciding event at a time is the one with the largest code; its CPUs
    are NULL when it is a REMOVE. Used for as-of lookups of capacity.
    """
    ev = machine_events.dropDuplicates()
    per_time = ev.groupBy("machine_id", "event_time").agg(
        F.max(F.struct("event_type", "cpus")).alias("_s")
    )
    w = Window.partitionBy("machine_id").orderBy("event_time")
    return per_time.select(
        "machine_id",
        F.col("event_time").alias("valid_from"),
        F.lead("event_time").over(w).alias("valid_to"),
        F.when(F.col("_s.event_type") != MACHINE_REMOVE, F.col("_s.cpus")).alias("cpus"),
    )
