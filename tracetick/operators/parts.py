"""Per-file time bounds (the part index) and what can be derived from it.

A *part* is one usage file; its bounds are the earliest start and the latest
end of its records, in seconds. The index is built from one scan of all files
and one ``groupBy("part")``: each task sends only partial min/max values per
file through the shuffle.

The index has one row per file. Windows that order the whole index (part
numbers, the next part's start) therefore run over a table whose size is the
number of files, never the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracetick.functions.time import to_seconds
from tracetick.operators.grid import Grid, explode_ticks, time_grid
from tracetick.schema import MEASUREMENT_WINDOW_US

def index_order() -> list:
    """Index order: by start, NULLs last, ties by file name."""
    return [F.col("start_s").asc_nulls_last(), F.col("part").asc()]


def part_bounds(usage: DataFrame) -> DataFrame:
    """Per part: earliest start and latest end in microseconds (non-NULL values)."""
    return usage.groupBy("part").agg(
        F.min("start_time").alias("min_start"), F.max("end_time").alias("max_end")
    )


def part_index(usage: DataFrame) -> DataFrame:
    """``part, start_s, end_s``: each file's bounds in seconds by true division.

    Every record counts, including zero-length, inverted and repeated ones; a
    bound is NULL when the file has no non-NULL value for it.
    """
    return part_bounds(usage).select(
        "part", to_seconds("min_start").alias("start_s"), to_seconds("max_end").alias("end_s")
    )


def number_parts(index: DataFrame) -> DataFrame:
    """Add ``part_idx``: position from 0 by ``start_s`` (NULLs last), ties by name."""
    return index.withColumn(
        "part_idx", (F.row_number().over(Window.orderBy(*index_order())) - 1).cast("long")
    )


def part_overlaps(index: DataFrame) -> DataFrame:
    """Flag parts whose successor (in index order) starts at or before their end.

    Touching counts as overlapping. The last part has no successor, so its
    ``next_start_s`` and ``overlaps_next`` are NULL.
    """
    nxt = F.lead("start_s").over(Window.orderBy(*index_order()))
    return index.withColumn("next_start_s", nxt).withColumn(
        "overlaps_next", F.col("next_start_s") <= F.col("end_s")
    ).select("part", "start_s", "end_s", "next_start_s", "overlaps_next")


def job_time_bounds(usage: DataFrame, job_id: int) -> DataFrame:
    """Per part, the bounds of one job's records; NULL bounds where the job is absent.

    The job condition goes inside the aggregate rather than into a filter, so
    parts without the job still give a row.
    """
    is_job = F.col("job_id") == F.lit(int(job_id))
    return usage.groupBy("part").agg(
        to_seconds(F.min(F.when(is_job, F.col("start_time")))).alias("start_s"),
        to_seconds(F.max(F.when(is_job, F.col("end_time")))).alias("end_s"),
    )


def parts_at_ticks(spark: SparkSession, usage_or_bounds: DataFrame, grid: Grid) -> DataFrame:
    """``time_stamp, part``: which parts cover each tick; NULL part where none does.

    A part covers tick ``t`` when ``min_start <= t < max_end``, which is
    ``start_s <= t / 1e6 < end_s`` on whole-microsecond times. Each part
    generates the ticks it covers (no range join); ticks no part covers are
    added back by an anti join against the grid, both sides grid-sized.
    """
    bounds = usage_or_bounds
    if "min_start" not in bounds.columns:
        bounds = part_bounds(bounds)
    covered = explode_ticks(
        bounds.select("part", "min_start", "max_end"), grid, "min_start", "max_end"
    ).select("time_stamp", "part")
    uncovered = (
        time_grid(spark, grid)
        .join(covered.select("time_stamp").distinct(), "time_stamp", "left_anti")
        .select("time_stamp", F.lit(None).cast("string").alias("part"))
    )
    return covered.unionByName(uncovered)


def parts_meeting(index: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Parts whose ``[min start, max end]`` range meets ``[start_us, end_us)``."""
    return index.where(
        (F.col("min_start") < F.lit(int(end_us))) & (F.col("max_end") >= F.lit(int(start_us)))
    )


def coverage_gaps(index: DataFrame) -> DataFrame:
    """Maximal intervals inside the trace that no part's ``[start_s, end_s)`` covers.

    Parts with a NULL bound or an empty range are ignored. A gap starts where
    the running maximum of the earlier parts' ends falls short of the next
    start. The window runs over the index, one row per file.
    """
    parts = index.where(
        F.col("start_s").isNotNull() & F.col("end_s").isNotNull() & (F.col("end_s") > F.col("start_s"))
    )
    w = Window.orderBy("start_s", "end_s", "part")
    reach = F.max("end_s").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return (
        parts.withColumn("reach", reach)
        .where(F.col("reach").isNotNull() & (F.col("reach") < F.col("start_s")))
        .select(F.col("reach").alias("gap_start_s"), F.col("start_s").alias("gap_end_s"))
    )


def late_records(usage: DataFrame, lo: int, hi: int) -> DataFrame:
    """Per part, records that start before the part's own slice of the trace window.

    File ``N`` of ``M`` (``part-NNNNN-of-MMMMM.csv``) holds the records
    starting in the N-th of M equal slices of ``[lo, hi)``; its slice starts at
    ``lo + floor(N * (hi - lo) / M)``. A record starting earlier is late.
    """
    n = F.regexp_extract("part", r"part-(\d+)-of-(\d+)", 1).cast("long")
    m = F.regexp_extract("part", r"part-(\d+)-of-(\d+)", 2).cast("long")
    # Exact long division (N * (hi - lo) stays far below 2^63 for any
    # realistic file count); a double quotient could round up to the next
    # microsecond.
    slice_start = F.lit(int(lo)) + F.expr(f"(_n * {int(hi - lo)}) div _m")
    is_late = F.col("start_time").isNotNull() & (F.col("start_time") < F.col("_slice"))
    return (
        usage.select("part", "start_time", n.alias("_n"), m.alias("_m"))
        .withColumn("_slice", slice_start)
        .groupBy("part")
        .agg(
            F.first(F.col("_n").cast("int")).alias("file_no"),
            F.count(F.lit(1)).alias("n_records"),
            F.count(F.when(is_late, 1)).alias("n_late"),
            F.min(F.when(is_late, F.col("start_time"))).alias("first_late_start"),
        )
    )


def invalid_intervals(usage: DataFrame, window_us: int = MEASUREMENT_WINDOW_US) -> DataFrame:
    """Per part: records with a missing, empty, inverted or over-long interval."""
    s, e = F.col("start_time"), F.col("end_time")
    both = s.isNotNull() & e.isNotNull()
    return usage.groupBy("part").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(~both, 1)).alias("n_null_bound"),
        F.count(F.when(both & (s == e), 1)).alias("n_zero"),
        F.count(F.when(both & (e < s), 1)).alias("n_inverted"),
        F.count(F.when(both & ((e - s) > F.lit(int(window_us))), 1)).alias("n_long"),
    )
