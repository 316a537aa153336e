"""Runs over ordered data: task runs, stretches of flagged ticks, smoothing.

Task runs are windows partitioned by task, so each task's records are
ordered in their own group. Tick series have one row per grid tick; their
size is the grid's (trace span over step), not the data's, however many
records were summed into them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def task_runs(usage: DataFrame) -> DataFrame:
    """Merge each task's valid records into continuous runs (touching counts).

    Taken by start, a record opens a new run when it starts after the largest
    end seen so far in the task; a running maximum of the ends before it and a
    running count of openings number the runs. Identical intervals of a task
    are first combined into one row with a count (map-side), so a pile of
    repeated records costs one row in the window, not one row per copy.
    """
    valid = (
        usage.where(F.col("task_index").isNotNull() & (F.col("start_time") < F.col("end_time")))
        .groupBy("job_id", "task_index", "start_time", "end_time")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    w = Window.partitionBy("job_id", "task_index").orderBy("start_time", "end_time")
    reach = F.max("end_time").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = valid.withColumn(
        "_new", F.when(reach.isNull() | (F.col("start_time") > reach), 1).otherwise(0)
    )
    numbered = opens.withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("job_id", "task_index", "_run").agg(
        F.min("start_time").alias("run_start"),
        F.max("end_time").alias("run_end"),
        F.sum("_copies").cast("long").alias("n_records"),
    ).drop("_run")


# Ticks per block when pairing run starts with run ends.
RUN_BLOCK = 4096


def flagged_runs(series: DataFrame, flag: Column, step: int) -> DataFrame:
    """Maximal runs of consecutive ticks where ``flag`` holds.

    A run starts at a flagged tick whose predecessor is not flagged and ends
    at one whose successor is not; both come from anti joins on the
    neighbouring tick. Each start is paired with the first end at or after
    it: inside its block of ticks by a window partitioned by block, or else
    the first end of a later block, from a table with one row per block.
    Nothing orders the whole series in one task.
    """
    st = int(step)
    hits = series.where(flag).select("time_stamp")
    starts = hits.join(
        hits.select((F.col("time_stamp") + F.lit(st)).alias("time_stamp")), "time_stamp", "left_anti"
    )
    ends = hits.join(
        hits.select((F.col("time_stamp") - F.lit(st)).alias("time_stamp")), "time_stamp", "left_anti"
    )
    blk = F.floor(F.col("time_stamp") / F.lit(st * RUN_BLOCK)).cast("long")
    marks = starts.select("time_stamp", F.lit(True).alias("_start")).unionByName(
        ends.select("time_stamp", F.lit(False).alias("_start"))
    ).withColumn("_blk", blk)
    ahead = Window.partitionBy("_blk").orderBy("time_stamp").rangeBetween(0, Window.unboundedFollowing)
    paired = marks.withColumn("_end_here", F.min(F.when(~F.col("_start"), F.col("time_stamp"))).over(ahead))
    # Blocks that hold only starts are listed too, so that their runs find a later end.
    first_end = marks.groupBy("_blk").agg(F.min(F.when(~F.col("_start"), F.col("time_stamp"))).alias("_first_end"))
    later = first_end.withColumn(
        "_end_later",
        F.min("_first_end").over(Window.orderBy("_blk").rowsBetween(1, Window.unboundedFollowing)),
    ).select("_blk", "_end_later")
    runs = (
        paired.where("_start")
        .join(later, "_blk", "left")
        .select(
            F.col("time_stamp").alias("run_start"),
            F.coalesce("_end_here", "_end_later").alias("run_end"),
        )
    )
    return runs.withColumn(
        "n_ticks", ((F.col("run_end") - F.col("run_start")) / F.lit(st)).cast("long") + F.lit(1)
    )


# Ticks per block of the blocked smoothing scan.
SCAN_BLOCK = 256


def ewma(series: DataFrame, value_col: str, alpha: float, lo: int, step: int, out_col: str) -> DataFrame:
    """Exponential smoothing that carries the last value across NULL ticks.

    ``y = x`` at the first non-NULL value, then ``y = alpha * x + (1 - alpha) *
    y`` where ``x`` is present and ``y`` unchanged where it is NULL. The
    recurrence is an affine map per tick, so it runs as a blocked scan: each
    block of ticks folds its values into one map (in parallel), the maps of
    earlier blocks give each block's incoming state, and each block then
    replays its own ticks from that state.
    """
    a = float(alpha)
    idx = ((F.col("time_stamp") - F.lit(int(lo))) / F.lit(int(step))).cast("long")
    rows = series.select("time_stamp", F.col(value_col).cast("double").alias("_x")).withColumn(
        "_blk", F.floor(idx / F.lit(SCAN_BLOCK)).cast("long")
    )
    # Per block, from its values in tick order: ``has`` (any value), the map
    # ``y -> m * y + b`` the block applies to an incoming state, and ``r``, the
    # state it ends in when nothing comes in (its first value starts it).
    per_block = rows.groupBy("_blk").agg(
        F.array_sort(F.collect_list(F.struct("time_stamp", "_x"))).alias("_vals")
    )
    fold = F.aggregate(
        F.col("_vals"),
        F.struct(
            F.lit(False).alias("has"), F.lit(1.0).alias("m"), F.lit(0.0).alias("b"), F.lit(0.0).alias("r")
        ),
        lambda acc, e: F.when(e["_x"].isNull(), acc).otherwise(
            F.struct(
                F.lit(True).alias("has"),
                (acc["m"] * F.lit(1 - a)).alias("m"),
                (F.lit(a) * e["_x"] + F.lit(1 - a) * acc["b"]).alias("b"),
                F.when(acc["has"], F.lit(a) * e["_x"] + F.lit(1 - a) * acc["r"]).otherwise(e["_x"]).alias("r"),
            )
        ),
    )
    summaries = per_block.select("_blk", "_vals", fold.alias("_f"))
    # Maps compose, so each group of blocks is one map again. A group's incoming
    # state folds the maps of all earlier groups, a block's those of the earlier
    # blocks in its group.
    def composed(done: Column, p: Column) -> Column:
        f = p["_f"]
        return F.when(~f["has"], done).otherwise(
            F.struct(
                F.lit(True).alias("has"),
                (done["m"] * f["m"]).alias("m"),
                (f["m"] * done["b"] + f["b"]).alias("b"),
                F.when(done["has"], f["m"] * done["r"] + f["b"]).otherwise(f["r"]).alias("r"),
            )
        )

    def applied(state: Column, p: Column) -> Column:
        f = p["_f"]
        return F.when(~f["has"], state).otherwise(
            F.struct(
                F.lit(True).alias("has"),
                F.when(state["has"], f["m"] * state["y"] + f["b"]).otherwise(f["r"]).alias("y"),
            )
        )

    nothing = F.struct(F.lit(False).alias("has"), F.lit(1.0).alias("m"), F.lit(0.0).alias("b"), F.lit(0.0).alias("r"))
    unset = F.struct(F.lit(False).alias("has"), F.lit(0.0).alias("y"))
    summaries = summaries.withColumn("_group", F.floor(F.col("_blk") / F.lit(SCAN_BLOCK)).cast("long"))
    maps = F.collect_list(F.struct("_blk", "_f"))
    earlier_groups = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = (
        summaries.groupBy("_group").agg(F.array_sort(maps).alias("_maps"))
        .select("_group", F.aggregate("_maps", nothing, composed).alias("_f"))
        .withColumn("_maps", F.collect_list(F.struct("_group", "_f")).over(earlier_groups))
        .select("_group", F.aggregate(F.array_sort("_maps"), unset, applied).alias("_before"))
    )
    earlier_blocks = Window.partitionBy("_group").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    with_in = (
        summaries.withColumn("_maps", maps.over(earlier_blocks)).join(groups, "_group")
        .select("_blk", "_vals", F.aggregate(F.array_sort("_maps"), F.col("_before"), applied).alias("_in"))
    )
    # Replay each block's ticks from its incoming state.
    replay = F.aggregate(
        F.col("_vals"),
        F.struct(
            F.col("_in")["has"].alias("has"),
            F.col("_in")["y"].alias("y"),
            F.array().cast("array<struct<time_stamp:bigint,x:double,y:double>>").alias("out"),
        ),
        lambda s, e: F.struct(
            (s["has"] | e["_x"].isNotNull()).alias("has"),
            F.when(e["_x"].isNull(), s["y"])
            .when(s["has"], F.lit(a) * e["_x"] + F.lit(1 - a) * s["y"])
            .otherwise(e["_x"])
            .alias("y"),
            F.concat(
                s["out"],
                F.array(
                    F.struct(
                        e["time_stamp"].alias("time_stamp"),
                        e["_x"].alias("x"),
                        F.when(s["has"] | e["_x"].isNotNull(),
                               F.when(e["_x"].isNull(), s["y"])
                               .when(s["has"], F.lit(a) * e["_x"] + F.lit(1 - a) * s["y"])
                               .otherwise(e["_x"])).alias("y"),
                    )
                ),
            ).alias("out"),
        ),
    )
    return with_in.select(F.explode(replay["out"]).alias("r")).select(
        F.col("r.time_stamp").alias("time_stamp"),
        F.col("r.x").alias(value_col),
        F.col("r.y").alias(out_col),
    )
