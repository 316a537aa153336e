"""Streaming versions of the series, catalog, index, job state, load and ingest jobs.

Usage files (and event or line files) are read as they land in a folder.
Each job keeps its running aggregate in Spark's state store and checkpoints
its progress, so a restart neither loses nor repeats input. No watermark is
set: records may arrive in any order and with any delay, and a late record
revises the aggregate it belongs to. State is keyed by tick, hour, file or
job, so it grows with the grid or the catalog, not with the records.

Aggregates leave the stream in update mode: each micro-batch appends the keys
it changed to a Parquet table, and readers take the newest row of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracetick.functions.time import to_seconds, trace_day
from tracetick.operators.events import state_partials, states_from_partials
from tracetick.operators.grid import Grid, explode_ticks
from tracetick.operators.quality import bad_lines, good_lines, parse_usage_lines
from tracetick.schema import (
    HOUR_US,
    JOB_EVENTS_SCHEMA,
    SERIES_METRICS,
    USAGE_TABLE_SCHEMA,
    sum_name,
)
from tracetick.session import join
from tracetick.sources.sinks import path_exists

# Ticks of the streaming grid: origin + k * step, fixed before data arrives.
STREAM_ORIGIN_US = 900_000_000
STREAM_STEP_US = 600_000_000
# Clips of the open-ended streaming grid, far outside any trace: ticks are
# origin + k * step for any integer k, below the origin as well as above.
OPEN_END_US = 1 << 60
TICKS_BEFORE_ORIGIN = 10**9
# Every micro-batch has a fixed cost, so many small files are read in one.
BYTES_PER_BATCH = 128 << 20


def _read_files(spark: SparkSession, source: str, schema: StructType | str, files_per_batch: int | None) -> DataFrame:
    """Parquet files landing under ``source``, so many in a micro-batch or, if None, by their size."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def read_usage_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Usage files (Parquet, 21 columns) landing under ``source``, as a stream."""
    return _read_files(spark, source, USAGE_TABLE_SCHEMA, files_per_batch)


def _run(query_builder, checkpoint: str) -> None:
    """Start a query that processes everything available, wait, and stop."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def newest_rows(agg: DataFrame, keys: Sequence[str], table: str, checkpoint: str) -> DataFrame:
    """Run an aggregate over all files at hand; return the newest row of each key.

    Every micro-batch appends the rows of the keys it changed, with its number,
    to the Parquet table at ``table``. A batch that runs again after a failure
    appends the same rows once more, which changes nothing: of each key, one row
    of its newest batch counts. The table belongs to its checkpoint, as a new
    checkpoint counts batches from 0 again. NULL keys are equal.
    """
    spark, values = agg.sparkSession, [c for c in agg.columns if c not in keys]

    def append(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number).cast("long")).write.mode("append").parquet(table)

    _run(agg.writeStream.outputMode("update").foreachBatch(append), checkpoint)
    if not path_exists(spark, table):
        return spark.createDataFrame([], agg.schema)
    rows = spark.read.schema(agg.withColumn("batch", F.lit(0).cast("long")).schema).parquet(table)
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
    return newest.select(*keys, "newest.*")


def stream_usage_series(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    origin: int = STREAM_ORIGIN_US,
    step: int = STREAM_STEP_US,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Cluster series from streamed usage files on a fixed-origin grid.

    One row per tick with an active record; sums as in the batch series.
    """
    usage = read_usage_stream(spark, source, files_per_batch)
    grid = Grid(origin - TICKS_BEFORE_ORIGIN * step, OPEN_END_US, step)
    ticks = explode_ticks(usage.select("start_time", "end_time", *SERIES_METRICS), grid)
    agg = ticks.groupBy("time_stamp").agg(
        *[F.sum(F.col(m).cast("double")).alias(sum_name(m)) for m in SERIES_METRICS]
    )
    series = newest_rows(agg, ["time_stamp"], table, checkpoint)
    return series.select(*[sum_name(m) for m in SERIES_METRICS], "time_stamp")


def stream_job_catalog(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Job catalog from streamed usage files: state per (job, day) count."""
    usage = read_usage_stream(spark, source, files_per_batch)
    agg = usage.groupBy("job_id", trace_day("start_time").alias("trace_day")).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    pieces = newest_rows(agg, ["job_id", "trace_day"], table, checkpoint)
    return pieces.groupBy("job_id").agg(
        F.sum("n_records").cast("long").alias("n_records"),
        F.count("trace_day").alias("n_running_days"),
    )


def stream_part_index(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Per-file bounds from streamed usage files; a file landing in pieces is one row."""
    usage = read_usage_stream(spark, source, files_per_batch)
    agg = usage.groupBy("part").agg(
        F.min("start_time").alias("min_start"), F.max("end_time").alias("max_end")
    )
    idx = newest_rows(agg, ["part"], table, checkpoint)
    return idx.select("part", to_seconds("min_start").alias("start_s"), to_seconds("max_end").alias("end_s"))


def stream_hourly_load(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Time-weighted CPU and memory per trace hour from streamed usage files."""
    usage = read_usage_stream(spark, source, files_per_batch)
    s, e = F.col("start_time"), F.col("end_time")
    valid = usage.where(s < e)
    hours = valid.withColumn(
        "_h",
        F.explode(
            F.sequence(
                F.floor(s / F.lit(HOUR_US)).cast("long"),
                F.floor((e - F.lit(1)) / F.lit(HOUR_US)).cast("long"),
            )
        ),
    )
    h0 = F.col("_h") * F.lit(HOUR_US)
    overlap = (F.least(e, h0 + F.lit(HOUR_US)) - F.greatest(s, h0)).cast("double") / F.lit(1e6)

    def part(c: str):
        x = F.col(c)
        return F.when(x.isNotNull() & ~F.isnan(x), x.cast("double") * overlap / F.lit(3600.0))

    agg = hours.groupBy((F.col("_h") * F.lit(HOUR_US)).alias("hour_start")).agg(
        F.coalesce(F.sum(part("mean_cpu_usage")), F.lit(0.0)).alias("avg_cpu"),
        F.coalesce(F.sum(part("canonical_memory_usage")), F.lit(0.0)).alias("avg_memory"),
    )
    return newest_rows(agg, ["hour_start"], table, checkpoint)


def stream_job_state(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Latest lifecycle state per job from streamed event files.

    Repeated events are dropped by the aggregate itself, so the state holds
    one entry per job rather than every event seen: the latest event is a
    max over (time, code), which neither a repeat nor a late event with an
    earlier time can change, and SUBMIT events are kept as a set of distinct
    events per job (a handful), whose size is the submit count.
    """
    events = _read_files(spark, source, JOB_EVENTS_SCHEMA, files_per_batch)
    agg = states_from_partials(state_partials(events)).select(
        "job_id", "state", "state_time", "n_submits"
    )
    return newest_rows(agg, ["job_id"], table, checkpoint)


def stream_usage_ingest(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Parse streamed raw lines; append typed records and quarantined lines to tables.

    Both outputs use Spark's file sink, whose commit log makes appends
    exactly-once across restarts; each has its own checkpoint.
    """
    lines = _read_files(spark, source, "file string, line_no long, line string", files_per_batch)
    parsed = parse_usage_lines(lines)
    _run(
        good_lines(parsed).writeStream.format("parquet").option("path", join(out, "records")),
        join(checkpoint, "records"),
    )
    _run(
        bad_lines(parsed).writeStream.format("parquet").option("path", join(out, "quarantine")),
        join(checkpoint, "quarantine"),
    )
    return spark.read.parquet(join(out, "records"))
