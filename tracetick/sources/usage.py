"""Readers for usage records, saved part indexes and the event tables.

Usage files are headerless CSV read by position into the fixed 20-column
schema; nothing is inferred. Every row keeps the name of the file it came
from in ``part``, taken from the scan's file metadata, so per-file results
come from one scan of a whole folder rather than one job per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracetick.operators.quality import parse_usage_lines
from tracetick.schema import (
    JOB_EVENTS_SCHEMA,
    MACHINE_EVENTS_SCHEMA,
    PART_COLUMN,
    RECORD_COLUMNS,
    USAGE_SCHEMA,
    USAGE_TABLE_SCHEMA,
)
from tracetick.session import join


def read_usage_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    parts: Sequence[str] | None = None,
) -> DataFrame:
    """Read headerless usage CSV by position, adding the file name as ``part``.

    ``path`` is a file, a folder of files, or a list of either. ``parts``
    chooses file names inside a folder, so a caller that knows which files
    cover a time range opens only those. Empty fields become NULL; the
    permissive reader turns malformed fields into NULL as well.
    """
    if parts is not None:
        if not isinstance(path, str):
            raise ValueError("parts needs a single folder path")
        paths: list[str] = [join(path, p) for p in parts]
        if not paths:
            return spark.createDataFrame([], USAGE_TABLE_SCHEMA)
    else:
        paths = [path] if isinstance(path, str) else list(path)
    df = (
        spark.read.schema(USAGE_SCHEMA)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    return df.select(*RECORD_COLUMNS, F.col("_metadata.file_name").alias(PART_COLUMN))


def read_usage_files(spark: SparkSession, path: str) -> DataFrame:
    """Usage records of a folder of raw files that may hold bad lines, with ``part``.

    Only lines that fit the usage layout as a whole are kept, unlike in
    ``read_usage_csv``, where a malformed field becomes NULL.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    parsed = parse_usage_lines(lines.select(F.col("_metadata.file_name").alias(PART_COLUMN), F.col("value").alias("line")))
    return parsed.where(F.col("reason").isNull()).select(*RECORD_COLUMNS, PART_COLUMN)


def read_usage(spark: SparkSession, data_dir: str, table: str = "task_usage") -> DataFrame:
    """Read a stored usage table (Parquet) with its 21 typed columns."""
    df = spark.read.parquet(join(data_dir, f"{table}.parquet"))
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in USAGE_TABLE_SCHEMA.fields]
    )


def read_job_events(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spark.read.parquet(join(data_dir, "job_events.parquet"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in JOB_EVENTS_SCHEMA.fields])


def read_machine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spark.read.parquet(join(data_dir, "machine_events.parquet"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in MACHINE_EVENTS_SCHEMA.fields])


def read_usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of uploaded usage files: ``file``, ``line_no``, ``line``."""
    df = spark.read.parquet(join(data_dir, "usage_lines.parquet"))
    return df.select(
        F.col("file").cast("string"), F.col("line_no").cast("long"), F.col("line").cast("string")
    )


def read_part_index(spark: SparkSession, path: str) -> DataFrame:
    """Reload a saved part index of bare bounds (two doubles per line, seconds).

    Each line keeps its position from 0 as ``part_idx`` (the file order of a
    single-file index), and gains ``start_time``/``end_time`` in microseconds,
    truncated to whole seconds toward zero. NULL stays NULL.
    """
    raw = spark.read.text(path)
    # The text source keeps line order within a file; a single-file index is
    # numbered by that order. zipWithIndex is avoided: the positions come from
    # a window over the (one-row-per-file) index, which is tiny by design.
    numbered = raw.select(
        F.col("value"), F.monotonically_increasing_id().alias("_pos")
    )
    fields = F.split(F.col("value"), ",")
    parsed = numbered.select(
        "_pos",
        F.expr("try_cast(nullif(trim(split(value, ',')[0]), '') AS DOUBLE)").alias("start_s"),
        F.when(F.size(fields) > 1, F.expr("try_cast(nullif(trim(split(value, ',')[1]), '') AS DOUBLE)")).alias("end_s"),
    )
    from pyspark.sql import Window

    w = Window.orderBy("_pos")
    return parsed.select(
        (F.row_number().over(w) - 1).cast("long").alias("part_idx"),
        "start_s",
        "end_s",
        (F.col("start_s").cast("long") * F.lit(1_000_000)).alias("start_time"),
        (F.col("end_s").cast("long") * F.lit(1_000_000)).alias("end_time"),
    )


__all__ = [
    "read_job_events",
    "read_machine_events",
    "read_part_index",
    "read_usage",
    "read_usage_csv",
    "read_usage_files",
    "read_usage_lines",
]
