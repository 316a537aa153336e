"""Part-index jobs: per-file bounds, their order, overlaps, gaps and audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracetick.operators.parts import (
    coverage_gaps,
    index_order,
    invalid_intervals,
    job_time_bounds,
    late_records,
    number_parts,
    part_index,
    part_overlaps,
)
from tracetick.session import fresh_dir, join
from tracetick.sources.sinks import next_version, write_csv, write_index_bounds
from tracetick.sources.usage import read_part_index, read_usage, read_usage_csv

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("part", T.StringType(), True),
        T.StructField("start_s", T.DoubleType(), True),
        T.StructField("end_s", T.DoubleType(), True),
        T.StructField("part_idx", T.LongType(), True),
    ]
)

# Trace window of the usage files' time slices, in microseconds.
TRACE_WINDOW_US = (900_000_000, 2_592_900_000_000)


def build_part_index(usage: DataFrame) -> DataFrame:
    """``part, start_s, end_s, part_idx`` for every file of ``usage``."""
    return number_parts(part_index(usage)).select("part", "start_s", "end_s", "part_idx")


def part_index_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build and write the part index, one row per file, ordered by start."""
    index = build_part_index(read_usage(spark, data_dir))
    out = out or fresh_dir(spark, "part_index")
    write_csv(index, out, order_by=["part_idx"])
    return spark.read.schema(INDEX_SCHEMA).csv(out)


def part_index_from_csv(spark: SparkSession, usage_dir: str) -> DataFrame:
    """The part index straight from a folder of headerless usage CSV files."""
    return build_part_index(read_usage_csv(spark, usage_dir))


def part_index_build_from_files(spark: SparkSession, usage_dir: str, out: str | None = None) -> DataFrame:
    """Build the index of a folder of usage files and write it ordered by start.

    Every file is read by position with the fixed 20-column schema, keeping
    its file name, in one scan; one row per file is written, ordered by
    ``part_idx``.
    """
    index = part_index_from_csv(spark, usage_dir)
    out = out or fresh_dir(spark, "part_index")
    write_csv(index, out, order_by=["part_idx"])
    return spark.read.schema(INDEX_SCHEMA).csv(out)


def part_index_reload(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Save the index as bare bounds, then reload it: positions, truncated µs bounds."""
    index = part_index(read_usage(spark, data_dir))
    out = out or fresh_dir(spark, "part_index_bounds")
    write_index_bounds(index, out)
    return read_part_index(spark, out)


def part_overlaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files whose time range overlaps or touches the next file's."""
    return part_overlaps(part_index(read_usage(spark, data_dir)))


def job_time_bounds_job(
    spark: SparkSession, data_dir: str, job_id: int = 6251930417, out: str | None = None
) -> DataFrame:
    """Per file, one job's bounds in seconds, written under the job's folder."""
    bounds = job_time_bounds(read_usage(spark, data_dir), job_id)
    out = out or fresh_dir(spark, "job_time_bounds")
    path = join(out, str(int(job_id)))
    write_csv(bounds.select("part", "start_s", "end_s").orderBy(*index_order()), path)
    schema = "part string, start_s double, end_s double"
    return spark.read.schema(schema).csv(path)


def part_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of the trace that no file's time range covers."""
    return coverage_gaps(part_index(read_usage(spark, data_dir)))


def late_record_audit(
    spark: SparkSession, data_dir: str, window_us: tuple[int, int] = TRACE_WINDOW_US
) -> DataFrame:
    """Per file, records that belong to an earlier time slice than the file's own."""
    return late_records(read_usage(spark, data_dir), *window_us).select(
        "part", "file_no", "n_records", "n_late", "first_late_start"
    )


def invalid_interval_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: missing, empty, inverted and over-long intervals."""
    return invalid_intervals(read_usage(spark, data_dir))


# ---------------------------------------------------------------------------
# Incremental index: files arrive in batches and are merged by file name.


def _bounds_of(usage: DataFrame) -> DataFrame:
    return part_index(usage).select("part", "start_s", "end_s")


def merge_part_index(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch's per-file bounds into a stored index by file name.

    A file present in the batch replaces its stored row (a re-sent file is
    re-measured whole); other rows are kept. ``part_idx`` is renumbered over
    the merged index, which has one row per file.
    """
    fresh = _bounds_of(batch)
    if stored is None:
        merged = fresh
    else:
        kept = stored.select("part", "start_s", "end_s").join(fresh.select("part"), "part", "left_anti")
        merged = kept.unionByName(fresh)
    return number_parts(merged).select("part", "start_s", "end_s", "part_idx")


def upsert_part_index(spark: SparkSession, table: str, batch: DataFrame) -> str:
    """Merge one batch into the versioned index table under ``table``.

    Every merge writes a new version folder (``v=<n>``, past any existing
    one) and leaves the older ones untouched, so a failed merge never damages
    the stored index and a reader always finds a whole version.
    """
    newest, free = next_version(spark, table)
    stored = spark.read.parquet(join(table, f"v={newest}")) if newest is not None else None
    merged = merge_part_index(stored, batch)
    nxt = join(table, f"v={free}")
    merged.write.parquet(nxt)
    return nxt


def part_index_upsert(
    spark: SparkSession,
    data_dir: str,
    batches: Sequence[Column] | None = None,
    table: str | None = None,
) -> DataFrame:
    """Keep the index current as files arrive: merge batches of whole files.

    Each of ``batches`` is a condition on ``part`` that chooses the files of a
    batch; files may repeat across batches. By default the files are sent in
    three batches: about half of them, then the rest, then the first half again.
    """
    usage = read_usage(spark, data_dir)
    if batches is None:
        first = F.crc32("part") % 2 == 0
        batches = [first, ~first, first]
    table = table or fresh_dir(spark, "part_index_table")
    last = None
    for chosen in batches:
        batch = usage.where(chosen)
        last = upsert_part_index(spark, table, batch)
    return spark.read.parquet(last)


# DuckDB statements of the part-index jobs (default parameters).
PART_BOUNDS_SQL = """
SELECT part, min(start_time) / 1000000 AS start_s, max(end_time) / 1000000 AS end_s
FROM task_usage GROUP BY part
"""

PART_INDEX_BUILD_SQL = (
    "SELECT part, start_s, end_s,"
    " CAST(row_number() OVER (ORDER BY start_s ASC NULLS LAST, part) - 1 AS BIGINT) AS part_idx"
    " FROM (" + PART_BOUNDS_SQL + ")"
)

PART_INDEX_RELOAD_SQL = (
    "SELECT part_idx, start_s, end_s, CAST(trunc(start_s) AS BIGINT) * 1000000 AS start_time,"
    " CAST(trunc(end_s) AS BIGINT) * 1000000 AS end_time FROM (" + PART_INDEX_BUILD_SQL + ")"
)

PART_OVERLAPS_SQL = (
    "SELECT part, start_s, end_s, next_start_s, next_start_s <= end_s AS overlaps_next FROM ("
    "SELECT *, lead(start_s) OVER (ORDER BY start_s ASC NULLS LAST, part) AS next_start_s"
    " FROM (" + PART_BOUNDS_SQL + "))"
)

JOB_TIME_BOUNDS_SQL = """
SELECT part,
       min(CASE WHEN job_id = 6251930417 THEN start_time END) / 1000000 AS start_s,
       max(CASE WHEN job_id = 6251930417 THEN end_time END) / 1000000 AS end_s
FROM task_usage GROUP BY part
"""

LATE_RECORD_AUDIT_SQL = """
WITH f AS (
  SELECT *, CAST(regexp_extract(part, 'part-(\\d+)-of-(\\d+)', 1) AS BIGINT) AS n,
            CAST(regexp_extract(part, 'part-(\\d+)-of-(\\d+)', 2) AS BIGINT) AS m
  FROM task_usage
), s AS (
  SELECT *, 900000000 + (n * (2592900000000 - 900000000)) // m AS slice_start FROM f
)
SELECT part, CAST(any_value(n) AS INTEGER) AS file_no, count(*) AS n_records,
       count(*) FILTER (WHERE start_time < slice_start) AS n_late,
       min(start_time) FILTER (WHERE start_time < slice_start) AS first_late_start
FROM s GROUP BY part
"""

INVALID_INTERVAL_REPORT_SQL = """
SELECT part, count(*) AS n_records,
       count(*) FILTER (WHERE start_time IS NULL OR end_time IS NULL) AS n_null_bound,
       count(*) FILTER (WHERE start_time = end_time) AS n_zero,
       count(*) FILTER (WHERE end_time < start_time) AS n_inverted,
       count(*) FILTER (WHERE end_time - start_time > 300000000) AS n_long
FROM task_usage GROUP BY part
"""

PART_COVERAGE_GAPS_SQL = """
WITH p AS (
  SELECT * FROM (""" + PART_BOUNDS_SQL + """)
  WHERE start_s IS NOT NULL AND end_s IS NOT NULL AND end_s > start_s
), r AS (
  SELECT start_s, max(end_s) OVER (ORDER BY start_s, end_s, part
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM p
)
SELECT reach AS gap_start_s, start_s AS gap_end_s FROM r WHERE reach < start_s
"""


def usage_csv_to_table(spark: SparkSession, csv_dir: str, out: str | None = None) -> DataFrame:
    """Read a folder of headerless usage files by position and store them as a typed table.

    Each row keeps the name of its file in ``part``. One scan over all files;
    the table is written once and read back.
    """
    usage = read_usage_csv(spark, csv_dir)
    out = out or fresh_dir(spark, "usage_table")
    usage.write.parquet(out)
    return spark.read.parquet(out)

USAGE_TABLE_SQL = "SELECT * FROM task_usage"
