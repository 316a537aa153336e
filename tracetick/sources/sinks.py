"""Writers for results: headerless CSV, per-job folders, day partitions.

Writers never overwrite a path they were not asked to create: each call
writes one new folder and fails if it already exists, unless ``mode`` says
otherwise. ``publish`` adds an all-or-nothing rename for jobs that must show
a finished output exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracetick.functions.time import trace_day


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write a result as headerless CSV; NULL is an empty field.

    With ``order_by`` the rows are range-partitioned and sorted, so the
    output files read in order (part-00000 first).
    """
    out = df.orderBy(*order_by) if order_by else df
    (
        out.write.mode(mode)
        .option("header", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def write_index_bounds(index: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save a part index as bare bounds: two doubles per line, no header or names.

    The index is one row per file, so it is written as a single ordered file
    whose line order is the index order.
    """
    ordered = index.repartition(1).sortWithinPartitions(F.col("start_s").asc_nulls_last(), F.col("part").asc())
    write_csv(ordered.select("start_s", "end_s"), path, mode=mode)


def write_by_job(
    df: DataFrame,
    path: str,
    sort_col: str = "st",
    mode: str = "errorifexists",
    fmt: str = "csv",
) -> None:
    """Write one folder per job with one output folder per source part.

    Every output folder (``job_id=.../part=...``) holds one file ordered by
    ``sort_col`` (NULL first). One job's rows of one source part are never more
    than that part, so a task can sort them; parts are written in parallel.
    """
    order = [F.col("job_id"), F.col("part"), F.col(sort_col).asc_nulls_first()]
    out = (
        df.repartition("job_id", "part")
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .partitionBy("job_id", "part")
    )
    if fmt == "csv":
        out.option("header", "false").option("nullValue", "").csv(path)
    else:
        out.parquet(path)


def write_partitioned_by_day(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Rewrite usage records partitioned by trace day of their start.

    Rows with a NULL start land in Spark's default NULL partition
    (``trace_day=__HIVE_DEFAULT_PARTITION__``). Rows are shuffled by day so
    each day folder gets few, large files; the rebalance hint lets adaptive
    execution split a hot day over several tasks instead of one.
    """
    with_day = df.withColumn("trace_day", trace_day("start_time"))
    (
        with_day.hint("rebalance", "trace_day")
        .write.mode(mode)
        .partitionBy("trace_day")
        .parquet(path)
    )
    return with_day


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty if it is missing."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def write_text_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small manifest file atomically; an existing file is left as it is.

    The text goes to a uniquely named file that is renamed into place, so a
    reader sees the whole file or none. Returns False when ``path`` exists.
    """
    fs, hpath, jvm = _fs(spark, path)
    if fs.exists(hpath):
        return False
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(tmp, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    return bool(fs.rename(tmp, hpath))


def next_version(spark: SparkSession, base: str, prefix: str = "v=") -> tuple[int | None, int]:
    """(newest committed version, next free version number) under ``base``.

    Versions are folders ``<prefix><n>``; a folder without ``_SUCCESS`` is an
    attempt that did not finish. The next number is past every existing
    folder, finished or not, so nothing is ever written over.
    """
    names = [n for n in list_names(spark, base) if n.startswith(prefix)]
    nums = sorted(int(n[len(prefix):]) for n in names)
    committed = [k for k in nums if path_exists(spark, f"{base.rstrip('/')}/{prefix}{k}/_SUCCESS")]
    return (committed[-1] if committed else None), ((nums[-1] + 1) if nums else 0)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def publish(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write ``df`` to ``path`` all-or-nothing; do nothing if it is already there.

    The rows go to a staging folder beside ``path`` that is renamed into place
    only after Spark's job commit, so a reader sees either no output or the
    whole output, and a second call after success changes nothing. Returns
    True when this call published.
    """
    if path_exists(spark, path):
        return False
    staging = f"{path}._staging-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", "false").option("nullValue", "").csv(staging)
    else:
        writer.parquet(staging)
    fs, hpath, jvm = _fs(spark, path)
    if fs.exists(hpath):
        # Another attempt published first; drop only our own staging folder.
        fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
        return False
    return bool(fs.rename(jvm.org.apache.hadoop.fs.Path(staging), hpath))
