"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["task_usage", "usage_lines", "job_events", "machine_events"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tracetick-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tracetick-test-"))
    yield session


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request) -> str:
    return os.path.join(data_root(), request.param)


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    """A comparable form of one value: floats rounded to 9 significant digits."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        if v == 0:
            return (2, 0.0)
        return (2, float(f"{v:.9g}"))
    if isinstance(v, bool):
        return (3, v)
    if isinstance(v, int):
        return (2, float(v)) if abs(v) < 2**53 else (4, v)
    return (5, str(v))


def rows_of(rows, columns=None):
    out = []
    for r in rows:
        vals = [r[c] for c in columns] if columns else list(r)
        out.append(tuple(norm(v) for v in vals))
    return sorted(out)


def assert_same(spark_df, con, sql, columns=None):
    cols = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.select(*cols).collect()], cols)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    ref = rows_of([dict(zip(names, r)) for r in cur.fetchall()], cols)
    assert len(got) == len(ref), f"row counts differ: {len(got)} vs {len(ref)}"
    diff = [(a, b) for a, b in zip(got, ref) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[0]}"
