"""Data-quality operators: repeated records, NULL/NaN profiles, durations, parsing.

Raw usage lines are parsed and validated with built-in string and regex
expressions only, so parsing runs inside whole-stage code generation with no
Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracetick.schema import HOUR_US, METRICS, MINUTE_US, RECORD_COLUMNS, USAGE_FIELDS


def duplicate_records(usage: DataFrame) -> DataFrame:
    """Records occurring more than once, with copy and file counts.

    Grouping compares NULL with NULL and NaN with NaN as equal, which is the
    comparison wanted here. Copies are combined before the one shuffle into a
    count and a set of file names.
    """
    return (
        usage.groupBy(*RECORD_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"), F.size(F.collect_set("part")).cast("long").alias("n_parts"))
        .where(F.col("n_copies") > 1)
    )


def dedup_records(usage: DataFrame) -> DataFrame:
    """Each distinct record once, attributed to the smallest file name holding it."""
    return usage.groupBy(*RECORD_COLUMNS).agg(F.min("part").alias("part"))


def null_profile(usage: DataFrame) -> DataFrame:
    """Per metric: rows, NULL values and NaN values, from one pass over the table.

    One global aggregate computes all 45 counts at once; the 15 result rows
    are then unpivoted from that single row.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("n_rows")]
    for m in METRICS:
        aggs.append(F.count(F.when(F.col(m).isNull(), 1)).alias(f"{m}__null"))
        aggs.append(F.count(F.when(F.isnan(F.col(m)), 1)).alias(f"{m}__nan"))
    wide = usage.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("metric"),
                    F.col(f"{m}__null").alias("n_null"),
                    F.col(f"{m}__nan").alias("n_nan"),
                )
                for m in METRICS
            ]
        )
    )
    return wide.select("n_rows", stacked.alias("s")).select(
        "s.metric", "n_rows", "s.n_null", "s.n_nan"
    )


DURATION_BUCKETS = ["null", "inverted", "zero", "under_1m", "1m_5m", "5m_1h", "over_1h"]


def duration_bucket(start: Column, end: Column) -> Column:
    d = end - start
    return (
        F.when(start.isNull() | end.isNull(), "null")
        .when(d < 0, "inverted")
        .when(d == 0, "zero")
        .when(d < MINUTE_US, "under_1m")
        .when(d <= 5 * MINUTE_US, "1m_5m")
        .when(d <= HOUR_US, "5m_1h")
        .otherwise("over_1h")
    )


def duration_histogram(usage: DataFrame) -> DataFrame:
    """Records per duration bucket; every bucket is present, empty ones with 0."""
    counts = usage.groupBy(
        duration_bucket(F.col("start_time"), F.col("end_time")).alias("bucket")
    ).agg(F.count(F.lit(1)).alias("n_records"))
    spark = usage.sparkSession
    buckets = spark.createDataFrame([(b,) for b in DURATION_BUCKETS], "bucket string")
    return buckets.join(counts, "bucket", "left").select(
        "bucket", F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records")
    )


# ---------------------------------------------------------------------------
# Parsing raw usage lines.

# Accepted field forms: times are integers that may end in ".0"; ids are
# integers; metrics are decimal numbers with an optional exponent.
TIME_PATTERN = r"^[+-]?[0-9]+(\.0)?\z"
ID_PATTERN = r"^[+-]?[0-9]+\z"
METRIC_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

QUARANTINE_REASONS = ["blank", "header", "field_count", "bad_value"]


def _pattern(name: str) -> str:
    if name in ("start_time", "end_time"):
        return TIME_PATTERN
    if name in ("job_id", "task_index", "machine_id"):
        return ID_PATTERN
    return METRIC_PATTERN


def _typed(token: Column, name: str, dtype: str) -> Column:
    if name in ("start_time", "end_time"):
        token = F.regexp_replace(token, r"\.0\z", "")
    return token.try_cast(dtype)


def parse_usage_lines(lines: DataFrame) -> DataFrame:
    """Classify raw lines and type the good ones.

    Returns every input row with ``reason`` (NULL for a good line) and the 20
    typed record columns (NULL unless good). One trailing carriage return is
    stripped; fields are comma-separated and trimmed of spaces; an empty field
    is NULL. A field that does not fit its column's form, or an integer that
    does not fit a long, makes the line bad.

    The work is staged (tokens, then typed values and checks, then the
    reason) so each expression is computed once per line rather than being
    inlined into every output column.
    """
    keep = list(lines.columns)
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    staged = lines.select(*keep, text.alias("_text")).select(
        *keep,
        "_text",
        # Filters on the result can't pass an explode, so each line is split once.
        F.explode(F.array(F.transform(F.split(F.col("_text"), ",", -1), lambda x: F.trim(x)))).alias("_tok"),
    )
    typed_cols = []
    ok_cols = []
    for i, (n, dt) in enumerate(USAGE_FIELDS):
        dtype = "bigint" if dt.typeName() == "long" else "float"
        raw = F.col("_tok").getItem(i)
        value = F.when(raw != "", _typed(raw, n, dtype))
        typed_cols.append(value.alias(f"_v_{n}"))
        ok_cols.append((raw == "") | (raw.rlike(_pattern(n)) & value.isNotNull()))
    all_ok = ok_cols[0]
    for c in ok_cols[1:]:
        all_ok = all_ok & c
    checked = staged.select(
        *keep, "_text", "_tok", *typed_cols, F.coalesce(all_ok, F.lit(False)).alias("_ok")
    )
    reason = (
        F.when(F.trim(F.col("_text")) == "", "blank")
        .when(F.col("_tok").getItem(0) == "start_time", "header")
        .when(F.size("_tok") != 20, "field_count")
        .when(~F.col("_ok"), "bad_value")
    )
    classified = checked.withColumn("reason", reason)
    return classified.select(
        *keep,
        "reason",
        *[F.when(F.col("reason").isNull(), F.col(f"_v_{n}")).alias(n) for n, _ in USAGE_FIELDS],
    )


def good_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("file", "line_no", *RECORD_COLUMNS)


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
