"""Distribution statistics: exact nearest-rank percentiles, sketches, heavy hitters.

Exact percentiles never gather a group's raw values in one place. Values are
first counted per (group, value) with map-side combining, so the shuffle and
the per-group window carry one row per distinct value, which is bounded by the
metric's resolution rather than the number of records. A hot group (one job
with a third of all records) therefore costs no more than a quiet one with
the same spread of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracetick.functions.metrics import nan_to_null


def nearest_rank_percentiles(
    values: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    names: Sequence[str] | None = None,
    skip_nan: bool = True,
) -> DataFrame:
    """Per group: count, nearest-rank percentiles and maximum of ``value_col``.

    The p-th percentile is the smallest value ``v`` with at least p% of the
    group's values ``<= v``, decided in integer arithmetic
    (``100 * cum >= p * n``). NULL values are skipped, and NaN too unless
    ``skip_nan`` is false, when it counts as the largest value; a group with
    no value still gets a row with ``n_values = 0`` and NULL statistics.
    """
    names = list(names) if names is not None else [f"p{p}" for p in percents]
    clean = values.select(*keys, (nan_to_null(value_col) if skip_nan else F.col(value_col)).cast("double").alias("_v"))
    # NULL values count 0, so that a group without values keeps its row.
    counts = clean.groupBy(*keys, "_v").agg(F.count("_v").alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_v")
    cum = counts.select(
        *keys,
        "_v",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    )
    return cum.groupBy(*keys).agg(
        F.max("_n").alias("n_values"),
        *[
            F.min(F.when(F.lit(100) * F.col("_cum") >= F.lit(int(p)) * F.col("_n"), F.col("_v"))).alias(name)
            for p, name in zip(percents, names)
        ],
        F.max("_v").alias("max_value"),
    )


def approx_quantiles(
    values: DataFrame, keys: Sequence[str], value_col: str, probs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Per group: exact value count and mergeable-sketch quantile estimates.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges summaries across tasks; rank error is at most ``n / accuracy``.
    """
    clean = nan_to_null(value_col).cast("double")
    return values.groupBy(*keys).agg(
        F.count(clean).alias("n_values"),
        F.percentile_approx(clean, list(probs), accuracy).alias("_q"),
    )


def dense_ranks(table: DataFrame, column: str, name: str, ranges: int = 256) -> DataFrame:
    """Add the dense rank of a numeric column, the largest value first and NULL last.

    The distinct values are cut into ranges at their approximate quantiles.
    Each range is ranked by itself and starts after the values of the ranges
    above it, so no task sorts more than about one range. Equal values share a
    range and a rank. The table is read several times: store a costly one first.
    """
    values = table.select(F.col(column).alias("_value")).distinct()
    shares = [i / ranges for i in range(1, ranges)]
    borders = values.agg(F.percentile_approx("_value", shares, 100 * ranges)).first()[0]
    borders = F.array(*[F.lit(b) for b in sorted(set(borders or [0]))])
    above = F.size(F.filter(borders, lambda b: b > F.col("_value")))
    placed = values.withColumn("_range", F.when(F.col("_value").isNull(), ranges).otherwise(above))
    # One row for each range.
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(F.col("_value").desc()))
    ranks = placed.join(F.broadcast(starts), "_range").select("_value", (F.col("_start") + within).alias(name))
    return table.join(ranks, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")


def frequent_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    Counting per key is a combinable aggregate (one partial count per key and
    task), so even a key with a third of all rows costs one row per task in
    the shuffle. The row total is one number. The counts are exact, which
    meets any approximate bound.
    """
    total = df.count()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_records_est"))
    return counts.where(F.col("n_records_est") >= F.lit(float(min_share) * total)).select(
        key, "n_records_est"
    )
