"""The regular time grid and the point-in-interval join onto it.

A *tick* is an instant ``lo + k * step`` strictly below ``hi``. The grid
bounds come from the whole trace: ``lo`` is the earliest start and ``hi`` the
latest end, each rounded down to a whole second. A record is *active* at tick
``t`` when ``start_time <= t < end_time`` (half-open, both non-NULL), so
zero-length, inverted and NULL-bounded records are never active.

Pairing records with ticks is a range join. Spark would plan it as a nested
loop over ticks x records; instead each record generates the ticks it covers
(``sequence`` + ``explode``), which costs records plus matches and needs no
join at all. Generation is chunked so a record lasting days at a small step
never builds one huge array.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracetick.schema import US_PER_S

# Ticks generated per array before a record's ticks are split into chunks.
TICKS_PER_CHUNK = 1024


@dataclass(frozen=True)
class Grid:
    """Ticks ``lo, lo + step, ...`` strictly below ``hi``, all in microseconds."""

    lo: int
    hi: int
    step: int

    def __post_init__(self) -> None:
        if self.step <= 0:
            raise ValueError("the grid step must be positive")

    @property
    def n_ticks(self) -> int:
        if self.hi <= self.lo:
            return 0
        return -(-(self.hi - self.lo) // self.step)

    def with_step(self, step: int) -> Grid:
        return Grid(self.lo, self.hi, step)

    def restricted(self, start: int, end: int) -> tuple[int, int]:
        """First tick at or after ``start`` and the exclusive end, within the grid."""
        first = max(self.lo, start)
        first = first + (-(first - self.lo)) % self.step
        return first, min(self.hi, end)


def seconds(step_s: int | float) -> int:
    """A step in seconds as a microsecond long, computed in Python (no SQL overflow)."""
    step = int(round(step_s * US_PER_S))
    if step <= 0:
        raise ValueError("the grid step must be positive")
    return step


def trace_bounds(usage: DataFrame) -> tuple[int, int] | None:
    """``(lo, hi)``: min start and max end over non-NULL values, floored to seconds.

    One small aggregate job; only the two numbers reach the driver. Returns
    None for a trace with no bounds.
    """
    row = usage.agg(
        F.min("start_time").alias("lo"), F.max("end_time").alias("hi")
    ).first()
    if row is None or row["lo"] is None or row["hi"] is None:
        return None
    lo, hi = int(row["lo"]), int(row["hi"])
    return lo - lo % US_PER_S, hi - hi % US_PER_S


def bounds_from_index(index: DataFrame) -> tuple[int, int] | None:
    """Grid bounds from a part index (``start_s``, ``end_s`` in seconds)."""
    row = index.agg(F.min("start_s").alias("lo"), F.max("end_s").alias("hi")).first()
    if row is None or row["lo"] is None or row["hi"] is None:
        return None
    import math

    return math.floor(row["lo"]) * US_PER_S, math.floor(row["hi"]) * US_PER_S


def trace_grid(
    usage: DataFrame, step: int, index: DataFrame | None = None
) -> Grid | None:
    """The grid over a whole trace, from a part index if given, else from the records."""
    b = bounds_from_index(index) if index is not None else trace_bounds(usage)
    if b is None:
        return None
    return Grid(b[0], b[1], step)


# Ticks per partition of a generated grid.
TICKS_PER_PARTITION = 1_000_000


def time_grid(spark: SparkSession, grid: Grid | None, num_partitions: int | None = None) -> DataFrame:
    """One row per tick, column ``time_stamp`` (BIGINT microseconds).

    The grid is sized by its ticks, not the cluster: a month at 600 s is one
    partition, rather than thousands of near-empty tasks at the default
    parallelism of a large cluster.
    """
    if grid is None or grid.n_ticks == 0:
        return spark.range(0, 0, 1, 1).select(F.col("id").alias("time_stamp"))
    parts = num_partitions or max(1, -(-grid.n_ticks // TICKS_PER_PARTITION))
    return spark.range(grid.lo, grid.hi, grid.step, parts).select(F.col("id").alias("time_stamp"))


def covered_ticks(start: Column, end: Column, grid: Grid) -> tuple[Column, Column]:
    """The first grid tick at or after ``start`` and the exclusive bound.

    Intervals are clipped to the grid; a record covers ticks
    ``first, first + step, ...`` below ``last_excl``, none when
    ``first >= last_excl``.
    """
    a = F.greatest(start, F.lit(grid.lo))
    b = F.least(end, F.lit(grid.hi))
    first = a + F.pmod(F.lit(grid.lo) - a, F.lit(grid.step))
    return first, b


def explode_ticks(
    df: DataFrame,
    grid: Grid,
    start_col: str = "start_time",
    end_col: str = "end_time",
    out_col: str = "time_stamp",
) -> DataFrame:
    """Each row once per grid tick ``t`` with ``start <= t < end``, as ``out_col``.

    Rows with a NULL, empty or inverted interval, and rows lying between two
    ticks, produce nothing. Duplicated input rows give duplicated output.
    """
    step = grid.step
    chunk = step * TICKS_PER_CHUNK
    first, last_excl = covered_ticks(F.col(start_col), F.col(end_col), grid)
    staged = (
        df.where(F.col(start_col) < F.col(end_col))
        .withColumn("_first", first)
        .withColumn("_last", last_excl - F.lit(1))
        .where(F.col("_first") <= F.col("_last"))
    )
    # Chunk starts first, then the ticks of each chunk: arrays stay short.
    chunked = staged.withColumn(
        "_chunk", F.explode(F.sequence(F.col("_first"), F.col("_last"), F.lit(chunk)))
    )
    out = chunked.withColumn(
        out_col,
        F.explode(
            F.sequence(
                F.col("_chunk"),
                F.least(F.col("_chunk") + F.lit(chunk - step), F.col("_last")),
                F.lit(step),
            )
        ),
    )
    return out.drop("_first", "_last", "_chunk")


def explode_ticks_multi(
    df: DataFrame,
    lo: int,
    hi: int,
    steps: Sequence[int],
    start_col: str = "start_time",
    end_col: str = "end_time",
) -> DataFrame:
    """Like ``explode_ticks`` for several grids sharing ``lo`` and ``hi`` at once.

    Each row is paired with every step (column ``step``) and then with the
    ticks of that step's grid, so one scan feeds all the grids.
    """
    step = F.col("step")
    a = F.greatest(F.col(start_col), F.lit(int(lo)))
    b = F.least(F.col(end_col), F.lit(int(hi)))
    staged = (
        df.where(F.col(start_col) < F.col(end_col))
        .withColumn("step", F.explode(F.array(*[F.lit(int(s)) for s in steps])))
        .withColumn("_first", a + F.pmod(F.lit(int(lo)) - a, step))
        .withColumn("_last", b - F.lit(1))
        .where(F.col("_first") <= F.col("_last"))
    )
    chunk = step * F.lit(TICKS_PER_CHUNK)
    chunked = staged.withColumn("_chunk", F.explode(F.sequence(F.col("_first"), F.col("_last"), chunk)))
    out = chunked.withColumn(
        "time_stamp",
        F.explode(
            F.sequence(
                F.col("_chunk"), F.least(F.col("_chunk") + chunk - step, F.col("_last")), step
            )
        ),
    )
    return out.drop("_first", "_last", "_chunk")


def sample_at_ticks(usage: DataFrame, grid: Grid) -> DataFrame:
    """Pair every record with each grid tick inside its interval (``time_stamp``)."""
    return explode_ticks(usage, grid)


def active_at(usage: DataFrame, t_us: int) -> DataFrame:
    """Records in progress at one instant: ``start_time <= t < end_time``."""
    t = F.lit(int(t_us))
    return usage.where((F.col("start_time") <= t) & (F.col("end_time") > t))
