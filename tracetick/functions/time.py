"""Time-unit expressions for microsecond trace times.

Trace times are microsecond offsets stored as longs. Reports give seconds as
doubles (true division); saved indexes in seconds come back to microseconds by
truncating toward zero first, so a bound of 600.7 s reloads as 600 s.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracetick.schema import DAY_US, HOUR_US, US_PER_S


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_seconds(c: Column | str) -> Column:
    """Microseconds to seconds, as a double by true division; NULL stays NULL."""
    return _col(c).cast("double") / F.lit(float(US_PER_S))


def to_micros(c: Column | str) -> Column:
    """Seconds to microseconds: truncate toward zero, then scale, as a long."""
    return _col(c).cast("long") * F.lit(US_PER_S)


def floor_to_second(c: Column | str) -> Column:
    """Round a microsecond time down to a whole second (also below zero)."""
    x = _col(c)
    return x - F.pmod(x, F.lit(US_PER_S))


def trace_day(c: Column | str = "start_time") -> Column:
    """Zero-based trace day of a microsecond time, NULL for NULL."""
    return F.floor(_col(c) / F.lit(DAY_US)).cast("long")


def hour_of(c: Column | str) -> Column:
    """Zero-based trace hour of a microsecond time."""
    return F.floor(_col(c) / F.lit(HOUR_US)).cast("long")
