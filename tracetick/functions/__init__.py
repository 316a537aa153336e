"""Column expressions shared by the operators: time units and metric helpers."""

from tracetick.functions.metrics import nan_to_null, zero_if_missing
from tracetick.functions.time import (
    floor_to_second,
    hour_of,
    to_micros,
    to_seconds,
    trace_day,
)

__all__ = [
    "floor_to_second",
    "hour_of",
    "nan_to_null",
    "to_micros",
    "to_seconds",
    "trace_day",
    "zero_if_missing",
]
