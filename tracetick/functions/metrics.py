"""Metric expressions that keep Spark's NULL and NaN rules explicit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that aggregates skip it like a missing value."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(x), x)


def zero_if_missing(c: Column | str) -> Column:
    """0.0 for NULL or NaN, the value otherwise."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)
