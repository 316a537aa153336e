"""Readers and writers: usage files, saved part indexes, event tables, sinks."""

from tracetick.sources.usage import (
    read_job_events,
    read_machine_events,
    read_part_index,
    read_usage,
    read_usage_csv,
    read_usage_lines,
)
from tracetick.sources.sinks import (
    publish,
    write_by_job,
    write_csv,
    write_index_bounds,
    write_parquet,
    write_partitioned_by_day,
)

__all__ = [
    "publish",
    "read_job_events",
    "read_machine_events",
    "read_part_index",
    "read_usage",
    "read_usage_csv",
    "read_usage_lines",
    "write_by_job",
    "write_csv",
    "write_index_bounds",
    "write_parquet",
    "write_partitioned_by_day",
]
