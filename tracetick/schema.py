"""Column layout and constants of a cluster task-usage trace.

A usage record is one task's resource usage over a measurement interval.
Times are microsecond offsets from the trace origin (not epoch times), kept
as longs so that no time zone or float rounding touches them.
"""

from __future__ import annotations

from pyspark.sql import types as T

US_PER_S = 1_000_000
MINUTE_US = 60 * US_PER_S
HOUR_US = 3_600 * US_PER_S
DAY_US = 86_400 * US_PER_S

# Normal length of one measurement interval.
MEASUREMENT_WINDOW_US = 300 * US_PER_S

# The 20 positional columns of a headerless usage file, in file order.
USAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("start_time", T.LongType()),
    ("end_time", T.LongType()),
    ("job_id", T.LongType()),
    ("task_index", T.LongType()),
    ("machine_id", T.LongType()),
    ("mean_cpu_usage", T.FloatType()),
    ("canonical_memory_usage", T.FloatType()),
    ("assignment_memory", T.FloatType()),
    ("unmapped_cache_usage", T.FloatType()),
    ("page_cache_usage", T.FloatType()),
    ("max_mem_usage", T.FloatType()),
    ("mean_disk_io_time", T.FloatType()),
    ("mean_local_disk_space", T.FloatType()),
    ("max_cpu_usage", T.FloatType()),
    ("max_disk_io_time", T.FloatType()),
    ("cpi", T.FloatType()),
    ("mai", T.FloatType()),
    ("sampling_portion", T.FloatType()),
    ("agg_type", T.FloatType()),
    ("sampled_cpu_usage", T.FloatType()),
]

USAGE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in USAGE_FIELDS])
RECORD_COLUMNS: list[str] = [n for n, _ in USAGE_FIELDS]
TIME_COLUMNS = ["start_time", "end_time"]
ID_COLUMNS = ["job_id", "task_index", "machine_id"]

# The 15 metric columns (positions 6-20).
METRICS: list[str] = RECORD_COLUMNS[5:]

# The five metrics summed into a resource series.
SERIES_METRICS: list[str] = [
    "mean_cpu_usage",
    "canonical_memory_usage",
    "assignment_memory",
    "mean_disk_io_time",
    "mean_local_disk_space",
]

# A usage table as stored: the 20 record columns plus the source file name.
PART_COLUMN = "part"
USAGE_COLUMNS: list[str] = RECORD_COLUMNS + [PART_COLUMN]
USAGE_TABLE_SCHEMA = T.StructType(
    USAGE_SCHEMA.fields + [T.StructField(PART_COLUMN, T.StringType(), True)]
)

JOB_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.LongType(), True),
        T.StructField("missing_info", T.IntegerType(), True),
        T.StructField("job_id", T.LongType(), True),
        T.StructField("event_type", T.IntegerType(), True),
        T.StructField("user_name", T.StringType(), True),
        T.StructField("scheduling_class", T.IntegerType(), True),
        T.StructField("job_name", T.StringType(), True),
        T.StructField("logical_job_name", T.StringType(), True),
    ]
)

MACHINE_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.LongType(), True),
        T.StructField("machine_id", T.LongType(), True),
        T.StructField("event_type", T.IntegerType(), True),
        T.StructField("platform_id", T.StringType(), True),
        T.StructField("cpus", T.FloatType(), True),
        T.StructField("memory", T.FloatType(), True),
    ]
)

# Job lifecycle event codes, in code order 0-6.
JOB_EVENT_NAMES = ["SUBMIT", "SCHEDULE", "EVICT", "FAIL", "FINISH", "KILL", "LOST"]
SUBMIT, SCHEDULE, EVICT, FAIL, FINISH, KILL, LOST = range(7)
TERMINAL_EVENTS = [FAIL, FINISH, KILL, LOST]

# Machine event codes.
MACHINE_ADD, MACHINE_REMOVE, MACHINE_UPDATE = 0, 1, 2


def sum_name(metric: str) -> str:
    """Output column name of a metric's sum."""
    return f"sum_{metric}"
