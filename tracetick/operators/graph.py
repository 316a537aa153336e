"""Connected components of the graph that links jobs to the machines they ran on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracetick.operators.components import connected_components


def job_components(usage: DataFrame) -> DataFrame:
    """``job_id, component``: the smallest job id in each job's component.

    Each job is linked to the smallest job on each of its machines, which joins
    the same jobs as the machines do, with one pair per job and machine. Jobs
    whose records all lack a machine are alone in their component.
    """
    ran_on = usage.select("job_id", "machine_id").distinct()
    first = ran_on.where(F.col("machine_id").isNotNull()).groupBy("machine_id").agg(F.min("job_id").alias("first"))
    links = ran_on.join(first, "machine_id", "left").select("job_id", F.coalesce("first", "job_id"))
    return connected_components(links).toDF("job_id", "component")
