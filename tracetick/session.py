"""Where jobs put intermediate tables, checkpoints and published outputs.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``; every run takes a fresh sub-folder so that runs
never write over each other or over an input. Only a local session
without the setting, as in tests, gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local one if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tracetick-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's output."""
    return join(checkpoint_root(spark), "tracetick", f"{name}-{uuid.uuid4().hex[:12]}")


def join(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out
