"""Where jobs keep what they write: reports, quarantine tables, state tables, checkpoints.

Jobs that persist results take explicit paths. The ready-made jobs in
``plans`` and ``streaming`` that only take a table folder write under the
session's checkpoint directory (``spark.checkpoint.dir``), which on a cluster
names a shared, fault-tolerant file system. Only a local session without one
gets a fresh temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; a fresh local one only for local sessions without one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write their tables there")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sigmatrack-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
