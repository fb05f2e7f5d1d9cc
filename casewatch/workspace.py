"""Where jobs keep their durable intermediate state: checkpoints and written tables.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``; a folder on one
machine would vanish with that machine.  Only a local-mode session without the setting
(a test or a laptop run) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for local sessions that lack it."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception as error:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors") from error
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="casewatch-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
