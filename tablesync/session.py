"""Where jobs keep their durable state.

Published versions, change sets, staging areas and checkpoints all live under
the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
folder must be shared storage, so the library never invents a machine-local
one there; only a local-mode session without the setting gets a private
temporary folder, which is what tests and single-machine runs want.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablesync-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tablesync/{job}-{uuid.uuid4().hex[:12]}"


def published_folder(spark: SparkSession, job: str) -> str:
    """Where every run of a single-load ``job`` publishes, so that a new log replaces the old one."""
    root = spark.conf.get("spark.tablesync.state", None)
    if root:
        return f"{root.rstrip('/')}/{job}"
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{shared.rstrip('/')}/tablesync/published/{job}"


def state_folder(spark: SparkSession, job: str) -> str:
    """Where ``job`` keeps published versions and its progress.

    With ``spark.tablesync.state`` set to a shared folder, every run of a job uses
    the same place there, so that a restart resumes.  Without it each run starts afresh.
    """
    root = spark.conf.get("spark.tablesync.state", None)
    return f"{root.rstrip('/')}/{job}" if root else job_folder(spark, job)
