"""Where a job may write its own files.

Jobs that write (inserts, stream checkpoints, materialized tables) use a
fresh folder under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``. Only a local session without that setting
gets a temporary folder of its own; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="entityframe-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, purpose: str = "run") -> str:
    """A new, unused folder path for this run's files (created by whoever writes first)."""
    return f"{checkpoint_root(spark)}/entityframe-{purpose}-{uuid.uuid4().hex}"
