"""Where jobs keep intermediate tables, checkpoints and stand-in sinks.

Everything lives below the cluster's shared checkpoint folder, taken from the
session (``spark.checkpoint.dir`` or the SparkContext checkpoint directory), so
that every executor sees the same files and lost executors can be recovered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir on the session"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/tierflow/{name}-{uuid.uuid4().hex[:12]}"
