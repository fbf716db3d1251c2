"""Session helpers: the shared checkpoint folder and working paths under it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting is required: every executor must reach the
    folder.  Only a local-mode session without the setting gets a fresh
    private folder, since there driver and executors share one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pinpulse-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run's working tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where a costly result (such as forest scores) is read several times:
    later stages read the checkpoint, and a lost executor does not send Spark
    back through the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
