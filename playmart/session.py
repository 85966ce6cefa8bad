"""Session settings the jobs rely on, and the shared folders they write to.

Jobs cut long lineages by checkpointing into ``spark.checkpoint.dir``; that
folder must be shared storage the whole cluster sees (HDFS, an object store),
so it is read from the session.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a production session should carry. AQE re-plans joins at run time
# (broadcasting a side only when its measured size is small, splitting skewed
# shuffle partitions) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Let a task read about two thousand tiny files instead of 32, for jobs run inside.

    Spark counts each file as 4 MB more than it holds when it deals files to tasks, so a
    catalog of millions of songs would be read by tens of thousands of tasks.
    """
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, str(64 << 10))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from the SparkContext, else from ``spark.checkpoint.dir``; when the
    session names neither, a ``_checkpoints`` folder below the session's SQL
    warehouse folder (shared storage on a cluster) is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the shared checkpoint folder, unique to this call."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/playmart-{label}-{uuid.uuid4().hex[:12]}"


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for warehouse tables: the session's SQL warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
