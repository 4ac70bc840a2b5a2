"""Session settings and scratch locations shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Jobs compare and bucket instants in UTC; clock text carries a literal 'Z'.
_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


# Shuffles start with at least this many partitions per core; adaptive
# execution then coalesces them to its advisory size, so a large input never
# lands in a few huge tasks and a small one never runs many tiny ones.
PARTITIONS_PER_CORE = 4


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on (UTC, adaptive execution).

    Unless the session already chose one, shuffles start with
    PARTITIONS_PER_CORE partitions per core (or the configured shuffle
    partitions, if more) and adaptive execution coalesces them.
    """
    for key, value in _SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if not spark.conf.get(initial, None):
        cores = spark.sparkContext.defaultParallelism
        configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.conf.set(initial, str(max(configured, PARTITIONS_PER_CORE * cores)))
    return spark


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs write tables and "
            "stream checkpoints under it"
        )
    # Local sessions without a setting get a private folder on this machine.
    root = tempfile.mkdtemp(prefix="farewatch-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the session's shared checkpoint folder.

    Every call returns a new, unused location so that repeated or concurrent
    runs never collide; nothing is deleted.
    """
    return f"{_checkpoint_root(spark)}/farewatch/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then read files that every executor can reach: nothing is computed
    twice, and a lost executor costs no recomputation.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
