"""Session-level helpers: shared work folders taken from the session's settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where the session leaves it unset, a folder beside the session's tables is
    used and recorded: every executor can reach the warehouse, while a
    temporary folder is on one machine only.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get(WAREHOUSE_CONF).rstrip("/") + "/_checkpoints"
        spark.conf.set(CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def share_library(spark: SparkSession) -> None:
    """Let the Python workers of a local session import this package, wherever
    the session was started.  On a cluster, ship it with ``--py-files``."""
    sc = spark.sparkContext
    package = os.path.dirname(os.path.abspath(__file__))
    if sc.master.startswith("local") and not sc.master.startswith("local-cluster") and not any(
            path.rstrip("/").endswith("/" + os.path.basename(package)) for path in sc.listFiles):
        sc.addFile(package, recursive=True)


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint root for one job run."""
    path = os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder, cutting
    its lineage so later actions do not recompute it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def task_count(spark: SparkSession) -> int:
    """Partitions for CPU heavy work: as many as the session shuffles into, and
    enough for every core."""
    return max(8, spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over at least as many partitions as the session
    shuffles into, so that CPU heavy work on a small row set (such as model
    fitting) is not left to the few partitions that a small shuffle is
    coalesced into, and a large one is cut as finely as the session asks."""
    return df.repartition(task_count(df.sparkSession))
