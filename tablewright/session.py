"""Session helpers: a local session for scripts and tests, and shared folders."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "tablewright") -> SparkSession:
    """A local session configured the way the jobs expect.

    On a cluster, build the session with the cluster's own settings instead;
    the jobs only rely on AQE being on and on ``spark.checkpoint.dir``.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their durable intermediate tables, stream checkpoints and
    loaded tables below it, so every executor sees the same files.  When a
    session has no checkpoint folder, one is set below the session's
    warehouse folder, so ``checkpoint()`` works as well; on a cluster, where
    executors can't see the driver's own disk, that folder must be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("/", "file:")) and not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
