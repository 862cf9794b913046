"""Session helpers: a ready-made SparkSession for command-line use and the
shared work folder that jobs write their tables, models and stream state to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "halftime", shuffle_partitions: int | None = None) -> SparkSession:
    """Session with adaptive execution on and the Spark UI off.

    On a cluster leave ``master`` unset so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name one (all executors and the driver see it). Only a
    local-mode session without one gets a fresh private folder, which is then
    also registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # getCheckpointDir returns a unique child of the configured folder.
        return os.path.dirname(root.rstrip("/"))
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="halftime-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root, e.g. ``work_dir(spark, "models", "forest")``."""
    return os.path.join(shared_root(spark), "halftime", *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, not yet existing folder for one run of a job."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "halftime", "checkpoints"))
