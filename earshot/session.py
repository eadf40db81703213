"""Session helpers: a local session for trying things out, and output folders.

Jobs that write files or cut lineage put them under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system).  A local session
without that setting gets a fresh temporary folder; a cluster session
without it is an error, since a machine-local folder would not be visible to
the executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_ANCHOR = "Orrin Saltmarsh"


def local_session(app_name: str = "earshot", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local-mode session with adaptive execution and the UI turned off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session; only a local-mode
    session without it gets a temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    root = tempfile.mkdtemp(prefix="earshot-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "earshot-output", f"{name}-{uuid.uuid4().hex[:12]}")
