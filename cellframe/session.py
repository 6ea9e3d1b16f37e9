"""Session helpers: a Spark session for command-line runs and the shared working folder for job state.

Jobs that keep state (stream checkpoints, staged outputs) put it under the folder the cluster names in
``spark.checkpoint.dir``. Only when a session names none (a local run) is a private folder created and set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def get_session(app: str = "cellframe", master: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app).config("spark.sql.session.timeZone", "UTC")
    builder = builder.config("spark.sql.adaptive.enabled", "true").config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a private temporary one is set only when the session names none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellframe-"))
        root = sc.getCheckpointDir()
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the checkpoint root, unique to this run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
