"""Session settings and shared work folders.

Jobs that must cut lineage or keep intermediate state (saved models, topic
folders, keyed tables, stream checkpoints) put it under the folder the cluster
names in ``spark.checkpoint.dir``.  That folder is shared storage on a
cluster; a machine-local temporary folder is only used in local mode when the
setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this package expects; builders may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "ontime", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with this package's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context).  Only in local mode, with neither set, a fresh local folder is
    created and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="ontime-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under this package's area of the checkpoint folder."""
    return "/".join([checkpoint_root(spark), "ontime", *parts])


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, not yet existing path for one run's output of the given kind."""
    return work_path(spark, "runs", f"{kind}-{uuid.uuid4().hex[:12]}")
