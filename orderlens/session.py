"""Session helpers: build a session with the settings the jobs rely on, and find shared folders."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings the jobs assume. Everything else is left to the cluster's own defaults.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "orderlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings (explicit ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).

    Jobs keep lineage cuts, stream checkpoints and default outputs there, so it must be a
    folder every executor can reach (HDFS, object store or a shared mount).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # SparkContext appends a random child folder; use its parent as the shared root.
        return current.rsplit("/", 1)[0]
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder before running orderlens jobs"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() can be used and return the shared root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_id() -> str:
    """Sortable, unique id of one job run (UTC time first so that names sort by time)."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder path below the shared checkpoint root, unique to this call."""
    root = checkpoint_root(spark)
    return "/".join([root, "orderlens", *parts, new_run_id()])
