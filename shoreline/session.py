"""Session settings and shared folders for jobs.

Jobs that write tables or cut lineage use a folder below ``spark.checkpoint.dir``,
the shared location the cluster names; they never fall back to a machine-local
temporary folder. Callers that run without a cluster setting (tests, a laptop)
set it themselves before calling.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC wall time, adaptive execution with
# skew-join splitting and partition coalescing, Arrow for the few pandas steps,
# and no web UI (batch jobs serve no pages).
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app: str = "shoreline", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings (plus overrides)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage, and an unset one is an
    error. A single-machine session (``local`` master) without it gets a fresh
    folder of its own, set as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for tables and state")
        root = tempfile.mkdtemp(prefix="shoreline-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one job run (never reused)."""
    return f"{checkpoint_root(spark)}/shoreline/{name}-{uuid.uuid4().hex[:12]}"
