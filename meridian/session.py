"""Session settings and the shared working folder for written tables.

Jobs that persist tables (revenue facts, history versions, exports, stream
checkpoints) write below the cluster's shared checkpoint folder, which Spark
reads from ``spark.checkpoint.dir``. Library code never picks a machine-local
folder itself; callers that run without that setting (tests, local runs)
set one first with :func:`ensure_checkpoint_dir`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "meridian", **conf: str) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All jobs define days and months in UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, if one is configured."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # SparkContext appends a per-application subfolder; its parent is the shared root.
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    existing = checkpoint_dir(spark)
    if existing:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(existing)
        return existing
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs; requires ``spark.checkpoint.dir``."""
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or call "
            "meridian.session.ensure_checkpoint_dir) before running jobs that write tables"
        )
    return root + "/meridian"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work root."""
    return f"{work_root(spark)}/runs/{job}/{uuid.uuid4().hex}"
