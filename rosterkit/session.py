"""Session helpers: a recommended builder and the shared folders jobs write to.

Jobs cut long lineages with ``DataFrame.checkpoint()``, which needs a reliable
checkpoint folder on storage every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; these helpers read it from the session and never invent a
machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "rosterkit.outputDir"
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rosterkit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, registering ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage "
            "that every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder.

    Also needed before joining rows to an aggregate of themselves: Spark splits a hot join key
    only if both sides are shuffled for the join, which it skips for a fresh aggregate.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_path(spark: SparkSession, name: str) -> str:
    """Where a job leaves its tables: the folder that ``rosterkit.outputDir`` names, which
    later runs replace and reports read, else a fresh work folder."""
    lasting = spark.conf.get(OUTPUT_CONF, None)
    return lasting.rstrip("/") if lasting else work_path(spark, name)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's written tables, beside the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/rosterkit-work/{name}-{uuid.uuid4().hex[:12]}"
