"""Session settings and the shared folder that jobs write their tables to.

Jobs never pick a machine-local folder on their own: tables, models and stream
checkpoints go under the folder the cluster names in ``spark.checkpoint.dir``.
When that setting is absent they go under the session's warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job relies on: adaptive execution for skewed keys and partition
# sizing, and wall-clock timestamps that are never converted.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "farebox", **conf: str) -> SparkSession:
    """Return a session with the lake's recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session, then any folder already set
    with ``setCheckpointDir``, then ``spark.sql.warehouse.dir``.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/farebox/{job}-{uuid.uuid4().hex[:12]}"
