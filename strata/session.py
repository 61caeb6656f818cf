"""Spark session settings the lake relies on, and the shared folder jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session options every job needs: UTC month boundaries, adaptive execution for runtime
# shuffle sizing and skew splitting.
SESSION_OPTIONS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
}


def build_session(master: str | None = None, app_name: str = "strata", **extra: str) -> SparkSession:
    """Build (or reuse) a session with the lake's options applied."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_OPTIONS, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin UTC on a session made elsewhere; months and years are calendar months in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, where jobs cut lineage and keep tables.

    The folder comes from the session (``spark.checkpoint.dir``).  Only a local session
    without one gets a fresh private folder, so that tests and laptops work; on a cluster
    a missing setting is an error, because a machine-local folder is not shared.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(configured)
    return (spark.sparkContext.getCheckpointDir() or configured).rstrip("/")


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name below the shared folder (created lazily by writers)."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Join a lake root and a table name."""
    return os.path.join(root, name) if "://" not in root else f"{root.rstrip('/')}/{name}"
