"""Spark session settings suited to the engine's workloads."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every caretrail session should carry. AQE re-plans joins from
# runtime sizes (broadcasting only sides measured below the threshold) and
# splits skewed partitions, which matters because one client may hold a large
# share of all visits and claims.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "caretrail", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory); jobs that persist state or publish tables write
    beneath it so that their outputs survive the loss of any executor.
    """
    # The context's own folder has a new name in every application, so the setting comes first.
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint folder is configured: set spark.checkpoint.dir "
            "to a shared location (for example an HDFS or object-store path).")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of a job on one input folder; the next run of the job finds it again."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:24]
    return f"{checkpoint_root(spark)}/caretrail/{job}/{name}"
