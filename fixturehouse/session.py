"""Session settings the jobs rely on, and where jobs keep their files.

All instants are UTC. JSON objects with a repeated key keep the last value,
as common JSON readers do. Adaptive execution stays on so small dimension
sides are broadcast only after their real size is measured, and skewed
shuffle partitions are split at run time. Rows that are already placed by some
of a join's keys stay where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job here assumes."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session for running the jobs from the command line or in tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName("fixturehouse")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder that jobs write intermediate tables below.

    ``spark.checkpoint.dir`` names it. Where that is unset it is the session's
    warehouse, which executors and driver share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/fixturehouse/{purpose}-{uuid.uuid4().hex[:12]}"
