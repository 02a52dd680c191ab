"""Session settings and shared storage locations.

Jobs that write tables (appends, partition refreshes, exports, stream state)
need a folder every executor can reach. They take it from the session: the
checkpoint folder the cluster names in ``spark.checkpoint.dir`` first, the SQL
warehouse folder otherwise. Callers may always pass an explicit location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; a cluster applies them at session start.
RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffles, split skewed join
    # partitions (one wholesale buyer holds a tenth of the lines) and turn
    # sort-merge joins into broadcasts when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Refreshes replace only the day partitions they write.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply RECOMMENDED_CONF to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and state written by the jobs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tillroll/{job}/run-{uuid.uuid4().hex}"
