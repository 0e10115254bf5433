"""Session settings and the shared working folder used by jobs that write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for.  Adaptive execution re-plans joins from
# runtime sizes (broadcasting what turns out small), splits skewed shuffle
# partitions such as those of the hot case, and merges small ones.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or exported tables put them here, so every
    executor and a restarted driver can reach them.  The setting is read from
    the session and never invented: a job that needs it fails when it is unset.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return value.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/aidledger/{name}-{uuid.uuid4().hex[:12]}"
