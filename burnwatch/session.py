"""Session settings and the shared work area for tables a job writes.

Jobs write their tables under the folder that the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster). Local sessions without that
setting get a fresh folder of their own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from measured sizes and
# splits skewed partitions; UTC keeps zone-less timestamps stable; JSON may repeat keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def scale_conf(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Settings sized for an input of ``input_bytes``: enough initial shuffle partitions
    that each holds about ``target_partition_bytes`` (adaptive execution coalesces the
    small ones at run time), scan splits of the same size, and skew-split thresholds tied
    to it, so partitions fit executor memory and spill stays bounded. Pass the bytes that are
    expected to be shuffled, usually far fewer than are read, to keep partitions few."""
    parts = max(200, -(-int(input_bytes) // int(target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def build_session(master: str = "local[*]", app: str = "burnwatch",
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for scripts and local runs."""
    b = (SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
         # Checkpointed aggregates are removed once no DataFrame refers to them any more.
         .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended settings to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir`` from the session. Only a local-mode session without the
    setting gets a new folder of its own; a cluster without it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="burnwatch-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one job run under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), "burnwatch", f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` once to the checkpoint folder and continue from the written copy.

    Used for small aggregated tables that several later stages read (per-score counts,
    distinct values with counts): their raw input is then scanned once, and a lost executor
    recomputes from the checkpoint instead of from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
