"""Session construction and shared storage locations.

Jobs that write (logs, compacted tables, stream sinks, checkpoints) place their
output under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``.  Only when that setting is absent on a local master
(tests, laptops) is a fresh temporary folder created and registered.
"""

from __future__ import annotations

import logging
import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("tidemark")


def build_session(app_name: str = "tidemark", master: str | None = None, **conf) -> SparkSession:
    """A session with UTC time, adaptive execution and dynamic partition overwrite on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


MB = 1 << 20


def scale_conf(input_bytes: int, target_partition_bytes: int = 512 * MB, max_partitions: int = 200_000) -> dict:
    """Shuffle and scan sizing for an input of ``input_bytes``.

    Shuffles start with enough partitions that none exceeds the target size
    (adaptive execution then merges the small ones and splits skewed ones);
    scans read splits of the same size.  For 100 TB and 512 MB targets this
    gives about 200,000 initial shuffle partitions.
    """
    partitions = max(8, min(max_partitions, -(-int(input_bytes) // target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
    }


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context).  Only on a local master with neither set is a temporary
    folder created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tidemark-")
    log.warning("spark.checkpoint.dir unset; using local folder %s", root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return posixpath.join(shared_root(spark), "tidemark", f"{label}-{uuid.uuid4().hex[:12]}")
