"""Spark session settings and the shared work folder.

Jobs that write intermediate or output tables without an explicit target put
them under the folder the cluster names in ``spark.checkpoint.dir`` (a shared
file system on a cluster).  Only when no such folder is configured -- a local
run or a test -- does :func:`work_root` create one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings for large runs: adaptive execution coalesces small shuffle
# partitions and splits skewed ones at run time; the session time zone is UTC
# so that dates derived from timestamps do not depend on the machine.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "carlot", master: str | None = None,
                shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in SCALE_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is configured."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints.

    Uses the session's checkpoint folder.  When none is set (local runs and
    tests only), a fresh temporary folder becomes the checkpoint folder.
    """
    d = checkpoint_dir(spark)
    if d is None:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        d = tempfile.mkdtemp(prefix="carlot-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the work root for one run's output."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m"):
    """Jobs run inside hand at most about ``size`` of rows to Python at a time.

    By default a Python worker gets up to 10,000 rows or 64 MB at once, which is
    much where a row holds a whole page or an index block.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
