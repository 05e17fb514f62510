"""Spark session settings the jobs are written for, and the shared staging folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings the jobs assume. Times are handled as zone-free wall clocks, but a
# UTC session keeps any timestamp the user prints unambiguous. Adaptive
# execution coalesces small shuffle partitions, turns joins with a small
# runtime side into broadcasts, and splits skewed join partitions (a campus
# account can hold a large share of all reads).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gridlens", conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Where neither is set, it is a folder in the session's warehouse, which a
    cluster keeps on shared storage too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if os.path.basename(current).count("-") == 4 else current
    warehouse = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    spark.sparkContext.setCheckpointDir(warehouse)
    return warehouse


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """A digest of the names, sizes and modification times of all files below a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


def staging_dir(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """A folder under the checkpoint root for the staged tables of one state of an input folder.

    While the input stays the same, so does the folder: a rerun after a stop
    finds what was finished. Changed input gets a new folder, where every stage
    runs again.
    """
    digest = hashlib.sha1(f"{data_dir.rstrip('/')} {input_fingerprint(spark, data_dir)}".encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/gridlens/{purpose}/{digest}"
