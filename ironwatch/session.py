"""Spark session settings the library relies on.

All epoch-millisecond arithmetic is done on BIGINT columns, but timestamps are rendered and truncated in the
session time zone, so the session must run in UTC.  Adaptive execution re-plans joins and aggregations from
runtime sizes (broadcasting only what it has measured as small, splitting skewed partitions).
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # deep join pipelines with many aliased columns make constraint inference expensive at planning time
    "spark.sql.constraintPropagation.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators depend on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "ironwatch", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.  The web UI stays off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new path for intermediate results in the shared checkpoint folder.  Only a session on a single machine may do
    without one; it gets a temporary folder."""
    root = checkpoint_dir(spark)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ironwatch-")
    return f"{root.rstrip('/')}/ironwatch-{purpose}-{uuid.uuid4().hex}"


def materialize(df):
    """Cut a long lineage before iterative work (model fitting, repeated reads).

    With a shared checkpoint folder configured (``spark.checkpoint.dir`` or the context's checkpoint dir) the frame
    is written there with a reliable ``checkpoint()``, so a lost executor re-reads it instead of recomputing the
    lineage.  Without one, it is persisted to memory and disk."""
    from pyspark import StorageLevel

    spark = df.sparkSession
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder and not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
