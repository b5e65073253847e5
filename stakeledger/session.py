"""Session settings and shared working folders.

Every job pins the session time zone to UTC, because day partitions and all
date arithmetic are defined on UTC dates.  Jobs that write intermediate or
output tables get a fresh folder below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so that a lost executor can always re-read what an
earlier stage wrote.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode (tests), a
    fresh local folder is created and registered as the checkpoint folder of
    the context.  On a cluster the setting is required: a folder on the
    driver's disk is not visible to the executors.
    """
    root = spark.conf.get(_ROOT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(_ROOT_KEY, None)
    if not root:
        existing = spark.sparkContext.getCheckpointDir()
        if existing:
            root = existing.rsplit("/", 1)[0]
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_ROOT_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="run-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session."""
    use_utc(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    shared_root(spark)
    return spark
