"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Runtime SQL settings every job needs.  Weeks, months and cut-offs are
# defined in UTC, and adaptive execution re-plans joins and partition counts
# from real shuffle sizes (broadcast only when the measured side is small,
# split skewed join partitions, coalesce tiny partitions).
_REQUIRED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session settings the operators depend on and return ``spark``."""
    for key, value in _REQUIRED.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _checkpoint_root(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return sc.getConf().get("spark.checkpoint.dir", None)


def workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's written tables and landing pages.

    The folder lies under the cluster's shared ``spark.checkpoint.dir``; a
    cluster that names none is an error, since its executors could not read
    each other's files.  Only a local session gets a temporary folder instead.
    """
    root = _checkpoint_root(spark)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="activity-engine-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs the tasks that were running, not
    the steps before.  A written table also has a known size, from which Spark
    picks its joins, and as a plain scan it lets adaptive execution split
    skewed join partitions on either side.  The table stays until the
    checkpoint folder is cleaned, because results are computed lazily from it.
    """
    path = workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        workspace(spark, "checkpoints")
