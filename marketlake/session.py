"""Session settings and the shared work folder used by jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC wall clock, adaptive execution, JSON objects that repeat a key,
#: and streaming state on the executors' disks, of which a batch saves the changes only.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on (idempotent)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is used as is.  Only a local
    session without one gets a temporary folder; on a cluster that would be
    different on each machine, so a missing setting is an error there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_dir(spark: SparkSession, name: str) -> str:
    """A folder that no other run uses, for a job whose caller names none.

    It lies under ``spark.marketlake.root``, or under the checkpoint folder if
    that isn't set.
    """
    root = spark.conf.get("spark.marketlake.root", None) or checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "marketlake", f"{name}-{uuid.uuid4().hex}"])
