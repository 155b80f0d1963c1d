"""Session helpers: building a session for the command line, and the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the command line applies on top of whatever spark-submit passes.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming totals keep one state row per city, year or address; RocksDB keeps large state off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "linetally") -> SparkSession:
    """A session for jobs started from the command line; cluster settings come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder checkpoint() writes to, taken from `spark.checkpoint.dir`.

    On a cluster the setting must name a shared folder and is required. Only a
    local-mode session without it gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linetally-checkpoint-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """The name of a folder that does not exist yet, beside the saved results."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def saved(df):
    """Computes `df` now and cuts its lineage with checkpoint(), for results read by several steps.

    Later steps read the saved rows instead of recomputing them, and a lost
    executor does not force a recomputation from the source.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
