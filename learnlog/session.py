"""Session settings and the shared work folder.

The settings favour large inputs: adaptive execution re-plans joins at run
time (small fitted tables become broadcast joins only after their measured
size is known) and splits skewed join partitions.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Post-shuffle partitions of about 128 MB; scan splits of 256 MB.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # A log placed by learner and time block stays there when joined by further keys, such as the test.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Streaming de-duplication state grows with distinct row_ids: keep it in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "learnlog",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def rows_in_place(spark: SparkSession) -> Iterator[None]:
    """Plan joins so that rows placed by some of their keys stay there, whatever the session's setting."""
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, DEFAULT_CONF[name])
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode, a fresh
    folder is made and registered so that ``checkpoint()`` also works.
    On a cluster a missing setting is an error: a machine-local folder
    would not be visible to the executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="learnlog-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A folder for one run of ``job``: under ``out_dir`` or the shared folder."""
    base = out_dir or os.path.join(shared_dir(spark), "learnlog-runs")
    return os.path.join(base, job, uuid.uuid4().hex[:12])
