"""Session helpers: recommended settings and the shared checkpoint location."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job of this library is written for. Timestamps are UTC
# throughout; AQE coalesces small shuffles and splits skewed join partitions
# (one match key can hold a large share of all records); checkpoint files of
# materialised intermediates are removed once nothing refers to them; keyed
# streaming state lives in RocksDB rather than on the JVM heap.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "reliefmatch",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Streaming jobs and lineage cuts write below it, and it becomes the
    context's checkpoint directory. On a cluster it must be set: every
    executor and a restarted driver have to see the same files. Only a
    local-mode session, whose single machine is the whole cluster, gets a
    fresh temporary folder when none is named.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        root = tempfile.mkdtemp(prefix="reliefmatch-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/reliefmatch/{purpose}/{uuid.uuid4().hex}"


_SHIPPED_CONTEXTS: set[str] = set()


def ship_to_workers(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Pandas functions are sent to workers by reference to their module, so
    the workers must import ``reliefmatch``. Once per Spark context the
    package is zipped and distributed with ``addPyFile`` (a no-op for
    workers that already have it installed).
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_CONTEXTS:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="reliefmatch-lib-"), "reliefmatch.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED_CONTEXTS.add(sc.applicationId)
