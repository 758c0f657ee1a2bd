"""Session helpers: a sensibly configured session and the shared work folder.

Jobs that write (landing tables, stream checkpoints, staged snapshots) put their
files under the cluster's shared folder, the one named by ``spark.checkpoint.dir``.
Every executor and the driver can reach it, so a lost executor never takes data
with it. Only a session on a ``local`` master, whose tasks all run on one machine,
falls back to a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a job of this library. Adaptive execution re-plans joins and
# aggregates from runtime sizes, splits skewed join partitions (one film can hold a
# tenth of all copies) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "sluice", **conf: str) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    ``conf`` entries (Spark keys, passed as ``**{"spark.x": "y"}``) override or
    extend ``RECOMMENDED_CONF``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this application's files.

    Taken from the checkpoint folder of the running context, else from
    ``spark.checkpoint.dir``. When neither is set, a ``local[...]`` master gets
    a fresh temporary folder (one machine runs every task); any other master
    raises, since a guessed local path would lose data on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if (sc.master or "").startswith("local"):
        # One machine runs every executor, so its own folder is shared by all.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, unique to one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog identifier that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
