"""Session helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """Make day, hour and timestamp parsing follow UTC, as the ledger does."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


# State of account-days grows with accounts and days. RocksDB keeps it on the executors' disks instead of
# their heap, and each micro-batch checkpoints only what it changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def keep_stream_state_on_disk(spark: SparkSession) -> None:
    """Use the RocksDB state store for new streams; a stream that resumes keeps the store it began with."""
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create a session with the settings the jobs rely on.

    Adaptive execution stays on so Spark can coalesce small shuffle
    partitions, split skewed join partitions and switch a join to broadcast
    once the real size of a side is known.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config(map=STATE_STORE))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and job output.

    Taken from ``spark.checkpoint.dir``, which a cluster sets to a folder every
    executor can reach. Only a local session without that setting gets a fresh
    folder of its own.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the checkpoint root for one run (not created)."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
