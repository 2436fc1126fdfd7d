"""Spark session settings and the shared folder for written intermediate tables."""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins from measured
# sizes (broadcasting only what is proven small), coalesces small shuffle partitions and
# splits skewed join partitions.
ADAPTIVE = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}
# Stream de-duplication keeps every key seen; RocksDB keeps that state on local disk.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "jobledger") -> SparkSession:
    """A session for running the jobs on one machine (tests, timing, the CLI)."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(ADAPTIVE)
    settings.update(
        {
            "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE,
        }
    )
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _local_root(master: str) -> str:
    if not re.fullmatch(r"local(\[[^\]]*\])?", master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return tempfile.mkdtemp(prefix="jobledger-")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is
    set, a session on one machine gets a fresh local folder; on a cluster, where executors
    do not see each other's disks, this raises ``ValueError``.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        root = _local_root(context.master)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    stamp = _dt.datetime.now().strftime("%Y%m%d_%H%M%S")
    return f"{shared_root(spark)}/jobledger/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes a table into a new folder under the shared root and reads it back.

    Later steps then start from files that every executor can read again, so a lost
    executor costs a re-read and not the steps before it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reliable(df: DataFrame) -> DataFrame:
    """Materialises a DataFrame into the shared checkpoint folder and cuts its lineage.

    Used where one intermediate feeds several outputs: it is computed once, and a lost
    executor costs a re-read of the written files, not a recomputation from the exports.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
