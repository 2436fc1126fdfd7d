"""What a stream has written: the changes of every micro-batch, and now and then a full copy.

Batch N goes into ``kind=changes/batch_id=N``. Every ``FULL_EVERY`` batches the current row of
each key is also written, into ``kind=full/batch_id=N``. Readers need only the last full copy
and the changes after it, however long the stream has run; older folders are not read any more.
A batch that is replayed after a restart writes its own folders again.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FULL_EVERY = 50


def recent(history: DataFrame) -> DataFrame:
    """The last full copy and the changes after it.

    A full copy counts once a later batch exists, which shows that it was written to its end.
    """
    folders = re.findall(r"kind=(\w+)/batch_id=(\d+)/", "\n".join(history.inputFiles()))
    last = max((int(n) for kind, n in folders if kind == "changes"), default=-1)
    start = max((int(n) for kind, n in folders if kind == "full" and int(n) < last), default=-1)
    kind, batch = F.col("kind"), F.col("batch_id")
    return history.where(((kind == "full") & (batch == start)) | ((kind == "changes") & (batch > start)))


def current(history: DataFrame, key: str) -> DataFrame:
    """The latest written row of every key."""
    values = [c for c in history.columns if c not in (key, "kind", "batch_id")]
    latest = recent(history).groupBy(key).agg(F.max_by(F.struct(*values), "batch_id").alias("_latest"))
    return latest.select(key, "_latest.*")


def history_writer(target_path: str, key: str, full_every: int = FULL_EVERY):
    """Writes each micro-batch of changed rows, one row per key, for ``foreachBatch``."""
    root = target_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/kind=changes/batch_id={batch_id}")
        if batch_id and batch_id % full_every == 0:
            rows = current(batch.sparkSession.read.parquet(root), key)
            rows.write.mode("overwrite").parquet(f"{root}/kind=full/batch_id={batch_id}")

    return write_batch
