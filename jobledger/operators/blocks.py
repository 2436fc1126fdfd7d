"""Stored tables that loads bring up to date block by block.

Keys rise with time, so a table is cut into blocks of consecutive keys and a load touches few of
them. New contents of a block are written beside the old ones, and a log says which folders hold
each block. A load adds to the log once, at its end, for all tables it changed: if it stops
part-way, every table is as it was, and the load can simply be started again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KEYS_PER_BLOCK = 100_000
_LOG = "version long, table_name string, block long, folder string, replaces boolean"


def block_of(key: str, size: int = KEYS_PER_BLOCK) -> Column:
    """The block of a whole-number key; rows without one share block -1."""
    return F.coalesce(F.floor(F.col(key) / size), F.lit(-1)).cast("long").alias("block")


def touched_blocks(*tables: DataFrame) -> set[int]:
    """The blocks that occur in the tables: a few for a load, one per ``KEYS_PER_BLOCK`` keys at most."""
    return {row[0] for table in tables for row in table.select("block").distinct().collect()}


class BlockStore:
    """The tables below one folder as the last finished load left them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        try:
            log = spark.read.schema(_LOG).parquet(f"{folder}/log")
            entries = F.sort_array(F.collect_list(F.struct("version", "folder", "replaces"))).alias("entries")
            blocks = log.groupBy("table_name", "block").agg(entries).collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            blocks = []
        self.version, self.folders = 0, {}
        for table, block, entries in blocks:
            current: list[str] = []
            for entry in entries:
                current = [*([] if entry["replaces"] else current), entry["folder"]]
            self.folders[table, block] = current
            self.version = max(self.version, entries[-1]["version"])

    def rows(self, table: str, schema: StructType | str, blocks: set[int] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its blocks."""
        found = [folder for (name, block), own in self.folders.items() if name == table and (blocks is None or block in blocks) for folder in own]
        if not found:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*sorted(found))

    def finish(self, replaced: dict[str, DataFrame], added: dict[str, DataFrame] | None = None) -> BlockStore:
        """Ends a load: its tables become current together; returns the store after it.

        Every table has a column ``block``. Tables in ``replaced`` take the place of the blocks
        they hold, those in ``added`` join what is there; other blocks stay as they are.
        """
        log = []
        for tables, replaces in ((replaced, True), (added or {}, False)):
            for name, table in tables.items():
                folder = f"{self.folder}/{name}/{self.version + 1}-{uuid.uuid4().hex[:8]}"
                table.hint("rebalance", F.col("block")).write.partitionBy("block").parquet(folder)
                for block in touched_blocks(self.spark.read.schema("block long").parquet(folder)):
                    log.append((self.version + 1, name, block, f"{folder}/block={block}", replaces))
        if log:
            self.spark.createDataFrame(log, _LOG).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        return BlockStore(self.spark, self.folder)
