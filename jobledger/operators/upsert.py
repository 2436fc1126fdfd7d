"""Keeps stored work orders up to date: later versions of an order replace earlier ones.

The target is stored in blocks of order keys (see ``blocks``). A load rewrites the blocks for
which it brings something new and leaves all others as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.operators.blocks import BlockStore, block_of, touched_blocks
from jobledger.operators.dedupe import ORDER_KEY, latest_orders
from jobledger.sources.schemas import WORK_ORDERS


def current_orders(spark: SparkSession, target: str) -> DataFrame:
    """The stored work orders, one whole row per order key; empty before the first load."""
    return BlockStore(spark, target).rows("orders", WORK_ORDERS)


def _blocks_with_news(batch: DataFrame, store: BlockStore) -> set[int]:
    """The blocks with an order or a version of one that is neither stored nor older than the stored one.

    New orders and later versions show in few columns. Only blocks without any are compared by
    the hash of whole rows, and in neither case are whole rows moved.
    """
    version = F.struct("fecha_finalizacion", "estado").alias("version")  # compared in this order, null lowest
    # A hash skips nulls, so it also takes in which values are null.
    parts = [part for column in WORK_ORDERS.fieldNames() for part in (F.isnull(column), F.col(column))]
    same_order = F.col(f"new.{ORDER_KEY}") == F.col(f"old.{ORDER_KEY}")
    same_row = (F.col("old.version") == F.col("new.version")) & (F.col("old.contents") == F.col("new.contents"))
    known = same_order & ((F.col("old.version") > F.col("new.version")) | same_row)
    news, rest = set(), touched_blocks(batch)
    for contents in (F.lit(0), F.xxhash64(*parts)):
        compared = [ORDER_KEY, version, contents.alias("contents")]
        new = batch.where(F.col("block").isin(rest)).select("block", *compared).alias("new")
        old = store.rows("orders", WORK_ORDERS, rest).select(*compared).alias("old")
        found = touched_blocks(new.join(old, known, "left_anti"))
        news, rest = news | found, rest - found
    return news


def upsert_orders(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Merges an export into the target and returns the table after it.

    The row with the latest close time, then status, is kept for each key, whether it was
    stored or has just arrived, so neither the order of loads nor a repeated load matters.
    """
    store, columns = BlockStore(spark, target), WORK_ORDERS.fieldNames()
    stored, batch = store.rows("orders", WORK_ORDERS), batch.select(*columns, block_of(ORDER_KEY))
    if store.version:
        blocks = _blocks_with_news(batch, store)
        if not blocks:
            return stored
        stored, batch = store.rows("orders", WORK_ORDERS, blocks), batch.where(F.col("block").isin(blocks))
    merged = latest_orders(stored.unionByName(batch.drop("block")), columns)
    return store.finish({"orders": merged.select(*columns, block_of(ORDER_KEY))}).rows("orders", WORK_ORDERS)


def order_versions(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Status and close time of each stored order, and how many versions were exported."""
    versions = exported.groupBy(ORDER_KEY).agg(
        F.count_distinct(F.struct("estado", "fecha_finalizacion")).alias("n_versions")
    )
    return stored.select(ORDER_KEY, "estado", "fecha_finalizacion").join(versions, ORDER_KEY)


# Reference SQL (DuckDB dialect): the target after the export was loaded any number of times.
ORDER_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT cod_incidencia, estado, fecha_finalizacion FROM work_orders)
SELECT *, count(*) OVER (PARTITION BY cod_incidencia) AS n_versions FROM v
QUALIFY row_number() OVER (PARTITION BY cod_incidencia ORDER BY fecha_finalizacion DESC NULLS LAST,
  estado DESC NULLS LAST) = 1
"""
