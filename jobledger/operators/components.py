"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.session import written


def _toward_lowest(links: DataFrame) -> DataFrame:
    """One round: every node's links move to the lowest node it is linked with.

    First the higher neighbours of a node are moved, then the lower ones. Nodes get only a
    minimum from their neighbours, never a list of them. The minima are written before they
    are joined: Spark splits a crowded key only if both sides come straight from a table, and
    a node with very many links is such a key.
    """
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = written(both.groupBy(F.col("high").alias("node")).agg(F.min(F.least("low", "high")).alias("root")), "lowest")
    higher = links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    moved = higher.join(lowest, "node").select(F.col("other").alias("high"), F.col("root").alias("low"))
    moved = written(moved.distinct(), "moved")
    lowest = written(moved.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")), "lowest")
    lower = moved.select(F.col("high").alias("node"), F.col("low").alias("other")).join(lowest, "node")
    return (
        lower.where("other <> root")
        .select(F.col("other").alias("high"), F.col("root").alias("low"))
        .unionByName(lowest.select(F.col("node").alias("high"), F.col("root").alias("low")))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """(node, component): the lowest node that each linked node can reach.

    ``links`` has the columns ``high`` and ``low`` with ``low < high``. Nodes without links
    and the lowest nodes themselves are not in the result. Rounds go on until nothing moves;
    their number grows with the logarithm of the longest chain.
    """
    measure = [F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))]
    links = written(links.distinct(), "links")
    before = links.agg(*measure).first()
    while before[0]:
        links = written(_toward_lowest(links), "links")
        now = links.agg(*measure).first()
        if now == before:
            break
        before = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
