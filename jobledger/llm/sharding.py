"""Deals documents into equal shards that all hold the sources in the same proportions.

The rows of each source are shuffled by a seeded hash and ranked. Ordered by rank divided by
the size of their source, all sources lie evenly interleaved, so any run of consecutive rows
has the mixture of the whole table, and equal cuts make the shards.

Both orders are found without sorting a source, or the table, in one task: rows are counted
per small range of an order, then numbered inside their range from where it starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import MapType, VariantType

from jobledger.llm.tables import stored

#: Each order is cut into 2 to this power ranges, which tasks number one by one.
RANGE_BITS = 14


def _numbered(rows: DataFrame, order: list[str], source: list[str] = []) -> DataFrame:
    """Adds ``place`` in the order of its source, from 0, and ``total``, the rows of that order.

    ``rows`` have a ``range`` that rises with the order.
    """
    whole = Window.partitionBy(*source)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*source, "range").count().select(
        *source,
        "range",
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
        F.sum("count").over(whole).alias("total"),
    )
    inside = F.row_number().over(Window.partitionBy(*source, "range").orderBy(*order))
    joined = rows.withColumn("inside", inside).join(starts, [*source, "range"])
    return joined.withColumn("place", F.col("start") + F.col("inside") - 1).drop("range", "inside", "start")


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def interleave_shards(docs: DataFrame, n_shards: int, source_col: str = "source", seed: int = 0) -> DataFrame:
    """All rows of ``docs`` with their ``shard`` (from 0) and their ``slot`` in it (from 0, gapless).

    Shards differ by one row at most. Read in the order of its slots, a shard has the mixture of
    the whole table from its first rows on.

    A null source is a source like any other. Repeated rows are dealt one by one, and an empty
    table gives an empty result. Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    All columns go through two shuffles: pass those that matter and join the others later.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    hashed = [F.col(f"`{x.name}`") for x in docs.schema if not isinstance(x.dataType, (MapType, VariantType))]
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.col(source_col).alias("name")).alias("source"),  # never null itself, so it can be joined
        F.xxhash64(F.lit(seed), *hashed).alias("shuffled"),
    ).withColumn("range", F.shiftrightunsigned("shuffled", 64 - RANGE_BITS))
    ranked = _numbered(rows, ["shuffled"], ["source"])
    share = (F.col("place") + 0.5) / F.col("total")
    ordered = ranked.select("row", "source", share.alias("share"), F.floor(share * (1 << RANGE_BITS)).alias("range"))
    dealt = _numbered(stored(ordered, "interleaved"), ["share", "source"])
    place, total, count = F.col("place"), F.col("total"), F.lit(n_shards).cast("long")
    shard = _div(place * count, total)
    first = _div(shard * total + count - 1, count)
    kept = [F.col(f"row.`{name}`") for name in docs.columns if name not in ("shard", "slot")]
    return dealt.select(*kept, shard.cast("int").alias("shard"), (place - first).alias("slot"))


def write_shards(dealt: DataFrame, folder: str, rows_per_file: int = 1_000_000) -> None:
    """Writes one folder ``shard=N`` for each shard; within a file, rows lie in the order of their slots.

    A shard is split into files of consecutive slots, so its size does not matter to a task.
    """
    parts = dealt.repartition("shard", F.floor(F.col("slot") / rows_per_file))
    parts.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
