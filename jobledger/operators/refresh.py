"""The nightly refresh: stored orders, lines and margins follow each night's export.

Only lines that are not stored yet are added to the totals of their orders, so neither old
lines nor orders that a night does not touch are computed again. Lines may arrive before
their order; they count once it is known.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.functions import money
from jobledger.operators.blocks import BlockStore, block_of, touched_blocks
from jobledger.operators.dedupe import ORDER_KEY, latest_orders
from jobledger.operators.ledger import LABOR, MATERIAL, TRIP, material_amounts
from jobledger.session import written
from jobledger.sources.tables import Tables

ORDERS = "cod_incidencia long, fecha_finalizacion timestamp_ntz, estado string"
LINES = "id binary, cod_incidencia long, coste decimal(30,4), venta decimal(30,4), n long"
MARGINS = "cod_incidencia long, known boolean, estado string, coste decimal(30,4), venta decimal(30,4), noche int"
RUNS = "noche int, table_name string, n_read long, n_added long, n_changed long"


def _lines(tables: Tables) -> DataFrame:
    """Every line with an ``id`` and the number ``n`` of its copies that count.

    A keyed line is known by its key and counts once. Other lines are known by their content,
    and all of them count.
    """
    keys = {LABOR: "cod_mano_obra", TRIP: "cod_desplazamiento"}
    amounts = {
        LABOR: (F.col("coste"), F.col("venta")),
        MATERIAL: material_amounts(tables.materials),
        TRIP: (F.col("precio_coste"), F.col("precio_venta")),
    }
    parts = []
    for kind, lines in ((LABOR, tables.labor), (MATERIAL, tables.materials), (TRIP, tables.trips)):
        key = F.col(keys[kind]).cast("string") if kind in keys else F.lit(None).cast("string")
        content = F.to_json(F.struct(*sorted(lines.columns)))
        coste, venta = (F.coalesce(amount, F.lit(0)).cast("decimal(30,4)") for amount in amounts[kind])
        parts.append(
            lines.select(
                F.unhex(F.md5(F.concat(F.lit(f"{kind} "), F.coalesce(key, content)))).alias("id"),
                ORDER_KEY,
                coste.alias("coste"),
                venta.alias("venta"),
                key.isNull().alias("keyless"),
                # Keys of lines rise with time, as those of orders do.
                block_of(keys.get(kind, ORDER_KEY)),
            )
        )
    counts = F.when(F.first("keyless"), F.count("*")).otherwise(1)
    return reduce(DataFrame.unionByName, parts).groupBy("id", ORDER_KEY, "coste", "venta", "block").agg(counts.cast("long").alias("n"))


def refresh(spark: SparkSession, export: Tables, night: int, folder: str) -> DataFrame:
    """Brings the stored tables below ``folder`` up to date with one export; returns the margins.

    A repeated export changes nothing, and a run that stopped part-way is started again with the
    same arguments. ``runs`` logs for each night the rows read, added and changed per table.
    """
    store = BlockStore(spark, folder)
    lines = written(_lines(export), "night_lines")
    known = store.rows("lines", LINES, touched_blocks(lines)).groupBy("id").agg(F.sum("n").alias("stored"))
    missing = F.col("n") - F.coalesce("stored", F.lit(0))
    new_lines = written(lines.join(known, "id", "left").withColumn("n", missing).where("n > 0").drop("stored"), "new_lines")
    columns = ["estado", "fecha_finalizacion"]
    orders = written(latest_orders(export.work_orders, columns).select("*", block_of(ORDER_KEY)), "night_orders")

    amounts = [money.exact_sum(F.col(name) * F.col("n")).cast("decimal(30,4)").alias(f"new_{name}") for name in ("coste", "venta")]
    sums = new_lines.where(F.col(ORDER_KEY).isNotNull()).groupBy(ORDER_KEY).agg(*amounts)
    sums = written(sums.select("*", block_of(ORDER_KEY)), "new_amounts")
    blocks = touched_blocks(orders, sums)
    before = store.rows("orders", ORDERS, touched_blocks(orders)).select(ORDER_KEY, *columns)
    merged = written(latest_orders(before.unionByName(orders.select(ORDER_KEY, *columns)), columns).select("*", block_of(ORDER_KEY)), "merged_orders")

    stored = store.rows("margins", MARGINS, blocks).withColumnsRenamed({"estado": "old_estado", "coste": "old_coste", "venta": "old_venta"})
    joined = stored.join(merged.select(ORDER_KEY, "estado", F.lit(True).alias("seen")), ORDER_KEY, "full").join(sums.drop("block"), ORDER_KEY, "full")
    old = {name: F.coalesce(f"old_{name}", F.lit(0)) for name in ("coste", "venta")}
    new = {name: (old[name] + F.coalesce(f"new_{name}", F.lit(0))).cast("decimal(30,4)") for name in old}
    was_known, seen = F.coalesce("known", F.lit(False)), F.coalesce("seen", F.lit(False))
    estado = F.when(seen, F.col("estado")).otherwise(F.col("old_estado"))
    same = was_known & estado.eqNullSafe(F.col("old_estado"))
    for name in old:
        same &= money.cents(new[name]) == money.cents(old[name])
    margins = written(
        joined.select(
            ORDER_KEY,
            (was_known | seen).alias("known"),
            estado.alias("estado"),
            *[new[name].alias(name) for name in new],
            F.when(same, F.col("noche")).otherwise(F.lit(night)).cast("int").alias("noche"),
            block_of(ORDER_KEY),
            F.when(~same & (seen | was_known), F.when(was_known, "changed").otherwise("added")).alias("done"),
        ),
        "merged_margins",
    )
    done = dict(margins.where("done is not null").groupBy("done").count().collect())
    counts = [
        (night, "orders", export.work_orders.count(), done.get("added", 0), done.get("changed", 0)),
        (night, "lines", lines.agg(F.sum("n")).first()[0] or 0, new_lines.agg(F.sum("n")).first()[0] or 0, 0),
    ]
    runs = spark.createDataFrame(counts, RUNS).withColumn("block", F.lit(store.version + 1).cast("long"))
    after = store.finish({"orders": merged, "margins": margins.drop("done")}, {"lines": new_lines, "runs": runs})
    return current_margins(after)


def current_margins(store: BlockStore) -> DataFrame:
    """Status, sale, cost and margin of each stored order, and the night that last changed them."""
    sale, cost = F.col("venta"), F.col("coste")
    return store.rows("margins", MARGINS).where("known").select(
        ORDER_KEY, "estado", money.cents(sale).alias("ventas"), money.cents(cost).alias("costes"), money.cents(sale - cost).alias("margen"), "noche"
    )
