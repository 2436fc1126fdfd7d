"""Parts: what unpriced lines cost, which parts go together, and what a van should carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions import money
from jobledger.functions.text import plain_upper
from jobledger.operators.dedupe import ORDER_KEY, latest_orders
from jobledger.plans.margin import order_margins
from jobledger.session import written
from jobledger.sources.tables import Tables

#: A set of parts recurs if this share of a job type's orders, and this many of them, use it whole.
LEAST_SHARE = 0.01
LEAST_ORDERS = 2


def part_code(col: str = "cod_pieza") -> Column:
    """The trimmed catalogue code; null for null, blank and '0', which name no part."""
    code = F.trim(col)
    return F.when(~code.isin("", "0"), code)


# --- Costs of unpriced lines ---


def price_lines(tables: Tables) -> DataFrame:
    """Every material line with the part's last known cost where it has none itself.

    Columns: ``cod_incidencia, cod_pieza, descripcion, unidades, precio_coste`` as recorded,
    ``fecha`` of the order, ``coste_aplicado`` and ``fecha_precio``. Lines without a catalogue
    code are one part if their descriptions are equal. The cost comes from the latest priced
    line up to the order's date, the highest if several are equally late; an order without a
    date neither gives nor takes one.

    The lines of one part are looked at day by day, and each day starts from the last cost of
    earlier days, so a part that most jobs use is spread over as many tasks as there are days.
    """
    dates = written(latest_orders(tables.work_orders, ["fecha_incidencia"], then_by=["fecha_incidencia"]), "order_dates")
    described = F.nullif(F.lower(F.trim("descripcion")), F.lit(""))
    part = F.coalesce(F.concat(F.lit("code "), part_code()), F.concat(F.lit("text "), described))
    own = tables.materials.select(ORDER_KEY, "cod_pieza", "descripcion", "unidades", "precio_coste")
    joined = own.join(dates, ORDER_KEY, "left").withColumnRenamed("fecha_incidencia", "fecha")
    price = F.when(F.col("precio_coste") > 0, F.struct("fecha", "precio_coste"))
    usable = F.col("fecha").isNotNull() & part.isNotNull()
    lines = written(
        joined.select(
            "*",
            F.when(usable, part).alias("_part"),
            # Lines that take no part in this are spread by their content.
            F.when(usable, F.datediff("fecha", F.lit("1970-01-01"))).otherwise(F.hash(*own.columns)).alias("_day"),
            F.when(usable, price).alias("_price"),
        ),
        "dated_lines",
    )
    days = lines.where("_part is not null").groupBy("_part", "_day").agg(F.max("_price").alias("_last"))
    earlier_days = Window.partitionBy("_part").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = written(days.select("_part", "_day", F.max("_last").over(earlier_days).alias("_before")).where("_before is not null"), "day_prices")
    so_far = Window.partitionBy("_part", "_day").orderBy("fecha").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = lines.withColumn("_today", F.when(F.col("_part").isNotNull(), F.max("_price").over(so_far)))
    found = found.join(before, ["_part", "_day"], "left").withColumn("_found", F.coalesce("_today", "_before"))
    priced = F.col("precio_coste") > 0
    return found.select(
        *own.columns,
        "fecha",
        F.when(priced, F.col("precio_coste")).otherwise(F.col("_found.precio_coste")).alias("coste_aplicado"),
        F.when(priced, F.col("fecha")).otherwise(F.col("_found.fecha")).alias("fecha_precio"),
    )


def restated_margins(tables: Tables, priced_lines: DataFrame) -> DataFrame:
    """Order margins as recorded and with the costs of ``price_lines``.

    Columns: ``cod_incidencia, ventas, costes, margen, costes_aplicados, margen_aplicado``.
    """
    missing = F.col("unidades") * F.when(~F.coalesce(F.col("precio_coste") > 0, F.lit(False)), F.col("coste_aplicado") - F.coalesce("precio_coste", F.lit(0)))
    added = priced_lines.groupBy(ORDER_KEY).agg(money.exact_sum(missing).alias("_added"))
    costs = F.col("coste_exact") + F.coalesce("_added", F.lit(0))
    return order_margins(tables, []).join(added, ORDER_KEY, "left").select(
        ORDER_KEY,
        money.cents(F.col("venta_exact")).alias("ventas"),
        money.cents(F.col("coste_exact")).alias("costes"),
        money.cents(F.col("venta_exact") - F.col("coste_exact")).alias("margen"),
        money.cents(costs).alias("costes_aplicados"),
        money.cents(F.col("venta_exact") - costs).alias("margen_aplicado"),
    )


# --- Parts per job ---


def _parts_of_orders(materials: DataFrame, orders: DataFrame) -> DataFrame:
    """The distinct catalogue parts of each order, with the columns of ``orders``."""
    used = materials.select(ORDER_KEY, part_code().alias("cod_pieza")).where("cod_pieza is not null").distinct()
    return used.join(orders, ORDER_KEY)


def van_stock(tables: Tables) -> DataFrame:
    """Parts that a van of each province carries so that over half of the jobs need no second trip.

    One row per ``provincia`` and ``cod_pieza``, with ``n_jobs``, the province's jobs that use it.
    A job is spared if all of its parts are carried.

    Parts are first taken by the number of jobs until over half are spared: with parts ranked,
    a job is spared as soon as its last part is in. Then parts that the spared jobs can do
    without are dropped in rounds, those that cost the fewest jobs first, while over half stay
    spared. Each round drops as many as their jobs, added up, allow; so rounds are few.
    """
    latest = latest_orders(tables.work_orders, ["provincia_sede"], then_by=["provincia_sede"])
    provinces = latest.select(ORDER_KEY, plain_upper(F.col("provincia_sede")).alias("provincia")).where("provincia is not null")
    used = written(_parts_of_orders(tables.materials, provinces), "job_parts")
    parts = used.groupBy("provincia", "cod_pieza").agg(F.count("*").alias("n_jobs"))
    by_use = Window.partitionBy("provincia").orderBy(F.desc("n_jobs"), "cod_pieza")
    ranked = written(parts.withColumn("rank", F.row_number().over(by_use)), "ranked_parts")
    jobs = written(
        used.join(ranked, ["provincia", "cod_pieza"]).groupBy("provincia", ORDER_KEY).agg(F.max("rank").alias("last")), "job_ranks"
    )
    province = Window.partitionBy("provincia")
    enough = (
        jobs.groupBy("provincia", "last")
        .count()
        .select(
            "provincia",
            "last",
            F.sum("count").over(province.orderBy("last")).alias("spared"),
            F.sum("count").over(province).alias("jobs"),
        )
        .where("2 * spared > jobs")
        .groupBy("provincia")
        .agg(F.min(F.struct("last", "spared", "jobs")).alias("x"))
        # Jobs that may be lost again: more than half must stay.
        .select("provincia", F.col("x.last").alias("most"), F.expr("x.spared - x.jobs div 2 - 1").alias("spare"))
    )
    carried = written(ranked.join(enough, "provincia").where("rank <= most").select("provincia", "cod_pieza", "n_jobs"), "carried")
    spared = written(
        used.join(jobs.join(enough, "provincia").where("last <= most").select(ORDER_KEY), ORDER_KEY), "spared_jobs"
    )
    spare = written(enough.select("provincia", "spare"), "spare_jobs")
    while True:
        needed = spared.groupBy("provincia", "cod_pieza").agg(F.count("*").alias("lost"))
        costs = carried.join(needed, ["provincia", "cod_pieza"], "left").fillna(0, ["lost"])
        so_far = F.sum("lost").over(province.orderBy("lost", F.desc("cod_pieza")).rowsBetween(Window.unboundedPreceding, 0))
        dropped = written(
            costs.withColumn("so_far", so_far).join(spare, "provincia").where("so_far <= spare").select("provincia", "cod_pieza"), "dropped"
        )
        if dropped.isEmpty():
            return carried
        lost = spared.join(dropped, ["provincia", "cod_pieza"]).select("provincia", ORDER_KEY).distinct()
        fewer = lost.groupBy("provincia").agg(F.count("*").alias("gone"))
        spare = written(
            spare.join(fewer, "provincia", "left").select("provincia", (F.col("spare") - F.coalesce("gone", F.lit(0))).alias("spare")), "spare_jobs"
        )
        spared = written(spared.join(lost, ["provincia", ORDER_KEY], "left_anti"), "spared_jobs")
        carried = written(carried.join(dropped, ["provincia", "cod_pieza"], "left_anti"), "carried")


def parts_used_together(tables: Tables) -> DataFrame:
    """Sets of two or more parts that recur on orders of one job type.

    One row per ``tipo`` and set: ``piezas`` in ascending order, ``n_orders`` that use the whole
    set, their ``share`` of the type's orders with parts, and ``lift``, by how much that exceeds
    what the shares of the single parts would give by chance.

    Sets grow by one part a level. Only orders that hold a recurring set are looked at again,
    and only for parts that recur themselves, so an order with very many parts stays small.
    """
    types = latest_orders(tables.work_orders, ["tipo"], then_by=["tipo"]).select(ORDER_KEY, F.struct("tipo").alias("type"))
    used = written(_parts_of_orders(tables.materials, types), "order_parts")
    sizes = used.select("type", ORDER_KEY).distinct().groupBy("type").agg(F.count("*").alias("orders"))
    recurs = (F.col("n_orders") >= LEAST_ORDERS) & (F.col("n_orders") >= F.col("orders") * LEAST_SHARE)
    single = used.groupBy("type", "cod_pieza").agg(F.count("*").alias("n_orders")).join(sizes, "type").where(recurs)
    single = written(single.select("type", "cod_pieza", "orders", (F.col("n_orders") / F.col("orders")).alias("part_share")), "recurring_parts")
    parts = written(used.join(single, ["type", "cod_pieza"]), "recurring_order_parts")
    held = parts.select(ORDER_KEY, "type", "orders", F.array("cod_pieza").alias("piezas"), F.col("part_share").alias("by_chance"))
    found = None
    while True:
        added = parts.select(ORDER_KEY, "cod_pieza", "part_share")
        larger = held.join(added, ORDER_KEY).where(F.col("cod_pieza") > F.element_at("piezas", -1))
        larger = written(
            larger.select(
                ORDER_KEY, "type", "orders", F.array_append("piezas", F.col("cod_pieza")).alias("piezas"), (F.col("by_chance") * F.col("part_share")).alias("by_chance")
            ),
            "part_sets",
        )
        sets = larger.groupBy("type", "piezas", "orders", "by_chance").agg(F.count("*").alias("n_orders")).where(recurs)
        sets = written(sets, "recurring_sets")
        found = sets if found is None else found.unionByName(sets)
        if sets.isEmpty():
            break
        held = larger.join(sets.select("type", "piezas"), ["type", "piezas"], "left_semi")
    share = F.col("n_orders") / F.col("orders")
    return found.select("type.tipo", "piezas", "n_orders", share.alias("share"), (share / F.col("by_chance")).alias("lift"))
