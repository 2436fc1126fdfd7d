"""Revenue-leak and operations reports: unbilled travel, part demand, branch comparison,
contract leads, travel justification, price floors and technician productivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from jobledger.functions import money
from jobledger.functions.alerts import is_uncatalogued
from jobledger.functions.hours import entry_seconds, parse_wallclock
from jobledger.functions.status import CORRECTIVE, PREVENTIVE, is_pending
from jobledger.operators.dedupe import ORDER_KEY, distinct_lines, latest_orders
from jobledger.operators.ledger import material_amounts, trip_lines
from jobledger.operators.rollups import ENTRY_SECONDS_SQL, WALLCLOCK_SQL
from jobledger.plans.dashboard import DASHBOARD_VIEW_SQL, dashboard_view
from jobledger.plans.margin import with_margins
from jobledger.plans.service import CLOSURE_VALIDATION_SQL, closure_validation
from jobledger.sources.tables import Tables

# Accented letters and their plain forms, used to compare place names written with or
# without accents.
ACCENTED = "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇáàâäãéèêëíìîïóòôöõúùûüñç"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUNCaaaaaeeeeiiiiooooouuuunc"


def _unbilled(cost: F.Column, sale: F.Column) -> F.Column:
    """A trip with a cost but no sale; a null amount never qualifies."""
    return F.coalesce((cost > 0) & (sale == 0), F.lit(False))


def unbilled_trips(trips: DataFrame) -> DataFrame:
    """Count, share and cost of unbilled trips per (zone, technician) as written.

    Trips are counted once per key; all trips count, whatever their order key. The
    grouping pre-aggregates map-side, so the zone holding a third of all trips costs no
    more than any other.
    """
    lines = trip_lines(trips, "cod_zona", "cod_usuario")
    unbilled = _unbilled(F.col("coste"), F.col("venta"))
    agg = lines.groupBy("cod_zona", "cod_usuario").agg(
        F.count("*").alias("n_trips"),
        F.count_if(unbilled).alias("n_unbilled"),
        F.coalesce(money.exact_sum(F.when(unbilled, F.col("coste"))), F.lit(0)).alias("_lost"),
    )
    return agg.select(
        "cod_zona",
        "cod_usuario",
        "n_trips",
        "n_unbilled",
        (F.col("n_unbilled") / F.col("n_trips")).cast("double").alias("share"),
        money.cents(F.col("_lost")).alias("lost_cost"),
    )


def _order_trip_sums(trips: DataFrame) -> DataFrame:
    lines = trip_lines(trips).where(F.col(ORDER_KEY).isNotNull())
    return lines.groupBy(ORDER_KEY).agg(
        F.coalesce(money.exact_sum(F.col("coste")), F.lit(0)).alias("trip_cost"),
        F.coalesce(money.exact_sum(F.col("venta")), F.lit(0)).alias("trip_sale"),
    )


def recoverable_revenue(tables: Tables, fee: float = 20.0) -> DataFrame:
    """Monthly estimate of travel revenue recoverable from orders with unbilled travel.

    An order leaks when its summed trip sale is 0 and summed trip cost positive; the
    estimate is leaking orders times a flat fee (orders x share x fee).
    """
    orders = latest_orders(tables.work_orders, ["fecha_incidencia"])
    joined = orders.join(_order_trip_sums(tables.trips), ORDER_KEY, "left")
    leak = F.coalesce((F.col("trip_sale") == 0) & (F.col("trip_cost") > 0), F.lit(False))
    agg = joined.groupBy(F.trunc(F.col("fecha_incidencia"), "month").alias("month")).agg(
        F.count("*").alias("n_orders"), F.count_if(leak).alias("n_leak")
    )
    fee_col = F.lit(fee).cast(DecimalType(12, 2))
    return agg.select(
        "month",
        "n_orders",
        "n_leak",
        (F.col("n_leak") / F.col("n_orders")).cast("double").alias("share"),
        (F.col("n_leak") * fee_col).cast(DecimalType(20, 2)).alias("amount"),
    )


def part_demand(tables: Tables, min_orders: int = 2) -> DataFrame:
    """Recurring part use per (province, job type, part), for bulk buying.

    Material lines are first reduced to one row per (order, part), which also collapses
    an order holding a large share of all lines, then joined to their orders.
    """
    part = F.trim(F.col("cod_pieza"))
    per_order = (
        tables.materials.where(F.col(ORDER_KEY).isNotNull())
        .select(ORDER_KEY, part.alias("cod_pieza"), "unidades")
        .where(F.col("cod_pieza").isNotNull() & (F.col("cod_pieza") != F.lit("")) & ~is_uncatalogued(F.col("cod_pieza")))
        .groupBy(ORDER_KEY, "cod_pieza")
        .agg(F.coalesce(F.sum("unidades"), F.lit(0)).alias("unidades"))
    )
    orders = latest_orders(tables.work_orders, ["provincia_sede", "tipo"])
    joined = per_order.join(orders, ORDER_KEY, "inner")
    agg = joined.groupBy("provincia_sede", "tipo", "cod_pieza").agg(
        F.sum("unidades").cast(DecimalType(22, 2)).alias("units"), F.count("*").alias("n_orders")
    )
    return agg.where(F.col("n_orders") >= min_orders)


def province_name(col: F.Column) -> F.Column:
    """Province name trimmed, without accents and upper-cased ('Málaga' -> 'MALAGA')."""
    return F.upper(F.translate(F.trim(col), ACCENTED, PLAIN))


def _branch_order_facts(tables: Tables) -> DataFrame:
    """Per order, in one pass over the stacked children: exact cost and sale, number of
    distinct trips, and labor sale and worked seconds over entries with known hours."""
    from jobledger.operators.ledger import LABOR, MATERIAL, TRIP, labor_lines, material_lines

    labor = labor_lines(tables.labor, "fecha_inicio", "fecha_fin").select(
        ORDER_KEY,
        F.lit(LABOR).alias("kind"),
        "coste",
        "venta",
        entry_seconds(F.col("fecha_inicio"), F.col("fecha_fin")).alias("segundos"),
    )
    mats = material_lines(tables.materials).select(
        ORDER_KEY, F.lit(MATERIAL).alias("kind"), "coste", "venta", F.lit(None).cast("bigint").alias("segundos")
    )
    trips = trip_lines(tables.trips).select(
        ORDER_KEY, F.lit(TRIP).alias("kind"), "coste", "venta", F.lit(None).cast("bigint").alias("segundos")
    )
    lines = labor.unionByName(mats).unionByName(trips).where(F.col(ORDER_KEY).isNotNull())
    timed = (F.col("kind") == F.lit(LABOR)) & F.col("segundos").isNotNull()
    return lines.groupBy(ORDER_KEY).agg(
        F.coalesce(money.exact_sum(F.col("venta")), F.lit(0)).alias("_venta"),
        F.coalesce(money.exact_sum(F.col("coste")), F.lit(0)).alias("_coste"),
        F.count_if(F.col("kind") == F.lit(TRIP)).alias("n_trips"),
        money.exact_sum(F.when(timed, F.col("venta"))).alias("labor_sale"),
        F.sum(F.when(timed, F.col("segundos"))).alias("labor_seconds"),
    )


def branch_benchmark(tables: Tables) -> DataFrame:
    """Provinces compared on margin %, trips per order and labor sale per worked hour,
    with each province's gap to the best margin %.

    Orders and margins are those of the profitability view (latest row, unknown-order
    lines ignored, orders without lines at 0); all per-order facts come from one
    aggregate of the stacked child lines.
    """
    orders = latest_orders(tables.work_orders, ["provincia_sede"]).select(
        ORDER_KEY, province_name(F.col("provincia_sede")).alias("provincia")
    ).where(F.col("provincia").isNotNull())
    per_order = orders.join(_branch_order_facts(tables), ORDER_KEY, "left")
    agg = per_order.groupBy("provincia").agg(
        F.count("*").alias("n_orders"),
        money.exact_sum(money.cents_or_zero(F.col("_venta"))).alias("_v"),
        money.exact_sum(money.cents_or_zero(F.col("_coste"))).alias("_c"),
        F.coalesce(F.sum("n_trips"), F.lit(0)).alias("_trips"),
        F.sum("labor_sale").alias("_lsale"),
        F.sum("labor_seconds").alias("_lsec"),
    )
    pct = money.margin_pct(F.col("_v") - F.col("_c"), F.col("_v"))
    hours = F.col("_lsec").cast("double") / F.lit(3600.0)
    scored = agg.select(
        "provincia",
        "n_orders",
        money.cents(F.col("_v")).alias("venta_total"),
        money.cents(F.col("_c")).alias("coste_total"),
        pct.alias("margin_pct"),
        (F.col("_trips") / F.col("n_orders")).cast("double").alias("trips_per_order"),
        F.when(hours > 0, F.coalesce(F.col("_lsale"), F.lit(0)).cast("double") / hours).alias("labor_sale_per_hour"),
    )
    best = scored.select(F.max("margin_pct")).scalar()
    return scored.withColumn("gap_to_best", (best - F.col("margin_pct")).cast("double"))


def preventive_candidates(tables: Tables, k: int = 10) -> DataFrame:
    """Customers with the most corrective jobs, as leads for maintenance contracts."""
    orders = latest_orders(tables.work_orders, ["cod_cliente", "tipo"]).where(F.col("cod_cliente").isNotNull())
    agg = orders.groupBy("cod_cliente").agg(
        F.count_if(F.col("tipo") == F.lit(CORRECTIVE)).alias("correctivas"),
        F.count_if(F.col("tipo") == F.lit(PREVENTIVE)).alias("preventivas"),
        F.count("*").alias("_total"),
    )
    top = agg.orderBy(F.col("correctivas").desc(), F.col("cod_cliente").asc()).limit(k)
    order = Window.orderBy(F.col("correctivas").desc(), F.col("cod_cliente").asc())
    return top.select(
        F.row_number().over(order).alias("rank"),
        "cod_cliente",
        "correctivas",
        "preventivas",
        (F.col("correctivas") / F.col("_total")).cast("double").alias("share"),
    )


def travel_justification(tables: Tables) -> DataFrame:
    """Orders with labor but no billed travel (no trip at all included), which need a
    justification; ``has_trip`` tells the two cases apart."""
    with_labor = tables.labor.select(ORDER_KEY).where(F.col(ORDER_KEY).isNotNull()).distinct()
    trips = _order_trip_sums(tables.trips)
    joined = with_labor.join(trips, ORDER_KEY, "left")
    return joined.where(F.coalesce(F.col("trip_sale"), F.lit(0)) == 0).select(
        ORDER_KEY, F.col("trip_sale").isNotNull().alias("has_trip")
    )


def trip_price_floor(tables: Tables) -> DataFrame:
    """Each trip with its zone's minimum sale price applied, and the uplift.

    The floors table is tiny and fixed; the planner broadcasts it from its measured size.
    """
    trips = distinct_lines(
        tables.trips.select("cod_desplazamiento", "cod_zona", "precio_venta"), "cod_desplazamiento"
    )
    floors = tables.zone_floors.select("cod_zona", "precio_minimo")
    joined = trips.join(floors, "cod_zona", "left")
    sale = F.coalesce(F.col("precio_venta"), F.lit(0))
    final = F.when(F.col("precio_minimo").isNotNull(), F.greatest(sale, F.col("precio_minimo"))).otherwise(
        F.col("precio_venta")
    )
    money12 = DecimalType(12, 2)
    return joined.select(
        "cod_desplazamiento",
        "cod_zona",
        "precio_venta",
        final.cast(money12).alias("precio_final"),
        F.when(F.col("precio_minimo").isNotNull(), final - sale).otherwise(F.lit(0)).cast(money12).alias("uplift"),
    )


def technician_hours(labor: DataFrame) -> DataFrame:
    """Hours worked, labor cost and sale, and sale per hour of every technician."""
    lines = distinct_lines(
        labor.select("cod_mano_obra", "cod_usuario", "fecha_inicio", "fecha_fin", "coste", "venta"), "cod_mano_obra"
    )
    timed = lines.withColumn("segundos", entry_seconds(F.col("fecha_inicio"), F.col("fecha_fin")))
    agg = timed.groupBy("cod_usuario").agg(
        F.count("*").alias("n_entries"),
        F.sum("segundos").alias("_sec"),
        F.coalesce(money.exact_sum(F.col("coste")), F.lit(0)).alias("_c"),
        F.coalesce(money.exact_sum(F.col("venta")), F.lit(0)).alias("_v"),
    )
    hours = F.coalesce(F.col("_sec"), F.lit(0)).cast("double") / F.lit(3600.0)
    return agg.select(
        "cod_usuario",
        "n_entries",
        hours.alias("horas"),
        money.cents(F.col("_c")).alias("coste"),
        money.cents(F.col("_v")).alias("venta"),
        F.when(hours > 0, F.col("_v").cast("double") / hours).alias("venta_per_hora"),
    )


def pending_closure_review(tables: Tables) -> DataFrame:
    """Open orders that would fail closure, with their department and alerts."""
    orders = latest_orders(tables.work_orders, ["estado", "departamento"]).where(is_pending(F.col("estado")))
    failing = closure_validation(tables).where(~F.col("apto_para_cierre")).select(ORDER_KEY, "alertas")
    return orders.join(failing, ORDER_KEY, "inner").select(ORDER_KEY, "estado", "departamento", "alertas")


def unvalued_materials(materials: DataFrame) -> DataFrame:
    """Material lines without a catalogue code or without any price."""
    sin_codigo = is_uncatalogued(F.col("cod_pieza"))
    sin_precio = F.coalesce((F.col("precio_coste") == 0) & (F.col("precio_venta") == 0), F.lit(False))
    return materials.select(
        ORDER_KEY,
        "cod_pieza",
        "descripcion",
        "precio_coste",
        "precio_venta",
        sin_codigo.alias("sin_codigo"),
        sin_precio.alias("sin_precio"),
    ).where(F.col("sin_codigo") | F.col("sin_precio"))


# --- Reference SQL (DuckDB dialect) for tests over the same tables. ---

_TRIPS_ONCE_SQL = "(SELECT DISTINCT * FROM trips)"

UNBILLED_TRIPS_SQL = f"""
SELECT cod_zona, cod_usuario, CAST(count(*) AS BIGINT) AS n_trips,
  CAST(count(*) FILTER (WHERE precio_coste > 0 AND precio_venta = 0) AS BIGINT) AS n_unbilled,
  CAST(count(*) FILTER (WHERE precio_coste > 0 AND precio_venta = 0) AS DOUBLE) / count(*) AS share,
  CAST(round(coalesce(sum(precio_coste) FILTER (WHERE precio_coste > 0 AND precio_venta = 0), 0), 2)
    AS DECIMAL(20,2)) AS lost_cost
FROM {_TRIPS_ONCE_SQL} GROUP BY cod_zona, cod_usuario
"""

_ORDER_TRIP_SUMS_SQL = f"""
SELECT cod_incidencia, coalesce(sum(precio_coste), 0) AS trip_cost, coalesce(sum(precio_venta), 0) AS trip_sale
FROM {_TRIPS_ONCE_SQL} WHERE cod_incidencia IS NOT NULL GROUP BY cod_incidencia
"""

RECOVERABLE_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', fecha_incidencia) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_orders,
  CAST(count(*) FILTER (WHERE trip_sale = 0 AND trip_cost > 0) AS BIGINT) AS n_leak,
  CAST(count(*) FILTER (WHERE trip_sale = 0 AND trip_cost > 0) AS DOUBLE) / count(*) AS share,
  CAST(count(*) FILTER (WHERE trip_sale = 0 AND trip_cost > 0) * 20.00 AS DECIMAL(20,2)) AS amount
FROM ({DASHBOARD_VIEW_SQL}) v LEFT JOIN ({_ORDER_TRIP_SUMS_SQL}) t USING (cod_incidencia)
GROUP BY 1
"""

PART_DEMAND_SQL = f"""
SELECT v.provincia_sede, o.tipo, trim(m.cod_pieza) AS cod_pieza,
  CAST(sum(coalesce(m.unidades, 0)) AS DECIMAL(22,2)) AS units,
  CAST(count(DISTINCT m.cod_incidencia) AS BIGINT) AS n_orders
FROM materials m
JOIN (SELECT * EXCLUDE (_rank) FROM (SELECT *, row_number() OVER (PARTITION BY cod_incidencia
        ORDER BY fecha_finalizacion DESC NULLS LAST, estado DESC NULLS LAST) AS _rank FROM work_orders)
      WHERE _rank = 1) o ON o.cod_incidencia = m.cod_incidencia
JOIN ({DASHBOARD_VIEW_SQL}) v ON v.cod_incidencia = m.cod_incidencia
WHERE trim(m.cod_pieza) <> '' AND trim(m.cod_pieza) <> '0'
GROUP BY 1, 2, 3 HAVING count(DISTINCT m.cod_incidencia) >= 2
"""

BRANCH_BENCHMARK_SQL = f"""
WITH v AS (SELECT cod_incidencia, upper(strip_accents(trim(provincia_sede))) AS provincia, venta_total, coste_total
           FROM ({DASHBOARD_VIEW_SQL}) WHERE provincia_sede IS NOT NULL),
t AS (SELECT cod_incidencia, count(*) AS n_trips FROM {_TRIPS_ONCE_SQL} GROUP BY cod_incidencia),
l AS (SELECT cod_incidencia, sum(venta) AS labor_sale, sum(s) AS labor_seconds FROM (
        SELECT cod_incidencia, venta, {ENTRY_SECONDS_SQL} AS s FROM (SELECT DISTINCT * FROM labor))
      WHERE s IS NOT NULL GROUP BY cod_incidencia),
p AS (SELECT provincia, CAST(count(*) AS BIGINT) AS n_orders, sum(venta_total) AS v, sum(coste_total) AS c,
        coalesce(sum(n_trips), 0) AS trips, sum(labor_sale) AS ls, sum(labor_seconds) AS lsec
      FROM v LEFT JOIN t USING (cod_incidencia) LEFT JOIN l USING (cod_incidencia) GROUP BY provincia),
s AS (SELECT provincia, n_orders, CAST(round(v, 2) AS DECIMAL(20,2)) AS venta_total,
        CAST(round(c, 2) AS DECIMAL(20,2)) AS coste_total,
        CASE WHEN v > 0 THEN CAST(100 * (v - c) AS DOUBLE) / CAST(v AS DOUBLE) ELSE 0 END AS margin_pct,
        CAST(trips AS DOUBLE) / n_orders AS trips_per_order,
        CASE WHEN lsec > 0 THEN CAST(coalesce(ls, 0) AS DOUBLE) / (lsec / 3600.0) END AS labor_sale_per_hour
      FROM p)
SELECT *, (SELECT max(margin_pct) FROM s) - margin_pct AS gap_to_best FROM s
"""

PREVENTIVE_CANDIDATES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY correctivas DESC, cod_cliente) AS INTEGER) AS rank, cod_cliente,
    correctivas, preventivas, CAST(correctivas AS DOUBLE) / total AS share
  FROM (SELECT cod_cliente, CAST(count(*) FILTER (WHERE tipo = 'Accion Correctiva') AS BIGINT) AS correctivas,
          CAST(count(*) FILTER (WHERE tipo = 'Mantenimiento Preventivo') AS BIGINT) AS preventivas, count(*) AS total
        FROM (SELECT * EXCLUDE (_rank) FROM (SELECT *, row_number() OVER (PARTITION BY cod_incidencia
                ORDER BY fecha_finalizacion DESC NULLS LAST, estado DESC NULLS LAST) AS _rank FROM work_orders)
              WHERE _rank = 1)
        WHERE cod_cliente IS NOT NULL GROUP BY cod_cliente))
WHERE rank <= 10
"""

TRAVEL_JUSTIFICATION_SQL = f"""
SELECT l.cod_incidencia, t.cod_incidencia IS NOT NULL AS has_trip
FROM (SELECT DISTINCT cod_incidencia FROM labor WHERE cod_incidencia IS NOT NULL) l
LEFT JOIN ({_ORDER_TRIP_SUMS_SQL}) t USING (cod_incidencia)
WHERE coalesce(t.trip_sale, 0) = 0
"""

TRIP_PRICE_FLOOR_SQL = f"""
SELECT t.cod_desplazamiento, t.cod_zona, t.precio_venta,
  CAST(CASE WHEN f.precio_minimo IS NOT NULL THEN greatest(coalesce(t.precio_venta, 0), f.precio_minimo)
       ELSE t.precio_venta END AS DECIMAL(12,2)) AS precio_final,
  CAST(CASE WHEN f.precio_minimo IS NOT NULL
       THEN greatest(coalesce(t.precio_venta, 0), f.precio_minimo) - coalesce(t.precio_venta, 0) ELSE 0 END
       AS DECIMAL(12,2)) AS uplift
FROM {_TRIPS_ONCE_SQL} t LEFT JOIN zone_floors f USING (cod_zona)
"""

TECHNICIAN_HOURS_SQL = f"""
SELECT cod_usuario, CAST(count(*) AS BIGINT) AS n_entries,
  CAST(coalesce(sum(s), 0) AS DOUBLE) / 3600.0 AS horas,
  CAST(round(coalesce(sum(coste), 0), 2) AS DECIMAL(20,2)) AS coste,
  CAST(round(coalesce(sum(venta), 0), 2) AS DECIMAL(20,2)) AS venta,
  CASE WHEN coalesce(sum(s), 0) > 0 THEN CAST(coalesce(sum(venta), 0) AS DOUBLE) / (sum(s) / 3600.0) END
    AS venta_per_hora
FROM (SELECT cod_usuario, coste, venta, {ENTRY_SECONDS_SQL} AS s FROM (SELECT DISTINCT * FROM labor))
GROUP BY cod_usuario
"""

PENDING_CLOSURE_REVIEW_SQL = f"""
SELECT o.cod_incidencia, o.estado, o.departamento, c.alertas
FROM (SELECT * EXCLUDE (_rank) FROM (SELECT *, row_number() OVER (PARTITION BY cod_incidencia
        ORDER BY fecha_finalizacion DESC NULLS LAST, estado DESC NULLS LAST) AS _rank FROM work_orders)
      WHERE _rank = 1) o
JOIN ({CLOSURE_VALIDATION_SQL}) c USING (cod_incidencia)
WHERE o.estado IN ('Asignado', 'Preasignada', 'Sin Asignar', 'Pendiente') AND NOT c.apto_para_cierre
"""

UNVALUED_MATERIALS_SQL = """
SELECT cod_incidencia, cod_pieza, descripcion, precio_coste, precio_venta,
  coalesce(trim(cod_pieza) = '0', false) AS sin_codigo,
  coalesce(precio_coste = 0 AND precio_venta = 0, false) AS sin_precio
FROM materials
WHERE coalesce(trim(cod_pieza) = '0', false) OR coalesce(precio_coste = 0 AND precio_venta = 0, false)
"""


# --- Further operations reports ---


def zone_travel_margin(trips: DataFrame) -> DataFrame:
    """Travel cost, sale and margin per trip zone, with the share of unbilled trips.

    Trips are counted once per key. The zone name is the greatest name written for the
    code. Sums are first taken per (zone, name) in a hash aggregate with a map-side
    partial step, so the zone holding a third of all trips is pre-aggregated, and the
    name is chosen over that small result.
    """
    lines = trip_lines(trips, "cod_zona", "nombre_zona")
    unbilled = _unbilled(F.col("coste"), F.col("venta"))
    per_name = lines.groupBy("cod_zona", "nombre_zona").agg(
        F.count("*").alias("_n"),
        F.count_if(unbilled).alias("_u"),
        money.exact_sum(F.col("coste")).alias("_c"),
        money.exact_sum(F.col("venta")).alias("_v"),
    )
    agg = per_name.groupBy("cod_zona").agg(
        F.max("nombre_zona").alias("nombre_zona"),
        F.sum("_n").alias("n_trips"),
        F.sum("_u").alias("n_unbilled"),
        F.coalesce(F.sum("_c"), F.lit(0)).alias("_c"),
        F.coalesce(F.sum("_v"), F.lit(0)).alias("_v"),
    )
    return agg.select(
        "cod_zona",
        "nombre_zona",
        F.col("n_trips").cast("bigint").alias("n_trips"),
        F.col("n_unbilled").cast("bigint").alias("n_unbilled"),
        (F.col("n_unbilled") / F.col("n_trips")).cast("double").alias("unbilled_share"),
        money.cents(F.col("_c")).alias("coste"),
        money.cents(F.col("_v")).alias("venta"),
        money.cents(F.col("_v") - F.col("_c")).alias("margen"),
    )


def order_cycle_time(tables: Tables) -> DataFrame:
    """Hours from report to close of finished orders, per job type and province.

    Uses each order's latest row; orders without a close time, or closed before they were
    reported, are left out. Reports count, mean, shortest and longest cycle.
    """
    orders = latest_orders(tables.work_orders, ["tipo", "provincia_sede", "fecha_incidencia", "fecha_finalizacion"])
    seconds = F.timestamp_diff("SECOND", F.col("fecha_incidencia"), F.col("fecha_finalizacion"))
    closed = orders.select("tipo", "provincia_sede", seconds.alias("_s")).where(F.col("_s") >= 0)
    hours = F.col("_s").cast("double") / F.lit(3600.0)
    return closed.groupBy("tipo", "provincia_sede").agg(
        F.count("*").alias("n_closed"),
        F.avg(hours).alias("avg_hours"),
        F.min(hours).alias("min_hours"),
        F.max(hours).alias("max_hours"),
    )


def customer_monthly_trend(tables: Tables) -> DataFrame:
    """Per customer name and month: sale and margin, and the margin change from the
    customer's previous month with orders.

    The window runs per customer over its monthly totals (at most one row per month),
    so even the largest account is a few dozen rows.
    """
    view = dashboard_view(tables)
    month = F.trunc(F.col("fecha_incidencia"), "month")
    monthly = view.where(F.col("fecha_incidencia").isNotNull()).groupBy("cliente", month.alias("month")).agg(
        F.count("*").alias("n_intervenciones"), money.exact_sum(F.col("venta_total")).alias("_v"), money.exact_sum(F.col("margen")).alias("_m")
    )
    by_customer = Window.partitionBy("cliente").orderBy("month")
    previous = F.lag(F.col("_m")).over(by_customer)
    return monthly.select(
        "cliente",
        "month",
        "n_intervenciones",
        money.cents(F.col("_v")).alias("venta_total"),
        money.cents(F.col("_m")).alias("margen"),
        money.cents(F.col("_m") - previous).alias("margen_change"),
    )


ZONE_TRAVEL_MARGIN_SQL = f"""
SELECT cod_zona, max(nombre_zona) AS nombre_zona, CAST(count(*) AS BIGINT) AS n_trips,
  CAST(count(*) FILTER (WHERE precio_coste > 0 AND precio_venta = 0) AS BIGINT) AS n_unbilled,
  CAST(count(*) FILTER (WHERE precio_coste > 0 AND precio_venta = 0) AS DOUBLE) / count(*) AS unbilled_share,
  CAST(round(coalesce(sum(precio_coste), 0), 2) AS DECIMAL(20,2)) AS coste,
  CAST(round(coalesce(sum(precio_venta), 0), 2) AS DECIMAL(20,2)) AS venta,
  CAST(round(coalesce(sum(precio_venta), 0) - coalesce(sum(precio_coste), 0), 2) AS DECIMAL(20,2)) AS margen
FROM {_TRIPS_ONCE_SQL} GROUP BY cod_zona
"""

ORDER_CYCLE_TIME_SQL = """
SELECT tipo, provincia_sede, CAST(count(*) AS BIGINT) AS n_closed, avg(h) AS avg_hours, min(h) AS min_hours,
  max(h) AS max_hours
FROM (SELECT tipo, provincia_sede, date_diff('second', fecha_incidencia, fecha_finalizacion) / 3600.0 AS h
      FROM (SELECT * EXCLUDE (_rank) FROM (SELECT *, row_number() OVER (PARTITION BY cod_incidencia
              ORDER BY fecha_finalizacion DESC NULLS LAST, estado DESC NULLS LAST) AS _rank FROM work_orders)
            WHERE _rank = 1)
      WHERE date_diff('second', fecha_incidencia, fecha_finalizacion) >= 0)
GROUP BY tipo, provincia_sede
"""

CUSTOMER_MONTHLY_TREND_SQL = f"""
SELECT cliente, month, n_intervenciones, CAST(round(v, 2) AS DECIMAL(20,2)) AS venta_total,
  CAST(round(m, 2) AS DECIMAL(20,2)) AS margen,
  CAST(round(m - lag(m) OVER (PARTITION BY cliente ORDER BY month), 2) AS DECIMAL(20,2)) AS margen_change
FROM (SELECT cliente, CAST(date_trunc('month', fecha_incidencia) AS DATE) AS month,
        CAST(count(*) AS BIGINT) AS n_intervenciones, sum(venta_total) AS v, sum(margen) AS m
      FROM ({DASHBOARD_VIEW_SQL}) WHERE fecha_incidencia IS NOT NULL GROUP BY 1, 2)
"""


def material_markup(materials: DataFrame) -> DataFrame:
    """Pricing of each part and brand: lines, units, cost and sale, and the markup of
    sale over cost (a ratio of sums), with the mean recorded discount.

    Every line counts; the part code is trimmed. Lines without a code, or with the code '0' that
    stands for any part outside the catalogue, are left out.
    Popular parts are pre-aggregated map-side.
    """
    coste, venta = material_amounts(materials)
    part = F.trim(F.col("cod_pieza"))
    lines = materials.where(part.isNotNull() & ~part.isin("", "0")).select(
        part.alias("cod_pieza"), "marca", "unidades", "descuento", coste.alias("_c"), venta.alias("_v")
    )
    agg = lines.groupBy("cod_pieza", "marca").agg(
        F.count("*").alias("n_lines"),
        F.coalesce(F.sum("unidades"), F.lit(0)).cast(DecimalType(22, 2)).alias("units"),
        F.coalesce(money.exact_sum(F.col("_c")), F.lit(0)).alias("_cost"),
        F.coalesce(money.exact_sum(F.col("_v")), F.lit(0)).alias("_sale"),
        F.avg("descuento").cast("double").alias("avg_descuento"),
    )
    return agg.select(
        "cod_pieza",
        "marca",
        "n_lines",
        "units",
        money.cents(F.col("_cost")).alias("coste"),
        money.cents(F.col("_sale")).alias("venta"),
        F.when(
            F.col("_cost") > 0, (F.col("_sale") - F.col("_cost")).cast("double") / F.col("_cost").cast("double")
        ).alias("markup"),
        "avg_descuento",
    )


def technician_weekly_hours(labor: DataFrame, standard_hours: float = 40.0) -> DataFrame:
    """Worked hours per technician and week (the Monday the entry starts in), against a
    standard week. Entries count once; entries with unknown hours or start are left out."""
    lines = distinct_lines(labor.select("cod_mano_obra", "cod_usuario", "fecha_inicio", "fecha_fin"), "cod_mano_obra")
    timed = lines.select(
        "cod_usuario",
        F.to_date(F.date_trunc("week", parse_wallclock(F.col("fecha_inicio")))).alias("week"),
        entry_seconds(F.col("fecha_inicio"), F.col("fecha_fin")).alias("_s"),
    ).where(F.col("week").isNotNull() & F.col("_s").isNotNull())
    agg = timed.groupBy("cod_usuario", "week").agg(F.count("*").alias("n_entries"), F.sum("_s").alias("_s"))
    hours = F.col("_s").cast("double") / F.lit(3600.0)
    return agg.select(
        "cod_usuario", "week", "n_entries", hours.alias("horas"), (hours / F.lit(standard_hours)).alias("utilization")
    )


MATERIAL_MARKUP_SQL = """
SELECT trim(cod_pieza) AS cod_pieza, marca, CAST(count(*) AS BIGINT) AS n_lines,
  CAST(coalesce(sum(unidades), 0) AS DECIMAL(22,2)) AS units,
  CAST(round(coalesce(sum(unidades * precio_coste), 0), 2) AS DECIMAL(20,2)) AS coste,
  CAST(round(coalesce(sum(unidades * precio_venta), 0), 2) AS DECIMAL(20,2)) AS venta,
  CASE WHEN coalesce(sum(unidades * precio_coste), 0) > 0 THEN
    CAST(coalesce(sum(unidades * precio_venta), 0) - coalesce(sum(unidades * precio_coste), 0) AS DOUBLE)
    / CAST(sum(unidades * precio_coste) AS DOUBLE) END AS markup,
  CAST(avg(descuento) AS DOUBLE) AS avg_descuento
FROM materials WHERE trim(cod_pieza) NOT IN ('', '0')
GROUP BY 1, 2
"""

TECHNICIAN_WEEKLY_HOURS_SQL = f"""
SELECT cod_usuario, week, CAST(count(*) AS BIGINT) AS n_entries, CAST(sum(s) AS DOUBLE) / 3600.0 AS horas,
  CAST(sum(s) AS DOUBLE) / 3600.0 / 40.0 AS utilization
FROM (SELECT cod_usuario, CAST(date_trunc('week', {WALLCLOCK_SQL.format(c="fecha_inicio")}) AS DATE) AS week,
        {ENTRY_SECONDS_SQL} AS s
      FROM (SELECT DISTINCT cod_mano_obra, cod_usuario, fecha_inicio, fecha_fin FROM labor))
WHERE week IS NOT NULL AND s IS NOT NULL
GROUP BY cod_usuario, week
"""


REPEAT_WINDOW_DAYS = 30


VISIT_COLUMNS = ("cod_sede", "tipo", "fecha_incidencia")


def _repeats(orders: DataFrame, days: int) -> DataFrame:
    """The given orders (one row each) that follow another at the same site and job type
    within ``days``, with that ``previous_order`` and ``days_since``.

    Within a month the order before comes from a window over that month. The first order of
    a month follows the last one of the latest earlier month, found among one row per month,
    so a site with a large share of all orders is split by month. Orders without a job type
    count as one type of their own.
    """
    if days < 0:
        raise ValueError("days must not be negative")
    dated = orders.where(F.col("cod_sede").isNotNull() & F.col("fecha_incidencia").isNotNull()).withColumns(
        {
            "_month": F.trunc(F.col("fecha_incidencia"), "month"),
            "_type": F.coalesce("tipo", F.lit("")),
            "_typeless": F.col("tipo").isNull(),
        }
    )
    stamp = F.struct(F.col("fecha_incidencia").alias("t"), F.col(ORDER_KEY).alias("k"))
    group = ["cod_sede", "_type", "_typeless"]
    in_month = Window.partitionBy(*group, "_month").orderBy("fecha_incidencia", ORDER_KEY)
    by_month = Window.partitionBy(*group).orderBy("_month")
    months = dated.groupBy(*group, "_month").agg(F.max(stamp).alias("_last"))
    before = months.select(*group, "_month", F.lag("_last").over(by_month).alias("_before"))
    visits = dated.withColumn("_previous", F.lag(stamp).over(in_month)).join(before, [*group, "_month"])
    previous = F.coalesce("_previous", "_before")
    seconds = F.timestamp_diff("SECOND", previous.getField("t"), F.col("fecha_incidencia"))
    found = visits.select(
        *orders.columns,
        previous.getField("k").alias("previous_order"),
        (seconds.cast("double") / F.lit(86400.0)).alias("days_since"),
    )
    return found.where(F.col("days_since") <= F.lit(float(days)))


def repeat_visits(tables: Tables, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Orders at the same site and job type as an earlier order reported at most ``days``
    before (the previous one in report order), as a rework signal."""
    return _repeats(latest_orders(tables.work_orders, VISIT_COLUMNS), days)


REPEAT_VISITS_SQL = """
SELECT cod_incidencia, cod_sede, tipo, fecha_incidencia, previous_order, days_since FROM (
  SELECT cod_incidencia, cod_sede, tipo, fecha_incidencia,
    lag(cod_incidencia) OVER w AS previous_order,
    date_diff('second', lag(fecha_incidencia) OVER w, fecha_incidencia) / 86400.0 AS days_since
  FROM (SELECT * EXCLUDE (_rank) FROM (SELECT *, row_number() OVER (PARTITION BY cod_incidencia
          ORDER BY fecha_finalizacion DESC NULLS LAST, estado DESC NULLS LAST) AS _rank FROM work_orders)
        WHERE _rank = 1)
  WHERE cod_sede IS NOT NULL AND fecha_incidencia IS NOT NULL
  WINDOW w AS (PARTITION BY cod_sede, tipo ORDER BY fecha_incidencia, cod_incidencia))
WHERE days_since <= 30
"""


def labor_overlaps(labor: DataFrame) -> DataFrame:
    """Labor entries that start before an earlier entry of the same technician has ended
    (double-booked time), with that latest earlier end and the overlapping hours.

    Entries count once and need a parsable start and an end that is not before it. Entries are ordered per
    technician by start, then key. The sweep runs per (technician, start day): the
    running latest end inside a day comes from a window over that day, and the latest
    end of all earlier days from a small running maximum over per-day maxima, so no
    window spans a technician's whole history and no pairs are formed.
    """
    lines = distinct_lines(labor.select("cod_mano_obra", "cod_usuario", "fecha_inicio", "fecha_fin"), "cod_mano_obra")
    timed = lines.select(
        "cod_mano_obra",
        "cod_usuario",
        parse_wallclock(F.col("fecha_inicio")).alias("inicio"),
        parse_wallclock(F.col("fecha_fin")).alias("fin"),
    ).where(F.col("fin") >= F.col("inicio"))
    timed = timed.withColumn("_day", F.to_date("inicio"))
    in_day = (
        Window.partitionBy("cod_usuario", "_day")
        .orderBy("inicio", "cod_mano_obra")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    swept = timed.withColumn("_prev_in_day", F.max("fin").over(in_day))
    per_day = timed.groupBy("cod_usuario", "_day").agg(F.max("fin").alias("_day_end"))
    earlier_days = Window.partitionBy("cod_usuario").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select("cod_usuario", "_day", F.max("_day_end").over(earlier_days).alias("_prev_days"))
    joined = swept.join(carry, ["cod_usuario", "_day"], "left")
    previous_end = F.greatest(F.col("_prev_in_day"), F.col("_prev_days"))
    overlap_end = F.least(previous_end, F.col("fin"))
    out = joined.select(
        "cod_mano_obra",
        "cod_usuario",
        "inicio",
        "fin",
        previous_end.alias("ocupado_hasta"),
        (F.timestamp_diff("SECOND", F.col("inicio"), overlap_end).cast("double") / F.lit(3600.0)).alias("horas_solapadas"),
    )
    return out.where(F.col("ocupado_hasta") > F.col("inicio"))


LABOR_OVERLAPS_SQL = f"""
SELECT cod_mano_obra, cod_usuario, inicio, fin, ocupado_hasta,
  date_diff('second', inicio, least(ocupado_hasta, fin)) / 3600.0 AS horas_solapadas
FROM (
  SELECT *, max(fin) OVER (PARTITION BY cod_usuario ORDER BY inicio, cod_mano_obra
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ocupado_hasta
  FROM (SELECT cod_mano_obra, cod_usuario, {WALLCLOCK_SQL.format(c="fecha_inicio")} AS inicio,
          {WALLCLOCK_SQL.format(c="fecha_fin")} AS fin
        FROM (SELECT DISTINCT cod_mano_obra, cod_usuario, fecha_inicio, fecha_fin FROM labor))
  WHERE fin >= inicio)
WHERE ocupado_hasta > inicio
"""


def _summed_margins() -> list[F.Column]:
    """Sums of the sale, cost and margin of orders, each in cents as in the profitability view."""
    sale, cost = F.col("venta_exact"), F.col("coste_exact")
    amounts = {"venta_total": sale, "coste_total": cost, "margen": sale - cost}
    return [money.cents(money.exact_sum(money.cents(c))).alias(name) for name, c in amounts.items()]


def rework_margin(tables: Tables, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Repeat visits per job type and province of the order: how many, and their sale,
    cost and margin (as in the profitability view), as the price of rework."""
    repeats = _repeats(latest_orders(tables.work_orders, [*VISIT_COLUMNS, "provincia_sede"]), days)
    priced = with_margins(repeats, tables)
    return priced.groupBy("tipo", "provincia_sede").agg(F.count("*").alias("n_repeats"), *_summed_margins())


REWORK_MARGIN_SQL = f"""
SELECT r.tipo, v.provincia_sede, CAST(count(*) AS BIGINT) AS n_repeats,
  CAST(round(sum(v.venta_total), 2) AS DECIMAL(20,2)) AS venta_total,
  CAST(round(sum(v.coste_total), 2) AS DECIMAL(20,2)) AS coste_total,
  CAST(round(sum(v.margen), 2) AS DECIMAL(20,2)) AS margen
FROM ({REPEAT_VISITS_SQL}) r JOIN ({DASHBOARD_VIEW_SQL}) v USING (cod_incidencia)
GROUP BY r.tipo, v.provincia_sede
"""


def site_profitability(tables: Tables, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per customer site: orders, sale, cost and margin, and how many orders were repeat
    visits, to rank sites for contract renegotiation. Aggregates only; a site holding a
    large share of all orders is pre-aggregated map-side."""
    orders = latest_orders(tables.work_orders, VISIT_COLUMNS)
    repeats = _repeats(orders, days).select(ORDER_KEY, F.lit(1).alias("_repeat"))
    priced = with_margins(orders.where(F.col("cod_sede").isNotNull()), tables).join(repeats, ORDER_KEY, "left")
    agg = priced.groupBy("cod_sede").agg(
        F.count("*").alias("n_orders"), F.count("_repeat").alias("n_repeats"), *_summed_margins()
    )
    return agg.withColumn("repeat_share", (F.col("n_repeats") / F.col("n_orders")).cast("double"))


SITE_PROFITABILITY_SQL = f"""
SELECT v.cod_sede, CAST(count(*) AS BIGINT) AS n_orders,
  CAST(count(r.cod_incidencia) AS BIGINT) AS n_repeats,
  CAST(round(sum(v.venta_total), 2) AS DECIMAL(20,2)) AS venta_total,
  CAST(round(sum(v.coste_total), 2) AS DECIMAL(20,2)) AS coste_total,
  CAST(round(sum(v.margen), 2) AS DECIMAL(20,2)) AS margen,
  CAST(count(r.cod_incidencia) AS DOUBLE) / count(*) AS repeat_share
FROM (SELECT m.*, o.cod_sede FROM ({DASHBOARD_VIEW_SQL}) m
      JOIN (SELECT * EXCLUDE (_rank) FROM (SELECT *, row_number() OVER (PARTITION BY cod_incidencia
              ORDER BY fecha_finalizacion DESC NULLS LAST, estado DESC NULLS LAST) AS _rank FROM work_orders)
            WHERE _rank = 1) o USING (cod_incidencia)
      WHERE o.cod_sede IS NOT NULL) v
LEFT JOIN ({REPEAT_VISITS_SQL}) r USING (cod_incidencia)
GROUP BY v.cod_sede
"""
