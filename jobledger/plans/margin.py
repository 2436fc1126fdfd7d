"""Gross margin per work order, and the per-order profitability view built on it.

Plan: the three child exports become one ledger, aggregated once per order; the order
export is reduced to its latest row per key; the two meet in one left join on the order
key. Both sides arrive hash-partitioned by that key, so the join adds no shuffle of its
own (or becomes a broadcast when adaptive execution measures one side as small).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions import money
from jobledger.operators.dedupe import ORDER_KEY, latest_orders
from jobledger.operators.ledger import COMPONENTS, ledger, order_totals, total_cost, total_sale
from jobledger.sources.tables import Tables

VIEW_DIMENSIONS = ("estado", "provincia_sede", "departamento", "cliente")
# Which of these are greatest decides between rows of an order that tie on close time and status.
_TIES = ("cliente", "provincia_sede", "departamento", "fecha_incidencia")


def order_margins(tables: Tables, dimensions: Sequence[str] = VIEW_DIMENSIONS) -> DataFrame:
    """One row per distinct order: its dimensions, the six components (exact, null if
    absent) and ``venta_exact``, ``coste_exact``. Lines of unknown orders drop out."""
    ties = [c for c in _TIES if c in dimensions]
    return with_margins(latest_orders(tables.work_orders, dimensions, then_by=ties), tables)


def with_margins(orders: DataFrame, tables: Tables) -> DataFrame:
    """The given orders with their six components, ``venta_exact`` and ``coste_exact``."""
    totals = order_totals(ledger(tables)).select(ORDER_KEY, *COMPONENTS)
    joined = orders.join(totals, ORDER_KEY, "left")
    return joined.withColumns({"venta_exact": total_sale(), "coste_exact": total_cost()})


def profitability_view(tables: Tables) -> DataFrame:
    """Per-order margin with its dimensions and six cost and sale components.

    An order without lines has 0 everywhere; amounts are exact sums rounded half-up to
    cents, and ``margen`` is the rounded exact difference.
    """
    base = order_margins(tables)
    return base.select(
        ORDER_KEY,
        *VIEW_DIMENSIONS,
        *[money.cents_or_zero(F.col(c)).alias(c) for c in COMPONENTS],
        money.cents(F.col("coste_exact")).alias("coste_total"),
        money.cents(F.col("venta_exact")).alias("venta_total"),
        money.cents(F.col("venta_exact") - F.col("coste_exact")).alias("margen"),
    )


def gross_margin(tables: Tables) -> DataFrame:
    """Sales, costs and gross margin of every order, best margin first (ties by key)."""
    base = order_margins(tables, ["cliente"])
    result = base.select(
        ORDER_KEY,
        "cliente",
        money.cents(F.col("venta_exact")).alias("ventas"),
        money.cents(F.col("coste_exact")).alias("costes"),
        money.cents(F.col("venta_exact") - F.col("coste_exact")).alias("margen_bruto"),
    )
    return result.orderBy(F.col("margen_bruto").desc(), F.col(ORDER_KEY).asc())


def margin_pct(tables: Tables) -> DataFrame:
    """Margin as a percentage of sale per order (unrounded); 0 without sale, even at a loss."""
    base = order_margins(tables, [])
    return base.select(
        ORDER_KEY,
        money.margin_pct(
            money.cents(F.col("venta_exact") - F.col("coste_exact")), money.cents(F.col("venta_exact"))
        ).alias("margen_pct"),
    )


def formatted_amounts(tables: Tables) -> DataFrame:
    """Display texts of every order's sale ('1,234.56 €') and margin percent ('28.48%').

    Both start from the profitability view's amounts, which are in cents.
    """
    base = order_margins(tables, [])
    sale = money.cents(F.col("venta_exact"))
    margin = money.cents(F.col("venta_exact") - F.col("coste_exact"))
    return base.select(
        ORDER_KEY,
        money.euro_text(sale).alias("venta_txt"),
        money.pct_text(margin, sale).alias("pct_txt"),
    )


def page_of_ranking(ranking: DataFrame, page: int, limit: int, key: str = ORDER_KEY) -> DataFrame:
    """Rows ``(page-1)*limit+1 .. page*limit`` of a ranking, with their 1-based position.

    The ranking must carry a total order (``gross_margin`` ends its sort in the key).
    Spark plans ``offset``+``limit`` as a top-k, so only ``page*limit`` rows per task
    are kept; numbering then runs on that one small page.
    """
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be positive integers")
    first = (page - 1) * limit
    rows = ranking.offset(first).limit(limit)
    order = Window.orderBy(F.col("margen_bruto").desc(), F.col(key).asc())
    return rows.select((F.row_number().over(order) + F.lit(first)).cast("bigint").alias("position"), key, "margen_bruto")


def ranking_after(ranking: DataFrame, margin: Decimal, key: int, limit: int) -> DataFrame:
    """The next ``limit`` rows of ``gross_margin`` after the row with this margin and key.

    Each task keeps ``limit`` rows only, so going on from the last row read stays cheap at
    any depth, where a page number makes Spark keep all rows before the page as well.
    """
    if limit < 1:
        raise ValueError("limit must be a positive integer")
    value = F.col("margen_bruto")
    later = (value < F.lit(margin)) | ((value == F.lit(margin)) & (F.col(ORDER_KEY) > key))
    return ranking.where(later).orderBy(value.desc(), ORDER_KEY).limit(limit)


def page_rows(tables: Tables, page: int = 3, limit: int = 100) -> DataFrame:
    """One page of the margin ranking, numbered from 1; a page past the end is empty."""
    return page_of_ranking(gross_margin(tables), page, limit)


# --- Reference SQL (DuckDB dialect) for tests over the same tables. ---

LATEST_ORDERS_SQL = """
SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY cod_incidencia
    ORDER BY fecha_finalizacion DESC NULLS LAST, estado DESC NULLS LAST, cliente DESC NULLS LAST,
      provincia_sede DESC NULLS LAST, departamento DESC NULLS LAST, fecha_incidencia DESC NULLS LAST) AS _rank
  FROM work_orders) WHERE _rank = 1
"""

LINE_LEDGER_SQL = """
SELECT cod_incidencia, 'horas' AS kind, coste, venta
  FROM (SELECT DISTINCT cod_mano_obra, cod_incidencia, coste, venta FROM labor)
UNION ALL
SELECT cod_incidencia, 'materiales', unidades * precio_coste, unidades * precio_venta FROM materials
UNION ALL
SELECT cod_incidencia, 'desplazamientos', precio_coste, precio_venta
  FROM (SELECT DISTINCT cod_desplazamiento, cod_incidencia, precio_coste, precio_venta FROM trips)
"""

ORDER_COMPONENTS_SQL = f"""
SELECT cod_incidencia,
  sum(CASE WHEN kind = 'horas' THEN coste END) AS coste_horas,
  sum(CASE WHEN kind = 'horas' THEN venta END) AS venta_horas,
  sum(CASE WHEN kind = 'materiales' THEN coste END) AS coste_mat,
  sum(CASE WHEN kind = 'materiales' THEN venta END) AS venta_mat,
  sum(CASE WHEN kind = 'desplazamientos' THEN coste END) AS coste_desp,
  sum(CASE WHEN kind = 'desplazamientos' THEN venta END) AS venta_desp
FROM ({LINE_LEDGER_SQL}) GROUP BY cod_incidencia
"""

ORDER_MARGINS_SQL = f"""
SELECT o.cod_incidencia, o.estado, o.provincia_sede, o.departamento, o.cliente,
  o.fecha_incidencia,
  coalesce(t.coste_horas, 0) AS coste_horas, coalesce(t.venta_horas, 0) AS venta_horas,
  coalesce(t.coste_mat, 0) AS coste_mat, coalesce(t.venta_mat, 0) AS venta_mat,
  coalesce(t.coste_desp, 0) AS coste_desp, coalesce(t.venta_desp, 0) AS venta_desp,
  coalesce(t.coste_horas, 0) + coalesce(t.coste_mat, 0) + coalesce(t.coste_desp, 0) AS coste_exact,
  coalesce(t.venta_horas, 0) + coalesce(t.venta_mat, 0) + coalesce(t.venta_desp, 0) AS venta_exact
FROM ({LATEST_ORDERS_SQL}) o LEFT JOIN ({ORDER_COMPONENTS_SQL}) t USING (cod_incidencia)
"""

PROFITABILITY_VIEW_SQL = f"""
SELECT cod_incidencia, estado, provincia_sede, departamento, cliente,
  CAST(round(coste_horas, 2) AS DECIMAL(20,2)) AS coste_horas,
  CAST(round(venta_horas, 2) AS DECIMAL(20,2)) AS venta_horas,
  CAST(round(coste_mat, 2) AS DECIMAL(20,2)) AS coste_mat,
  CAST(round(venta_mat, 2) AS DECIMAL(20,2)) AS venta_mat,
  CAST(round(coste_desp, 2) AS DECIMAL(20,2)) AS coste_desp,
  CAST(round(venta_desp, 2) AS DECIMAL(20,2)) AS venta_desp,
  CAST(round(coste_exact, 2) AS DECIMAL(20,2)) AS coste_total,
  CAST(round(venta_exact, 2) AS DECIMAL(20,2)) AS venta_total,
  CAST(round(venta_exact - coste_exact, 2) AS DECIMAL(20,2)) AS margen
FROM ({ORDER_MARGINS_SQL})
"""

GROSS_MARGIN_SQL = f"""
SELECT cod_incidencia, cliente,
  CAST(round(venta_exact, 2) AS DECIMAL(20,2)) AS ventas,
  CAST(round(coste_exact, 2) AS DECIMAL(20,2)) AS costes,
  CAST(round(venta_exact - coste_exact, 2) AS DECIMAL(20,2)) AS margen_bruto
FROM ({ORDER_MARGINS_SQL})
ORDER BY margen_bruto DESC, cod_incidencia
"""

MARGIN_PCT_SQL = f"""
SELECT cod_incidencia,
  CASE WHEN ventas > 0 THEN CAST(100 * margen_bruto AS DOUBLE) / CAST(ventas AS DOUBLE) ELSE 0 END
    AS margen_pct
FROM ({GROSS_MARGIN_SQL})
"""

PAGE_ROWS_SQL = f"""
SELECT position, cod_incidencia, margen_bruto FROM (
  SELECT CAST(row_number() OVER (ORDER BY margen_bruto DESC, cod_incidencia) AS BIGINT) AS position,
    cod_incidencia, margen_bruto
  FROM ({GROSS_MARGIN_SQL})) WHERE position BETWEEN 201 AND 300
"""

FORMATTED_AMOUNTS_SQL = f"""
SELECT cod_incidencia,
  format('{{:,.2f}} €', CAST(round(venta_exact, 2) AS DECIMAL(38,2))) AS venta_txt,
  format('{{:.2f}}%', CASE WHEN v > 0
    THEN sign(m) * ((CAST(abs(m) * 10000 AS HUGEINT) * 20000 + CAST(v * 10000 AS HUGEINT))
      // (2 * CAST(v * 10000 AS HUGEINT))) / 100.0 ELSE 0 END) AS pct_txt
FROM (SELECT cod_incidencia, venta_exact, round(venta_exact, 2) AS v, round(venta_exact - coste_exact, 2) AS m
      FROM ({ORDER_MARGINS_SQL}))
"""
