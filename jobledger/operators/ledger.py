"""The line ledger: every child line as (order, kind, line key, cost, sale).

Margin arithmetic is written once here. Each child export is projected to the same
shape, the three are combined with ``unionByName`` and aggregated per order in a single
pass with conditional sums: one shuffle for all three kinds instead of one per kind plus
joins. The hot order that holds a large share of all lines is pre-aggregated map-side by
the partial aggregate, so no task receives its raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.money import exact_sum, units_at_least_one
from jobledger.operators.dedupe import ORDER_KEY, distinct_lines
from jobledger.sources.tables import Tables

LABOR = "horas"
MATERIAL = "materiales"
TRIP = "desplazamientos"
KINDS = (LABOR, MATERIAL, TRIP)


def labor_lines(labor: DataFrame, *extra: str) -> DataFrame:
    """Labor entries counted once: (cod_incidencia, line_key, coste, venta, *extra)."""
    projected = labor.select(
        ORDER_KEY, F.col("cod_mano_obra").alias("line_key"), "coste", "venta", *extra
    )
    return distinct_lines(projected, "line_key")


def trip_lines(trips: DataFrame, *extra: str) -> DataFrame:
    """Trips counted once: (cod_incidencia, line_key, coste, venta, *extra)."""
    projected = trips.select(
        ORDER_KEY,
        F.col("cod_desplazamiento").alias("line_key"),
        F.col("precio_coste").alias("coste"),
        F.col("precio_venta").alias("venta"),
        *extra,
    )
    return distinct_lines(projected, "line_key")


def material_amounts(materials: DataFrame, units_rule: str = "as_is") -> tuple[Column, Column]:
    """Line cost and sale of a material line: units times unit prices, discount ignored.

    ``units_rule='as_is'`` multiplies by the units as recorded (a null factor gives null,
    zero units give 0); ``'at_least_one'`` counts null or zero units as one, as closure
    validation does.
    """
    units = F.col("unidades")
    if units_rule == "at_least_one":
        units = units_at_least_one(units)
    elif units_rule != "as_is":
        raise ValueError(f"unknown units rule: {units_rule!r}")
    return units * F.col("precio_coste"), units * F.col("precio_venta")


def material_lines(materials: DataFrame, units_rule: str = "as_is", *extra: str) -> DataFrame:
    """Every material line (identical lines included): (cod_incidencia, line_key=null, coste, venta)."""
    coste, venta = material_amounts(materials, units_rule)
    return materials.select(
        ORDER_KEY,
        F.lit(None).cast("bigint").alias("line_key"),
        coste.alias("coste"),
        venta.alias("venta"),
        *extra,
    )


def ledger(tables: Tables, units_rule: str = "as_is") -> DataFrame:
    """All child lines of all orders, orphans and null order keys included.

    Columns: cod_incidencia, kind, line_key, coste, venta (exact decimals, null kept).
    """
    parts = [
        labor_lines(tables.labor).withColumn("kind", F.lit(LABOR)),
        material_lines(tables.materials, units_rule).withColumn("kind", F.lit(MATERIAL)),
        trip_lines(tables.trips).withColumn("kind", F.lit(TRIP)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(ORDER_KEY, "kind", "line_key", "coste", "venta")


def _of(kind: str, value: str) -> Column:
    return F.when(F.col("kind") == F.lit(kind), F.col(value))


def order_totals(lines: DataFrame) -> DataFrame:
    """Exact per-order sums of a ledger, one row per non-null order key.

    Columns: cod_incidencia, n_horas, n_materiales, n_desplazamientos, coste_horas,
    venta_horas, coste_mat, venta_mat, coste_desp, venta_desp. A sum is null when the
    order has no such line or only null amounts.
    """
    short = {LABOR: "horas", MATERIAL: "mat", TRIP: "desp"}
    aggs = [F.count_if(F.col("kind") == F.lit(k)).alias(f"n_{k}") for k in KINDS]
    for kind in KINDS:
        aggs.append(exact_sum(_of(kind, "coste")).alias(f"coste_{short[kind]}"))
        aggs.append(exact_sum(_of(kind, "venta")).alias(f"venta_{short[kind]}"))
    return lines.where(F.col(ORDER_KEY).isNotNull()).groupBy(ORDER_KEY).agg(*aggs)


COMPONENTS = ("coste_horas", "venta_horas", "coste_mat", "venta_mat", "coste_desp", "venta_desp")


def zero_filled(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0))


def total_cost() -> Column:
    return zero_filled("coste_horas") + zero_filled("coste_mat") + zero_filled("coste_desp")


def total_sale() -> Column:
    return zero_filled("venta_horas") + zero_filled("venta_mat") + zero_filled("venta_desp")
