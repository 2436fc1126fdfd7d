"""Slim fact tables: codes, dates and amounts, with names left to the dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.hours import parse_wallclock
from jobledger.operators.dedupe import ORDER_KEY, distinct_lines, latest_orders
from jobledger.operators.ledger import LABOR, MATERIAL, TRIP, material_amounts
from jobledger.sources.tables import Tables

ORDER_COLUMNS = (
    "cod_incidencia",
    "cod_tipo",
    "cod_sintoma",
    "cod_departamento",
    "cod_estado",
    "cod_prioridad",
    "cod_cliente",
    "cod_agente",
    "cod_sede",
    "cod_responsable",
    "cod_tecnico",
    "fecha_incidencia",
    "fecha_finalizacion",
    "duracion_planificada",
)


def order_fact(work_orders: DataFrame) -> DataFrame:
    """One row per order key with the codes, dates and planned duration of its latest row.

    Rows that tie on close time and status are settled by the fact's own columns, so every
    run gives the same table.
    """
    return latest_orders(work_orders, ORDER_COLUMNS, then_by=ORDER_COLUMNS).select(*ORDER_COLUMNS)


def _line(kind: str, line: Column, concept: Column, date: Column, units: Column, cost: Column, sale: Column):
    return [
        F.lit(kind).alias("kind"),
        line.cast("bigint").alias("cod_linea"),
        F.col(ORDER_KEY),
        F.col("cod_usuario"),
        concept.cast("string").alias("cod_concepto"),
        date.cast("timestamp_ntz").alias("fecha"),
        units.cast("decimal(12,2)").alias("unidades"),
        cost.cast("decimal(24,4)").alias("coste"),
        sale.cast("decimal(24,4)").alias("venta"),
    ]


def line_fact(tables: Tables) -> DataFrame:
    """Every labor, material and trip line: its codes, date, units and exact amounts.

    Copies of a keyed line count once; material lines have no key and all stay, as do lines
    of unknown orders. ``cod_concepto`` is the labor grade, the part or the trip zone.
    """
    none = F.lit(None)
    labor = tables.labor.select(
        _line(
            LABOR,
            F.col("cod_mano_obra"),
            F.col("cod_categoria_mobra"),
            parse_wallclock(F.col("fecha_inicio")),
            none,
            F.col("coste"),
            F.col("venta"),
        )
    )
    materials = tables.materials.select(
        _line(MATERIAL, none, F.trim("cod_pieza"), none, F.col("unidades"), *material_amounts(tables.materials))
    )
    trips = tables.trips.select(
        _line(
            TRIP,
            F.col("cod_desplazamiento"),
            F.col("cod_zona"),
            F.col("fecha_hora"),
            none,
            F.col("precio_coste"),
            F.col("precio_venta"),
        )
    )
    return distinct_lines(labor, "cod_linea").unionByName(materials).unionByName(distinct_lines(trips, "cod_linea"))


# --- Reference SQL (DuckDB dialect) for tests over the same tables. ---

ORDER_FACT_SQL = f"""
SELECT {", ".join(ORDER_COLUMNS)} FROM work_orders
QUALIFY row_number() OVER (PARTITION BY cod_incidencia ORDER BY fecha_finalizacion DESC NULLS LAST,
  estado DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in ORDER_COLUMNS)}) = 1
"""

LINE_FACT_SQL = """
SELECT 'horas' AS kind, cod_mano_obra AS cod_linea, cod_incidencia, cod_usuario,
  CAST(cod_categoria_mobra AS VARCHAR) AS cod_concepto,
  CASE WHEN regexp_matches(trim(fecha_inicio), '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2})?$')
    THEN try_cast(replace(trim(fecha_inicio), 'T', ' ') AS TIMESTAMP) END AS fecha,
  CAST(NULL AS DECIMAL(12,2)) AS unidades, CAST(coste AS DECIMAL(24,4)) AS coste, CAST(venta AS DECIMAL(24,4)) AS venta
FROM labor QUALIFY cod_mano_obra IS NULL OR row_number() OVER (PARTITION BY cod_mano_obra) = 1
UNION ALL
SELECT 'materiales', NULL, cod_incidencia, cod_usuario, trim(cod_pieza), NULL, unidades,
  unidades * precio_coste, unidades * precio_venta FROM materials
UNION ALL
SELECT 'desplazamientos', cod_desplazamiento, cod_incidencia, cod_usuario, CAST(cod_zona AS VARCHAR), fecha_hora, NULL,
  precio_coste, precio_venta
FROM trips QUALIFY cod_desplazamiento IS NULL OR row_number() OVER (PARTITION BY cod_desplazamiento) = 1
"""
