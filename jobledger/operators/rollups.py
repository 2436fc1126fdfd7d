"""Per-order roll-ups of each child export, keyed by order whether the order exists or not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from jobledger.functions.alerts import is_uncatalogued
from jobledger.functions.money import exact_sum
from jobledger.functions.hours import entry_seconds, is_unparsable, parse_wallclock
from jobledger.operators.dedupe import ORDER_KEY, distinct_lines
from jobledger.operators.ledger import labor_lines, material_amounts, trip_lines

EXACT4 = DecimalType(24, 4)
EXACT2 = DecimalType(20, 2)


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col(ORDER_KEY).isNotNull())


def labor_totals(labor: DataFrame) -> DataFrame:
    """(cod_incidencia, n_lines, coste, venta): entries counted once, null amounts add 0."""
    lines = labor_lines(_keyed(labor))
    return lines.groupBy(ORDER_KEY).agg(
        F.count("*").alias("n_lines"),
        F.coalesce(exact_sum(F.col("coste")), F.lit(0)).cast(EXACT2).alias("coste"),
        F.coalesce(exact_sum(F.col("venta")), F.lit(0)).cast(EXACT2).alias("venta"),
    )


def trip_totals(trips: DataFrame) -> DataFrame:
    """(cod_incidencia, n_lines, coste, venta): trips counted once, null amounts add 0."""
    lines = trip_lines(_keyed(trips))
    return lines.groupBy(ORDER_KEY).agg(
        F.count("*").alias("n_lines"),
        F.coalesce(exact_sum(F.col("coste")), F.lit(0)).cast(EXACT2).alias("coste"),
        F.coalesce(exact_sum(F.col("venta")), F.lit(0)).cast(EXACT2).alias("venta"),
    )


def material_line_amounts(materials: DataFrame) -> DataFrame:
    """Every material line with its exact line cost and sale (null when a factor is null)."""
    coste, venta = material_amounts(materials)
    return materials.select(
        ORDER_KEY,
        "cod_pieza",
        "unidades",
        "precio_coste",
        "precio_venta",
        coste.cast(EXACT4).alias("coste_total"),
        venta.cast(EXACT4).alias("venta_total"),
    )


def material_totals(materials: DataFrame) -> DataFrame:
    """(cod_incidencia, n_lines, coste, venta): every line counts; exact to 4 places."""
    coste, venta = material_amounts(_keyed(materials))
    return _keyed(materials).groupBy(ORDER_KEY).agg(
        F.count("*").alias("n_lines"),
        F.coalesce(exact_sum(coste), F.lit(0)).cast(EXACT4).alias("coste"),
        F.coalesce(exact_sum(venta), F.lit(0)).cast(EXACT4).alias("venta"),
    )


def worked_lines(labor: DataFrame) -> DataFrame:
    """Labor entries counted once with their worked seconds (null when unparsable)."""
    lines = distinct_lines(
        labor.select("cod_mano_obra", ORDER_KEY, "fecha_inicio", "fecha_fin"), "cod_mano_obra"
    )
    return lines.withColumn("segundos", entry_seconds(F.col("fecha_inicio"), F.col("fecha_fin")))


def worked_hours(labor: DataFrame) -> DataFrame:
    """(cod_mano_obra, cod_incidencia, horas) for every distinct labor entry."""
    return worked_lines(labor).select(
        "cod_mano_obra", ORDER_KEY, (F.col("segundos").cast("double") / F.lit(3600.0)).alias("horas")
    )


def hours_per_order(labor: DataFrame) -> DataFrame:
    """Hours per order: sum of the non-null entry hours, 0 when every entry is null.

    Whole seconds are summed and divided once, so the result does not depend on the
    order in which partial sums meet.
    """
    return (
        worked_lines(_keyed(labor))
        .groupBy(ORDER_KEY)
        .agg((F.coalesce(F.sum("segundos"), F.lit(0)).cast("double") / F.lit(3600.0)).alias("horas"))
    )


def unidentified_part_flag(materials: DataFrame) -> DataFrame:
    """(cod_incidencia, has_unidentified): some line uses the not-in-catalogue part '0'."""
    return _keyed(materials).groupBy(ORDER_KEY).agg(
        F.bool_or(is_uncatalogued(F.col("cod_pieza"))).alias("has_unidentified")
    )


def conform_labor(labor: DataFrame) -> DataFrame:
    """Labor with start and end parsed to wall-clock timestamps; missing or bad become null."""
    return labor.withColumns(
        {
            "fecha_inicio": parse_wallclock(F.col("fecha_inicio")),
            "fecha_fin": parse_wallclock(F.col("fecha_fin")),
        }
    )


# --- Reference SQL (DuckDB dialect) for tests over the same tables. ---

WALLCLOCK_SQL = (
    "CASE WHEN regexp_matches(trim({c}), '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}})?$') "
    "THEN try_cast(replace(trim({c}), 'T', ' ') AS TIMESTAMP) END"
)
MISSING_SQL = "({c} IS NULL OR trim({c}) = '')"
UNPARSABLE_SQL = "(NOT " + MISSING_SQL + " AND (" + WALLCLOCK_SQL + ") IS NULL)"
ENTRY_SECONDS_SQL = (
    "CASE WHEN " + UNPARSABLE_SQL.format(c="fecha_inicio") + " OR " + UNPARSABLE_SQL.format(c="fecha_fin")
    + " THEN NULL WHEN (" + WALLCLOCK_SQL.format(c="fecha_inicio") + ") IS NULL OR ("
    + WALLCLOCK_SQL.format(c="fecha_fin") + ") IS NULL THEN 0 ELSE greatest(date_diff('second', "
    + WALLCLOCK_SQL.format(c="fecha_inicio") + ", " + WALLCLOCK_SQL.format(c="fecha_fin") + "), 0) END"
)

LABOR_TOTALS_SQL = """
SELECT cod_incidencia, count(*) AS n_lines,
  CAST(coalesce(sum(coste), 0) AS DECIMAL(20,2)) AS coste,
  CAST(coalesce(sum(venta), 0) AS DECIMAL(20,2)) AS venta
FROM (SELECT DISTINCT cod_mano_obra, cod_incidencia, coste, venta FROM labor WHERE cod_incidencia IS NOT NULL)
GROUP BY cod_incidencia
"""

TRIP_TOTALS_SQL = """
SELECT cod_incidencia, count(*) AS n_lines,
  CAST(coalesce(sum(precio_coste), 0) AS DECIMAL(20,2)) AS coste,
  CAST(coalesce(sum(precio_venta), 0) AS DECIMAL(20,2)) AS venta
FROM (SELECT DISTINCT cod_desplazamiento, cod_incidencia, precio_coste, precio_venta FROM trips
      WHERE cod_incidencia IS NOT NULL)
GROUP BY cod_incidencia
"""

MATERIAL_TOTALS_SQL = """
SELECT cod_incidencia, count(*) AS n_lines,
  CAST(coalesce(sum(unidades * precio_coste), 0) AS DECIMAL(24,4)) AS coste,
  CAST(coalesce(sum(unidades * precio_venta), 0) AS DECIMAL(24,4)) AS venta
FROM materials WHERE cod_incidencia IS NOT NULL GROUP BY cod_incidencia
"""

MATERIAL_LINE_AMOUNTS_SQL = """
SELECT cod_incidencia, cod_pieza, unidades, precio_coste, precio_venta,
  CAST(unidades * precio_coste AS DECIMAL(24,4)) AS coste_total,
  CAST(unidades * precio_venta AS DECIMAL(24,4)) AS venta_total
FROM materials
"""

WORKED_HOURS_SQL = f"""
SELECT cod_mano_obra, cod_incidencia, CAST(({ENTRY_SECONDS_SQL}) AS DOUBLE) / 3600.0 AS horas
FROM (SELECT DISTINCT cod_mano_obra, cod_incidencia, fecha_inicio, fecha_fin FROM labor)
"""

HOURS_PER_ORDER_SQL = f"""
SELECT cod_incidencia, CAST(coalesce(sum({ENTRY_SECONDS_SQL}), 0) AS DOUBLE) / 3600.0 AS horas
FROM (SELECT DISTINCT cod_mano_obra, cod_incidencia, fecha_inicio, fecha_fin FROM labor
      WHERE cod_incidencia IS NOT NULL)
GROUP BY cod_incidencia
"""

UNIDENTIFIED_PART_FLAG_SQL = """
SELECT cod_incidencia, coalesce(bool_or(coalesce(trim(cod_pieza) = '0', false)), false) AS has_unidentified
FROM materials WHERE cod_incidencia IS NOT NULL GROUP BY cod_incidencia
"""

PARSE_REJECTS_SQL = (
    "SELECT cod_mano_obra, cod_incidencia, 'fecha_inicio' AS column_name, fecha_inicio AS raw_value "
    "FROM (SELECT DISTINCT * FROM labor) WHERE " + UNPARSABLE_SQL.format(c="fecha_inicio")
    + " UNION ALL SELECT cod_mano_obra, cod_incidencia, 'fecha_fin', fecha_fin "
    "FROM (SELECT DISTINCT * FROM labor) WHERE " + UNPARSABLE_SQL.format(c="fecha_fin")
)

CONFORM_LABOR_SQL = (
    "SELECT cod_mano_obra, cod_incidencia, cod_usuario, usuario, "
    + WALLCLOCK_SQL.format(c="fecha_inicio") + " AS fecha_inicio, "
    + WALLCLOCK_SQL.format(c="fecha_fin") + " AS fecha_fin, "
    "cod_categoria_mobra, categoria_mano_obra, coste, venta FROM labor"
)


def parse_rejects(labor: DataFrame) -> DataFrame:
    """Distinct labor entries whose start or end text is present but unparsable.

    One row per entry and bad column, with the raw text exactly as written; missing
    values are not rejects. The job goes on; these rows are its warning report.
    """
    bad = is_unparsable(F.col("fecha_inicio")) | is_unparsable(F.col("fecha_fin"))
    rows = labor.select("cod_mano_obra", ORDER_KEY, "fecha_inicio", "fecha_fin").where(bad).distinct()
    stacked = rows.select(
        "cod_mano_obra",
        ORDER_KEY,
        F.explode(
            F.array(
                F.struct(F.lit("fecha_inicio").alias("column_name"), F.col("fecha_inicio").alias("raw_value")),
                F.struct(F.lit("fecha_fin").alias("column_name"), F.col("fecha_fin").alias("raw_value")),
            )
        ).alias("d"),
    ).select("cod_mano_obra", ORDER_KEY, "d.column_name", "d.raw_value")
    return stacked.where(is_unparsable(F.col("raw_value")))


def lenient_material_numbers(materials: DataFrame) -> DataFrame:
    """Material numbers read leniently from their text form, with defaults.

    The part code text becomes a number (0 when empty or malformed, e.g. ' 0' is 0 and
    'A-12' is 0); units become a number with 1 when missing or malformed, as closure
    validation counts them; unit prices default to 0.
    """
    from jobledger.functions.money import lenient_number

    text = {c: F.col(c).cast("string") for c in ("unidades", "precio_coste", "precio_venta")}
    return materials.select(
        ORDER_KEY,
        "cod_pieza",
        lenient_number(F.col("cod_pieza"), 0).alias("cod_pieza_num"),
        text["unidades"].alias("unidades_txt"),
        lenient_number(text["unidades"], 1).alias("unidades_num"),
        lenient_number(text["precio_coste"], 0).alias("precio_coste_num"),
        lenient_number(text["precio_venta"], 0).alias("precio_venta_num"),
    )
