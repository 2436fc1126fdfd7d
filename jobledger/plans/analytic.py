"""The enriched analytic table: every order row plus class, hours and material/travel sums.

Absent children stay null (an order without material lines has null material amounts),
unlike the margin reports, which count them as 0. Sums are coalesced *before* the join,
so an order whose lines carry only null amounts gets 0, not null.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from jobledger.functions import money
from jobledger.functions.hours import planned_hours
from jobledger.functions.status import status_class
from jobledger.operators.dedupe import ORDER_KEY
from jobledger.operators.ledger import LABOR, MATERIAL, TRIP, material_lines, trip_lines
from jobledger.operators.rollups import ENTRY_SECONDS_SQL, parse_rejects, worked_lines
from jobledger.sources.files import write_json_lines
from jobledger.sources.schemas import WORK_ORDERS
from jobledger.sources.tables import Tables

log = logging.getLogger(__name__)

ADDED_COLUMNS = (
    "estado_clasificacion",
    "duracionplanificada_h",
    "horasimputadas_h",
    "importecoste",
    "importeventa",
    "costedesplaz",
    "ventadesplaz",
)
SNAPSHOT_PREFIX = "interv_analitica_"


def order_enrichment(tables: Tables) -> DataFrame:
    """One row per order key with lines: labor hours and material and travel sums.

    The three children are stacked and aggregated in one pass. A sum is null only when
    the order has no line of that kind.
    """
    seconds = worked_lines(tables.labor).select(
        ORDER_KEY,
        F.lit(LABOR).alias("kind"),
        "segundos",
        F.lit(None).cast("decimal(25,4)").alias("coste"),
        F.lit(None).cast("decimal(25,4)").alias("venta"),
    )
    mats = material_lines(tables.materials).select(
        ORDER_KEY, F.lit(MATERIAL).alias("kind"), F.lit(None).cast("bigint").alias("segundos"), "coste", "venta"
    )
    trips = trip_lines(tables.trips).select(
        ORDER_KEY, F.lit(TRIP).alias("kind"), F.lit(None).cast("bigint").alias("segundos"), "coste", "venta"
    )
    lines = seconds.unionByName(mats).unionByName(trips).where(F.col(ORDER_KEY).isNotNull())

    def present(kind: str, value: F.Column, total=F.sum) -> F.Column:
        has = F.count_if(F.col("kind") == F.lit(kind)) > 0
        return F.when(has, F.coalesce(total(F.when(F.col("kind") == F.lit(kind), value)), F.lit(0)))

    agg = lines.groupBy(ORDER_KEY).agg(
        present(LABOR, F.col("segundos")).alias("_segundos"),
        present(MATERIAL, F.col("coste"), money.exact_sum).alias("_mat_coste"),
        present(MATERIAL, F.col("venta"), money.exact_sum).alias("_mat_venta"),
        present(TRIP, F.col("coste"), money.exact_sum).alias("_trip_coste"),
        present(TRIP, F.col("venta"), money.exact_sum).alias("_trip_venta"),
    )
    return agg.select(
        ORDER_KEY,
        (F.col("_segundos").cast("double") / F.lit(3600.0)).alias("horasimputadas_h"),
        money.cents(F.col("_mat_coste")).alias("importecoste"),
        money.cents(F.col("_mat_venta")).alias("importeventa"),
        money.cents(F.col("_trip_coste")).alias("costedesplaz"),
        money.cents(F.col("_trip_venta")).alias("ventadesplaz"),
    )


def analytic_table(tables: Tables) -> DataFrame:
    """Every work order row (repeats included), its 51 columns unchanged, plus seven more."""
    orders = tables.work_orders.withColumns(
        {
            "estado_clasificacion": status_class(F.col("estado")),
            "duracionplanificada_h": planned_hours(F.col("duracion_planificada")),
        }
    )
    joined = orders.join(order_enrichment(tables), ORDER_KEY, "left")
    return joined.select(*WORK_ORDERS.fieldNames(), *ADDED_COLUMNS)


def hours_coverage(work_orders: DataFrame, labor: DataFrame) -> DataFrame:
    """Order rows processed, with hours (0 counts) and without (no labor row at all).

    Only the keys matter, so each side is counted or made distinct before they meet.
    """
    rows = work_orders.groupBy(ORDER_KEY).agg(F.count("*").alias("n"))
    worked = labor.select(ORDER_KEY).where(F.col(ORDER_KEY).isNotNull()).distinct().withColumn("worked", F.lit(True))
    n = F.col("n")
    return rows.join(worked, ORDER_KEY, "left").agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("filas_procesadas"),
        F.coalesce(F.sum(F.when(F.col("worked"), n)), F.lit(0)).alias("con_horas"),
        F.coalesce(F.sum(F.when(F.col("worked").isNull(), n)), F.lit(0)).alias("sin_horas"),
    )


def snapshot_name(run_start: _dt.datetime) -> str:
    """Folder name of a snapshot, stamped with the run's local start time."""
    return SNAPSHOT_PREFIX + run_start.strftime("%Y%m%d_%H%M%S")


def run_snapshot(tables: Tables, out_dir: str, run_start: _dt.datetime | None = None) -> tuple[str, dict]:
    """The analytic run: builds the table, writes it as a timestamped JSON Lines folder,
    writes the unparsable labor dates beside it, and logs the run statistics.

    The statistics are gathered by an ``Observation`` during the write itself, so the
    table is computed once. Unparsable dates are reported, never fatal; any other error
    propagates to the caller.
    """
    run_start = run_start or _dt.datetime.now()
    path = f"{out_dir.rstrip('/')}/{snapshot_name(run_start)}"
    stats = Observation("analytic_run")
    hours = F.col("horasimputadas_h")
    observed = analytic_table(tables).observe(
        stats,
        F.count(F.lit(1)).alias("filas_procesadas"),
        F.count(hours).alias("con_horas"),
        F.count_if(hours.isNull()).alias("sin_horas"),
    )
    write_json_lines(observed, path)
    figures = dict(stats.get)
    rejects_path = f"{path}_rechazos"
    rejected = Observation("analytic_rejects")
    rejects = parse_rejects(tables.labor).observe(rejected, F.count(F.lit(1)).alias("n"))
    rejects.write.mode("errorifexists").parquet(rejects_path)
    if n_rejects := rejected.get["n"]:
        log.warning("%s unparsable labor dates, listed in %s", n_rejects, rejects_path)
    log.info(
        "analytic snapshot %s: %s rows, %s with hours, %s without",
        path,
        figures.get("filas_procesadas"),
        figures.get("con_horas"),
        figures.get("sin_horas"),
    )
    return path, figures


# --- Reference SQL (DuckDB dialect) for tests over the same tables. ---

_DURATION_SQL = r"'^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$'"

PLANNED_HOURS_EXPR_SQL = (
    f"CASE WHEN regexp_matches(duracion_planificada, {_DURATION_SQL}) THEN "
    f"CAST(regexp_extract(duracion_planificada, {_DURATION_SQL}, 1) AS DOUBLE) + "
    f"CAST(regexp_extract(duracion_planificada, {_DURATION_SQL}, 2) AS DOUBLE) / 60.0 ELSE 0.0 END"
)

STATUS_CLASS_EXPR_SQL = (
    "CASE WHEN estado IN ('Finalizado', 'Albaranado', 'No facturar', 'Anulado') "
    "THEN 'Cerrada' ELSE 'Pendiente' END"
)

ORDER_ENRICHMENT_SQL = f"""
SELECT cod_incidencia,
  CAST(h.segundos AS DOUBLE) / 3600.0 AS horasimputadas_h,
  CAST(round(m.c, 2) AS DECIMAL(20,2)) AS importecoste, CAST(round(m.v, 2) AS DECIMAL(20,2)) AS importeventa,
  CAST(round(t.c, 2) AS DECIMAL(20,2)) AS costedesplaz, CAST(round(t.v, 2) AS DECIMAL(20,2)) AS ventadesplaz
FROM (SELECT cod_incidencia, coalesce(sum({ENTRY_SECONDS_SQL}), 0) AS segundos
      FROM (SELECT DISTINCT cod_mano_obra, cod_incidencia, fecha_inicio, fecha_fin FROM labor)
      GROUP BY cod_incidencia) h
FULL JOIN (SELECT cod_incidencia, coalesce(sum(unidades * precio_coste), 0) AS c,
             coalesce(sum(unidades * precio_venta), 0) AS v FROM materials GROUP BY cod_incidencia) m
  USING (cod_incidencia)
FULL JOIN (SELECT cod_incidencia, coalesce(sum(precio_coste), 0) AS c, coalesce(sum(precio_venta), 0) AS v
           FROM (SELECT DISTINCT cod_desplazamiento, cod_incidencia, precio_coste, precio_venta FROM trips)
           GROUP BY cod_incidencia) t
  USING (cod_incidencia)
WHERE cod_incidencia IS NOT NULL
"""

ANALYTIC_TABLE_SQL = f"""
SELECT w.*, {STATUS_CLASS_EXPR_SQL} AS estado_clasificacion,
  {PLANNED_HOURS_EXPR_SQL} AS duracionplanificada_h,
  e.horasimputadas_h, e.importecoste, e.importeventa, e.costedesplaz, e.ventadesplaz
FROM work_orders w LEFT JOIN ({ORDER_ENRICHMENT_SQL}) e USING (cod_incidencia)
"""

HOURS_COVERAGE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS filas_procesadas, CAST(count(horasimputadas_h) AS BIGINT) AS con_horas,
  CAST(count(*) FILTER (WHERE horasimputadas_h IS NULL) AS BIGINT) AS sin_horas
FROM ({ANALYTIC_TABLE_SQL})
"""

STATUS_CLASS_SQL = f"SELECT cod_incidencia, estado, {STATUS_CLASS_EXPR_SQL} AS estado_clasificacion FROM work_orders"

PLANNED_HOURS_SQL = (
    f"SELECT cod_incidencia, duracion_planificada, {PLANNED_HOURS_EXPR_SQL} AS duracionplanificada_h "
    "FROM work_orders"
)


def status_classes(work_orders: DataFrame) -> DataFrame:
    """(cod_incidencia, estado, estado_clasificacion) for every order row."""
    return work_orders.select(ORDER_KEY, "estado", status_class(F.col("estado")).alias("estado_clasificacion"))


def planned_hours_of(work_orders: DataFrame) -> DataFrame:
    """(cod_incidencia, duracion_planificada, duracionplanificada_h) for every order row."""
    return work_orders.select(
        ORDER_KEY, "duracion_planificada", planned_hours(F.col("duracion_planificada")).alias("duracionplanificada_h")
    )

JSON_SNAPSHOT_SQL = (
    "SELECT cod_incidencia, 58 AS n_keys, CAST("
    + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in WORK_ORDERS.fieldNames() + list(ADDED_COLUMNS))
    + f" AS INTEGER) AS n_null FROM ({ANALYTIC_TABLE_SQL})"
)

CSV_SNAPSHOT_SQL = """
SELECT cod_incidencia, nullif(cliente, '') AS cliente, nullif(cp_sede, '') AS cp_sede,
  nullif(duracion_planificada, '') AS duracion_planificada, nullif(realizado, '') AS realizado
FROM work_orders
"""
