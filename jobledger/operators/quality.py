"""Data-quality audits of the exports, each returning the offending keys or counts.

The source system declared keys, foreign keys and mandatory columns but did not enforce
them on load; these jobs report what slipped through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jobledger.functions.hours import is_malformed_duration, is_missing_text, is_unparsable
from jobledger.functions.status import CLOSED_STATUSES, JOB_TYPES, PENDING_STATUSES, PROVINCES
from jobledger.operators.dedupe import ORDER_KEY, latest_orders, order_keys
from jobledger.operators.rollups import MISSING_SQL, UNPARSABLE_SQL
from jobledger.sources.schemas import MATERIALS
from jobledger.sources.tables import Tables


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _keyed_tables(tables: Tables) -> list[tuple[str, DataFrame, str]]:
    return [
        ("work_orders", tables.work_orders, "cod_incidencia"),
        ("labor", tables.labor, "cod_mano_obra"),
        ("trips", tables.trips, "cod_desplazamiento"),
    ]


def primary_key_audit(tables: Tables) -> DataFrame:
    """Key values carried by more than one row, and one null-key row per table if any."""
    parts = []
    for name, df, key in _keyed_tables(tables):
        counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count("*").alias("n"))
        bad = counts.where(F.col("key_value").isNull() | (F.col("n") > 1))
        parts.append(bad.select(F.lit(name).alias("table_name"), "key_value", "n"))
    return _union_all(parts)


def _children(tables: Tables) -> list[tuple[str, DataFrame]]:
    return [("labor", tables.labor), ("materials", tables.materials), ("trips", tables.trips)]


def _lines_per_order(tables: Tables) -> DataFrame:
    """Child lines per table and order key, null keys included.

    Lines are counted before any join, so an order holding a large share of all lines
    reaches the join as one row, not as raw lines.
    """
    parts = [df.select(F.lit(name).alias("table_name"), ORDER_KEY) for name, df in _children(tables)]
    return _union_all(parts).groupBy("table_name", ORDER_KEY).agg(F.count("*").alias("n_lines"))


def foreign_key_audit(tables: Tables) -> DataFrame:
    """Orphan child lines per table and unknown order key, repeats counted."""
    counts = _lines_per_order(tables).where(F.col(ORDER_KEY).isNotNull())
    orphans = counts.join(order_keys(tables.work_orders), ORDER_KEY, "left_anti")
    return orphans.select("table_name", ORDER_KEY, "n_lines")


# Columns the source declares mandatory.
MANDATORY: dict[str, tuple[str, ...]] = {
    "work_orders": ("cod_incidencia",),
    "labor": ("cod_usuario", "fecha_inicio", "fecha_fin", "cod_categoria_mobra", "categoria_mano_obra"),
    "trips": ("fecha_hora",),
}
# Text dates where blank text also counts as missing.
_BLANK_IS_MISSING = {("labor", "fecha_inicio"), ("labor", "fecha_fin")}


def _stack(counts: DataFrame, table: str, names: Sequence[str]) -> DataFrame:
    """One row per counted column of a one-row aggregate: (table_name, column_name, n)."""
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("n")) for n in names])
    return counts.select(F.lit(table).alias("table_name"), F.explode(pairs).alias("p")).select(
        "table_name", "p.column_name", "p.n"
    )


def not_null_audit(tables: Tables) -> DataFrame:
    """Missing values per mandatory column, zero counts included (one scan per table)."""
    frames = {"work_orders": tables.work_orders, "labor": tables.labor, "trips": tables.trips}
    parts = []
    for table, cols in MANDATORY.items():
        aggs = []
        for c in cols:
            missing = is_missing_text(F.col(c)) if (table, c) in _BLANK_IS_MISSING else F.col(c).isNull()
            aggs.append(F.count_if(missing).alias(c))
        parts.append(_stack(frames[table].agg(*aggs), table, cols).withColumnRenamed("n", "n_missing"))
    return _union_all(parts)


def _canonical(col: Column) -> Column:
    """Length-prefixed text of a value, with null distinct from every text (even '')."""
    text = col.cast(StringType())
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~"))


def content_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values in the given columns; null and empty text differ."""
    return F.sha2(F.concat_ws("|", *[_canonical(F.col(f"`{c}`")) for c in columns]), 256)


COPY_CHUNK = 100_000


def explode_copies(df: DataFrame, count: str, first: str | None = None, name: str = "occurrence") -> DataFrame:
    """Turns each row carrying a copy count into that many rows numbered 1..n.

    With ``first`` given, numbering starts at that column's value instead of 1 (rows
    ``first .. first + n - 1``). Large counts are first cut into chunks of at most
    ``COPY_CHUNK`` copies, spread over tasks by a repartition, so no task generates more
    than one chunk of a group even when one group holds a large share of all rows.
    """
    start = F.col(first) if first else F.lit(1).cast("bigint")
    n = F.col(count).cast("bigint")
    chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / F.lit(COPY_CHUNK)).cast("bigint"))
    cols = [c for c in df.columns if c not in (count, first)]
    cut = df.select(*cols, start.alias("_start"), n.alias("_n"), F.explode(chunks).alias("_chunk"))
    cut = cut.repartition(F.xxhash64(*[F.col(f"`{c}`") for c in cols], F.col("_chunk")))
    lo = F.col("_start") + F.col("_chunk") * F.lit(COPY_CHUNK)
    hi = F.least(F.col("_start") + F.col("_n") - 1, lo + F.lit(COPY_CHUNK - 1))
    return cut.select(*cols, F.explode(F.sequence(lo, hi)).alias(name))


def with_occurrence(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every row plus ``occurrence``: its number (1, 2, ...) among rows identical in ``columns``.

    Identical rows are counted by a grouped aggregate (pre-aggregated map-side) and
    regenerated by ``explode_copies``, so no sort or window is needed and a row repeated
    many times never lands in one task as raw rows.
    """
    columns = list(columns or df.columns)
    counted = df.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.count("*").alias("_n"))
    return explode_copies(counted, "_n")


def surrogate_keys(materials: DataFrame) -> DataFrame:
    """Every material line with a stable technical id.

    The id is the digest of the line's twelve values plus its occurrence number among
    identical lines, so it survives re-runs, re-ordering and re-partitioning, and
    identical lines still get distinct ids.
    """
    cols = MATERIALS.fieldNames()
    numbered = with_occurrence(materials.select(*cols), cols)
    line_id = F.concat(content_digest(cols), F.lit("-"), F.col("occurrence").cast("string"))
    return numbered.select(*cols, line_id.alias("line_id"))


def field_warnings(tables: Tables) -> DataFrame:
    """Counts of empty or malformed values per typed column and reason (n > 0 only)."""
    wo, labor, mats, trips = tables.work_orders, tables.labor, tables.materials, tables.trips
    checks: list[tuple[str, DataFrame, list[tuple[str, str, Column]]]] = [
        (
            "work_orders",
            wo,
            [
                ("duracion_planificada", "missing", is_missing_text(F.col("duracion_planificada"))),
                ("duracion_planificada", "malformed", is_malformed_duration(F.col("duracion_planificada"))),
                ("estado", "missing", F.col("estado").isNull()),
            ],
        ),
        (
            "labor",
            labor,
            [
                ("fecha_inicio", "missing", is_missing_text(F.col("fecha_inicio"))),
                ("fecha_inicio", "unparsable", is_unparsable(F.col("fecha_inicio"))),
                ("fecha_fin", "missing", is_missing_text(F.col("fecha_fin"))),
                ("fecha_fin", "unparsable", is_unparsable(F.col("fecha_fin"))),
                ("coste", "missing", F.col("coste").isNull()),
                ("venta", "missing", F.col("venta").isNull()),
            ],
        ),
        (
            "materials",
            mats,
            [(c, "missing", F.col(c).isNull()) for c in ("unidades", "precio_coste", "precio_venta")],
        ),
        ("trips", trips, [(c, "missing", F.col(c).isNull()) for c in ("precio_coste", "precio_venta")]),
    ]
    parts = []
    for table, df, rules in checks:
        counts = df.agg(*[F.count_if(cond).alias(f"{c}|{reason}") for c, reason, cond in rules])
        stacked = _stack(counts, table, [f"{c}|{reason}" for c, reason, _ in rules])
        parts.append(
            stacked.select(
                "table_name",
                F.split_part(F.col("column_name"), F.lit("|"), F.lit(1)).alias("column_name"),
                F.split_part(F.col("column_name"), F.lit("|"), F.lit(2)).alias("reason"),
                "n",
            )
        )
    return _union_all(parts).where(F.col("n") > 0)


DOMAINS: dict[str, tuple[str, ...]] = {
    "estado": CLOSED_STATUSES + PENDING_STATUSES,
    "tipo": JOB_TYPES,
    "provincia_sede": PROVINCES,
}


def domain_profile(work_orders: DataFrame) -> DataFrame:
    """Frequency of each status, type and province value, flagging undocumented ones."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in DOMAINS])
    values = work_orders.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")
    counts = values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    known = F.lit(False)
    for column, domain in DOMAINS.items():
        known = F.when(F.col("column_name") == F.lit(column), F.coalesce(F.col("value").isin(*domain), F.lit(False))).otherwise(known)
    return counts.select("column_name", "value", "n", known.alias("known"))


CLOSURE_FIELDS = ("cod_tecnico", "fecha_asignacion", "fecha_finalizacion", "realizado")


def closure_completeness(work_orders: DataFrame, fields: Sequence[str] = CLOSURE_FIELDS) -> DataFrame:
    """Orders lacking fields needed before closing, with the missing names in order."""
    orders = latest_orders(work_orders, list(fields))
    types = dict(orders.dtypes)

    def missing(c: str) -> Column:
        if types[c] == "string":
            return is_missing_text(F.col(c))
        return F.col(c).isNull()

    names = F.array_compact(F.array(*[F.when(missing(c), F.lit(c)) for c in fields]))
    return orders.select(ORDER_KEY, names.alias("missing")).where(F.size("missing") > 0)


def _checks(counts: DataFrame, *names: str) -> DataFrame:
    """(check_name, table_name, n) from one row of counts per table; a missing count is 0."""
    pairs = [F.struct(F.lit(c).alias("check_name"), F.coalesce(c, F.lit(0)).cast("bigint").alias("n")) for c in names]
    return counts.select("table_name", F.explode(F.array(*pairs)).alias("p")).select("p.check_name", "table_name", "p.n")


def quality_report(tables: Tables) -> DataFrame:
    """One summary of key, orphan, null-key, copy and date checks, zero counts included."""
    spark = tables.work_orders.sparkSession
    parts = []
    for name, df, key in _keyed_tables(tables):
        repeated = df.groupBy(key).agg(F.count("*").alias("n")).where(F.col(key).isNotNull() & (F.col("n") > 1))
        parts.append(_checks(repeated.agg(F.lit(name).alias("table_name"), F.sum("n").alias("repeated_key")), "repeated_key"))
    known = order_keys(tables.work_orders).withColumn("_known", F.lit(True))
    lines = _lines_per_order(tables).join(known, ORDER_KEY, "left")
    keyless = F.col(ORDER_KEY).isNull()
    faults = lines.groupBy("table_name").agg(
        F.sum(F.when(keyless, F.col("n_lines"))).alias("null_order_key"),
        F.sum(F.when(~keyless & F.col("_known").isNull(), F.col("n_lines"))).alias("orphan_line"),
    )
    names = spark.createDataFrame([(n,) for n, _ in _children(tables)], "table_name string")
    parts.append(_checks(names.join(faults, "table_name", "left"), "null_order_key", "orphan_line"))
    bad_dates = sum(is_unparsable(F.col(c)).cast("int") for c in ("fecha_inicio", "fecha_fin"))
    for name, df in [("work_orders", tables.work_orders), *_children(tables)]:
        # Rows are compared by a SHA-256 digest of all their values, so the shuffle
        # carries 32 bytes per row instead of the row's free text. Equal rows have equally
        # many bad dates, which are counted on the same pass.
        bad = bad_dates if name == "labor" else F.lit(0)
        rows = df.groupBy(content_digest(df.columns).alias("_d")).agg(F.count("*").alias("_n"), F.max(bad).alias("_bad"))
        counts = rows.agg(
            F.lit(name).alias("table_name"),
            F.sum(F.col("_n") - 1).alias("exact_copy"),
            F.sum(F.col("_n") * F.col("_bad")).alias("unparsable_date"),
        )
        parts.append(_checks(counts, "exact_copy", *["unparsable_date"] * (name == "labor")))
    return _union_all(parts)


# --- Reference SQL (DuckDB dialect) for tests over the same tables. ---

PRIMARY_KEY_AUDIT_SQL = """
SELECT 'work_orders' AS table_name, cod_incidencia AS key_value, CAST(count(*) AS BIGINT) AS n
FROM work_orders GROUP BY cod_incidencia HAVING count(*) > 1 OR cod_incidencia IS NULL
UNION ALL
SELECT 'labor', cod_mano_obra, CAST(count(*) AS BIGINT) FROM labor GROUP BY cod_mano_obra
HAVING count(*) > 1 OR cod_mano_obra IS NULL
UNION ALL
SELECT 'trips', cod_desplazamiento, CAST(count(*) AS BIGINT) FROM trips GROUP BY cod_desplazamiento
HAVING count(*) > 1 OR cod_desplazamiento IS NULL
"""

_ORPHANS_SQL = """
SELECT table_name, cod_incidencia FROM (
  SELECT 'labor' AS table_name, cod_incidencia FROM labor
  UNION ALL SELECT 'materials', cod_incidencia FROM materials
  UNION ALL SELECT 'trips', cod_incidencia FROM trips)
WHERE cod_incidencia IS NOT NULL AND cod_incidencia NOT IN (SELECT cod_incidencia FROM work_orders)
"""

FOREIGN_KEY_AUDIT_SQL = f"""
SELECT table_name, cod_incidencia, CAST(count(*) AS BIGINT) AS n_lines FROM ({_ORPHANS_SQL})
GROUP BY table_name, cod_incidencia
"""

NOT_NULL_AUDIT_SQL = """
SELECT 'work_orders' AS table_name, 'cod_incidencia' AS column_name,
  CAST(count(*) FILTER (WHERE cod_incidencia IS NULL) AS BIGINT) AS n_missing FROM work_orders
UNION ALL SELECT 'labor', 'cod_usuario', count(*) FILTER (WHERE cod_usuario IS NULL) FROM labor
UNION ALL SELECT 'labor', 'fecha_inicio', count(*) FILTER (WHERE fecha_inicio IS NULL OR trim(fecha_inicio) = '') FROM labor
UNION ALL SELECT 'labor', 'fecha_fin', count(*) FILTER (WHERE fecha_fin IS NULL OR trim(fecha_fin) = '') FROM labor
UNION ALL SELECT 'labor', 'cod_categoria_mobra', count(*) FILTER (WHERE cod_categoria_mobra IS NULL) FROM labor
UNION ALL SELECT 'labor', 'categoria_mano_obra', count(*) FILTER (WHERE categoria_mano_obra IS NULL) FROM labor
UNION ALL SELECT 'trips', 'fecha_hora', count(*) FILTER (WHERE fecha_hora IS NULL) FROM trips
"""

DOMAIN_PROFILE_SQL = """
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n,
  coalesce(CASE column_name
    WHEN 'estado' THEN value IN ('Finalizado', 'Albaranado', 'No facturar', 'Anulado',
                                 'Asignado', 'Preasignada', 'Sin Asignar', 'Pendiente')
    WHEN 'tipo' THEN value IN ('Accion Correctiva', 'Mantenimiento Preventivo', 'Presupuesto', 'Obra',
                               'Visita Tecnica (No Facturable)')
    ELSE value IN ('Málaga', 'Sevilla', 'Almería', 'Cádiz', 'Granada', 'Huelva', 'Córdoba', 'Melilla', 'Madrid')
  END, false) AS known
FROM (SELECT 'estado' AS column_name, estado AS value FROM work_orders
      UNION ALL SELECT 'tipo', tipo FROM work_orders
      UNION ALL SELECT 'provincia_sede', provincia_sede FROM work_orders)
GROUP BY column_name, value
"""

CLOSURE_COMPLETENESS_SQL = """
SELECT cod_incidencia, missing FROM (
  SELECT cod_incidencia, list_filter([
      CASE WHEN cod_tecnico IS NULL THEN 'cod_tecnico' END,
      CASE WHEN fecha_asignacion IS NULL THEN 'fecha_asignacion' END,
      CASE WHEN fecha_finalizacion IS NULL THEN 'fecha_finalizacion' END,
      CASE WHEN realizado IS NULL OR trim(realizado) = '' THEN 'realizado' END], lambda x: x IS NOT NULL) AS missing
  FROM (SELECT * EXCLUDE (_rank) FROM (SELECT *, row_number() OVER (PARTITION BY cod_incidencia
          ORDER BY fecha_finalizacion DESC NULLS LAST, estado DESC NULLS LAST) AS _rank FROM work_orders)
        WHERE _rank = 1))
WHERE len(missing) > 0
"""

FIELD_WARNINGS_SQL = f"""
SELECT * FROM (
  SELECT 'work_orders' AS table_name, 'duracion_planificada' AS column_name, 'missing' AS reason,
    CAST(count(*) FILTER (WHERE duracion_planificada IS NULL OR trim(duracion_planificada) = '') AS BIGINT) AS n
  FROM work_orders
  UNION ALL SELECT 'work_orders', 'duracion_planificada', 'malformed',
    count(*) FILTER (WHERE NOT (duracion_planificada IS NULL OR trim(duracion_planificada) = '')
      AND NOT regexp_matches(duracion_planificada, '^\\s*([+-]?\\d+)\\s*:\\s*([+-]?\\d+)\\s*$')) FROM work_orders
  UNION ALL SELECT 'work_orders', 'estado', 'missing', count(*) FILTER (WHERE estado IS NULL) FROM work_orders
  UNION ALL SELECT 'labor', 'fecha_inicio', 'missing', count(*) FILTER (WHERE {MISSING_SQL.format(c="fecha_inicio")}) FROM labor
  UNION ALL SELECT 'labor', 'fecha_inicio', 'unparsable', count(*) FILTER (WHERE {UNPARSABLE_SQL.format(c="fecha_inicio")}) FROM labor
  UNION ALL SELECT 'labor', 'fecha_fin', 'missing', count(*) FILTER (WHERE {MISSING_SQL.format(c="fecha_fin")}) FROM labor
  UNION ALL SELECT 'labor', 'fecha_fin', 'unparsable', count(*) FILTER (WHERE {UNPARSABLE_SQL.format(c="fecha_fin")}) FROM labor
  UNION ALL SELECT 'labor', 'coste', 'missing', count(*) FILTER (WHERE coste IS NULL) FROM labor
  UNION ALL SELECT 'labor', 'venta', 'missing', count(*) FILTER (WHERE venta IS NULL) FROM labor
  UNION ALL SELECT 'materials', 'unidades', 'missing', count(*) FILTER (WHERE unidades IS NULL) FROM materials
  UNION ALL SELECT 'materials', 'precio_coste', 'missing', count(*) FILTER (WHERE precio_coste IS NULL) FROM materials
  UNION ALL SELECT 'materials', 'precio_venta', 'missing', count(*) FILTER (WHERE precio_venta IS NULL) FROM materials
  UNION ALL SELECT 'trips', 'precio_coste', 'missing', count(*) FILTER (WHERE precio_coste IS NULL) FROM trips
  UNION ALL SELECT 'trips', 'precio_venta', 'missing', count(*) FILTER (WHERE precio_venta IS NULL) FROM trips)
WHERE n > 0
"""

QUALITY_REPORT_SQL = f"""
SELECT 'repeated_key' AS check_name, 'work_orders' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n
FROM (SELECT count(*) AS n FROM work_orders WHERE cod_incidencia IS NOT NULL GROUP BY cod_incidencia HAVING count(*) > 1)
UNION ALL SELECT 'repeated_key', 'labor', coalesce(sum(n), 0)
FROM (SELECT count(*) AS n FROM labor WHERE cod_mano_obra IS NOT NULL GROUP BY cod_mano_obra HAVING count(*) > 1)
UNION ALL SELECT 'repeated_key', 'trips', coalesce(sum(n), 0)
FROM (SELECT count(*) AS n FROM trips WHERE cod_desplazamiento IS NOT NULL GROUP BY cod_desplazamiento HAVING count(*) > 1)
UNION ALL SELECT 'orphan_line', t, (SELECT count(*) FROM ({_ORPHANS_SQL}) WHERE table_name = t)
FROM (VALUES ('labor'), ('materials'), ('trips')) v(t)
UNION ALL SELECT 'null_order_key', 'labor', count(*) FILTER (WHERE cod_incidencia IS NULL) FROM labor
UNION ALL SELECT 'null_order_key', 'materials', count(*) FILTER (WHERE cod_incidencia IS NULL) FROM materials
UNION ALL SELECT 'null_order_key', 'trips', count(*) FILTER (WHERE cod_incidencia IS NULL) FROM trips
UNION ALL SELECT 'exact_copy', 'work_orders', (SELECT count(*) FROM work_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM work_orders))
UNION ALL SELECT 'exact_copy', 'labor', (SELECT count(*) FROM labor) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labor))
UNION ALL SELECT 'exact_copy', 'materials', (SELECT count(*) FROM materials) - (SELECT count(*) FROM (SELECT DISTINCT * FROM materials))
UNION ALL SELECT 'exact_copy', 'trips', (SELECT count(*) FROM trips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips))
UNION ALL SELECT 'unparsable_date', 'labor',
  count(*) FILTER (WHERE {UNPARSABLE_SQL.format(c="fecha_inicio")}) + count(*) FILTER (WHERE {UNPARSABLE_SQL.format(c="fecha_fin")})
FROM labor
"""
