"""Dimension tables split out of the denormalized order export.

The export repeats customer, site, staff, status and department attributes on every
order. Each dimension keeps, per code, the attributes of its latest order row; the fact
tables keep only codes, dates and amounts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.documents import json_text
from jobledger.operators.dedupe import ORDER_KEY
from jobledger.plans.facts import line_fact, order_fact
from jobledger.sources.tables import Tables

# Dimension name -> (code column, attribute columns).
DIMENSIONS: dict[str, tuple[str, tuple[str, ...]]] = {
    "sintoma": ("cod_sintoma", ("sintoma",)),
    "departamento": ("cod_departamento", ("departamento",)),
    "estado": ("cod_estado", ("estado",)),
    "tipo": ("cod_tipo", ("tipo",)),
    "prioridad": ("cod_prioridad", ("prioridad",)),
    "cliente": ("cod_cliente", ("cliente", "cif")),
    "agente": ("cod_agente", ("nombre_agente",)),
    "sede": ("cod_sede", ("sede", "direccion_sede", "localidad_sede", "cp_sede", "provincia_sede", "cod_cliente")),
    "responsable": ("cod_responsable", ("responsable",)),
    "tecnico": ("cod_tecnico", ("nombre_tecnico",)),
}

# The same for the line exports: dimension name -> (export, code column, attribute columns).
LINE_DIMENSIONS: dict[str, tuple[str, str, tuple[str, ...]]] = {
    "categoria": ("labor", "cod_categoria_mobra", ("categoria_mano_obra",)),
    "pieza": ("materials", "cod_pieza", ("referencia", "descripcion", "marca", "modelo")),
    "zona": ("trips", "cod_zona", ("nombre_zona",)),
}


def latest_by_code(
    work_orders: DataFrame, code: str, attributes: Sequence[str], tie_breaker: str | None = None
) -> DataFrame:
    """One row per non-null code: the attributes of its latest row and its order count.

    Latest is the greatest ``fecha_incidencia``, then ``cod_incidencia``, then the tie
    breaker (null lowest); the attribute values themselves end the ordering, so the pick
    is the same on every run and retry. A single grouped aggregate with ``max_by`` does
    it, so a code holding a large share of all orders is reduced map-side like any other.
    """
    tie_breaker = tie_breaker or attributes[0]
    rank = F.struct(
        F.col("fecha_incidencia"), F.col(ORDER_KEY), F.col(tie_breaker), *[F.col(a) for a in attributes]
    )
    values = F.struct(*[F.col(a) for a in attributes])
    agg = (
        work_orders.where(F.col(code).isNotNull())
        .groupBy(code)
        .agg(F.max_by(values, rank).alias("_v"), F.count_distinct(ORDER_KEY).alias("n_orders"))
    )
    return agg.select(code, *[F.col(f"_v.{a}").alias(a) for a in attributes], "n_orders")


def customer_dimension(work_orders: DataFrame) -> DataFrame:
    """Customers: current name and tax id per customer code, and its order count."""
    return latest_by_code(work_orders, "cod_cliente", ["cliente", "cif"], tie_breaker="cliente")


def site_dimension(work_orders: DataFrame) -> DataFrame:
    """Sites: current address, province and owner per site code, and its order count."""
    attributes = ["sede", "direccion_sede", "localidad_sede", "cp_sede", "provincia_sede", "cod_cliente"]
    return latest_by_code(work_orders, "cod_sede", attributes, tie_breaker="provincia_sede")


def order_dimensions(work_orders: DataFrame) -> DataFrame:
    """All dimensions of the order export in one pass: ``table_name``, ``code``, ``attributes``, ``n_orders``.

    ``attributes`` holds the columns of every dimension, those of others being null. Values are
    chosen as in ``latest_by_code``. Rows of one order are counted once per code: they meet in a
    first aggregate over code and order, which also spreads codes that most orders carry. Hardly any
    rows share both, so they are dealt out by them first: aggregating before that would sort ten rows
    per order in every reading task and save nothing.
    """

    def entry(name: str, code: str, attributes: Sequence[str]) -> Column:
        first, *others = attributes
        owner = F.col("cod_cliente") if "cod_cliente" in others else F.lit(None).cast("bigint")
        texts = F.array(*[F.col(a) for a in _other_texts(attributes)]).cast("array<string>")
        version = F.struct("fecha_incidencia", F.col(first).alias("first"), owner.alias("owner"), texts.alias("texts"))
        return F.struct(F.lit(name).alias("table_name"), F.col(code).alias("code"), version.alias("version"))

    entries = F.array(*[entry(name, code, attributes) for name, (code, attributes) in DIMENSIONS.items()])
    found = work_orders.select(ORDER_KEY, F.inline(entries)).where(F.col("code").isNotNull())
    keys = ["table_name", "code", ORDER_KEY]
    per_order = found.repartition(*keys).groupBy(*keys).agg(F.max("version").alias("version"))
    rank = F.struct("version.fecha_incidencia", ORDER_KEY, "version.first", "version.owner", "version.texts")
    latest = per_order.groupBy("table_name", "code").agg(F.max(rank).alias("latest"), F.count("*").alias("n_orders"))
    return latest.select("table_name", "code", _attributes(F.col("latest")).alias("attributes"), "n_orders")


def _other_texts(attributes: Sequence[str]) -> list[str]:
    """The text attributes after the first, in the order in which equally late rows are compared."""
    return sorted(a for a in attributes[1:] if a != "cod_cliente")


def _attributes(latest: Column) -> Column:
    """The attribute columns of all dimensions, filled for the dimension of the row."""
    columns = {}
    for name, (_, attributes) in DIMENSIONS.items():
        values = {attributes[0]: latest["first"], "cod_cliente": latest["owner"]}
        values |= {a: F.get(latest["texts"], F.lit(i)) for i, a in enumerate(_other_texts(attributes))}
        columns |= {a: F.when(F.col("table_name") == name, values[a]) for a in attributes}
    return F.struct(*[columns[a].alias(a) for a in sorted(columns)])


def line_dimension(lines: DataFrame, code: str, attributes: Sequence[str]) -> DataFrame:
    """One row per code of a line export: its most frequent attributes and its line count.

    Codes are trimmed text, as in the fact table. Code 0 stands for anything that has no code,
    so it has no attributes. Equal counts are settled by the attributes themselves. Lines are
    counted per distinct set of attributes first, so a popular code costs a few rows per task.
    """
    key = F.trim(F.col(code).cast("string"))
    values = F.when(key != "0", F.struct(*attributes))
    counts = lines.where(key.isNotNull()).groupBy(key.alias(code), values.alias("_v")).agg(F.count("*").alias("_n"))
    best = counts.groupBy(code).agg(F.max(F.struct("_n", "_v")).alias("_best"), F.sum("_n").alias("n_lines"))
    return best.select(code, "_best._v.*", "n_lines")


def write_normalized(tables: Tables, folder: str) -> dict[str, DataFrame]:
    """Writes all dimension tables and the two slim fact tables below ``folder``, and reads them back by name.

    The order export is read twice: for its dimensions, which are written together, and for
    the fact table.
    """
    spark = tables.work_orders.sparkSession
    order_dimensions(tables.work_orders).write.partitionBy("table_name").parquet(f"{folder}/dimensions")
    stacked = spark.read.parquet(f"{folder}/dimensions")
    out = {
        name: stacked.where(F.col("table_name") == name).select(
            F.col("code").alias(code), *[F.col(f"attributes.{a}").alias(a) for a in attributes], "n_orders"
        )
        for name, (code, attributes) in DIMENSIONS.items()
    }
    others = {
        name: line_dimension(getattr(tables, export), code, attributes)
        for name, (export, code, attributes) in LINE_DIMENSIONS.items()
    }
    for name, table in {**others, "orden": order_fact(tables.work_orders), "linea": line_fact(tables)}.items():
        table.write.parquet(f"{folder}/{name}")
        out[name] = spark.read.schema(table.schema).parquet(f"{folder}/{name}")
    return out


def normalize_dimensions(tables: Tables, folder: str) -> DataFrame:
    """Writes every normalized table below ``folder`` and returns their rows in one long table.

    Columns: ``table_name``, ``code`` (the code of a dimension, the key of an order or line, as
    text) and ``attributes`` (the other columns as a JSON object).
    """
    parts = []
    for name, table in write_normalized(tables, folder).items():
        code = "cod_linea" if name == "linea" else table.columns[0]
        others = [c for c in table.columns if c != code]
        parts.append(
            table.select(F.lit(name).alias("table_name"), F.col(code).cast("string").alias("code"), json_text(*others).alias("attributes"))
        )
    return reduce(DataFrame.unionByName, parts)


# --- Reference SQL (DuckDB dialect) for tests over the same tables. ---

CUSTOMER_DIMENSION_SQL = """
SELECT cod_cliente, cliente, cif, n_orders FROM (
  SELECT cod_cliente, cliente, cif,
    CAST(count(DISTINCT cod_incidencia) OVER (PARTITION BY cod_cliente) AS BIGINT) AS n_orders,
    row_number() OVER (PARTITION BY cod_cliente
      ORDER BY fecha_incidencia DESC NULLS LAST, cod_incidencia DESC NULLS LAST, cliente DESC NULLS LAST) AS _rank
  FROM work_orders WHERE cod_cliente IS NOT NULL)
WHERE _rank = 1
"""

SITE_DIMENSION_SQL = """
SELECT cod_sede, sede, direccion_sede, localidad_sede, cp_sede, provincia_sede, cod_cliente, n_orders FROM (
  SELECT *, CAST(count(DISTINCT cod_incidencia) OVER (PARTITION BY cod_sede) AS BIGINT) AS n_orders,
    row_number() OVER (PARTITION BY cod_sede
      ORDER BY fecha_incidencia DESC NULLS LAST, cod_incidencia DESC NULLS LAST, provincia_sede DESC NULLS LAST)
      AS _rank
  FROM work_orders WHERE cod_sede IS NOT NULL)
WHERE _rank = 1
"""
