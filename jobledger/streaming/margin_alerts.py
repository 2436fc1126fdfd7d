"""Keeps the list of loss-making orders current while their lines arrive.

Labor, material and trip exports are read as streams. Copies of a keyed line count once
however often they arrive, and the sums per order are kept in streaming state. Every batch
adds the orders it changed to the written history; the alert table is the latest sum of each
order, where it is a loss. An order that recovers is written again and so leaves the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobledger.functions.money import cents, exact_sum
from jobledger.operators.dedupe import ORDER_KEY
from jobledger.operators.ledger import material_amounts
from jobledger.sources.schemas import LABOR, MATERIALS, TRIPS
from jobledger.streaming.history import current, history_writer


def _lines(stream: DataFrame, key: F.Column, cost: F.Column, sale: F.Column, table: str) -> DataFrame:
    amounts = [c.cast("decimal(24,4)").alias(name) for c, name in ((cost, "coste"), (sale, "venta"))]
    return stream.select(ORDER_KEY, F.lit(table).alias("table"), key.cast("bigint").alias("line"), *amounts)


def order_sums(labor: DataFrame, materials: DataFrame, trips: DataFrame) -> DataFrame:
    """Exact cost and sale per order over three streams of lines."""
    price = F.col("precio_coste"), F.col("precio_venta")
    keyed = _lines(labor, F.col("cod_mano_obra"), F.col("coste"), F.col("venta"), "labor").unionByName(
        _lines(trips, F.col("cod_desplazamiento"), *price, "trips")
    )
    once = keyed.where("line is not null").dropDuplicates(["table", "line"])
    lines = once.unionByName(keyed.where("line is null")).unionByName(
        _lines(materials, F.lit(None), *material_amounts(materials), "materials")
    )
    return (
        lines.where(F.col(ORDER_KEY).isNotNull())
        .groupBy(ORDER_KEY)
        .agg(*[F.coalesce(exact_sum(F.col(c)), F.lit(0)).cast("decimal(35,4)").alias(c) for c in ("coste", "venta")])
    )


def start_margin_alerts(
    spark: SparkSession, sources: dict[str, str], target_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Starts the stream over the ``labor``, ``materials`` and ``trips`` folders or globs."""
    schemas = {"labor": LABOR, "materials": MATERIALS, "trips": TRIPS}
    streams = {name: spark.readStream.schema(schema).parquet(sources[name]) for name, schema in schemas.items()}
    writer = (
        order_sums(**streams)
        .writeStream.outputMode("update")
        .foreachBatch(history_writer(target_path, ORDER_KEY))
        .option("checkpointLocation", checkpoint_path)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_alerts(spark: SparkSession, target_path: str) -> DataFrame:
    """Orders whose lines sell for less than they cost, in cents; the comparison is exact."""
    return current(spark.read.parquet(target_path), ORDER_KEY).where("venta < coste").select(
        ORDER_KEY,
        cents(F.col("coste")).alias("coste_total"),
        cents(F.col("venta")).alias("venta_total"),
        cents(F.col("venta") - F.col("coste")).alias("margen"),
    )


# Reference SQL (DuckDB dialect): the alert table after all lines have arrived.
MARGIN_ALERTS_SQL = """
WITH lines AS (
  SELECT cod_incidencia, coste, venta FROM labor
  QUALIFY cod_mano_obra IS NULL OR row_number() OVER (PARTITION BY cod_mano_obra) = 1
  UNION ALL SELECT cod_incidencia, unidades * precio_coste, unidades * precio_venta FROM materials
  UNION ALL SELECT cod_incidencia, precio_coste, precio_venta FROM trips
  QUALIFY cod_desplazamiento IS NULL OR row_number() OVER (PARTITION BY cod_desplazamiento) = 1),
s AS (
  SELECT cod_incidencia, coalesce(sum(coste), 0) AS c, coalesce(sum(venta), 0) AS v
  FROM lines WHERE cod_incidencia IS NOT NULL GROUP BY cod_incidencia)
SELECT cod_incidencia, CAST(round(c, 2) AS DECIMAL(20,2)) AS coste_total, CAST(round(v, 2) AS DECIMAL(20,2)) AS venta_total,
  CAST(round(v - c, 2) AS DECIMAL(20,2)) AS margen
FROM s WHERE v < c
"""
