"""Keeps hours worked per order up to date as labor entries arrive on a stream.

Each entry key counts once however often it arrives (streaming de-duplication), and the
per-order sum of worked seconds is kept in streaming aggregation state. Both states and
the source offsets live in the checkpoint. Every micro-batch emits the orders it changed
(update mode), and ``foreachBatch`` adds them to the written history, where a batch that is
replayed after a restart replaces itself. The current table is the latest written value of
each order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobledger.functions.hours import entry_seconds
from jobledger.sources.schemas import LABOR
from jobledger.streaming.history import current, history_writer

ORDER_KEY = "cod_incidencia"
ENTRY_KEY = "cod_mano_obra"


def labor_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The labor export folder (or glob) read as a stream, oldest files first, fixed schema."""
    reader = spark.readStream.schema(LABOR).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path)


def hours_updates(stream: DataFrame) -> DataFrame:
    """Per-order running hours: sum of non-null entry hours, 0 when all are null."""
    keyed = stream.where(F.col(ENTRY_KEY).isNotNull()).dropDuplicates([ENTRY_KEY])
    entries = keyed.unionByName(stream.where(F.col(ENTRY_KEY).isNull()))
    timed = entries.where(F.col(ORDER_KEY).isNotNull()).select(
        ORDER_KEY, entry_seconds(F.col("fecha_inicio"), F.col("fecha_fin")).alias("segundos")
    )
    agg = timed.groupBy(ORDER_KEY).agg(F.sum("segundos").alias("_sec"))
    return agg.select(ORDER_KEY, (F.coalesce(F.col("_sec"), F.lit(0)).cast("double") / F.lit(3600.0)).alias("horas"))


def start_labor_hours(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts the stream; ``available_now`` processes what exists and stops."""
    writer = (
        hours_updates(labor_stream(spark, source_path, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(history_writer(target_path, ORDER_KEY))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_hours(spark: SparkSession, target_path: str) -> DataFrame:
    """The latest written hours of every order: ``(cod_incidencia, horas)``."""
    return current(spark.read.parquet(target_path), ORDER_KEY)
