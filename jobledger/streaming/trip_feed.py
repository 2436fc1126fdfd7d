"""Streams trip exports into a trips target, each trip key written once.

Trips may be re-exported and may arrive late (older than trips already seen); no
watermark is used, so nothing is dropped as late. Rows sharing a key are identical, so
the first arrival is kept and later copies are discarded by streaming de-duplication,
whose state (every key seen) lives in the checkpoint with the source offsets. The file
sink commits each micro-batch exactly once, so a stop and restart from the same
checkpoint neither loses nor repeats a trip. Rows without a key are each kept.

For very large key sets, run the session with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so the key state lives on local disk
instead of executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobledger.sources.schemas import TRIPS

KEY = "cod_desplazamiento"


def trip_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The trip export folder (or glob) read as a stream, oldest files first, fixed schema."""
    reader = spark.readStream.schema(TRIPS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path)


def once_per_key(stream: DataFrame) -> DataFrame:
    """Each keyed trip once (first arrival wins); trips without a key all pass."""
    keyed = stream.where(F.col(KEY).isNotNull()).dropDuplicates([KEY])
    return keyed.unionByName(stream.where(F.col(KEY).isNull()))


def start_trip_feed(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts the feed into a Parquet target; ``available_now`` processes what exists and stops."""
    writer = (
        once_per_key(trip_stream(spark, source_path, max_files_per_trigger))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target_path)


def read_trip_target(spark: SparkSession, target_path: str) -> DataFrame:
    """The committed rows of the trips target (only files the sink committed are read)."""
    return spark.read.schema(TRIPS).parquet(target_path)


# Reference SQL (DuckDB dialect): the target after the whole stream.
TRIP_FEED_TARGET_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM trips WHERE cod_desplazamiento IS NOT NULL)
UNION ALL SELECT * FROM trips WHERE cod_desplazamiento IS NULL
"""
