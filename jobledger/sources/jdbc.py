"""Database tables as a source of existing keys and as an append-only sink.

Connection settings (URL, user, password, driver) come from the caller; nothing is
stored here. Keys are read in parallel partitions and stay on the executors: the anti
join that finds new rows never collects them to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INSERT_BATCH = 500


def read_table_keys(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """The key column of a database table. With ``bounds`` and ``num_partitions`` the read
    is split into key ranges read in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("query", f"SELECT {key} FROM {table}")
    for name, value in (properties or {}).items():
        reader = reader.option(name, value)
    if num_partitions and bounds:
        reader = (
            spark.read.format("jdbc")
            .option("url", url)
            .option("dbtable", f"(SELECT {key} FROM {table}) keys")
            .option("partitionColumn", key)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
        for name, value in (properties or {}).items():
            reader = reader.option(name, value)
    return reader.load()


def append_rows(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = INSERT_BATCH
) -> None:
    """Appends rows by column name in insert batches; an empty frame writes nothing.

    Each partition commits on its own, so a retried load relies on the insert-only
    anti join (``operators.incremental``) to avoid writing a row twice.
    """
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    for name, value in (properties or {}).items():
        writer = writer.option(name, value)
    writer.save()
