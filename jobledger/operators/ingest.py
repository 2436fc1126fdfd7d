"""Typed loading of text exports, and a check of stored tables against their exports."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StringType, StructType, TimestampNTZType

from jobledger.functions.hours import is_missing_text, parse_wallclock
from jobledger.operators.dedupe import ORDER_KEY
from jobledger.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

# What text must look like to be read as each type; a cast alone also takes '1e3' or '2025'.
_SHAPES = {
    LongType: r"^[+-]?\d+$",
    DecimalType: r"^[+-]?(\d+\.?\d*|\.\d+)$",
    DateType: r"^\d{4}-\d{2}-\d{2}$",
    TimestampNTZType: r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?$",
}
# Labor dates are text in the exports and times in the typed tables.
_TIMES = {("labor", "fecha_inicio"), ("labor", "fecha_fin")}


def _typed(text: Column, dtype: DataType) -> Column:
    shape = _SHAPES.get(type(dtype))
    if shape is None:
        return text
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(shape), trimmed.try_cast(dtype))


def typed_columns(name: str) -> dict[str, Column]:
    """For each column of an export read as text: its typed value, null when malformed."""
    return {
        field.name: parse_wallclock(F.col(field.name))
        if (name, field.name) in _TIMES
        else _typed(F.col(field.name), field.dataType)
        for field in SCHEMAS[name].fields
    }


def malformed_values(texts: DataFrame, name: str, typed: dict[str, Column] | None = None) -> DataFrame:
    """Columns of one text export with malformed values: how many are present, how many malformed.

    A value is present unless it is null or blank, and malformed if it is present but its
    typed value (by default that of ``typed_columns``) is null. Text columns are never
    malformed.
    """
    schema: StructType = SCHEMAS[name]
    typed = typed or {
        column: value
        for column, value in typed_columns(name).items()
        if not isinstance(schema[column].dataType, StringType) or (name, column) in _TIMES
    }
    counts = texts.agg(
        *[
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count_if(~is_missing_text(F.col(column))).alias("n_present"),
                F.count_if(~is_missing_text(F.col(column)) & value.isNull()).alias("n_malformed"),
            ).alias(column)
            for column, value in typed.items()
        ]
    )
    return counts.select(F.inline(F.array(*typed))).where("n_malformed > 0")


def warn_of_lost_values(texts: DataFrame, name: str) -> None:
    """Logs each column of a text export that loses values when it is cast to its schema."""
    present = set(texts.columns)
    casts = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in SCHEMAS[name].fields
        if field.name in present and not isinstance(field.dataType, StringType)
    }
    if casts:
        _warn(malformed_values(texts, name, casts))


def _warn(report: DataFrame) -> None:
    for row in report.collect():  # at most one row per column
        log.warning("%s.%s: %d of %d values malformed", row.table_name, row.column_name, row.n_malformed, row.n_present)


def typed_ingest(exports: dict[str, DataFrame], folder: str) -> DataFrame:
    """Writes each text export as a typed table below ``folder`` and reports malformed values.

    Every row is kept; a malformed value becomes null. Each column that lost values is
    logged as a warning and is a row of the result: ``table_name``, ``column_name``,
    ``n_present`` and ``n_malformed``. The folder must not hold these tables yet.
    """
    reports = []
    for name, texts in exports.items():
        columns = [value.alias(column) for column, value in typed_columns(name).items()]
        texts.select(*columns).write.parquet(f"{folder}/{name}")
        reports.append(malformed_values(texts, name))
    report = reduce(DataFrame.unionByName, reports)
    report.write.parquet(f"{folder}/malformed")
    report = report.sparkSession.read.schema(report.schema).parquet(f"{folder}/malformed")
    _warn(report)
    return report


def _checksums(table: DataFrame, columns: list[str]) -> dict[str, tuple]:
    """For each column, a checksum of its values and their order keys that row order doesn't change."""
    sums = [F.sum(F.xxhash64(F.lit(column), ORDER_KEY, F.isnull(column), column).cast("decimal(38,0)")).alias(column) for column in columns]
    row = table.agg(F.count("*").alias("_rows"), *sums).first()
    return {column: (row["_rows"], row[column]) for column in columns}


def _texts(table: DataFrame, columns: list[str], side: int) -> DataFrame:
    """The order key of every row and its columns as text, long texts as their SHA-256 digest."""
    texts = {column: F.col(column).cast("string") for column in columns}
    # A digest has 64 characters, so no text that is kept as it is can equal one.
    short = [F.when(F.octet_length(text) < 64, text).otherwise(F.sha2(text, 256)).alias(column) for column, text in texts.items()]
    return table.select(F.col(ORDER_KEY).alias("order_key"), *short, F.lit(side).alias("side"))


def _differences(export: DataFrame, stored: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Each pair of order key and value that one side holds ``more`` often, less than 0 for the stored one."""
    more = F.sum("side").alias("more")
    both = _texts(export, columns, 1).unionAll(_texts(stored, columns, -1))
    # Rows that both sides hold alike cancel out whole, before rows are split into values.
    rows = both.groupBy("order_key", *columns).agg(more).where("more <> 0")
    pairs = [F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value")) for column in columns]
    values = rows.select(F.lit(name).alias("table_name"), "order_key", F.col("more").alias("side"), F.inline(F.array(*pairs)))
    if len(columns) == 1:  # each row was one value, so its pairs are counted already
        return values.withColumnRenamed("side", "more")
    return values.groupBy("table_name", "column_name", "order_key", "value").agg(more).where("more <> 0")


def load_reconciliation(exports: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """Columns whose values differ between exports and the tables loaded from them.

    Columns are first compared by one checksum each, which needs no shuffle; only those that
    differ are looked at value by value. For these, the pairs of order key and value are counted
    on both sides: one side adds, the other takes away, so grouped sums find every
    difference and neither row order nor a missing row key matters. ``n_missing`` values are in
    the export only, ``n_extra`` in the stored table only. Values of 64 bytes or more are compared
    by their SHA-256 digest.
    """
    tables = []
    for name, table in exports.items():
        columns = SCHEMAS[name].fieldNames()
        ours, theirs = _checksums(table, columns), _checksums(stored[name], columns)
        if changed := [column for column in columns if ours[column] != theirs[column]]:
            tables.append(_differences(table, stored[name], name, changed))
    if not tables:
        spark = next(iter(exports.values())).sparkSession
        return spark.createDataFrame([], "table_name string, column_name string, n_missing long, n_extra long")
    return reduce(DataFrame.unionByName, tables).groupBy("table_name", "column_name").agg(
        F.sum(F.greatest("more", F.lit(0))).alias("n_missing"),
        F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("n_extra"),
    )
