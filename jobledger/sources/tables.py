"""Reading the exports as typed DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobledger.sources.schemas import DEFAULTS, SCHEMAS


@dataclass(frozen=True)
class Tables:
    """The four job exports plus the zone price floors, as lazy DataFrames."""

    work_orders: DataFrame
    labor: DataFrame
    materials: DataFrame
    trips: DataFrame
    zone_floors: DataFrame | None = None


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one Parquet export with its fixed schema; columns bind by name."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, with_floors: bool = False) -> Tables:
    """Reads the job exports of one folder. Nothing is scanned until an action runs."""
    return Tables(
        work_orders=read_table(spark, tables_dir, "work_orders"),
        labor=read_table(spark, tables_dir, "labor"),
        materials=read_table(spark, tables_dir, "materials"),
        trips=read_table(spark, tables_dir, "trips"),
        zone_floors=read_table(spark, tables_dir, "zone_floors") if with_floors else None,
    )


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-cases every column name, as the exports use upper-case headers."""
    return df.toDF(*[c.lower() for c in df.columns])


def conform(raw: DataFrame, schema: StructType, defaults: dict[str, str] | None = None) -> DataFrame:
    """Coerces a raw (usually all-text) frame to a declared schema, by column name.

    Values that do not convert become null (``try_cast``) rather than failing the job;
    ``quality.field_warnings`` reports them. A column absent from the input takes its
    default, or null; an explicit null in a present column stays null.
    """
    defaults = defaults or {}
    present = {c.lower(): c for c in raw.columns}
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            src = F.col(f"`{present[field.name]}`")
            cols.append(src.try_cast(field.dataType).alias(field.name))
        else:
            default = defaults.get(field.name)
            value = F.lit(default) if default is not None else F.lit(None)
            cols.append(value.cast(field.dataType).alias(field.name))
    return raw.select(cols)


def conform_export(raw: DataFrame, name: str) -> DataFrame:
    """``conform`` with the named export's schema and source defaults."""
    return conform(lowercase_columns(raw), SCHEMAS[name], DEFAULTS.get(name))
