"""CSV and JSON exports: readers that keep text exact, and snapshot writers.

CSV exports carry free text with embedded line breaks, so they are read with
``multiLine``. Such a file cannot be split: one task reads all of it. Large exports are
therefore written as many files, and should be landed once as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from jobledger.functions.documents import nan_as_null
from jobledger.sources.schemas import SCHEMAS
from jobledger.sources.tables import conform_export

_CSV_READ = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Some 40 MB of work orders, the widest export.
CSV_ROWS_PER_FILE = 50_000


def _csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line, without reading the data."""
    return spark.read.options(**_CSV_READ).csv(path).limit(0).columns


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Reads a headed CSV export with every field as text.

    No inference is done: leading zeros, spaces and line breaks stay as written, and an
    empty cell is the empty string, never null.
    """
    names = _csv_header(spark, path)
    schema = StructType([StructField(n, StringType(), True) for n in names])
    df = spark.read.options(**_CSV_READ).schema(schema).csv(path)
    return df.select([F.coalesce(F.col(f"`{n}`"), F.lit("")).alias(n) for n in names])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Reads a headed CSV export inferring column types; empty cells are null."""
    return spark.read.options(**_CSV_READ).option("inferSchema", "true").csv(path)


def read_csv_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Reads a CSV export as text and casts it by column name to the export's schema."""
    return conform_export(read_csv_back(spark, path), name)


def read_json_export(spark: SparkSession, path: str, name: str, upper_keys: bool = True) -> DataFrame:
    """Reads exports given as JSON arrays of objects and casts them to the export's schema."""
    return conform_export(read_json_text(spark, path, name, upper_keys), name)


def read_json_text(spark: SparkSession, path: str, name: str, upper_keys: bool = True) -> DataFrame:
    """Reads exports given as JSON arrays of objects (indented, one array per file).

    Keys are the export's column names, upper-case by default. Every value is read as its
    JSON text, so money keeps its exact digits.
    """
    fields = SCHEMAS[name].fieldNames()
    keys = [f.upper() if upper_keys else f for f in fields]
    raw_schema = StructType([StructField(k, StringType(), True) for k in keys])
    return spark.read.option("multiLine", "true").option("encoding", "UTF-8").schema(raw_schema).json(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Writes JSON Lines (UTF-8) with every field present; nulls and NaN as JSON null."""
    nan_as_null(df).write.mode("errorifexists").option("ignoreNullFields", "false").option(
        "encoding", "UTF-8"
    ).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Writes CSV with a header; null and empty text as an empty field; text quoted when it
    holds commas, quotes or line breaks (quotes doubled); no trimming. No file holds more than
    ``CSV_ROWS_PER_FILE`` rows, so that many tasks can share the work of reading it back."""
    (
        df.write.mode("errorifexists")
        .option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv_back(spark: SparkSession, path: str) -> DataFrame:
    """Reads headed CSV, as ``write_csv`` writes it, with every field as text and empty cells null."""
    names = _csv_header(spark, path)
    schema = StructType([StructField(n, StringType(), True) for n in names])
    return spark.read.options(**_CSV_READ).schema(schema).csv(path)


def json_line_profile(spark: SparkSession, path: str, key: str) -> DataFrame:
    """For each JSON line of a folder: its key value, the number of keys, and of null values."""
    # In a projection of its own, so that each line is parsed once for all three columns.
    objects = spark.read.text(path).select(F.from_json("value", "map<string,string>").alias("object"))
    return objects.select(
        F.col("object")[key].cast("bigint").alias(key),
        F.size("object").alias("n_keys"),
        F.size(F.filter(F.map_values("object"), lambda v: v.isNull())).alias("n_null"),
    )
