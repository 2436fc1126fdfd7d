"""Insert-only loading: append the rows of a batch whose identity is not yet in a target.

Keyed exports are identified by their key (null keys never match, so such rows are
always new). Material lines have no key: a line is identified by its full content plus
its occurrence number among identical lines, so re-loading a file inserts nothing while a
genuinely repeated line is kept.

A target is a folder of Parquet batches, one sub-folder ``load_run=N`` per load. A load
reads only the batches before its own, and overwrites its own sub-folder, so a run that
stopped part-way and is started again ends in the same state, and nothing is written
twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from jobledger.operators.ingest import warn_of_lost_values
from jobledger.operators.quality import content_digest, explode_copies
from jobledger.sources.schemas import KEYS, SCHEMAS
from jobledger.sources.tables import conform_export, lowercase_columns

RUN_COLUMN = "load_run"
# Load order: the parent first, then its children.
LOAD_ORDER = ("work_orders", "labor", "materials", "trips")


def new_rows(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Batch rows whose key equals no key of the target; repeats in the batch are kept."""
    existing = target.select(key).where(F.col(key).isNotNull()).distinct()
    return batch.join(existing, key, "left_anti")


def new_lines_by_content(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Batch rows not yet in the target, counting identical rows: if the batch holds a
    line k times and the target j times, k - j copies are new."""
    cols = batch.columns
    digest = content_digest(cols)
    b = batch.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count("*").alias("_nb")).withColumn("_d", digest)
    t = target.select(*cols).groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count("*").alias("_nt"))
    t = t.select(digest.alias("_d"), "_nt")
    joined = b.join(t, "_d", "left").withColumn("_new", F.col("_nb") - F.coalesce(F.col("_nt"), F.lit(0)))
    fresh = joined.where(F.col("_new") > 0).select(*cols, "_new")
    return explode_copies(fresh, "_new", name="_copy").drop("_copy")


def read_target(spark: SparkSession, path: str, name: str, before_run: int | None = None) -> DataFrame:
    """The committed rows of a target folder (all batches, or those before a run).

    The schema is given, not inferred, so a target that holds only the leftovers of a
    broken first write reads as empty. A missing folder is an empty target too; any other
    read error propagates.
    """
    schema = SCHEMAS[name]
    try:
        df = spark.read.schema(StructType([*schema.fields, StructField(RUN_COLUMN, IntegerType())])).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    if before_run is not None:
        df = df.where(F.col(RUN_COLUMN) < F.lit(before_run))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def append_new(spark: SparkSession, batch: DataFrame, target_path: str, name: str, run: int) -> int:
    """Appends the new rows of ``batch`` as batch ``run`` of the target; returns their count."""
    existing = read_target(spark, target_path, name, before_run=run)
    cols = SCHEMAS[name].fieldNames()
    batch = batch.select(*cols)
    key = KEYS.get(name)
    fresh = new_rows(batch, existing, key) if key else new_lines_by_content(batch, existing)
    out = f"{target_path.rstrip('/')}/{RUN_COLUMN}={run}"
    fresh.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).count()


def load_exports(
    spark: SparkSession, sources: dict[str, DataFrame], target_root: str, run: int
) -> list[tuple[str, int, str, int]]:
    """Loads each export into its target, parent first: ``(table, run, status, inserted)``."""
    report = []
    for name in LOAD_ORDER:
        if name not in sources:
            continue
        inserted = append_new(spark, sources[name], f"{target_root.rstrip('/')}/{name}", name, run)
        report.append((name, run, "ok", inserted))
    return report


REPORT_SCHEMA = "table_name string, run int, status string, inserted bigint"


# Reference SQL (DuckDB dialect): two loads of the same exports into empty targets.
LOAD_EXPORTS_REPORT_SQL = """
SELECT table_name, run, 'ok' AS status, CAST(CASE WHEN run = 1 THEN n ELSE 0 END AS BIGINT) AS inserted
FROM (SELECT 'work_orders' AS table_name, count(*) AS n FROM work_orders
      UNION ALL SELECT 'labor', count(*) FROM labor
      UNION ALL SELECT 'materials', count(*) FROM materials
      UNION ALL SELECT 'trips', count(*) FROM trips),
     (SELECT 1 AS run UNION ALL SELECT 2)
"""


def ingest_manifest(
    spark: SparkSession,
    feeds: list[tuple[str, str]],
    target_root: str,
    run: int,
    file_format: str = "csv",
) -> list[tuple[str, int, str, int]]:
    """Loads a list of ``(path, table)`` feeds, parent table first.

    Each feed is read with its table's fixed schema (CSV text is cast by column name).
    Malformed values of CSV and JSON feeds become null and are counted in a warning per
    column. A missing feed is skipped with a warning and reported with status 'missing';
    any other error stops the run.
    """
    import logging

    from jobledger.sources import files

    log = logging.getLogger(__name__)
    rank = {name: i for i, name in enumerate(LOAD_ORDER)}
    report = []
    for path, name in sorted(feeds, key=lambda feed: rank.get(feed[1], len(rank))):
        try:
            if file_format in ("csv", "json"):
                texts = files.read_csv_back(spark, path) if file_format == "csv" else files.read_json_text(spark, path, name)
                warn_of_lost_values(lowercase_columns(texts), name)
                batch = conform_export(texts, name)
            else:
                batch = spark.read.schema(SCHEMAS[name]).format(file_format).load(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            log.warning("feed %s for %s not found; skipped", path, name)
            report.append((name, run, "missing", 0))
            continue
        inserted = append_new(spark, batch, f"{target_root.rstrip('/')}/{name}", name, run)
        report.append((name, run, "ok", inserted))
    return report
