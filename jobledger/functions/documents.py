"""JSON object texts of flat or nested rows, with every field present."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

_OPTIONS = {"ignoreNullFields": "false"}


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turns NaN in floating columns into null, since JSON has no NaN."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.nanvl(c, F.lit(None).cast(field.dataType)).alias(field.name)
        cols.append(c)
    return df.select(cols)


def json_text(*cols: Column | str) -> Column:
    """One JSON object text of the given columns; nulls are written as JSON null."""
    return F.to_json(F.struct(*cols), _OPTIONS)


def with_json_document(df: DataFrame, key: str, name: str = "documento") -> DataFrame:
    """(key, JSON text of the whole row) for every row of ``df``."""
    clean = nan_as_null(df)
    return clean.select(F.col(key), json_text(*[F.col(f"`{c}`") for c in clean.columns]).alias(name))
