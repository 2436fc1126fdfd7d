"""Small helpers shared by the corpus operators: row keys, and ``stored`` intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from jobledger.session import written as stored


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``text`` and ``row_key``, which tells rows apart that repeat an id or have none."""
    picked = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    return picked.withColumn("row_key", F.xxhash64("doc_id", "text"))


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the id and key of ``keyed_texts``; null ids match each other."""
    return (left["row_key"] == right["row_key"]) & left["doc_id"].eqNullSafe(right["doc_id"])


def comes_after(doc_id: str, first: str) -> Column:
    """Whether a document follows the first one of its group; a null id follows all others."""
    return F.col(first).isNotNull() & (F.col(doc_id).isNull() | (F.col(doc_id) > F.col(first)))
