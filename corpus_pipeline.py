"""Prepares a text corpus for training, from raw documents to packed sequences.

Each stage is written as Parquet into the cluster's shared folder and read again, so a lost
executor or a restart costs one stage at most. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobledger.llm.decontamination import remove_contaminated
from jobledger.llm.packing import pack_documents
from jobledger.llm.pseudonyms import pseudonymize
from jobledger.llm.quality import keep_good
from jobledger.llm.queries import LEAST_QUALITY, pseudonym_key, quality_model, tokenizer_file
from jobledger.llm.simhash import simhash_groups
from jobledger.llm.tables import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return keep_good(docs, quality_model(docs, labels), LEAST_QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the smallest id.

    Ids may repeat or be missing, so rows are told apart by a number that is written with
    them. A document without an id is kept where no other of its group has one.
    """
    numbered = stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered")
    groups = simhash_groups(numbered, "row", "document.text", shingle_words=3, max_bits=2)
    ids = numbered.select(F.col("row").alias("doc_id"), F.col("document.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", F.col("doc_id").alias("row")))
    kept = groups.join(ids, "doc_id").groupBy("component_id").agg(first.alias("first")).select("first.row")
    return numbered.join(kept, "row", "left_semi").select("document.*")


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal values by pseudonyms."""
    return pseudonymize(docs, pseudonym_key(spark))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences, with their tokens."""
    return pack_documents(docs, tokenizer_file(), with_tokens=True)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("pseudonyms", private_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
