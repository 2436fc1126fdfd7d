"""Corpus reports over a folder of Parquet tables; each takes (spark, tables_dir).

The operators return texts, spans and matches. These reports reduce them to one compact row
per document, with counts and digests that are easy to store and compare.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from jobledger.llm.decontamination import find_benchmark_text
from jobledger.llm.filter_audit import filter_orders
from jobledger.llm.language import identify_language, train_language_model
from jobledger.llm.license_scan import scan_licenses
from jobledger.llm.packing import pack_documents
from jobledger.llm.pseudonyms import pseudonymize
from jobledger.llm.quality import QualityModel, score_quality, train_quality_model
from jobledger.llm.repeated_bytes import remove_repeated_bytes
from jobledger.llm.repeated_passages import remove_repeated_passages
from jobledger.llm.sharding import interleave_shards
from jobledger.llm.simhash import simhash_groups
from jobledger.llm.tables import stored
from jobledger.llm.token_alignment import align_tokens
from jobledger.llm.training import crc_fold
from jobledger.llm.vector_links import link_vectors

#: Quality scores from here on count as good.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _joined(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary, by default one with word ends, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key in the setting ``spark.jobledger.pseudonymKey`` (hexadecimal), or a new random one.

    With a random key, values are linked within one run only and nobody can undo them.
    """
    key = spark.conf.get("spark.jobledger.pseudonymKey", None)
    return bytes.fromhex(key) if key else secrets.token_bytes(32)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of up to 2,048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file())


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal values replaced, and how many were in each."""
    docs = _table(spark, tables_dir, "documents")
    return pseudonymize(docs, pseudonym_key(spark), count_col="n_replaced")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    fold = crc_fold("doc_id", 4)
    model = train_language_model(docs.where(fold != 2))
    return identify_language(docs, model).select("doc_id", (fold == 2).alias("held_out"), "lang_pred", "score", "rejected")


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A quality model from four fifths of the labelled documents."""
    known = labels.select("doc_id", "quality").where(crc_fold("doc_id", 5) != 0)
    return train_quality_model(docs.select("doc_id", "text").join(known, "doc_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document and whether it counts as good."""
    docs = _table(spark, tables_dir, "documents")
    scores = score_quality(docs, quality_model(docs, _table(spark, tables_dir, "labels")))
    return scores.select(
        "doc_id",
        (crc_fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of each embedding at a cosine of 0.95 or more, and the one kept of each group."""
    links = link_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.95)
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document loses to passages of 50 words that an earlier document holds."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents"), length=50)


def byte_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes each document loses to strings of 50 bytes that an earlier document holds."""
    return remove_repeated_bytes(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and benchmark items that each document shares in runs of 10 words."""
    found = find_benchmark_text(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    ranges = F.array_sort(F.transform("matches", lambda m: F.struct(m["doc_word"].alias("first"), (m["doc_word"] + m["n_words"]).alias("end"))))

    def count(so_far: Column, x: Column) -> Column:
        """Adds the words of a range that no earlier one covers."""
        new = F.greatest(x["end"] - F.greatest(x["first"], so_far["end"]), F.lit(0))
        return F.struct(F.greatest(x["end"], so_far["end"]).alias("end"), (so_far["n"] + new).alias("n"))

    hit = F.aggregate(ranges, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")), count)["n"]
    items = F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(_joined(items), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License names and notices of each document, as labels with their extent."""
    found = scan_licenses(_table(spark, tables_dir, "documents"))
    names = F.filter("found", lambda x: x["is_phrase"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(F.transform(names, lambda x: x["first_word"])).alias("first_word"),
        F.array_max(F.transform(names, lambda x: x["first_word"])).alias("last_word"),
        _joined(F.transform(names, lambda x: x["label"])).alias("base_labels"),
        _joined(F.transform("found", lambda x: x["label"])).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in 16 shards that have equally many rows and the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleave_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source, in all orders of applying them.

    A: under 200 words. B: under half of the words are distinct. C: over 2 % of the characters
    are capital letters A-Z. D: holds one of ``#$%&*|``. E: repeats the text of a document with
    a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    marked = _table(spark, tables_dir, "documents").select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("source"),
        F.unhex(F.md5(text)).alias("digest"),
        (F.size(words) < 200).alias("short"),
        (F.size(F.array_distinct(words)) * 100 < F.size(words) * 50).alias("repetitive"),
        (capitals * 100 > F.length(text) * 2).alias("shouting"),
        text.rlike("[#$%&*|]").alias("symbols"),
    )
    marked = stored(marked, "document-marks")
    groups = marked.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    repeated = stored(groups.where("n > 1").drop("n"), "repeated-texts")
    labels = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    rows = marked.join(repeated, "digest", "left").join(labels, "doc_id", "left")
    failures = {
        "A": F.col("short"),
        "B": F.col("repetitive"),
        "C": F.col("shouting"),
        "D": F.col("symbols"),
        "E": F.col("doc_id") > F.col("first_id"),
    }
    outcomes = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return filter_orders(rows, F.col("source"), failures, outcomes)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary align in each document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return align_tokens(_table(spark, tables_dir, "documents"), *files)
