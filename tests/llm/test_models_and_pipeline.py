"""Held-out accuracy of the trained models, and the corpus pipeline from end to end."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobledger.llm import queries
from jobledger.llm.language import identify_language, train_language_model
from jobledger.llm.quality import keep_good, score_quality, train_quality_model
from jobledger.llm.tables import stored


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = queries.document_languages(spark, sf001)
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == docs.count()
    held = [r.lang == r.lang_pred for r in rows if r.held_out]
    assert len(held) > 100 and sum(held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    words = {"xx": "bada bodo baba", "yy": "kiri keri rike"}
    rows = [(n, words[lang], lang) for n in range(40) for lang in words] + [(99, None, "xx"), (98, "bada", None)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "é"), (None, "KIRI keri"), (6, "bada " * 99999)], "doc_id int, text string")
    got = {r.doc_id: r for r in identify_language(odd, model).collect()}
    assert [got[n].lang_pred for n in (1, 2, 3)] == ["und"] * 3 and got[4].lang_pred in words
    assert (got[None].lang_pred, got[6].lang_pred) == ("yy", "xx")
    assert got[1].rejected and got[1].score == 0
    assert identify_language(odd.limit(0), model).collect() == []
    with pytest.raises(ValueError):
        train_language_model(odd.withColumn("lang", F.lit(None)))


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = queries.document_quality(spark, sf001).join(labels, "doc_id", "left").collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    held = [r.predicted == r.quality for r in rows if r.held_out and r.quality is not None]
    assert len(held) > 50 and sum(held) / len(held) > 0.95


def test_quality_of_odd_texts(spark):
    good, bad = "A calm sentence, well put.", "BUY!! NOW!! ###"
    rows = [(n, text, int(text == good)) for n, text in enumerate([good, bad] * 30)] + [(99, None, 1), (98, "x", None)]
    model = train_quality_model(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, good * 5000, "c"), (None, bad, "d")], "doc_id int, text string, score string")
    got = {r.doc_id: r.score for r in score_quality(odd, model).collect()}
    assert len(got) == 4 and got[3] > 0.5 > got[None] and got[1] == got[2]
    kept = keep_good(odd, model)
    assert kept.columns == odd.columns and "c" in {r.score for r in kept.collect()} and "d" not in {r.score for r in kept.collect()}
    with pytest.raises(ValueError):
        train_quality_model(odd.withColumn("quality", F.lit(1)))


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    ids, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf001), f"test-{name}")
        left = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns and len(left) == len(set(left)) and set(left) <= ids
        assert len(left) > 0.5 * len(ids)
        ids = set(left)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids


def test_one_document_is_kept_of_each_group_whatever_its_id(spark):
    rows = [(None, "alone and without an id", 1), (None, "a copy with an id", 2), (7, "a copy with an id", 3), (4, "A copy with an id", 4)]
    rows += [(5, "the same id twice", 5), (5, "the same id twice", 5), (5, "another text under this id", 6)]
    rows += [(None, "twice without an id", 7), (None, "twice without an id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.row for r in kept.collect()) == [1, 4, 5, 6, 7]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_reports_agree_on_the_number_of_documents(spark, sf001):
    n = spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert queries.packed_sequences(spark, sf001).select("doc_id").distinct().count() == n
    assert queries.pseudonymized_documents(spark, sf001).where("n_replaced > 0").count() > 0
