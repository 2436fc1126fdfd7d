"""Finds license names and notices by diagonal voting.

Every rolling two-word hash of the corpus is joined with the same hashes of the license
templates. A hit votes for its diagonal: the document word at which the template would have
to start. An exact copy puts all its votes on one diagonal; a word added or left out moves
the rest to a neighbouring one, so neighbours are merged before the votes are held against
the template's length, and the span they cover is checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from jobledger.llm.tables import keyed_texts
from jobledger.llm.text_arrays import LETTER_OR_DIGIT, LOWER, as_lists, gram_hashes, slices, split_words, word_hashes

#: Names that count wherever they stand, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening or defining sentences of common license notices, and the label of each.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction": "mit",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is "
    "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
    "copies": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
#: Words by which diagonals may differ and still count as one copy of a notice.
DRIFT = 3
#: Share of a notice's word pairs that must be found.
LEAST_SHARE = 0.7


def _pairs(column: pa.Array):
    """(first row, end row, words per text, pair hashes, pairs per text) for slices of texts."""
    for first, end, data, offsets in slices(column):
        data = LOWER[data]
        starts, ends, firsts = split_words(data, offsets, LETTER_OR_DIGIT)
        sizes = np.diff(firsts)
        pairs = gram_hashes(word_hashes(data, starts, ends), 2)
        last = firsts[1:][sizes > 0] - 1
        inside = np.ones(len(starts), bool)
        inside[last] = False
        yield first, end, sizes, pairs[inside[: len(pairs)]].view(np.int64), np.maximum(sizes - 1, 0)


def _rolling_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, sizes, pairs, counts in _pairs(batch["text"]):
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"][first:end],
                    batch["row_key"][first:end],
                    pa.array(sizes),
                    as_lists(pairs, counts, pa.int64()),
                ],
                ["doc_id", "row_key", "n_words", "pairs"],
            )


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every word pair of every template with its place: a table as small as the templates."""
    rows, texts = [], [*phrases, *notices]
    labels = [*phrases.values(), *notices.values()]
    for first, _, sizes, pairs, counts in _pairs(pa.array(texts)):
        bounds = np.cumsum(counts)
        for at, (end, count) in enumerate(zip(bounds, counts), first):
            for place in range(count):
                rows.append((int(pairs[end - count + place]), at, labels[at], at < len(phrases), place, int(count)))
    return spark.createDataFrame(rows, "pair long, template int, label string, is_phrase boolean, place int, size int")


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """License names and notices in every document, with the words they span.

    Words are runs of letters and digits with A-Z lower-cased. A phrase is found wherever
    its words stand one after the other. A notice is found where at least ``LEAST_SHARE`` of
    its word pairs lie on diagonals within ``DRIFT`` words of each other. Every template
    needs two words or more. Null, empty and one-word texts hold nothing.

    Returns one row per input row: ``doc_id``, ``n_words`` and ``found``, an array of
    ``first_word``, ``last_word``, ``label``, ``is_phrase`` and ``share`` (of the template's
    word pairs).
    """
    texts = keyed_texts(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    rolled = texts.mapInArrow(_rolling_pairs, f"doc_id {kind}, row_key long, n_words long, pairs array<long>")
    templates = F.broadcast(template_pairs(docs.sparkSession, phrases, notices))
    # The null in front matches nothing and keeps documents without a hit in the result.
    entries = F.posexplode(F.concat(F.array(F.lit(None).cast("long")), "pairs")).alias("at", "pair")
    places = rolled.select("doc_id", "row_key", "n_words", entries).withColumn("doc_word", F.col("at") - 1)
    hits = places.join(templates, "pair", "left").where("template is not null or pair is null")
    document = ["doc_id", "row_key", "n_words"]
    votes = (
        hits.withColumn("diagonal", F.col("doc_word") - F.col("place"))
        .groupBy(*document, "template", "label", "is_phrase", "size", "diagonal")
        .agg(
            F.count("*").alias("entries"),
            F.count("place").alias("votes"),
            F.min("doc_word").alias("first_word"),
            F.max("doc_word").alias("last_pair"),
        )
        .where("is_phrase or template is null or votes > 1")
    )
    # Rows that repeat id and text vote together. Each has one entry without a template, so
    # these tell how many rows there are, and every vote was given that many times.
    by_document = Window.partitionBy("doc_id", "row_key")
    votes = (
        votes.withColumn("copies", F.max(F.when(F.col("template").isNull(), F.col("entries"))).over(by_document))
        .withColumn("votes", F.col("votes") / F.col("copies"))
        .where("is_phrase or template is null or votes > 1")
    )
    document.append("copies")
    by_diagonal = Window.partitionBy("doc_id", "row_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.lit(DRIFT), F.lit(False))
    merged = F.sum(F.col("apart").cast("int")).over(by_diagonal)
    grouped = votes.withColumn("apart", apart).withColumn(
        "copy", F.when(F.col("is_phrase"), F.col("diagonal")).otherwise(merged)
    )
    spans = grouped.groupBy(*document, "template", "label", "is_phrase", "size", "copy").agg(
        F.sum("votes").alias("votes"), F.min("first_word").alias("first_word"), F.max("last_pair").alias("last_pair")
    )
    complete = F.when(F.col("is_phrase"), F.col("votes") == F.col("size")).otherwise(
        (F.col("votes") >= F.ceil(F.col("size") * LEAST_SHARE))
        & (F.col("last_pair") - F.col("first_word") < F.col("size") + 2 * DRIFT)
    )
    span = F.struct(
        F.col("first_word").cast("long").alias("first_word"),
        (F.col("last_pair") + 1).cast("long").alias("last_word"),
        "label",
        "is_phrase",
        F.least(F.lit(1.0), F.col("votes") / F.col("size")).alias("share"),
    )
    return (
        spans.groupBy(*document)
        .agg(F.array_sort(F.collect_list(F.when(complete, span))).alias("found"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", "n_words", "found")
    )
