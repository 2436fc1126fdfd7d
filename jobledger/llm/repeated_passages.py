"""Removes word passages that an earlier document already holds, by level-wise doubling.

Windows are first compared at half the asked length. Only windows repeated at one length
are extended to twice that length and compared again, until none is left. The first level
does not need every half-length window: of the halves inside one full window the one with
the lowest hash stands for it, so equal full windows always meet in the same half, and
about one word in thirteen is sent instead of every one.

All grouping is by window hash with a partial aggregate before the shuffle, so a passage
that a third of the corpus shares arrives as one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from jobledger.llm.tables import comes_after, keyed_texts, same_row, stored
from jobledger.llm.text_arrays import (
    NOT_SPACE,
    as_lists,
    covered,
    gram_hashes,
    lowest,
    mix,
    slices,
    split_words,
    word_hashes,
)

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def _joined(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _halves(units: np.ndarray, firsts: np.ndarray, half: int):
    """Half-window hashes, the full windows that stay in one document, and the half that stands for each."""
    grams = gram_hashes(units, half)
    chosen = lowest(grams, half + 1) if len(grams) > half else np.zeros(0, np.int64)
    room = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(len(units))
    whole = np.flatnonzero(room[: len(chosen)] >= 2 * half)
    return grams, whole, chosen[whole]


def _sketches(half: int):
    """Per document: word count, digest of its words, and the distinct hashes of its chosen halves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch["text"]):
                starts, ends, firsts = split_words(data, offsets, NOT_SPACE)
                grams, _, chosen = _halves(word_hashes(data, starts, ends), firsts, half)
                chosen = np.unique(chosen)
                seeds = [np.unique(grams[x]) for x in np.split(chosen, np.searchsorted(chosen, firsts[1:-1]))]
                raw = data.tobytes()
                digests = [_joined(raw[a:b].split()) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][first:end],
                        batch["row_key"][first:end],
                        pa.array(np.diff(firsts)),
                        pa.array(digests),
                        as_lists(np.concatenate(seeds).view(np.int64), [len(x) for x in seeds], pa.int64()),
                    ],
                    ["doc_id", "row_key", "n_words", "digest", "seeds"],
                )

    return run


def _windows(half: int):
    """Start and hash of every full window whose half is among the document's shared ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch["seeds"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            counts = batch["seeds"].value_lengths().to_numpy(zero_copy_only=False)
            bounds = np.concatenate([[0], np.cumsum(counts)])
            for first, end, data, offsets in slices(batch["text"]):
                starts, ends, firsts = split_words(data, offsets, NOT_SPACE)
                grams, whole, chosen = _halves(word_hashes(data, starts, ends), firsts, half)
                found = np.flatnonzero(np.isin(grams[chosen], shared[bounds[first] : bounds[end]]))
                begin = whole[found]
                doubled = mix(grams[begin] * np.uint64(3) + grams[begin + half])
                doc = np.searchsorted(firsts, begin, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(first + doc)),
                        batch["row_key"].take(pa.array(first + doc)),
                        pa.array((begin - firsts[doc]).astype(np.int32)),
                        pa.array(doubled.view(np.int64)),
                    ],
                    ["doc_id", "row_key", "start", "window"],
                )

    return run


def _remaining(length: int):
    """Word counts and digest of what is left when the windows at ``starts`` are taken out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests = [], []
            for text, starts in zip(batch["text"], batch["starts"]):
                words = text.as_py().encode().split()
                gone = covered(np.array(starts.as_py()), length, len(words))
                removed.append(int(gone.sum()))
                digests.append(_joined([word for word, out in zip(words, gone.tolist()) if not out]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["n_words"],
                    pa.array(removed, pa.int64()),
                    pa.array(digests, pa.string()),
                    batch["longest_repeat"],
                ],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "longest_repeat"],
            )

    return run


def _shared_windows(windows: DataFrame) -> DataFrame:
    """Window hashes that start in two documents or more, with the first of these."""
    groups = windows.groupBy("window").agg(
        F.min("doc_id").alias("first_doc"), F.min("row_key").alias("low"), F.max("row_key").alias("high")
    )
    # Written first, so that Spark can split a crowded window in the joins that follow.
    return stored(groups.where("low < high").select("window", "first_doc"), "shared-windows")


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50):
    """(sketch, windows): per-document facts, and every shared window of ``length`` words.

    ``sketch`` has a row per input row with ``n_words``, ``digest``, ``copy_of`` (the first
    document with the same words) and ``has_copies``. ``windows`` has ``doc_id``, ``row_key``, ``start``,
    ``window`` and ``first_doc`` for the documents that are no such copies.
    """
    if length < 2 or length % 2:
        raise ValueError("length must be an even number of words")
    half = length // 2
    texts = keyed_texts(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    sketch = stored(
        texts.mapInArrow(
            _sketches(half), f"doc_id {kind}, row_key long, n_words long, digest string, seeds array<long>"
        ),
        "passage-sketch",
    )
    # Aggregates are written before they are joined, so that Spark can split a crowded text or window.
    several = F.min("row_key") < F.max("row_key")
    same_words = sketch.groupBy("digest").agg(F.min("doc_id").alias("copy_of"), several.alias("has_copies"))
    firsts = stored(same_words, "first-copies")
    marked = sketch.join(firsts, "digest").withColumn("is_copy", comes_after("doc_id", "copy_of"))
    seeds = marked.where("not is_copy").select("doc_id", "row_key", F.explode("seeds").alias("seed"))
    shared = seeds.groupBy("seed").agg(F.min("row_key").alias("low"), F.max("row_key").alias("high"))
    shared = stored(shared.where("low < high").select("seed"), "shared-seeds")
    wanted = (
        seeds.join(shared, "seed")
        .groupBy("doc_id", "row_key")
        .agg(F.collect_set("seed").alias("seeds"))
    )
    extended = (
        texts.join(wanted, same_row(texts, wanted))
        .select(texts["doc_id"], texts["row_key"], "text", "seeds")
        .mapInArrow(_windows(half), f"doc_id {kind}, row_key long, start int, window long")
    )
    windows = stored(extended, "passage-windows")
    return marked.drop("seeds"), windows.join(_shared_windows(windows), "window")


def longest_repeats(windows: DataFrame, length: int = 50) -> DataFrame:
    """Per document, the longest doubling of ``length`` at which a window is still shared.

    Two shared windows that follow each other make one of twice the length, so every level
    needs only the survivors of the level before, and the levels end when none survive.
    """
    found, level = None, windows.select("doc_id", "row_key", "start", "window")
    while True:
        here = level.select("doc_id", "row_key").distinct().withColumn("longest_repeat", F.lit(length).cast("long"))
        found = here if found is None else found.unionByName(here)
        follows = Window.partitionBy("doc_id", "row_key").orderBy("start").rangeBetween(length, length)
        doubled = level.withColumn("next_window", F.first("window").over(follows)).where("next_window is not null")
        longer = stored(
            doubled.select("doc_id", "row_key", "start", F.xxhash64("window", "next_window").alias("window")),
            "passage-level",
        )
        level = stored(longer.join(_shared_windows(longer).select("window"), "window"), "passage-level")
        length *= 2
        if level.isEmpty():
            return found.groupBy("doc_id", "row_key").agg(F.max("longest_repeat").alias("longest_repeat"))


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50
) -> DataFrame:
    """Counts and digest of each document after its repeated passages are taken out.

    A word goes if it lies in a window of ``length`` words that also starts in a document
    with a smaller id; windows are judged on the input. Words are runs of anything but
    ASCII white space, unchanged. Null, empty and shorter texts lose nothing. Repeated
    rows get the same answer each; a null id counts as the largest. Other columns are not
    looked at.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the words left, joined
    by single spaces) and ``longest_repeat``, one row per input row. The last is the greatest of
    ``length``, twice ``length`` and so on at which the document shares a passage with another
    row of any id, or 0. It tells boilerplate from copied chapters.
    """
    marked, windows = repeated_windows(docs, id_col, text_col, length)
    kind = marked.schema["doc_id"].dataType.simpleString()
    later = F.when(comes_after("doc_id", "first_doc"), F.col("start"))
    passages = (
        windows.select("doc_id", "row_key", later.alias("start"), F.lit(0).cast("long").alias("longest_repeat"))
        .unionByName(longest_repeats(windows, length), allowMissingColumns=True)
        .groupBy("doc_id", "row_key")
        .agg(F.collect_set("start").alias("starts"), F.max("longest_repeat").alias("in_passages"))
    )
    # A text that others repeat whole is shared at every length that fits into it.
    fitting = F.expr(f"shiftleft({length}L, length(bin(n_words div {length})) - 1)")
    whole = F.when(F.col("has_copies") & (F.col("n_words") >= length), fitting)
    found = stored(
        marked.join(passages, same_row(marked, passages), "left").select(
            marked["doc_id"],
            marked["row_key"],
            "n_words",
            "digest",
            "is_copy",
            F.when(F.size("starts") > 0, F.col("starts")).alias("starts"),
            F.coalesce(F.greatest(whole, "in_passages"), F.lit(0)).alias("longest_repeat"),
        ),
        "passage-starts",
    )
    gone = F.col("is_copy") & (F.col("n_words") >= length)
    untouched = found.where(F.col("starts").isNull() | F.col("is_copy")).select(
        "doc_id",
        "n_words",
        F.when(gone, F.col("n_words")).otherwise(F.lit(0)).alias("n_removed"),
        F.when(gone, F.lit(EMPTY_SHA256)).otherwise(F.col("digest")).alias("kept_sha256"),
        "longest_repeat",
    )
    texts = keyed_texts(docs, id_col, text_col)
    cut = found.where(F.col("starts").isNotNull() & ~F.col("is_copy")).dropDuplicates(["doc_id", "row_key"])
    changed = (
        cut.join(texts, same_row(cut, texts))
        .select(cut["doc_id"], "n_words", "text", "starts", "longest_repeat")
        .mapInArrow(
            _remaining(length),
            f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string, longest_repeat long",
        )
    )
    return untouched.unionByName(changed)
