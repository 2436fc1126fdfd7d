"""Finds benchmark text inside training documents with suffix arrays, and removes those documents.

Every task sorts the suffixes of its own shard of training text and looks up each benchmark
suffix by binary search. Only suffixes that could match are sorted: a place counts when
enough words from there on occur in the benchmark at all. The benchmark travels in blocks
of bounded size, so the training side is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from jobledger.llm.tables import keyed_texts
from jobledger.llm.text_arrays import LETTER_OR_DIGIT, LOWER, mix, slices, split_words, spread, word_hashes

#: Bytes of benchmark text sent to the tasks at once.
BLOCK_BYTES = 8 << 20


def _words(data: np.ndarray, offsets: np.ndarray):
    data = LOWER[data]
    starts, ends, firsts = split_words(data, offsets, LETTER_OR_DIGIT)
    return word_hashes(data, starts, ends), firsts


def _lined_up(ids: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Word ids of all texts with a 0 after each text, so that no match runs into the next one."""
    out = np.zeros(len(ids) + len(firsts) - 1, np.int64)
    out[np.arange(len(ids)) + np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))] = ids
    return out


def _run_lengths(words: np.ndarray) -> np.ndarray:
    """How many words follow from each place up to the next 0."""
    stops = np.flatnonzero(words == 0)
    return stops[np.searchsorted(stops, np.arange(len(words)))] - np.arange(len(words))


class Benchmark:
    """Word ids of one block of benchmark items, and the windows to look for."""

    def __init__(self, item_ids: pa.Array, texts: list[str | None], window: int):
        self.item_ids = item_ids
        hashes, vocabularies = [], []
        for _, _, data, offsets in slices(pa.array(texts, pa.large_string())):
            words, firsts = _words(data, offsets)
            hashes += np.split(words, firsts[1:-1])
            vocabularies.append(np.unique(words))
        self.vocabulary = np.unique(np.concatenate(vocabularies)) if vocabularies else np.zeros(0, np.uint64)
        sizes = np.array([len(x) for x in hashes], np.int64)
        firsts = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids(np.concatenate(hashes)) if hashes else np.zeros(0, np.int64)
        self.words = _lined_up(ids, firsts)
        begins = firsts[:-1] + np.arange(len(sizes))
        need = np.minimum(sizes, window)
        counts = np.where(sizes > 0, sizes - need + 1, 0)
        places, item = spread(begins, counts), np.repeat(np.arange(len(sizes)), counts)
        # Windows of the same words are looked for once; each knows the items that hold it.
        content = mix(need[item].astype(np.uint64))
        for step in range(window):
            inside = need[item] > step
            content[inside] = mix(content[inside] + mix(self.words[places[inside] + step].astype(np.uint64)))
        _, first, same = np.unique(content, return_index=True, return_inverse=True)
        self.places, self.need = places[first], need[item[first]]
        order = np.lexsort([places, item, same])
        held = np.ones(len(order), bool)
        held[1:] = (np.diff(same[order]) != 0) | (np.diff(item[order]) != 0)
        held = order[held]
        self.item, self.item_word = item[held], (places - begins[item])[held]
        self.holders = np.searchsorted(same[held], np.arange(len(first) + 1))

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """1 and up for words of the benchmark, 0 for any other."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def suffix_array(words: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """The places in the order of the word sequences that start there, compared over ``depth`` words."""
    padded = np.concatenate([words, np.zeros(depth + 8, np.int64)])
    rank = np.zeros(len(places), np.int64)
    for done in range(0, depth, 8):
        columns = [padded[places + done + step] for step in range(7, -1, -1)]
        order = np.lexsort([*columns, rank])
        places, rank = places[order], rank[order]
        columns = [column[order] for column in columns]
        new = np.zeros(len(places), bool)
        for column in [*columns, rank]:
            new[1:] |= column[1:] != column[:-1]
        rank = np.cumsum(new)
        if len(rank) and rank[-1] == len(rank) - 1:
            break
    return places


def search(words: np.ndarray, suffixes: np.ndarray, bench: Benchmark, after: bool) -> np.ndarray:
    """For every benchmark window, where it would stand before (or after) all suffixes that begin with it."""
    need = bench.need
    low, high = np.zeros(len(need), np.int64), np.full(len(need), len(suffixes), np.int64)
    while (active := np.flatnonzero(low < high)).size:
        middle = (low[active] + high[active]) // 2
        sign, same, step = np.zeros(len(active), np.int64), np.arange(len(active)), 0
        while same.size:
            same = same[need[active[same]] > step]
            there = words[suffixes[middle[same]] + step]
            sign[same] = np.sign(there - bench.words[bench.places[active[same]] + step])
            same, step = same[sign[same] == 0], step + 1
        right = sign <= 0 if after else sign < 0
        low[active[right]], high[active[~right]] = middle[right] + 1, middle[~right]
    return low


def _matches(bench: Benchmark, data: np.ndarray, offsets: np.ndarray):
    """(words per document, document, item, item word, document word, length) of all verbatim matches.

    A place is listed once for each item, however often the item repeats its words.
    """
    hashes, firsts = _words(data, offsets)
    words = _lined_up(bench.ids(hashes), firsts)
    need = bench.need
    places = np.flatnonzero(_run_lengths(words) >= (need.min() if len(need) else len(words) + 1))
    suffixes = suffix_array(words, places, int(need.max()) if len(need) else 0)
    low = search(words, suffixes, bench, after=False)
    counts = search(words, suffixes, bench, after=True) - low
    window, place = np.repeat(np.arange(len(need)), counts), suffixes[spread(low, counts)]
    holders = np.diff(bench.holders)[window]
    held = spread(bench.holders[window], holders)
    place, need, item, item_word = np.repeat(place, holders), np.repeat(need[window], holders), bench.item[held], bench.item_word[held]
    order = np.lexsort([place, item])
    place, need, item, item_word = place[order], need[order], item[order], item_word[order]
    opens = np.ones(len(place), bool)
    opens[1:] = (np.diff(item) != 0) | (np.diff(place) >= need[1:])
    opens = np.flatnonzero(opens)
    last = np.append(opens[1:], len(place)) - 1
    length = place[last] + need[last] - place[opens] if len(opens) else opens
    ends = firsts[1:] + np.arange(len(firsts) - 1)
    doc = np.searchsorted(ends, place[opens])
    return np.diff(firsts), doc, item[opens], item_word[opens], place[opens] - firsts[doc] - doc, length


def _screen(bench):
    """Adds to every document its word count and the matches with one benchmark block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch["text"]):
                sizes, doc, item, *found = _matches(bench.value, data, offsets)
                order = np.argsort(doc, kind="stable")
                columns = [bench.value.item_ids.take(pa.array(item[order]))]
                columns += [pa.array(x[order].astype(np.int32)) for x in found]
                values = pa.StructArray.from_arrays(columns, ["item_id", "item_word", "doc_word", "n_words"])
                bounds = np.searchsorted(doc[order], np.arange(len(sizes) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][first:end],
                        batch["row_key"][first:end],
                        pa.array(sizes),
                        pa.ListArray.from_arrays(pa.array(bounds), values),
                    ],
                    ["doc_id", "row_key", "n_words", "matches"],
                )

    return run


def _blocks(items: DataFrame, window: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``BLOCK_BYTES``; an empty one if there are no items."""
    kind, ids, texts, size = to_arrow_type(items.schema[0].dataType), [], [], 0
    for item_id, text in items.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text or "")
        if size >= BLOCK_BYTES:
            yield Benchmark(pa.array(ids, kind), texts, window)
            ids, texts, size = [], [], 0
    yield Benchmark(pa.array(ids, kind), texts, window)


def _matches_by_row(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    kind, item_kind = (x.schema[0].dataType.simpleString() for x in (texts, items))
    match = f"struct<item_id:{item_kind}, item_word:int, doc_word:int, n_words:int>"
    schema = f"doc_id {kind}, row_key long, n_words long, matches array<{match}>"
    send = texts.sparkSession.sparkContext.broadcast
    found = [texts.mapInArrow(_screen(send(block)), schema) for block in _blocks(items, window)]
    if len(found) == 1:
        return found[0]
    # Rows that repeat id and text have the same matches: these are merged once and returned for each.
    by_block = (
        reduce(DataFrame.unionByName, [part.withColumn("block", F.lit(n)) for n, part in enumerate(found)])
        .groupBy("doc_id", "row_key", "block")
        .agg(F.first("n_words").alias("n_words"), F.first("matches").alias("matches"), F.count("*").alias("copies"))
    )
    merged = by_block.groupBy("doc_id", "row_key", "n_words", "copies").agg(
        F.array_sort(F.collect_list(F.struct("block", "matches"))).alias("blocks")
    )
    return merged.select(
        "doc_id", "row_key", "n_words", F.flatten("blocks.matches").alias("matches"), F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("col")


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """Longest verbatim matches of benchmark items in each document, with their locations.

    Texts are compared as words of letters and digits, A-Z lower-cased. A match is at least
    ``window`` consecutive words of one item, or the whole item if that is shorter; matches of
    one item that overlap in a document are one. Items and documents without words (null or
    empty) match nothing.

    Returns one row per input row: ``doc_id``, ``n_words`` and ``matches``, an array of
    ``item_id``, ``item_word``, ``doc_word`` (first word on either side) and ``n_words``.
    """
    items = benchmark.select(benchmark[item_col], benchmark[item_text_col].cast("string"))
    return _matches_by_row(keyed_texts(docs, id_col, text_col), items, window).drop("row_key")


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 10
) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that hold no benchmark text.

    Matches are those of :func:`find_benchmark_text`; a document with any match goes.
    """
    texts = keyed_texts(docs, id_col, text_col)
    items = benchmark.select("item_id", F.col("text").cast("string"))
    found = _matches_by_row(texts, items, window).where(F.size("matches") > 0)
    key = F.xxhash64(docs[id_col], docs[text_col].cast("string"))
    same = (key == found["row_key"]) & docs[id_col].eqNullSafe(found["doc_id"])
    return docs.join(found.select("doc_id", "row_key"), same, "left_anti")
