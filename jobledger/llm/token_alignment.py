"""Aligns the tokens that two tokenizers make of the same texts, and counts aligned pairs corpus-wide.

Where a token of both ends at the same byte, a text is cut; tokens between two cuts form a
group, and every token of one side is linked with every one of the other side in its group.
All of this runs on Arrow tables: token lists are flattened with the index of their document,
lengths are summed up to token ends, and joins on document and end find the cuts.

A pair's count is the number of documents that link it. Tasks count their own documents and
Spark adds the counts. Pairs in more than a 2 ** -20 th of all entries, of which there can be
at most 2 ** 20, are sent to every task; the others, none of which is frequent, are joined.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from jobledger.llm.tables import stored
from jobledger.llm.text_arrays import slices

#: At most this many pairs, as a power of two, are sent to every task.
FREQUENT_BITS = 20
#: Bytes of text whose tokens are aligned at a time.
ALIGNED_BYTES = 1 << 20
#: The split pattern of the byte-level vocabulary.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_loaded: dict[tuple[int, int], Tokenizers] = {}


def _byte_of_letter() -> dict[str, int]:
    """The byte that each printable character stands for in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Tokenizers:
    """A byte-level and a piece vocabulary, with the bytes of every token."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        definition, letters = json.loads(byte_level), _byte_of_letter()
        special = {token["content"] for token in definition.get("added_tokens", ())}
        ranks = {
            bytes(letters[letter] for letter in token): number
            for token, number in definition["model"]["vocab"].items()
            if token not in special
        }
        self.a = tiktoken.Encoding("a", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        by_number = {number: token for token, number in ranks.items()}
        self.a_bytes = pa.array([by_number.get(n, b"") for n in range(max(by_number) + 1)], pa.large_binary())
        self.b_bytes = pa.array([self._piece(n) for n in range(self.b.get_piece_size())], pa.large_binary())

    def _piece(self, number: int) -> bytes:
        piece = self.b.id_to_piece(number)
        if self.b.is_byte(number):
            return bytes([int(re.fullmatch("<0x(..)>", piece)[1], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of both for each text, read with a space before it; [] where a text isn't kept whole."""
        a = [self.a.encode_ordinary(" " + text) if text else [] for text in texts]
        return a, self.b.encode(texts, num_threads=1)


def _flat(ids: list[list[int]], token_bytes: pa.Array) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """All tokens with document and end byte, the joined bytes, and where each document starts in them."""
    lists = pa.array(ids, pa.large_list(pa.int32()))
    tokens, doc = lists.flatten(), pc.list_parent_indices(lists)
    joined = token_bytes.take(tokens)
    ends = pc.cumulative_sum(pc.binary_length(joined).cast(pa.int64()))
    counts = pc.list_value_length(lists).to_numpy()
    last = np.concatenate([[0], ends.to_numpy()])[np.cumsum(counts)] if len(counts) else np.zeros(0, np.int64)
    starts = np.concatenate([[0], last]).astype(np.int64)
    data = joined.buffers()[2]
    data = np.frombuffer(data, np.uint8)[: starts[-1]] if data is not None else np.zeros(0, np.uint8)
    end = pc.subtract(ends, pa.array(starts[:-1]).take(doc))
    return pa.table({"doc": doc, "end": end, "id": tokens}), data, starts


def _whole(texts: list[str], a: tuple, b: tuple) -> np.ndarray:
    """Which texts both token lists spell exactly, with a space before them."""
    kept = np.zeros(len(texts), bool)
    for n, text in enumerate(texts):
        if text:
            wanted = b" " + text.encode()
            kept[n] = all(
                starts[n + 1] - starts[n] == len(wanted) and data[starts[n] : starts[n + 1]].tobytes() == wanted
                for _, data, starts in (a, b)
            )
    return kept


def _grouped(side: pa.Table, cuts: pa.Array) -> pa.Array:
    """The group of each token: how many cuts of the table come before its end."""
    flags = np.zeros(side.num_rows + 1, np.int64)
    flags[np.asarray(cuts) + 1] = 1
    return pa.array(np.cumsum(flags)[:-1])


def _texts_of(side: pa.Table, n_groups: int) -> pa.Array:
    """The token ids of each group as decimal numbers joined by commas."""
    firsts = np.searchsorted(side["group"].to_numpy(), np.arange(n_groups + 1))
    ids = side["id"].combine_chunks().cast(pa.string())
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), ids), ",")


def _align(texts: list[str], tokenizers: Tokenizers) -> list[pa.Array]:
    """One value per text for each column of ``ALIGNED`` but the first two."""
    ids = tokenizers.encode(texts)
    a, b = (_flat(*side) for side in zip(ids, (tokenizers.a_bytes, tokenizers.b_bytes)))
    kept = _whole(texts, a, b)
    if not kept.all():
        ids = [[own if good else [] for own, good in zip(side, kept)] for side in ids]
        a, b = (_flat(*side) for side in zip(ids, (tokenizers.a_bytes, tokenizers.b_bytes)))
    a, b = a[0], b[0]
    number = [pa.array(np.arange(side.num_rows)) for side in (a, b)]
    cuts = a.select(["doc", "end"]).append_column("at_a", number[0]).join(
        b.select(["doc", "end"]).append_column("at_b", number[1]), ["doc", "end"], join_type="inner", use_threads=False
    )
    a = a.append_column("group", _grouped(a, cuts["at_a"]))
    b = b.append_column("group", _grouped(b, cuts["at_b"]))
    n_groups = cuts.num_rows
    group_doc = np.zeros(n_groups, np.int64)
    group_doc[a["group"].to_numpy()] = a["doc"].to_numpy()
    in_doc = np.searchsorted(group_doc, np.arange(len(texts) + 1))
    spelled = pc.binary_join_element_wise(_texts_of(a, n_groups), _texts_of(b, n_groups), "|")
    spelled = pc.binary_join(pa.ListArray.from_arrays(pa.array(in_doc.astype(np.int32)), spelled), ";").to_pylist()
    digests = [hashlib.sha256(text.encode()).hexdigest() if good else "" for text, good in zip(spelled, kept)]

    # Equal tokens of a group are counted first, so a long run of one token costs one row.
    sides = [
        side.group_by(["group", "id"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["group", name, f"n_{name}"])
        for side, name in ((a, "a"), (b, "b"))
    ]
    links = sides[0].join(sides[1], "group", join_type="inner", use_threads=False)
    pair = pc.bit_wise_or(pc.shift_left(links["a"].cast(pa.int64()), 32), links["b"].cast(pa.int64()))
    doc = pa.array(group_doc).take(links["group"].combine_chunks())
    links = pa.table({"doc": doc, "pair": pair, "n": pc.multiply(links["n_a"], links["n_b"])})
    links = links.group_by(["doc", "pair"], use_threads=False).aggregate([("n", "sum")]).sort_by([("doc", "ascending"), ("pair", "ascending")])
    docs, counts = links["doc"].to_numpy(), links["n_sum"].to_numpy()
    offsets = np.searchsorted(docs, np.arange(len(texts) + 1))
    before = np.concatenate([[0], np.cumsum(counts)])

    def per_doc(values: np.ndarray) -> pa.Array:
        return pa.array(values.astype(np.int64))

    return [
        per_doc(np.bincount(a["doc"].to_numpy(), minlength=len(texts))),
        per_doc(np.bincount(b["doc"].to_numpy(), minlength=len(texts))),
        per_doc(np.diff(in_doc)),
        per_doc(before[offsets[1:]] - before[offsets[:-1]]),
        pa.array(digests, pa.string()),
        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), links["pair"].combine_chunks()),
        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), links["n_sum"].combine_chunks().cast(pa.int64())),
    ]


ALIGNED = ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times")


def _aligner(byte_level, pieces):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(byte_level.value), hash(pieces.value)
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = Tokenizers(byte_level.value, pieces.value)
        for batch in batches:
            for first, end, _, _ in slices(batch["text"], ALIGNED_BYTES):
                part = batch.slice(first, end - first)
                found = _align([text or "" for text in part["text"].to_pylist()], _loaded[key])
                yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], *found], [*ALIGNED])

    return run


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each batch hold each pair."""
    for batch in batches:
        pairs = pa.table({"pair": batch["pairs"].flatten()})
        counted = pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")])
        yield from counted.select(["pair", "count_all"]).rename_columns(["pair", "n"]).to_batches()


def _scorer(frequent):
    """Adds up what frequent pairs give each document, and keeps the others to be joined."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n_docs, best = frequent.value
        for batch in batches:
            pairs, times = (batch[name].flatten().to_numpy() for name in ("pairs", "times"))
            doc = pc.list_parent_indices(batch["pairs"]).to_numpy()
            at = np.searchsorted(known, pairs)
            hit = known[at] == pairs
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], doc[hit], (n_docs[at] * times)[hit])
            np.add.at(sums[1], doc[hit], (best[at] * times)[hit])
            rest = np.flatnonzero(~hit)
            offsets = pa.array(np.searchsorted(doc[rest], np.arange(len(batch) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values[rest])) for values in (pairs, times)]
            arrays = [*(batch[name] for name in ALIGNED[:-2]), *map(pa.array, sums), *lists]
            yield pa.RecordBatch.from_arrays(arrays, [*ALIGNED[:-2], "count_sum", "n_best", *ALIGNED[-2:]])

    return run


def _frequent_pairs(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted pairs with their count and whether it is their first token's highest; one last entry fits none."""
    entries = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") * (1 << FREQUENT_BITS) > entries).toArrow().sort_by("pair")
    ends = np.iinfo(np.int64).max, 0, False
    return tuple(np.append(found[name].to_numpy(), end) for name, end in zip(("pair", "n", "is_best"), ends))


def align_tokens(
    docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: how tokens of a byte-level vocabulary (A) and a piece vocabulary (B) align.

    Texts are read with a space before them. Columns: ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``,
    ``count_sum`` (counts of all links, see above) and ``n_best`` (links whose count is the highest
    of their A token).

    A text that is null or empty, or that one side doesn't spell exactly, has no tokens: zeros and
    an empty digest. Rows with the same id, or none, are separate documents. Both files are read
    on the driver and sent to the tasks.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = spark.sparkContext.broadcast(a.read()), spark.sparkContext.broadcast(b.read())
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text")
    )
    kind = texts.schema["doc_id"].dataType.simpleString()
    facts = f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    lists = "pairs array<long>, times array<long>"
    aligned = stored(texts.mapInArrow(_aligner(*files), f"{facts}, {lists}"), "aligned-tokens")

    counted = aligned.select("pairs").mapInArrow(_partial_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # One token of A is linked with each token of B at most, so no window outgrows that vocabulary.
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = stored(counted.withColumn("is_best", F.col("n") == F.max("n").over(of_a)), "pair-counts")

    frequent = spark.sparkContext.broadcast(_frequent_pairs(counts))
    scored = stored(aligned.mapInArrow(_scorer(frequent), f"{facts}, count_sum long, n_best long, {lists}"), "scored-tokens")
    rare = scored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", "x.*")
    rare = rare.join(counts, rare["pairs"] == counts["pair"]).groupBy("row").agg(
        F.sum(F.col("n") * F.col("times")).alias("rare_sum"), F.sum(F.when(F.col("is_best"), F.col("times"))).alias("rare_best")
    )
    return scored.join(rare, "row", "left").select(
        *ALIGNED[1:-2],
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
    )
