"""Removes byte strings that an earlier document already holds, by merging sorted suffixes.

Every window of 50 bytes is represented by the suffix that starts at its anchor, the place
inside it with the lowest hash of 24 bytes. Equal windows have equal anchors, and neighbouring
windows mostly share one, so one suffix with a little context stands for about fourteen
windows. Shorter anchors would be fewer, but more of them repeat by chance as a corpus grows.

1. Documents are written as compressed chunks.
2. Chunks exchange the hashes of their anchors, and only anchors that occur in two documents
   or more go on.
3. Each chunk sorts its remaining suffixes and sends them as front-coded runs, dealt out by
   anchor. A loser tree merges the runs of one part; suffixes with a common anchor then stand
   together, and the windows they hold are settled there.
4. The answers go back to the chunks, which cut the text.

Equal suffixes of a chunk travel once, and exact copies of a document not at all. Anchors found
in very many chunks are dealt out window by window, so no phrase can crowd one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from jobledger.llm.loser_tree import CONTENT, WIDTH, decoded, front_coded, merged
from jobledger.llm.tables import stored
from jobledger.llm.text_arrays import covered, gram_hashes, lowest, mix, slices, spread

WINDOW = 50
ANCHOR = 24
#: An anchor found in more chunks than this is dealt out by window.
CROWDED = 256
_NO_ID = np.iinfo(np.int64).max
_LOW = np.uint64(0xFFFFFFFF)

NOTES = "chunk long, kind string, part int, bits binary, more binary, places array<int>"
CHUNK_COLUMNS = ["chunk", "doc_ids", "offsets", "digests", "data", "anchors", "firsts"]
RUNS = "chunk long, part int, shared binary, lengths binary, tails binary, docs binary"


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all anchors, and the first window of each."""
    if len(data) < WINDOW:
        return np.zeros((2, 0), np.int64)
    chosen = lowest(gram_hashes(data.astype(np.uint64), ANCHOR), WINDOW - ANCHOR + 1)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(chosen)]
    starts = np.flatnonzero(np.arange(len(chosen)) + WINDOW <= ends)
    at = chosen[starts]
    opens = np.ones(len(at), bool)
    opens[1:] = at[1:] != at[:-1]
    return at[opens].astype(np.int64), starts[opens]


def _marked(places: np.ndarray, size: int, codec: pa.Codec) -> bytes:
    marks = np.zeros(size, bool)
    marks[places] = True
    return codec.compress(np.packbits(marks), asbytes=True)


def _places(marks: bytes, size: int, codec: pa.Codec) -> np.ndarray:
    bits = np.frombuffer(codec.decompress(marks, (size + 7) // 8), np.uint8) if size else np.zeros(0, np.uint8)
    return np.flatnonzero(np.unpackbits(bits, count=size))


def _to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec, number = pa.Codec("zstd"), TaskContext.get().partitionId() << 32
    kinds = pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.string()), *[pa.binary()] * 3
    for batch in batches:
        ids = batch["doc_id"].cast(pa.int64())
        for first, end, data, offsets in slices(batch["text"]):
            raw = data.tobytes()
            digests = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])]
            marks = [_marked(places, len(data), codec) for places in _anchors(data, offsets)]
            row = [number, ids[first:end].to_pylist(), offsets.tolist(), digests, codec.compress(raw, asbytes=True), *marks]
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], CHUNK_COLUMNS)
            number += 1


class Chunk:
    """Texts of one chunk, and the anchors of all their windows."""

    def __init__(self, row: dict, parts: int):
        self.doc_ids = np.array([_NO_ID if x is None else x for x in row["doc_ids"]], np.int64)
        self.offsets = np.array(row["offsets"], np.int64)
        size, codec = int(self.offsets[-1]), pa.Codec("zstd")
        self.data = np.frombuffer(codec.decompress(row["data"], size) if size else b"", np.uint8)
        self.anchor, self.first = (_places(row[name], size, codec) for name in ("anchors", "firsts"))
        self.doc = np.searchsorted(self.offsets, self.first, "right") - 1
        ends = self.offsets[self.doc + 1] - WINDOW
        self.last = np.minimum(np.append(self.first[1:] - 1, size), ends)
        key = np.zeros(len(self.anchor), np.uint64)
        for begin in range(0, ANCHOR, 8):
            value = np.zeros(len(key), np.uint64)
            for step in range(begin, begin + 8):
                value = value << np.uint64(8) | self.data[self.anchor + step]
            key = mix(key + value)
        self.seed = (key >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | key & _LOW
        self.parts = parts

    def seeds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchor hashes in part order, where each anchor stands among them, and part bounds."""
        different, inverse = np.unique(self.seed, return_inverse=True)
        return different, inverse, np.searchsorted(different >> np.uint64(32), np.arange(self.parts + 1))


def _chunks_of(table, parts: int) -> Iterator[tuple[int, Chunk]]:
    for row in table.to_pylist():
        yield row["chunk"], Chunk(row, parts)


def _seed_rows(parts: int):
    """The distinct anchor hashes of each chunk by part, and which of them two of its documents share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, chunk in _chunks_of(batch, parts):
                different, inverse, bounds = chunk.seeds()
                low, high = np.full(len(different), _NO_ID), np.full(len(different), -1)
                np.minimum.at(low, inverse, chunk.doc)
                np.maximum.at(high, inverse, chunk.doc)
                rows = [(n, a, b) for n, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number] * len(rows), pa.int64()),
                        pa.array([n for n, _, _ in rows], pa.int32()),
                        pa.array([(different[a:b] & _LOW).astype(np.uint32).tobytes() for _, a, b in rows], pa.binary()),
                        pa.array([np.packbits(low[a:b] < high[a:b]).tobytes() for _, a, b in rows], pa.binary()),
                    ],
                    ["chunk", "part", "seeds", "within"],
                )

    return run


def _shared_seeds(crowded: int):
    """For each chunk, which of its anchors occur in two documents, and which in very many chunks."""

    def run(part: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, np.uint32) for x in part["seeds"].to_pylist()]
        _, inverse, counts = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        counts = np.split(counts[inverse], np.cumsum([len(x) for x in own])[:-1])
        within = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(n)) for x, n in zip(part["within"].to_pylist(), counts)]
        shared = [np.packbits((n > 1) | (w > 0)).tobytes() for n, w in zip(counts, within)]
        return _notes(part["chunk"], "anchors", part["part"], shared, [np.packbits(n > crowded).tobytes() for n in counts])

    return run


def _notes(chunk, kind: str, part, bits: list[bytes], more: list[bytes] | None = None) -> pa.Table:
    none = [None] * len(bits)
    return pa.table(
        {
            "chunk": chunk,
            "kind": pa.array([kind] * len(bits), pa.string()),
            "part": part,
            "bits": pa.array(bits, pa.binary()),
            "more": pa.array(more or none, pa.binary()),
            "places": pa.array(none, pa.list_(pa.int32())),
        }
    )


class Suffixes:
    """The suffixes of a chunk that may repeat: every occurrence, and the distinct keys in part order."""

    def __init__(self, chunk: Chunk, notes: pa.Table):
        different, inverse, bounds = chunk.seeds()
        shared, crowded = np.zeros((2, len(different)), bool)
        self.copies = np.zeros(len(chunk.doc_ids), bool)
        for row in notes.to_pylist():
            if row["kind"] == "copies":
                self.copies[row["places"]] = True
            elif row["kind"] == "anchors":
                a, b = bounds[row["part"]], bounds[row["part"] + 1]
                for flags, bits in ((shared, row["bits"]), (crowded, row["more"])):
                    flags[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        kept = np.flatnonzero(shared[inverse] & ~self.copies[chunk.doc])
        alone = crowded[inverse[kept]]
        counts = np.where(alone, chunk.last[kept] - chunk.first[kept] + 1, 1)
        origin = np.repeat(kept, counts)
        self.first = spread(chunk.first[kept], counts)
        self.last = np.where(np.repeat(alone, counts), self.first, chunk.last[origin])
        self.doc = chunk.doc[origin]
        keys = self._keys(chunk, chunk.anchor[origin])
        columns = keys.view(">u8").astype(np.uint64)
        part = (chunk.seed[origin] >> np.uint64(32)).astype(np.int64)
        by_window = np.repeat(alone, counts)
        total = np.zeros(len(keys), np.uint64)
        for column in columns.T:
            total = mix(total + column)
        part[by_window] = (total[by_window] % np.uint64(chunk.parts)).astype(np.int64)
        order = np.lexsort([*columns.T[::-1], part])
        opens = np.ones(len(order), bool)
        opens[1:] = (columns[order[1:]] != columns[order[:-1]]).any(axis=1) | (np.diff(part[order]) != 0)
        opens = np.flatnonzero(opens)
        self.entry = np.zeros(len(order), np.int64)
        self.entry[order] = np.repeat(np.arange(len(opens)), np.diff(np.append(opens, len(order))))
        self.keys, self.part = keys[order[opens]], part[order[opens]]
        ids = chunk.doc_ids[self.doc]
        self.ids = ids
        self.least = np.minimum.reduceat(ids[order], opens) if len(opens) else ids[:0]
        self.bounds = np.searchsorted(self.part, np.arange(chunk.parts + 1))

    def _keys(self, chunk: Chunk, anchor: np.ndarray) -> np.ndarray:
        """The bytes from the anchor on, then those before it, and the lengths of both."""
        keys = np.zeros((len(anchor), WIDTH), np.uint8)
        place = np.arange(CONTENT)
        for a in range(0, len(anchor), 1 << 14):
            own = slice(a, a + (1 << 14))
            right = (self.last[own] + WINDOW - anchor[own])[:, None]
            left = (anchor[own] - self.first[own])[:, None]
            source = np.where(place < right, anchor[own][:, None] + place, self.first[own][:, None] + place - right)
            inside = place < left + right
            keys[own, :CONTENT] = np.where(inside, chunk.data[np.where(inside, source, 0)], 0)
            keys[own, CONTENT:] = np.hstack([right, left])
        return keys


def _runs(parts: int):
    """Each chunk's suffixes as one front-coded run for each part."""

    def run(chunks: pa.Table, notes: pa.Table) -> pa.Table:
        rows, pack = [], zstandard.ZstdCompressor().compress
        for number, chunk in _chunks_of(chunks, parts):
            found = Suffixes(chunk, notes)
            for part in np.unique(found.part).tolist():
                own = slice(found.bounds[part], found.bounds[part + 1])
                keys = found.keys[own]
                shared, tails = front_coded(keys)
                packed = [shared, keys[:, CONTENT:].tobytes(), tails, found.least[own].tobytes()]
                rows.append((number, part, *map(pack, packed)))
        columns = list(zip(*rows)) or [[]] * 6
        kinds = pa.int64(), pa.int32(), *[pa.binary()] * 4
        names = ["chunk", "part", "shared", "lengths", "tails", "docs"]
        return pa.table({name: pa.array(x, kind) for name, x, kind in zip(names, columns, kinds)})

    return run


def _merge(part: pa.Table) -> pa.Table:
    """For every suffix of every run, which of its windows also start in an earlier document."""
    docs, shared, runs, unpack = [], [], [], zstandard.ZstdDecompressor().decompress
    for row in part.select(["shared", "lengths", "tails", "docs"]).to_pylist():
        docs.append(np.frombuffer(unpack(row["docs"]), np.int64))
        shared.append(unpack(row["shared"]))
        runs.append(decoded(shared[-1], unpack(row["lengths"]), unpack(row["tails"])))
    order, lengths = map(np.array, merged(runs, shared))
    by_run = np.argsort(order, kind="stable")
    doc = np.zeros(len(order), np.int64)
    doc[by_run] = np.concatenate(docs)
    keys = np.zeros((len(order), WIDTH), np.uint8)
    keys[by_run] = np.frombuffer(b"".join(key for run in runs for key in run), np.uint8).reshape(-1, WIDTH)
    opens = np.flatnonzero(lengths < WIDTH)
    text = np.repeat(np.arange(len(opens)), np.diff(np.append(opens, len(order))))
    keys = keys[opens]
    right, left = keys[:, CONTENT].astype(np.int64), keys[:, CONTENT + 1].astype(np.int64)
    windows = right + left - WINDOW + 1
    least = np.minimum.reduceat(doc, opens)
    anchors = np.cumsum(lengths[opens] < ANCHOR) - 1
    mixed = np.flatnonzero(np.bincount(anchors)[anchors] > 1)
    # Suffixes alone with their anchor are settled as a whole, the others window by window.
    masks = np.where(doc > least[text], (1 << windows[text]) - 1, 0)
    if len(mixed):
        sizes = (left + right)[mixed]
        row = np.repeat(mixed, sizes)
        place = spread(np.zeros(len(mixed)), sizes)
        flat = keys[row, np.where(place < left[row], right[row] + place, place - left[row])]
        hashes = gram_hashes(flat.astype(np.uint64), WINDOW)[spread(np.cumsum(sizes) - sizes, windows[mixed])]
        _, same = np.unique(hashes, return_inverse=True)
        earliest = np.full(len(hashes), _NO_ID)
        np.minimum.at(earliest, same, np.repeat(least[mixed], windows[mixed]))
        earliest = earliest[same]
        begins = np.full(len(keys), -1)
        begins[mixed] = np.cumsum(windows[mixed]) - windows[mixed]
        entries = np.flatnonzero(begins[text] >= 0)
        counts = windows[text[entries]]
        early = earliest[spread(begins[text[entries]], counts)] < np.repeat(doc[entries], counts)
        bits = early.astype(np.int64) << spread(np.zeros(len(entries)), counts)
        masks[entries] = np.add.reduceat(bits, np.cumsum(counts) - counts)
    bounds = np.cumsum([len(run) for run in runs])[:-1]
    return _notes(part["chunk"], "windows", part["part"], [x.tobytes() for x in np.split(masks[by_run], bounds)])


def _cut(parts: int):
    """Takes the repeated windows out of each document."""

    def run(chunks: pa.Table, notes: pa.Table) -> pa.Table:
        out = []
        for _, chunk in _chunks_of(chunks, parts):
            found = Suffixes(chunk, notes)
            masks = np.zeros(len(found.keys), np.int64)
            for row in notes.filter(pa.compute.equal(notes["kind"], "windows")).to_pylist():
                masks[found.bounds[row["part"]] : found.bounds[row["part"] + 1]] = np.frombuffer(row["bits"], np.int64)
            windows = found.last - found.first + 1
            mask = np.where(found.ids > found.least[found.entry], (1 << windows) - 1, masks[found.entry])
            begins = np.concatenate([found.first[mask >> bit & 1 > 0] + bit for bit in range(WINDOW - ANCHOR + 1)])
            gone = covered(begins, WINDOW, len(chunk.data))
            sizes = np.diff(chunk.offsets)
            gone |= np.repeat(found.copies & (sizes >= WINDOW), sizes)
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            edge = chunk.offsets[:-1][sizes > 0]
            opens[edge] = gone[edge]
            counts = [np.diff(np.concatenate([[0], np.cumsum(x)])[chunk.offsets]) for x in (gone, opens)]
            digests = chunks["digests"][0].as_py()
            for n in np.flatnonzero(counts[0]):
                own = slice(chunk.offsets[n], chunk.offsets[n + 1])
                digests[n] = hashlib.sha256(chunk.data[own][~gone[own]].tobytes()).hexdigest()
            out.append([chunks["doc_ids"][0].values, *map(pa.array, (sizes, *counts, digests))])
        return pa.table(dict(zip(["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"], out[0]))) if out else _NOTHING

    return run


_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
_NOTHING = pa.table(
    {name: pa.array([], pa.string() if name == "kept_sha256" else pa.int64()) for name in _RESULT.split()[::2]}
)


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowded: int = CROWDED
) -> DataFrame:
    """Counts and digest of each document after its repeated byte strings are taken out.

    Texts are UTF-8 bytes; null is empty. A byte goes if it lies in a string of 50 bytes that
    also starts in a document with a smaller id; strings never cross documents and are judged
    on the input. Ids are whole numbers; a missing one counts as the largest. Repeated rows
    get the same answer each.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept_sha256`` (of the bytes left), one row per input row.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    lists = "doc_ids array<long>, offsets array<long>, digests array<string>"
    schema = f"chunk long, {lists}, data binary, anchors binary, firsts binary"
    chunks = stored(texts.mapInArrow(_to_chunks, schema), "text-chunks")
    parts = max(8, chunks.count() // 4)
    documents = chunks.select("chunk", F.posexplode(F.arrays_zip("doc_ids", "digests")).alias("place", "doc")).select(
        "chunk", "place", F.coalesce("doc.doc_ids", F.lit(int(_NO_ID))).alias("doc_id"), "doc.digests"
    )
    firsts = stored(documents.groupBy("digests").agg(F.min("doc_id").alias("first")), "first-copies")
    copies = (
        documents.join(firsts, "digests")
        .where("doc_id > first")
        .groupBy("chunk")
        .agg(F.collect_list("place").alias("places"))
        .selectExpr("chunk", "'copies' kind", "0 part", "cast(null as binary) bits", "cast(null as binary) more", "places")
    )
    seeds = chunks.mapInArrow(_seed_rows(parts), "chunk long, part int, seeds binary, within binary")
    anchors = seeds.groupBy("part").applyInArrow(_shared_seeds(crowded), NOTES)
    notes = stored(copies.unionByName(anchors), "anchor-notes")
    texts_by_chunk = chunks.groupBy("chunk")
    runs = texts_by_chunk.cogroup(notes.groupBy("chunk")).applyInArrow(_runs(parts), RUNS)
    # Nothing is written from here on, so that both steps use one exchange of the chunks.
    answers = runs.groupBy("part").applyInArrow(_merge, NOTES)
    everything = notes.unionByName(answers).groupBy("chunk")
    return texts_by_chunk.cogroup(everything).applyInArrow(_cut(parts), _RESULT)
