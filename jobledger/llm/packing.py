"""Packs tokenized documents into training sequences of several context sizes.

Documents go to the smallest context that holds them. Every tier is packed from its own
documents, longest first; the gap left in a sequence is filled with the longest pieces of
shorter tiers that fit, and the last bit by cutting one. So each sequence is full, short
documents stay in short contexts, and only what is left at the end of a task is cut down to
sizes that are powers of two. Full sequences are then dealt into step groups of equal tokens
and similar attention cost.

Tasks pack their own documents, so nothing is shuffled, and hold one window of documents at a
time, so memory does not grow with the task.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from jobledger.llm.text_arrays import as_lists, slices, spread

#: Context sizes in tokens, powers of two.
CONTEXTS = (256, 512, 1024, 2048)
#: Tokens that a task gathers before it packs them.
WINDOW_TOKENS = 1 << 20
#: Tokens of one step group.
STEP_TOKENS = 1 << 15
END_OF_DOCUMENT = 1
#: Distinct words whose tokens a worker remembers.
REMEMBERED_WORDS = 1_500_000

#: Letters that lower-case one by one, then punctuation without apostrophes (those may start a suffix).
_PLAIN_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+[!-&(-/:-@\[-`{-~]*")
_LETTER_THEN_MARK = re.compile(r"(?<=[a-zß-öø-ÿ])(?=[!-&(-/:-@\[-`{-~])")
_PROBES = ("The", "naïve,", "ÉTÉ!!", "straßenbahn", "x", "unbelievably###", "Ñandú.")
#: Stands for the end of a word; no plain word holds it.
_END = "\x01"

_tokenizers: dict[int, WordTokens] = {}


def _letter_bytes() -> dict[str, int]:
    """The byte that each printable character stands for in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class PlainWords:
    """Tokenizes many plain words in one call.

    A vocabulary with word ends numbers its tokens in the order of its merges. Written with a
    sign for the word's end, its words can be merged by rank, all in one text.
    """

    def __init__(self, definition: str):
        import tiktoken

        model, letters = json.loads(definition)["model"], _letter_bytes()
        suffix = model["end_of_word_suffix"]
        ranks = {}
        for token, number in model["vocab"].items():
            text = token.removesuffix(suffix)
            if all(letter in letters for letter in text) and not token.startswith("<|"):
                ranks[bytes(map(letters.__getitem__, text)) + (_END.encode() if text != token else b"")] = number
        self.merger = tiktoken.Encoding("words", pat_str=f"[^{_END} ]+{_END}", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[number for token, number in ranks.items() if token.endswith(_END.encode())]] = True

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words one after the other, and how many each word has."""
        text = _LETTER_THEN_MARK.sub(_END, " ".join(words).lower()).replace(" ", _END + " ") + _END
        ids = np.array(self.merger.encode_ordinary(text), np.int64)
        # Punctuation after the letters is a piece of its own.
        pieces = np.fromiter((1 if word[-1].isalpha() else 2 for word in words), np.int64, len(words))
        ends = np.flatnonzero(self.ends[ids])[np.cumsum(pieces) - 1] + 1
        return ids, np.diff(ends, prepend=0)


class WordTokens:
    """Tokenizes texts word by word and remembers the words.

    Right for tokenizers that never join text across white space, such as BPE with word ends.
    Plain words skip the tokenizer's own clean-up, which costs more than the merging itself, if
    that gives the same ids for a few probes.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.plain = None
        if json.loads(definition)["model"].get("end_of_word_suffix"):
            plain = PlainWords(definition)
            ids, counts = plain.encode(list(_PROBES))
            full = [x.ids for x in self.tokenizer.encode_batch(_PROBES, add_special_tokens=False)]
            if ids.tolist() == list(chain.from_iterable(full)) and counts.tolist() == [len(x) for x in full]:
                self.plain = plain
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _add(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.pool = np.concatenate([self.pool, ids.astype(np.uint32)])

    def learn(self, words: list[str]) -> None:
        plain = [word for word in words if _PLAIN_WORD.fullmatch(word)] if self.plain else []
        if plain:
            self._add(plain, *self.plain.encode(plain))
        if rest := [word for word in words if word not in self.index]:
            found = [x.ids for x in self.tokenizer.encode_batch(rest, add_special_tokens=False)]
            counts = np.array([len(x) for x in found], np.int64)
            self._add(rest, np.fromiter(chain.from_iterable(found), np.int64, counts.sum()), counts)

    def places(self, words: list[str]) -> np.ndarray:
        """Where each word is remembered, after learning the new ones."""
        at = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(at < 0)
        if len(missing) and len(self.index) + len(missing) > REMEMBERED_WORDS:
            self.forget()
            missing = np.arange(len(words))
        if len(missing):
            new = [words[n] for n in missing]
            self.learn(new)
            at[missing] = np.fromiter(map(self.index.__getitem__, new), np.int64, len(new))
        return at

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text (null: empty), and the end-of-document id after them."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        at = self.places(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        counts = self.counts[at]
        tokens = self.pool[spread(self.starts[at], counts)]
        before = np.concatenate([[0], np.cumsum(counts)])
        ends = before[np.cumsum(pc.list_value_length(split).to_numpy())]
        for first, end in zip(chain([0], ends), ends):
            yield np.append(tokens[first:end], np.uint32(END_OF_DOCUMENT))


@dataclass
class Piece:
    """Tokens ``start`` to ``start + length`` of one document."""

    row: int
    start: int
    length: int


@dataclass
class Sequence:
    context: int
    pieces: list[Piece] = field(default_factory=list)
    room: int = 0


def _take(pieces: list[Piece], sizes: list[int], at: int) -> Piece:
    sizes.pop(at)
    return pieces.pop(at)


def _put(pieces: list[Piece], sizes: list[int], piece: Piece) -> None:
    at = bisect_right(sizes, piece.length)
    sizes.insert(at, piece.length)
    pieces.insert(at, piece)


def pack(pieces: list[Piece], contexts: tuple[int, ...], last: bool) -> tuple[list[Sequence], list[Piece]]:
    """Full sequences, and the pieces that are left; with ``last`` nothing is left."""
    out, longest = [], contexts[-1]
    pool: list[Piece] = []
    for piece in pieces:
        while piece.length >= longest:
            out.append(Sequence(longest, [Piece(piece.row, piece.start, longest)]))
            piece = Piece(piece.row, piece.start + longest, piece.length - longest)
        if piece.length:
            pool.append(piece)
    pool.sort(key=lambda piece: piece.length)
    sizes = [piece.length for piece in pool]
    left = sum(sizes)
    for context, shorter in zip(reversed(contexts), [*reversed(contexts[:-1]), 0]):
        while sizes and sizes[-1] > shorter and left >= context:
            sequence = Sequence(context, room=context)
            while sequence.room:
                fit = bisect_right(sizes, sequence.room) - 1
                piece = _take(pool, sizes, max(fit, 0))
                used = min(piece.length, sequence.room)
                sequence.pieces.append(Piece(piece.row, piece.start, used))
                sequence.room -= used
                if used < piece.length:
                    _put(pool, sizes, Piece(piece.row, piece.start + used, piece.length - used))
            left -= context
            out.append(sequence)
    if not last:
        return out, pool
    while left:
        context = min(longest, 1 << (left.bit_length() - 1))
        sequence, room = Sequence(context), context
        while room:
            piece = pool.pop()
            used = min(piece.length, room)
            sequence.pieces.append(Piece(piece.row, piece.start, used))
            room -= used
            if used < piece.length:
                pool.append(Piece(piece.row, piece.start + used, piece.length - used))
        left -= context
        out.append(sequence)
    return out, []


def step_groups(sequences: list[Sequence], step_tokens: int) -> list[int]:
    """A group number for every sequence: one context and equal tokens in a group, similar cost.

    Attention cost grows with the square of a piece, so sequences are dealt out to and fro
    in the order of their summed squares.
    """
    groups, first = [0] * len(sequences), 0
    for context in sorted({x.context for x in sequences}):
        own = [at for at, x in enumerate(sequences) if x.context == context]
        own.sort(key=lambda at: -sum(piece.length**2 for piece in sequences[at].pieces))
        count = -(-len(own) * context // step_tokens)
        for place, at in enumerate(own):
            turn, column = divmod(place, count)
            groups[at] = first + (column if turn % 2 == 0 else count - 1 - column)
        first += count
    return groups


def _packer(definition, contexts: tuple[int, ...], step_tokens: int, with_tokens: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = definition.value
        tokens = _tokenizers.setdefault(hash(text), None) or WordTokens(text)
        _tokenizers.clear()
        _tokenizers[hash(text)] = tokens
        number = TaskContext.get().partitionId() << 40
        step = number
        ids: dict[int, tuple] = {}
        pieces: list[Piece] = []
        row = waiting = 0

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal number, step, pieces, waiting
            sequences, pieces = pack(pieces, contexts, last)
            waiting = sum(piece.length for piece in pieces)
            groups, rows = step_groups(sequences, step_tokens), []
            for sequence, group in zip(sequences, groups):
                offset = 0
                for piece in sequence.pieces:
                    doc_id, own = ids[piece.row]
                    part = own[piece.start : piece.start + piece.length]
                    facts = piece.start, piece.length, zlib.crc32(part.astype("<u4").tobytes()), len(own)
                    rows.append((doc_id, *facts, number, offset, sequence.context, step + group, part))
                    offset += piece.length
                number += 1
            step += max(groups, default=-1) + 1
            kept = {piece.row for piece in pieces}
            for old in [x for x in ids if x not in kept]:
                del ids[old]
            columns = list(zip(*rows)) or [[]] * 10
            arrays = [pa.array(columns[0], kind), *(pa.array(x, pa.int64()) for x in columns[1:9])]
            names = [*PIECE_COLUMNS]
            if with_tokens:
                joined = np.concatenate([*columns[9], np.zeros(0, np.uint32)]).astype(np.int32)
                arrays.append(as_lists(joined, [len(x) for x in columns[9]], pa.int32()))
                names.append("token_ids")
            return pa.RecordBatch.from_arrays(arrays, names)

        kind = None
        for batch in batches:
            kind = batch["doc_id"].type
            for first, end, _, _ in slices(batch["text"]):
                part = batch.slice(first, end - first)
                for doc_id, own in zip(part["doc_id"].to_pylist(), tokens.encode(part["text"])):
                    ids[row] = doc_id, own
                    pieces.append(Piece(row, 0, len(own)))
                    row, waiting = row + 1, waiting + len(own)
                    if waiting >= WINDOW_TOKENS:
                        yield packed(last=False)
        if pieces:
            yield packed(last=True)

    return run


PIECE_COLUMNS = (
    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step_group",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    contexts: tuple[int, ...] = CONTEXTS,
    step_tokens: int = STEP_TOKENS,
    with_tokens: bool = False,
) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Every document is its tokens and an end-of-document token; a null or empty text is that
    one token. Documents may be cut, and each token lies in exactly one piece. Rows with the
    same or no id are packed one by one. ``contexts`` are powers of two, smallest first.

    Columns: ``doc_id``, ``start`` and ``length`` in the document, ``ids_crc32`` of the piece
    (ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, ``context`` (its size), ``step_group``, and ``token_ids`` if asked for.

    ``tokenizer_file`` is read on the driver and sent to the tasks.
    """
    if any(x & (x - 1) for x in contexts) or list(contexts) != sorted(set(contexts)):
        raise ValueError("contexts must be powers of two, smallest first")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    columns = [f"doc_id {kind}", *(f"{name} long" for name in PIECE_COLUMNS[1:])]
    if with_tokens:
        columns.append("token_ids array<int>")
    return texts.mapInArrow(_packer(definition, contexts, step_tokens, with_tokens), ", ".join(columns))
