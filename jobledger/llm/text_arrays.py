"""Vectorised word and n-gram hashing over the byte buffers of Arrow string columns.

Tasks receive documents as Arrow batches. The helpers here look at a batch as one byte
array plus document offsets, so splitting and hashing words costs a few array passes
instead of a Python call per word. Work goes in slices of whole documents of about
``SLICE_BYTES``, which bounds the memory of a task whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_BASE = 0x5851F42D4C957F2D
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _table(kept) -> np.ndarray:
    return np.array([kept(byte) for byte in range(256)])


#: Bytes that belong to words when only white space separates them.
NOT_SPACE = _table(lambda b: b not in b" \t\n\x0b\f\r")
#: Bytes of words made of lower-case letters, digits and anything beyond ASCII.
LETTER_OR_DIGIT = _table(lambda b: b >= 128 or 48 <= b <= 57 or 97 <= b <= 122)
#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n, modulo 2 ** 64; kept for the next slice."""
    if len(_powers.get(base, ())) <= n:
        steps = np.full(max(n, SLICE_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after the other, and where each text starts (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of whole documents, about ``size`` bytes at a time."""
    data, offsets = text_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def split_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray):
    """Start and end byte of every word, and the first word of each document (one more at the end)."""
    inside = np.concatenate([in_word[data], [False]])
    before = np.concatenate([[False], inside[:-1]])
    edge = offsets[:-1][np.diff(offsets) > 0]
    opens = inside & ~before
    opens[edge] = inside[edge]
    closes = before & ~inside
    closes[edge] = before[edge]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's bytes, the same wherever the word stands."""
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data))[: len(data)], out=prefix[1:])
    back = _power(pow(_BASE, -1, 1 << 64), len(data))
    return mix((prefix[ends] - prefix[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive units, built by doubling."""
    if len(units) < length:
        return np.zeros(0, np.uint64)
    power, size, done, out = units, 1, 0, None
    while length:
        if length & 1:
            part = power[done:]
            out = part if out is None else mix(out[: len(part)] * _STEP + part[: len(out)])
            done += size
        length >>= 1
        if length:
            power = mix(power[:-size] * _STEP + power[size:])
            size *= 2
    return out


def lowest(values: np.ndarray, span: int) -> np.ndarray:
    """For every run of ``span`` values, the index of its lowest one (the first, if several)."""
    at, size = np.arange(len(values), dtype=np.int32), 1
    while size < span:
        step = min(size, span - size)
        left = values[:-step] <= values[step:]
        values = np.where(left, values[:-step], values[step:])
        at = np.where(left, at[:-step], at[step:])
        size += step
    return at


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``count`` numbers from each start, one after the other."""
    counts = np.asarray(counts, np.int64)
    before = np.cumsum(counts) - counts
    return np.repeat(np.asarray(starts, np.int64) - before, counts) + np.arange(counts.sum())


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``length`` that begins at one of the starts."""
    change = np.zeros(size + length + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.asarray(starts) + length, -1)
    return np.cumsum(change)[:size] > 0


def as_lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column that takes ``counts`` values for each row."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
