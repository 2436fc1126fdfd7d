"""Merging sorted, front-coded runs of byte strings with a loser tree that remembers prefixes."""

from __future__ import annotations

import numpy as np

#: Content bytes of a key; two more hold the lengths of its parts.
CONTENT = 78
WIDTH = CONTENT + 2


def front_coded(keys: np.ndarray) -> tuple[bytes, bytes]:
    """(shared, tails) of sorted keys: the length each shares with the one before, and the rest.

    ``keys`` is a matrix of bytes whose last two columns say how much of the row is content.
    """
    shared = np.zeros(len(keys), np.int64)
    differs = keys[1:] != keys[:-1]
    shared[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), WIDTH)
    used = keys[:, CONTENT:].astype(np.int64).sum(axis=1)
    place = np.arange(WIDTH)
    rest = (place >= shared[:, None]) & ((place < used[:, None]) | (place >= CONTENT))
    return shared.astype(np.uint8).tobytes(), keys[rest].tobytes()


def decoded(shared: bytes, lengths: bytes, tails: bytes) -> list[bytes]:
    """The keys of a run; ``lengths`` holds the two last bytes of each."""
    keys, key, at = [], b"", 0
    for n, same in enumerate(shared):
        size = lengths[2 * n] + lengths[2 * n + 1]
        ends = max(0, WIDTH - max(same, CONTENT))
        more = max(0, size - same) + ends
        tail = tails[at : at + more]
        at += more
        if same < WIDTH:
            body = (key[:same] + tail[: more - ends])[:size]
            key = body.ljust(CONTENT, b"\0") + lengths[2 * n : 2 * n + 2]
        keys.append(key)
    return keys


def merged(runs: list[list[bytes]], shared: list[bytes]) -> tuple[list[int], list[int]]:
    """The run of every key in sorted order, and the length it shares with the key before it.

    A contender carries the length it shares with the last key put out. Of two contenders the
    one that shares more is the smaller, without a look at their bytes; only for equal lengths
    are the bytes after that length compared.
    """
    count = len(runs)
    keys: list[bytes | None] = [run[0] for run in runs]
    places, known = [0] * count, [0] * count

    def play(a: int, b: int) -> tuple[int, int]:
        """(smaller, larger); the larger then knows how much it shares with the smaller."""
        if keys[a] is None or keys[b] is None:
            return (b, a) if keys[a] is None else (a, b)
        same = known[a]
        if same != known[b]:
            return (a, b) if same > known[b] else (b, a)
        one, other = keys[a][same:], keys[b][same:]
        if one == other:
            known[b] = WIDTH
            return a, b
        bits = (int.from_bytes(one) ^ int.from_bytes(other)).bit_length()
        if one > other:
            a, b = b, a
        known[b] = WIDTH - (bits + 7) // 8
        return a, b

    losers = [0] * max(count, 1)
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if count > 1 else 0
    order, lengths = [], []
    while keys[best] is not None:
        order.append(best)
        lengths.append(known[best])
        place = places[best] = places[best] + 1
        if place < len(runs[best]):
            keys[best], known[best] = runs[best][place], shared[best][place]
        else:
            keys[best], known[best] = None, -1
        node = (best + count) // 2
        while node:
            other = losers[node]
            if known[other] > known[best]:
                best, losers[node] = other, best
            elif known[other] == known[best]:
                best, losers[node] = play(best, other)
            node //= 2
    return order, lengths
