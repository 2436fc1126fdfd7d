"""Keys from the binary Golay code that tolerate bit errors.

The code has 4,096 words of 23 bits, and every 23-bit value lies within 3 bits of exactly one
of them. Two values at most 2 bits apart have a common neighbour at 1 bit from both, so the
codewords nearest to a value and to its 23 one-bit neighbours always overlap for such a pair.
These are six codewords at most.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BITS = 23
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
GENERATOR = 0b101011100011


def _remainder(value: int) -> int:
    for bit in range(BITS - 1, 10, -1):
        if value >> bit & 1:
            value ^= GENERATOR << (bit - 11)
    return value


_SYNDROMES = np.array([_remainder(1 << bit) for bit in range(BITS)], np.int64)


def _corrections() -> np.ndarray:
    """For each of the 2,048 syndromes, the up to three wrong bits behind it."""
    table = np.zeros(1 << 11, np.int64)
    for count in range(1, 4):
        for bits in combinations(range(BITS), count):
            table[np.bitwise_xor.reduce(_SYNDROMES[list(bits)])] = sum(1 << bit for bit in bits)
    return table


_CORRECTIONS = _corrections()


def nearest_codewords(values: np.ndarray) -> np.ndarray:
    """Index (0 to 4,095) of the codeword nearest to each 23-bit value."""
    syndromes = np.zeros(values.shape, np.int64)
    for bit in range(BITS):
        syndromes ^= (values >> bit & 1) * _SYNDROMES[bit]
    return (values ^ _CORRECTIONS[syndromes]) >> 11


def tolerant_keys(values: np.ndarray) -> np.ndarray:
    """Codeword indices near each value, sorted in a row of 24; repeats are -1."""
    steps = np.concatenate([[0], 1 << np.arange(BITS)])
    keys = np.sort(nearest_codewords(values[:, None] ^ steps), axis=1)
    keys[:, 1:][keys[:, 1:] == keys[:, :-1]] = -1
    return keys
