"""Removal of repeated bytes against brute force, and the merge of front-coded runs."""

import hashlib
import random

import numpy as np
import pytest

from jobledger.llm.loser_tree import CONTENT, WIDTH, decoded, front_coded, merged
from jobledger.llm.repeated_bytes import remove_repeated_bytes


def test_merge_of_front_coded_runs():
    rng = random.Random(1)
    for count in (1, 2, 3, 7, 12):
        runs = []
        for _ in range(count):
            rows = set()
            for _ in range(rng.randrange(1, 40)):
                right, left = rng.randrange(50, 60), rng.randrange(0, 20)
                body = bytes(rng.choice(b"\0ab") if n > 3 and rng.random() < 0.1 else 97 for n in range(right + left))
                rows.add(body.ljust(CONTENT, b"\0") + bytes([right, left]))
            runs.append(sorted(rows))
        coded = [(np.frombuffer(b"".join(run), np.uint8).reshape(-1, WIDTH)) for run in runs]
        packed = [front_coded(keys) for keys in coded]
        again = [decoded(shared, keys[:, CONTENT:].tobytes(), tails) for keys, (shared, tails) in zip(coded, packed)]
        assert again == runs
        order, lengths = merged(runs, [shared for shared, _ in packed])
        left = [iter(run) for run in runs]
        out = [next(left[n]) for n in order]
        assert out == sorted(key for run in runs for key in run)
        for a, b, same in zip(out, out[1:], lengths[1:]):
            assert a[:same] == b[:same] and (same == WIDTH or a[same] != b[same])


def expected(rows, size=50):
    first = {}
    order = lambda i: (i is None, i or 0)
    texts = [(i, (text or "").encode()) for i, text in rows]
    for i, text in sorted(texts, key=lambda x: order(x[0])):
        for at in range(len(text) - size + 1):
            first.setdefault(text[at : at + size], i)
    out = []
    for i, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - size + 1):
            if order(first[text[at : at + size]]) < order(i):
                gone[at : at + size] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        kept = bytes(c for c, out_ in zip(text, gone) if not out_)
        out.append((i, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("crowded", [256, 2])
def test_removal_matches_brute_force(spark, crowded):
    rng = random.Random(8)
    line = lambda n: "".join(rng.choice("ab é\0dxyz") if rng.random() < 0.7 else " the " for _ in range(n))
    shared = [line(n) for n in (30, 45, 50, 60, 200, 700)]
    rows = [(n, "".join([line(rng.randrange(90)), rng.choice(shared), line(rng.randrange(90)), rng.choice(shared)])) for n in range(90)]
    rows += [(100, None), (101, ""), (102, "x"), (103, rows[3][1]), (104, shared[4][:50]), (105, shared[4][:49]), (105, shared[5]),
             (106, "la " * 200), (107, "la " * 40), (2, rows[2][1]), (None, rows[7][1] + "tail"), (None, None)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(6)
    got = sorted((tuple(r) for r in remove_repeated_bytes(docs, crowded=crowded).collect()), key=str)
    assert got == expected(rows)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
