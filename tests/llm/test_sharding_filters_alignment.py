"""Shards keep the mixture, filter orders and token alignment match plain Python versions."""

import hashlib
import os
import random
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import permutations

import pytest
import sentencepiece
from tokenizers import Tokenizer

from jobledger.llm import queries
from jobledger.llm.filter_audit import filter_orders, gallop, shared_ids
from jobledger.llm.sharding import interleave_shards, write_shards
from jobledger.llm.token_alignment import align_tokens

TOKENIZERS = os.environ["TOKENIZER_DIR"]


# --- Shards ---


def test_shards_are_equal_and_mixed(spark, tmp_path):
    rng = random.Random(3)
    sources = ["web"] * 700 + ["books"] * 250 + ["code"] * 40 + [None] * 13 + ["rare"]
    rng.shuffle(sources)
    docs = spark.createDataFrame([(n, source, "old") for n, source in enumerate(sources)], "doc_id long, source string, slot string")
    dealt = interleave_shards(docs, 7, seed=5)
    rows = dealt.collect()
    assert dealt.columns == ["doc_id", "source", "shard", "slot"]
    assert sorted(row.doc_id for row in rows) == list(range(len(sources)))
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    sizes = [len(own) for own in shards.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1
    for own in shards.values():
        assert sorted(row.slot for row in own) == list(range(len(own)))
        for source, n in Counter(sources).items():
            assert abs(sum(row.source == source for row in own) - n / 7) <= 2
            first_half = sum(row.source == source and row.slot < len(own) / 2 for row in own)
            assert abs(first_half - n / 14) <= 2
    assert set(rows) == set(interleave_shards(docs.repartition(5), 7, seed=5).collect())
    assert set(rows) != set(interleave_shards(docs, 7, seed=6).collect())

    write_shards(dealt, f"{tmp_path}/shards", rows_per_file=50)
    for file in (tmp_path / "shards").rglob("*.parquet"):
        slots = [row.slot for row in spark.read.parquet(str(file)).collect()]
        assert slots == sorted(slots)
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(sources)


def test_shards_of_odd_tables(spark):
    kind = "doc_id long, source string"
    assert interleave_shards(spark.createDataFrame([], kind), 3).collect() == []
    repeated = interleave_shards(spark.createDataFrame([(None, None)] * 5 + [(1, "a")] * 5, kind), 3).collect()
    assert sorted(Counter(row.shard for row in repeated).values()) == [3, 3, 4]
    assert len({(row.shard, row.slot) for row in repeated}) == 10
    with pytest.raises(ValueError):
        interleave_shards(spark.createDataFrame([], kind), 0)


# --- Filters ---


def test_gallop_and_shared_ids_match_sets():
    rng = random.Random(1)
    for _ in range(200):
        lists = [sorted(rng.sample(range(60), rng.randrange(0, 50))) for _ in range(rng.randrange(1, 6))]
        expected = Counter(sum(1 << n for n, ids in enumerate(lists) if x in ids) for x in range(60))
        expected.pop(0, None)
        assert shared_ids(lists) == expected
        for ids in lists:
            start, target = rng.randrange(0, len(ids) + 1), rng.randrange(-1, 62)
            assert gallop(ids, target, start) == max(start, bisect_left(ids, target)) or start == len(ids)


def expected_orders(docs, fails, good, toxic):
    """Applies every order of the filters to plain lists."""
    out = {}
    for part in {doc["part"] for doc in docs}:
        own, removed_by = [doc for doc in docs if doc["part"] == part], Counter()
        for order in permutations(fails):
            left = own
            for step, name in enumerate(order, 1):
                gone = [doc for doc in left if name in doc["fails"]]
                left = [doc for doc in left if name not in doc["fails"]]
                removed_by[name] += len(gone)
                failing = sum(name in doc["fails"] for doc in own)
                unique = sum(doc["fails"] == {name} for doc in own)
                lost = sum(doc["id"] in good for doc in gone), sum(doc["id"] in toxic for doc in gone)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), unique, *lost, name]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = removed_by[row[-1]]
    return {key: tuple(row) for key, row in out.items()}


COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def test_filter_audit_matches_plain_version(spark, tmp_path):
    # Texts are made up: each kind fails other filters.
    rng = random.Random(2)
    words = ["alfa", "beta", "Gamma", "DELTA", "a#b", "épsilon", "50%"] + [f"w{n}" for n in range(300)]
    texts = [None, "", " \t\n", "SAME text", "x " * 250, "Ábc\x0bdef"]
    texts += [" ".join(rng.choices(words[rng.choice([0, 5, 7]) :], k=rng.choice([3, 150, 199, 200, 260]))) for _ in range(60)]
    texts += rng.choices(texts, k=40)
    rows = [(n * 3 - 50, text, rng.choice(["web", "books", None, ""])) for n, text in enumerate(texts)]
    rng.shuffle(rows)
    labels = [(doc_id, rng.choice([0, 1, None]), rng.choice([0, 1])) for doc_id, _, _ in rows[::2]] + [(99999, 1, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = []
    for doc_id, text, source in rows:
        text, fails = text or "", set()
        found = re.findall("[^\x20\x09-\x0d]+", text)
        fails |= {"A"} if len(found) < 200 else set()
        fails |= {"B"} if 100 * len(set(found)) < 50 * len(found) else set()
        fails |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else set()
        fails |= {"D"} if re.search("[#$%&*|]", text) else set()
        fails |= {"E"} if any(other < doc_id and (same or "") == text for other, same, _ in rows) else set()
        docs.append({"id": doc_id, "part": source or "", "fails": fails})
    expected = expected_orders(docs, "ABCDE", {x for x, q, _ in labels if q == 1}, {x for x, _, t in labels if t == 1})
    found = queries.filter_audit(spark, str(tmp_path)).collect()
    assert len(found) == len(expected) == 3 * 600
    assert {(row.part, row.filter_order, row.step): tuple(row[name] for name in COUNTS) for row in found} == expected


def test_filter_orders_of_odd_tables(spark):
    from pyspark.sql import functions as F

    empty = spark.createDataFrame([], "part string, bad boolean")
    assert filter_orders(empty, F.col("part"), {"A": F.col("bad")}).collect() == []
    rows = filter_orders(
        spark.createDataFrame([(None, True), (None, None), (None, True)], "part string, bad boolean"), F.col("part"), {"A": F.col("bad")}
    ).collect()
    assert [tuple(row) for row in rows] == [(None, "A", 1, 1, 2, 0, 2, 2)]
    with pytest.raises(ValueError):
        filter_orders(empty, F.col("part"), {"long name": F.col("bad")})


# --- Token alignment ---


def plain_alignment(texts):
    a_side = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown}
    letters |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
    found, counts = [], Counter()
    for text in texts:
        wanted = b" " + (text or "").encode()
        a = a_side.encode(wanted.decode(), add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(letters[x] for x in a_side.id_to_token(n)) for n in a]
        b_bytes = [bytes([int(b_side.id_to_piece(n)[3:5], 16)]) if b_side.is_byte(n) else b_side.id_to_piece(n).replace("▁", " ").encode() for n in b]
        if not text or b"".join(a_bytes) != wanted or b"".join(b_bytes) != wanted:
            found.append(None)
            continue
        ends = [[sum(map(len, side[: n + 1])) for n in range(len(side))] for side in (a_bytes, b_bytes)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in cuts]
        for side in (0, 1):
            for token, end in zip((a, b)[side], ends[side]):
                groups[bisect_left(cuts, end)][side].append(token)
        links = Counter((x, y) for own_a, own_b in groups for x in own_a for y in own_b)
        spelled = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(spelled.encode()).hexdigest()))
        counts.update(set(links))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    out = []
    for x in found:
        if x is None:
            out.append((0, 0, 0, 0, "", 0, 0))
            continue
        n_a, n_b, n_groups, links, digest = x
        top = sum(n for pair, n in links.items() if counts[pair] == best[pair[0]])
        out.append((n_a, n_b, n_groups, links.total(), digest, sum(counts[pair] * n for pair, n in links.items()), top))
    return out


@pytest.mark.parametrize("frequent_bits", [20, 3])
def test_alignment_matches_plain_version(spark, monkeypatch, frequent_bits):
    # With few frequent pairs, most counts come through the join.
    monkeypatch.setattr("jobledger.llm.token_alignment.FREQUENT_BITS", frequent_bits)
    rng = random.Random(4)
    words = ["the", "año", "Übergröße", "naïve", "12345", "...", "\n\n", "  ", "漢字", "🙂", "don't", "unbelievable", "\t"]
    texts = [None, "", " ", "a▁b", "<s> <|endoftext|> <0x41>", "aaaa" * 200, "=" * 700, "é ﬁ\0", "hello world", "hello world"]
    texts += [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(30)]
    docs = spark.createDataFrame([(None if n == 9 else n // 2, text) for n, text in enumerate(texts)], "doc_id long, text string")
    files = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"
    names = "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "count_sum", "n_best"
    rows = align_tokens(docs, *files).collect()
    expected = [(None if n == 9 else n // 2, *row) for n, row in enumerate(plain_alignment(texts))]
    assert Counter((row.doc_id, *(row[name] for name in names)) for row in rows) == Counter(expected)
    assert align_tokens(docs.limit(0), *files).collect() == []
