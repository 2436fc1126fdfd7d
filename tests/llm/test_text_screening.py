"""Passage removal, decontamination, license scan and SimHash groups against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from jobledger.llm import decontamination, queries
from jobledger.llm.decontamination import find_benchmark_text, remove_contaminated
from jobledger.llm.license_scan import NOTICES, scan_licenses
from jobledger.llm.repeated_passages import longest_repeats, remove_repeated_passages, repeated_windows
from jobledger.llm.simhash import simhash_groups

SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: shared passages, copies, short, empty, null and odd ones."""
    rng = random.Random(5)
    word = lambda: rng.choice(["Añb", "the", "of", "x%d" % rng.randrange(400), "É", "b c", "q-r", "Z"])
    line = lambda n: " ".join(word() for _ in range(n))
    passages = [line(rng.choice([12, 49, 50, 51, 120])) for _ in range(6)]
    out = []
    for _ in range(60):
        parts = [line(rng.randrange(0, 60)) for _ in range(3)]
        parts.insert(1, rng.choice(passages))
        out.append(rng.choice([" ", "\n", "\t "]).join(parts))
    out += [None, "", " \n ", "one", out[3], out[3].replace(" ", "  "), out[5] + " tail", "la " * 300, "la " * 90]
    out += ["MIT License and the GNU General  Public License, CC-BY. mit license", "license mit", "apache license"]
    out += ["Redistribution and use in source and binary form, with or without modification, are permitted provided "
            "that the following conditions are met"]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "extra") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, row_key string").repartition(5).write.parquet(
        f"{folder}/documents.parquet"
    )
    items = [" ".join(PLAIN_WORDS.findall(texts[i].translate(CAPITALS))[10:40]) for i in (1, 2, 9)]
    items += [None, "", "no such words in here at all today or tomorrow", "x1 the", "one", items[0]]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return folder, items


def expected_passages(texts, size=50):
    words = {i: SPACE_WORDS.findall(text or "") for i, text in texts.items()}
    first = {}
    for i, own in sorted(words.items()):
        for at in range(len(own) - size + 1):
            first.setdefault(tuple(own[at : at + size]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - size + 1):
            if first[tuple(own[at : at + size])] < i:
                gone.update(range(at, at + size))
        out[i] = (len(own), len(gone), sha(" ".join(w for at, w in enumerate(own) if at not in gone)))
    return out


def expected_longest(texts, size=50):
    words = {i: SPACE_WORDS.findall(text or "") for i, text in texts.items()}
    out = dict.fromkeys(texts, 0)
    while True:
        holders = defaultdict(set)
        for i, own in words.items():
            for at in range(len(own) - size + 1):
                holders[tuple(own[at : at + size])].add(i)
        found = set().union(*(ids for ids in holders.values() if len(ids) > 1))
        if not found:
            return out
        out.update(dict.fromkeys(found, size))
        size *= 2


def test_passages_match_brute_force(spark, texts, tables):
    rows = queries.passage_dedup(spark, tables[0]).collect()
    assert {r.doc_id: r.longest_repeat for r in rows} == expected_longest(texts)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected_passages(texts)
    assert len(rows) == len(texts)


def test_passages_of_repeated_rows_and_null_ids(spark):
    text = " ".join(map(str, range(60)))
    rows = [(None, text + " end"), (2, text), (2, text), (1, text + " more"), (None, None)]
    out = remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in out) == [(0, 0, 0), (0, 61, 60), (1, 61, 0), (2, 60, 60), (2, 60, 60)]
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert remove_repeated_passages(empty).collect() == []


def test_longest_repeats_double_until_none_survive(spark):
    text = [str(n) for n in range(230)]
    rows = [(1, " ".join(text)), (2, " ".join(["a", *text[:210]])), (3, " ".join(text[:70]) + " b"), (4, "c")]
    _, windows = repeated_windows(spark.createDataFrame(rows, "doc_id int, text string"))
    found = {r.doc_id: r.longest_repeat for r in longest_repeats(windows).collect()}
    assert found == {1: 200, 2: 200, 3: 50}


def test_contamination_matches_brute_force(spark, texts, tables):
    folder, items = tables
    split = lambda text: PLAIN_WORDS.findall((text or "").translate(CAPITALS))
    windows = defaultdict(set)
    for item, text in enumerate(items):
        own = split(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[at : at + 10])].add(item)
    got = {r.doc_id: r for r in queries.benchmark_contamination(spark, folder).collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        own, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if names := windows.get(tuple(own[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= names
        r = got[i]
        names = ",".join(sorted(map(str, found)))
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(own), len(hit), len(found), sha(names), bool(hit))


def test_removing_contaminated_rows_keeps_all_columns(spark, tables):
    docs, items = (spark.read.parquet(f"{tables[0]}/{name}.parquet") for name in ("documents", "benchmark"))
    bad = queries.benchmark_contamination(spark, tables[0]).where("contaminated").count()
    kept = remove_contaminated(docs, items)
    assert kept.columns == docs.columns and 0 < kept.count() == docs.count() - bad
    assert remove_contaminated(docs, items.limit(0)).count() == docs.count()


def test_benchmark_in_blocks_gives_the_same_rows(spark, monkeypatch):
    items = spark.createDataFrame([(1, "a b c"), (2, "d e"), (3, "b c d")], "item_id int, text string")
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "d e d e"), (None, "d e d e"), (2, "x"), (2, "x"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    whole = find_benchmark_text(docs, items).collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1)
    parts = find_benchmark_text(docs, items).collect()
    assert len(whole) == len(rows) and sorted(map(repr, parts)) == sorted(map(repr, whole))


def test_license_names_match_brute_force(spark, texts, tables):
    names = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    got = {r.doc_id: r for r in queries.license_labels(spark, tables[0]).collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        own = PLAIN_WORDS.findall((text or "").translate(CAPITALS))
        found = [(at, label) for name, label in names.items() for at in range(len(own)) if own[at : at + len(name.split())] == name.split()]
        r = got[i]
        places = [at for at, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(own), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in found})))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert got[max(texts)].labels == "bsd" and 0.7 < got[max(texts)].score < 1


def test_licenses_of_repeated_rows(spark):
    notice = next(iter(NOTICES)).split()
    half = " ".join(notice[: len(notice) // 2])
    texts = [f"see the MIT License {' '.join(notice)}", half, "one", None]
    rows = [(i, text) for i, text in [*enumerate(texts), (None, texts[0])]]
    once = scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    found = {r.doc_id: [(x.label, x.is_phrase, x.share) for x in r.found] for r in once}
    assert found == {0: [("mit", True, 1.0), ("mit", False, 1.0)], 1: [], 2: [], 3: [], None: found[0]}
    thrice = scan_licenses(spark.createDataFrame(rows * 3, "doc_id int, text string")).collect()
    assert sorted(map(repr, thrice)) == sorted(map(repr, once * 3))


def expected_print(text):
    words = SPACE_WORDS.findall((text or "").translate(CAPITALS))
    grams = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark, texts, tables):
    got = {r.doc_id: r for r in queries.near_duplicate_groups(spark, tables[0]).collect()}
    prints = {i: expected_print(text) for i, text in texts.items()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    root = dict(zip(prints, prints))
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if bin(prints[i] ^ prints[j]).count("1") <= 2)
    assert {i: r.component_id for i, r in got.items()} == root


@pytest.mark.parametrize("paired", [50, 4, 0])
def test_fingerprint_links_on_made_up_fingerprints(spark, monkeypatch, paired):
    """Fingerprints are made up here: families around random centres, up to three bits away."""
    from jobledger.operators.components import components
    from jobledger.llm.simhash import fingerprint_links

    monkeypatch.setattr("jobledger.llm.simhash.PAIRED_FINGERPRINTS", paired)
    rng = random.Random(1)
    values = {0, (1 << 64) - 1}
    for _ in range(25):
        centre = rng.getrandbits(64)
        for _ in range(8):
            value = centre
            for _ in range(rng.randrange(4)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    values = sorted(values)
    rng.shuffle(values)
    signed = [(v - (1 << 64) if v >> 63 else v, n) for n, v in enumerate(values)]
    links = fingerprint_links(spark.createDataFrame(signed, "fingerprint long, node long"))
    got = {r.node: r.component for r in components(links).collect()}
    near = [[j for j, w in enumerate(values) if bin(v ^ w).count("1") <= 2] for v in values]
    root = list(range(len(values)))
    for _ in values:
        root = [min(root[j] for j in near[i]) for i in range(len(values))]
    assert {i: got.get(i, i) for i in range(len(values))} == dict(enumerate(root))


def test_simhash_of_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (5, None)], "doc_id int, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash_groups(docs).collect())
    assert got == [(0, 3), (3, 3), (5, 5)]
    assert simhash_groups(docs.where(F.lit(False))).collect() == []


def test_benchmark_search_of_repetitive_text_stays_small():
    # Made-up text: one word over and over, in the item as in the document.
    import resource

    item = decontamination.Benchmark(pa.array(["x"]), ["la " * 300], 10)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    text = np.frombuffer(b"start " + b"la " * 320_000 + b"end", np.uint8)
    sizes, doc, found, _, first, length = decontamination._matches(item, text, np.array([0, len(text)]))
    assert (sizes.tolist(), doc.tolist(), found.tolist(), first.tolist(), length.tolist()) == ([320_002], [0], [0], [1], [320_000])
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 500_000  # in kilobytes


def test_contamination_of_periodic_texts_matches_brute_force(spark, tmp_path):
    rng = random.Random(11)
    docs = [(n, " ".join(("ab" if rng.random() < 0.9 else "ac")[x % 2] for x in range(rng.randrange(0, 80)))) for n in range(40)]
    items = [(f"i{n}", " ".join("ab"[(x + n) % 2] for x in range(rng.randrange(0, 30)))) for n in range(6)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = {}
    for doc_id, own in docs:
        words, hit, found = own.split(), set(), set()
        for item_id, other in items:
            other = other.split()
            size = min(10, len(other))
            windows = {tuple(other[n : n + size]) for n in range(len(other) - size + 1)} if size else set()
            for n in range(len(words) - size + 1):
                if tuple(words[n : n + size]) in windows:
                    hit |= set(range(n, n + size))
                    found.add(item_id)
        expected[doc_id] = len(words), len(hit), len(found), bool(hit)
    rows = queries.benchmark_contamination(spark, str(tmp_path)).collect()
    assert {row.doc_id: (row.n_words, row.n_hit, row.n_items, row.contaminated) for row in rows} == expected
    assert any(row.n_hit > 10 for row in rows)
