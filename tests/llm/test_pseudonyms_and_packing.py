"""Pseudonyms keep formats and links; packing keeps every token exactly once."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobledger.llm.packing import CONTEXTS, Piece, pack, pack_documents, step_groups
from jobledger.llm.pseudonyms import luhn_sum, permuted, pseudonymize, pseudonymized

KEY = b"a key made up for the tests"


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(permuted(x, size, KEY, "t") for x in range(size)) == list(range(size))
    assert permuted(5, 1000, KEY, "t") != permuted(5, 1000, KEY, "u")


# All personal data below is invented for the test.
VALUES = [
    "4539 1488 0343 6467", "4539148803436467", "GB82 WEST 1234 5698 7654 32", "078-05-1120", "240.56.125.9",
    "2024-02-29", "31/12/1999", "1.2.1987", "12/31/1999", "+1 (017) 555-7713", "650-555-0199", "ann.92@mail2.example.com",
    "24be64439e3e49cf46b2d7c90f3602a3d0b907ff",
]


@pytest.mark.parametrize("value", VALUES)
def test_values_keep_their_format(value):
    new, count = pseudonymized(f"It is {value}, you see", KEY)
    assert count == 1 and new != f"It is {value}, you see" and len(new) == len(value) + 15
    shape = lambda text: re.sub(r"[0-9a-f]", "x", text) if len(value) == 40 else re.sub(r"\d", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))
    assert shape(new) == shape(f"It is {value}, you see")
    assert pseudonymized(new, KEY)[1] == 1
    assert pseudonymized(f"({value})", KEY)[0][1:-1] == new[6:-9]


def test_linked_across_separators_and_invalid_values_stay():
    cards = [re.sub(r"\D", "", pseudonymized(x, KEY)[0]) for x in VALUES[:2]]
    assert cards[0] == cards[1] and luhn_sum(cards[0]) == 0
    for text in ["4539148803436468", "2023-02-29", "300.1.2.3", "000-12-1234", "version 4.0.", "12345", "deadbeef", "", "a@b"]:
        assert pseudonymized(text, KEY) == (text, 0)


# Cards, accounts and the texts around them are made up for the test.
@pytest.mark.parametrize("value", [
    "4539148803436467", "4539 1488 0343 6467", "4539-1488-0343-6467", "ES9121000418450200051332", "BE68 5390 0754 7034",
    "AT61 1904 3002 3457 3201", "PL61109010140000071219812874",
])
def test_cards_and_accounts_beside_short_words(value):
    new = pseudonymized(value, KEY)[0]
    assert new != value
    before, after = ["", "7 ", "12 ", "123 ", "123 456 "], ["", " 123", " 12/27", " 2024", " BIC", " 7 8 9", " 01/12/20270"]
    for text in [f"{a}{{}}{b}" for a in before for b in after]:
        assert pseudonymized(text.format(value), KEY) == (text.format(new), 1)
    assert pseudonymized(f"{value} {value} 12", KEY) == (f"{new} {new} 12", 2)
    day = pseudonymized("2024-02-29", KEY)[0]
    assert pseudonymized(f"12345 2024-02-29 {value} 2024-02-29", KEY) == (f"12345 {day} {new} {day}", 3)


# The numbers are made up for the test.
def test_international_numbers_and_timestamps():
    for value, code in [("+44 20 7946 0958", "+44 "), ("+34 612 345 678", "+34 "), ("+15551234567", "+1"), ("+49 (0)30 1234567", "+49 "),
                        ("+33 1 23 45 67 89", "+33 "), ("+351 21 123 4567", "+351 ")]:
        new, count = pseudonymized(f"Call {value}, or not", KEY)
        assert count == 1 and value not in new and new.startswith(f"Call {code}")
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Call {value}, or not")
    assert pseudonymized("+15551234567", KEY)[0][2:] == re.sub(r"\D", "", pseudonymized("(555) 123-4567", KEY)[0])
    day = pseudonymized("2024-02-29", KEY)[0]
    for rest in ("T10:00", "T10:00:00.5+02:00", "t10:00Z", " 10:00"):
        assert pseudonymized(f"at 2024-02-29{rest}", KEY) == (f"at {day}{rest}", 1)
    for text in ("+1 000 000 people", "+123456", "+1234567890123456", "2024-02-29th", "2024-02-30T10:00"):
        assert pseudonymized(text, KEY) == (text, 0)


def test_pseudonymize_keeps_rows_and_columns(spark):
    rows = [(1, None, 5), (2, "", 6), (None, "mail ann.1@x.example twice ann.1@x.example", 7), (2, "no digits", 8)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n int")
    out = pseudonymize(docs, KEY, count_col="found")
    assert out.columns == ["doc_id", "text", "n", "found"]
    got = {r.n: r for r in out.collect()}
    assert [got[n].text for n in (5, 6, 8)] == [None, "", "no digits"] and got[7].found == 2
    a, b = re.findall(r"\S+@\S+", got[7].text)
    assert a == b != "ann.1@x.example"
    assert pseudonymize(docs.limit(0), KEY).collect() == []
    with pytest.raises(ValueError):
        pseudonymize(docs, b"short")


def test_pack_fills_sequences_and_keeps_all_tokens():
    rng = random.Random(2)
    pieces = [Piece(n, 0, rng.choice([1, 30, 256, 300, 900, 2047, 2048, 2049, 9000])) for n in range(300)]
    total = sum(x.length for x in pieces)
    full, left = pack(pieces, CONTEXTS, last=False)
    assert all(sum(p.length for p in x.pieces) == x.context and x.context in CONTEXTS for x in full)
    assert sum(x.context for x in full) + sum(x.length for x in left) == total
    rest, none = pack(left, CONTEXTS, last=True)
    assert not none and sum(x.context for x in rest) == sum(x.length for x in left)
    groups = defaultdict(list)
    for sequence, group in zip(full, step_groups(full, 1 << 15)):
        groups[group].append(sequence)
    assert all(len({x.context for x in own}) == 1 and sum(x.context for x in own) <= 1 << 15 for own in groups.values())


def test_packed_pieces_give_the_documents_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(3)
    texts = [None, "", " ", "It's  CAFÉ café 123!! x", "<|endoftext|> a<|endoftext|>b", "ñ" * 3000]
    texts += [" ".join(rng.choice(["the", "Wörd", "x%d" % rng.randrange(99), "?!"]) for _ in range(rng.randrange(4000))) for _ in range(40)]
    docs = spark.createDataFrame([(n, t, "c") for n, t in enumerate(texts)], "doc_id long, text string, offset string")
    rows = pack_documents(docs.repartition(3), path, with_tokens=True).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4").tobytes())
    for n, text in enumerate(texts):
        own = sorted(by_doc[n], key=lambda r: r.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for r in own for x in r.token_ids] == ids and {r.doc_tokens for r in own} == {len(ids)}
        assert [r.start for r in own] == list(np.cumsum([0, *(r.length for r in own)])[:-1])
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        sizes = [r.length for r in own]
        assert [r.offset for r in own] == list(np.cumsum([0, *sizes])[:-1])
        assert sum(sizes) == own[0].context <= 2048 and sum(sizes) & (sum(sizes) - 1) == 0
    assert pack_documents(docs.limit(0), path).collect() == []


def test_count_takes_the_place_of_a_column_of_its_name(spark):
    # The address is made up.
    docs = spark.createDataFrame([("old", "write to ann@example.com"), ("old", None)], "n_replaced string, text string")
    found = pseudonymize(docs, KEY, count_col="n_replaced")
    assert found.columns == ["text", "n_replaced"] and sorted(row.n_replaced for row in found.collect()) == [0, 1]
