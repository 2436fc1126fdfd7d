"""Replaces personal numbers, dates and addresses by format-preserving pseudonyms.

A value is validated, read as a rank among all values of its format, permuted by a keyed
Feistel network on exactly that range, and written back with the same separators, letter
case and length. Equal values therefore get equal pseudonyms in every document, different
values stay different, check digits stay right, and only the key leads back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from jobledger.llm.text_arrays import text_bytes

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

_EDGE = r"(?<![\w.+-])"
#: A further digit of an international number. Those of +1, +33 and +34 have a fixed length, others 8 to 15 digits.
_DIGIT = r"(?:[ .-]?\(?\d\)?)"
COUNTRY_CODE = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
EMAIL = re.compile(r"(?<![\w.%+-])([\w.%+-]++)(@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}+)")
PATTERNS = {
    "date": rf"{_EDGE}(?:\d{{4}}-\d\d-\d\d(?=[Tt]\d\d)|(?:\d{{4}}-\d\d-\d\d|\d\d?[/.]\d\d?[/.]\d{{4}})(?![\w/-]))",
    "ip": rf"{_EDGE}\d{{1,3}}(?:\.\d{{1,3}}){{3}}(?!\w|\.\d)",
    "ssn": rf"{_EDGE}\d{{3}}-\d\d-\d{{4}}(?![\w-])",
    "phone": r"(?<![\w.-])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
    rf"|\+(?:1{_DIGIT}{{10}}|3[34](?: ?\(0\))?{_DIGIT}{{9}}|(?!1|3[34])[2-9]{_DIGIT}{{7,14}})(?![\w-]|[/.]\d\d?[/.]\d))",
    "iban": rf"{_EDGE}[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?(?!\w)",
    "card": r"(?<![\w.+])(?<!(?<!\d)-)\d(?:[ -]?\d){12,18}(?![\w-])",
    "secret": r"(?<!\w)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?!\w)",
}
NUMBERS = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
CARD = re.compile(PATTERNS["card"])
#: Letters and digits of an IBAN in each country.
IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def permuted(rank: int, size: int, key: bytes, kind: str, valid: Callable[[int], bool] = lambda _: True) -> int:
    """A keyed permutation of the valid ranks below ``size``; walks on until it lands on one."""
    half = max(1, (size.bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = rank >> half, rank & mask
        for turn in range(ROUNDS):
            text = turn.to_bytes(1) + size.to_bytes(72) + right.to_bytes(40)
            word = blake2b(text, key=key, person=kind.encode(), digest_size=40).digest()
            left, right = right, left ^ (int.from_bytes(word) & mask)
        rank = left << half | right
        if rank < size and valid(rank):
            return rank


def _permuted_places(values: list[int], radices: list[int], key: bytes, kind: str) -> list[int]:
    """Permutes a sequence of digits, each with its own number of possible values."""
    rank, size = 0, 1
    for value, radix in zip(values, radices):
        rank, size = rank * radix + value, size * radix
    rank, out = permuted(rank, size, key, kind), []
    for radix in reversed(radices):
        rank, value = divmod(rank, radix)
        out.append(value)
    return out[::-1]


def _permuted_characters(text: str, key: bytes, kind: str) -> str:
    """Permutes ASCII digits and letters within their class; case and all else stay."""
    places = [at for at, c in enumerate(text) if c.isascii() and c.isalnum()]
    digits = [text[at].isdigit() for at in places]
    values = [int(text[at], 36) - (0 if digit else 10) for at, digit in zip(places, digits)]
    out = list(text)
    # Long texts go in parts, each tied to what stands before it.
    for first in range(0, len(places), 32):
        part = slice(first, first + 32)
        radices = [10 if digit else 26 for digit in digits[part]]
        own = key if not first else blake2b(text[: places[first]].lower().encode(), key=key).digest()
        for at, digit, value in zip(places[part], digits[part], _permuted_places(values[part], radices, own, kind)):
            new = str(value) if digit else chr(97 + value)
            out[at] = new.upper() if text[at].isupper() else new
    return "".join(out)


def _with_digits(text: str, digits: str) -> str:
    """Puts new letters and digits in the places of the old ones."""
    left = iter(digits)
    return "".join(next(left) if c.isalnum() else c for c in text)


def luhn_sum(digits: str) -> int:
    return sum(sum(divmod(int(c) * (1 + at % 2), 10)) for at, c in enumerate(reversed(digits))) % 10


def _is_card(text: str) -> bool:
    digits = re.sub(r"\D", "", text)
    return not luhn_sum(digits) and digits.strip("0") != ""


def _card(text: str, key: bytes) -> str | None:
    if not _is_card(text):
        return None
    digits = re.sub(r"\D", "", text)
    body = _permuted_characters(digits[:-1], key, "card")
    return _with_digits(text, body + str(-luhn_sum(body + "0") % 10))


def _iban_remainder(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or _iban_remainder(plain) != 1:
        return None
    body = _permuted_characters(plain[4:], key, "iban")
    check = 98 - _iban_remainder(f"{plain[:2]}00{body}")
    return _with_digits(text, f"{plain[:2]}{check:02}{body}")


def _card_spans(text: str) -> list[str]:
    """The cards that may begin a row of numbers, likeliest first.

    Only the last group may have fewer than four digits: among all groupings, some part of
    almost any row of small numbers has a right check digit.
    """
    spans, digits = [], 0
    for group in re.finditer(r"\d+", text):
        short = len(group[0]) < 4
        digits += len(group[0])
        if digits >= 13:
            spans.append((short, -digits, text[: group.end()]))
        if short:
            break
    return [span for *_, span in sorted(spans)]


def _card_begins_in(match: re.Match) -> bool:
    """Whether a group of digits in the match is the first of a card, which may go on behind it."""
    groups = re.finditer(r"\d+", match[0])
    cards = (CARD.match(match.string, match.start() + group.start()) for group in groups)
    return any(_is_card(span) for card in cards if card for span in _card_spans(card[0]))


def _iban_spans(text: str) -> list[str]:
    """The IBANs that may begin a row of words: the length of the country first, then the longest."""
    spans = [text[: word.end()] for word in re.finditer(r"\w+", text)][::-1]
    return sorted(spans, key=lambda span: len(span.replace(" ", "")) != IBAN_SIZES.get(text[:2]))


def _phone(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    code = COUNTRY_CODE.match(digits).end() if text[0] == "+" else 0
    return _with_digits(text, digits[:code] + _permuted_characters(digits[code:], key, "phone"))


def _ssn(text: str, key: bytes) -> str | None:
    def valid(rank: int) -> bool:
        area, rest = divmod(rank, 10**6)
        return area not in (0, 666) and area < 900 and rest >= 10**4 and rest % 10**4 > 0

    rank = int(text.replace("-", ""))
    return _with_digits(text, f"{permuted(rank, 10**9, key, 'ssn', valid):09}") if valid(rank) else None


def _ip(text: str, key: bytes) -> str | None:
    octets = text.split(".")
    if any(int(x) > 255 or str(int(x)) != x for x in octets):
        return None
    lows = [(0, 10, 100)[len(x) - 1] for x in octets]
    sizes = [(10, 90, 156)[len(x) - 1] for x in octets]
    new = _permuted_places([int(x) - low for x, low in zip(octets, lows)], sizes, key, "ip")
    return ".".join(str(x + low) for x, low in zip(new, lows))


def _date(text: str, key: bytes) -> str | None:
    parts = re.split(r"\D", text)
    year_first = len(parts[0]) == 4
    year, month, day = map(int, parts if year_first else parts[::-1])
    swapped = month > 12
    if swapped:
        month, day = day, month
    try:
        rank = date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= rank <= LAST_DAY - FIRST_DAY:
        return None
    sizes = [len(x) for x in (parts if year_first else parts[::-1])]

    def written(rank: int) -> list[str]:
        new = date.fromordinal(rank + FIRST_DAY)
        fields = [new.year, new.day, new.month] if swapped else [new.year, new.month, new.day]
        return [f"{field:0{size}}" for field, size in zip(fields, sizes)]

    def valid(rank: int) -> bool:
        fields = written(rank)
        return [len(x) for x in fields] == sizes and (not swapped or int(fields[1]) > 12)

    fields = written(permuted(rank, LAST_DAY - FIRST_DAY + 1, key, "date", valid))
    return _with_digits(text, "".join(fields if year_first else fields[::-1]))


def _secret(text: str, key: bytes) -> str | None:
    if text.isdigit() or text.isalpha():
        return None
    new = _permuted_places([int(c, 16) for c in text], [16] * len(text), key, "secret")
    hexadecimal = "".join(f"{x:x}" for x in new)
    return hexadecimal.upper() if text.isupper() else hexadecimal


_MAKERS = {
    "date": _date, "ip": _ip, "ssn": _ssn, "phone": _phone, "iban": _iban, "card": _card, "secret": _secret,
}
#: Formats whose longest match may hold neighbouring words, and the parts to try.
_SPANS = {"iban": _iban_spans, "card": _card_spans}


def _with_new_numbers(text: str, key: bytes) -> tuple[str, int]:
    """The text with all values but e-mail addresses replaced, and how many there were."""
    parts, count, done, at, fresh = [], 0, 0, 0, 0
    while match := NUMBERS.search(text, at):
        kind, start, at = match.lastgroup, match.start(), match.end()
        spans = _SPANS[kind](match[0]) if kind in _SPANS else [match[0]]
        if kind == "card" and start >= fresh:
            # A row of numbers may be a card in any grouping, but only as a whole and around no likelier one.
            fresh = at
            if not _card_begins_in(match):
                spans.append(match[0])
        elif kind == "phone" and _card_begins_in(match):
            spans = []
        for span in spans:
            new = _MAKERS[kind](span, key)
            if new is not None:
                parts += [text[done:start], new]
                count += 1
                done = at = fresh = start + len(span)
                break
        else:
            if kind in _SPANS or not spans:
                # The next word may begin another value.
                at = start + re.search(r"\w+", match[0]).end()
    return "".join([*parts, text[done:]]), count


def pseudonymized(text: str, key: bytes) -> tuple[str, int]:
    """The text with its personal values replaced, and how many there were."""
    count = 0

    def numbers(part: str) -> str:
        nonlocal count
        new, found = _with_new_numbers(part, key)
        count += found
        return new

    def email(match: re.Match) -> str:
        nonlocal count
        count += 1
        return _permuted_characters(match[1], key, "email") + match[2]

    # Addresses go first and are set aside, so that digits in them are not permuted twice.
    parts, last = [], 0
    for match in EMAIL.finditer(text) if "@" in text else ():
        parts += [numbers(text[last : match.start()]), email(match)]
        last = match.end()
    return "".join([*parts, numbers(text[last:])]), count


def pseudonymize(docs: DataFrame, key: bytes, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with pseudonyms in ``text_col``; rows, order of columns and text lengths stay.

    Replaced are valid card numbers (Luhn), IBANs, social security numbers, IPv4 addresses,
    calendar dates from 1900 to 2099, phone numbers (with a leading + in any grouping, else
    grouped as 3-3-4; the country code stays), the local part of e-mail addresses and
    hexadecimal secrets of 32 digits or more. Numbers that fail their validation stay. Null
    and empty texts stay as they are. ``count_col`` adds the number of replaced values, in place
    of a column of that name.

    The key has 16 to 64 bytes. Whoever holds it can undo the pseudonyms, and values stay
    linked across runs only under the same key.
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key needs 16 to 64 bytes")
    docs = docs.drop(count_col) if count_col else docs
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            data, offsets = text_bytes(column)
            marked = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57) | (data == 64))])
            worth = marked[offsets[1:]] > marked[offsets[:-1]]
            texts, counts = [], []
            for value, look in zip(column, worth.tolist()):
                text, count = pseudonymized(value.as_py(), key) if look else (value.as_py(), 0)
                texts.append(text)
                counts.append(count)
            columns = batch.columns
            columns[at] = pa.array(texts, column.type)
            names = list(batch.schema.names)
            if count_col:
                columns, names = [*columns, pa.array(counts, pa.int64())], [*names, count_col]
            yield pa.RecordBatch.from_arrays(columns, names)

    extra = [StructField(count_col, LongType())] if count_col else []
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *extra]))
