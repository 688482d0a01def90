"""Replace personal numbers and dates by keyed pseudonyms of the same format.

Card and account numbers, social security numbers, phone numbers, network
addresses, mail addresses, access tokens and dates are found by pattern and
validated. A Feistel network permutes each within its format, check digits
included, so equal values get equal pseudonyms in every document and the text
keeps its shape. Whoever holds the key can undo the permutation.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt
from unicodedata import combining, normalize

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.llm.common import documents, map_texts

KEY_SETTING = "spark.meteoscope.pseudonymKey"
DIGITS = "0123456789"
ALPHANUMERIC = DIGITS + "abcdefghijklmnopqrstuvwxyz"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of ``range(size)``, or its inverse.

    Ten Feistel rounds over two halves in mixed radix; results outside the
    range are permuted again until they fall inside.
    """
    low = isqrt(size - 1) + 1
    high = -(-size // low)

    def part(k: int, half: int, radix: int) -> int:
        seed = f"{kind}:{size}:{k}:{half}".encode()
        return int.from_bytes(blake2b(seed, key=key, digest_size=32).digest(), "big") % radix

    while True:
        a, b = divmod(value, low)
        for k in reversed(range(10)) if back else range(10):
            sign = -1 if back else 1
            if k % 2:
                b = (b + sign * part(k, a, low)) % low
            else:
                a = (a + sign * part(k, b, high)) % high
        value = a * low + b
        if value < size:
            return value


def _spell(text: str, new: str, among: str) -> str:
    """``text`` with its characters of ``among`` replaced in turn by ``new``."""
    left = iter(new)
    return "".join(next(left) if c in among else c for c in text)


def _symbols(text: str, among: str, key: bytes, kind: str, back: bool) -> str:
    """Permute a string of symbols as one number of that many places."""
    value = 0
    for c in text:
        value = value * len(among) + among.index(c)
    value, out = permute(value, len(among) ** len(text), key, kind, back), []
    for _ in text:
        value, digit = divmod(value, len(among))
        out.append(among[digit])
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` plus itself a valid card number."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _card(text: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = _symbols(digits[:-1], DIGITS, key, "card", back)
    return _spell(text, body + luhn_digit(body), DIGITS)


def _iban(text: str, key: bytes, back: bool) -> str | None:
    plain = text.replace(" ", "")
    number = lambda country, check, rest: int("".join(str(int(c, 36)) for c in rest + country + check))
    country, check, rest = plain[:2], plain[2:4], plain[4:]
    if number(country, check, rest) % 97 != 1:
        return None
    digits = "".join(c for c in rest if c in DIGITS)
    rest = _spell(rest, _symbols(digits, DIGITS, key, "iban", back), DIGITS)
    new = country + f"{98 - number(country, '00', rest) % 97:02d}" + rest
    left = iter(new)
    return "".join(c if c == " " else next(left) for c in text)


#: Countries by the length of their IBAN.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}
IBAN_LENGTH = {country: n for n, countries in IBAN_COUNTRIES.items() for country in countries.split()}


def _spans(kind: str, text: str) -> list[tuple[int, int]]:
    """Where in a match its value may stand, the likeliest place first.

    Cards and IBANs are written in groups, and the pattern also takes short
    groups beside them, such as an expiry date. Most cards have 16 digits, then
    15; an IBAN's length follows from its country.
    """
    if kind not in ("card", "iban"):
        return [(0, len(text))]
    groups = [m.span() for m in re.finditer(r"[A-Z0-9]+", text)]
    spans = []
    for k, (start, _) in enumerate(groups):
        size = 0
        for a, end in groups[k:]:
            size += end - a
            if kind == "card" and size >= 13:
                spans.append((size != 16, size != 15, -size, start, end))
            elif kind == "iban" and size >= 12 and re.match(r"[A-Z]{2}\d{2}", text[start:]):
                spans.append((size != IBAN_LENGTH.get(text[start:start + 2]), 0, -size, start, end))
    return [span[3:] for span in sorted(spans)]


def _social(text: str, key: bytes, back: bool) -> str | None:
    valid = lambda d: d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
    digits = text.replace("-", "")
    if not valid(digits):
        return None
    while True:  # walks the permutation's cycle to the next valid number
        digits = _symbols(digits, DIGITS, key, "social", back)
        if valid(digits):
            return _spell(text, digits, DIGITS)


# Country calling codes of one or two digits; all others have three.
SHORT_CODES = ("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 "
               "60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98").split()
COUNTRY_CODE = re.compile(rf"\+(?:{'|'.join(SHORT_CODES)}|\d{{3}})(?:[ .-]?\(0\))?|")


def _phone(text: str, key: bytes, back: bool) -> str | None:
    """The country code stays, and so does a zero in brackets behind it. The rest
    is permuted by its digits alone, however they are grouped."""
    lead = COUNTRY_CODE.match(text)[0]
    digits = "".join(c for c in text[len(lead):] if c in DIGITS)
    if not 7 <= len(digits) <= 14:
        return None
    return lead + _spell(text[len(lead):], _symbols(digits, DIGITS, key, "phone", back), DIGITS)


def _address(text: str, key: bytes, back: bool) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255 or any(x != str(int(x)) for x in text.split(".")):
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address", back)
    return ".".join(map(str, value.to_bytes(4, "big")))


# Letters of mail names beside ASCII's: Latin, combining marks, Greek and Cyrillic.
NAME_RANGES = ((0xC0, 0x250), (0x300, 0x370), (0x370, 0x530))
LETTERS = "A-Za-z" + "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in NAME_RANGES)
NAME = LETTERS + r"0-9_.%+'\-"
NAME_SYMBOLS = [ALPHANUMERIC] + [
    "".join(c for c in map(chr, range(a, b)) if c.lower() == c and (c.isalpha() or combining(c)))
    for a, b in NAME_RANGES]
SYMBOLS_OF = {c: among for among in NAME_SYMBOLS for c in among}


def _mail(text: str, key: bytes, back: bool) -> str | None:
    """Letters and digits of the name become others of the same script. Names are
    permuted 64 characters at a time, the longest that mail allows."""
    name, _, host = text.rpartition("@")
    name, out = normalize("NFC", name.lower()), []
    for start in range(0, len(name), 64):
        part = name[start:start + 64]
        value, size = 0, 1
        for among in filter(None, map(SYMBOLS_OF.get, part)):
            size *= len(among)
        for c in part:
            if among := SYMBOLS_OF.get(c):
                value = value * len(among) + among.index(c)
        value = permute(value, size, key, "mail", back) if size > 1 else 0
        new = []
        for c in reversed(part):
            if among := SYMBOLS_OF.get(c):
                value, digit = divmod(value, len(among))
                c = among[digit]
            new.append(c)
        out += reversed(new)
    return "".join(out) + "@" + host


def _token(text: str, key: bytes, back: bool) -> str | None:
    if text.isdigit() or text.isalpha() or text != text.lower() and text != text.upper():
        return None
    new = _symbols(text.lower(), ALPHANUMERIC[:16], key, "token", back)
    return new if text == text.lower() else new.upper()


def _day_number(year: str, month: str, day: str) -> int | None:
    try:
        at = date(int(year), int(month), int(day)).toordinal()
    except ValueError:
        return None
    return at if FIRST_DAY <= at <= LAST_DAY else None


def _date(text: str, key: bytes, back: bool) -> str | None:
    """Dates are read year first or day first, and month first if the day can't
    be a month. Such a date gets another one that shows its order as well."""
    mark = re.search(r"\D", text)[0]
    parts = text.split(mark)
    order = (0, 1, 2) if len(parts[0]) == 4 else (2, 1, 0)  # of year, month and day
    at = _day_number(*(parts[i] for i in order))
    month_first = at is None and order[0] == 2
    if month_first:
        order = (2, 0, 1)
        at = _day_number(*(parts[i] for i in order))
    if at is None:
        return None
    while True:  # walks the permutation's cycle to the next date that shows its order
        at = FIRST_DAY + permute(at - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date", back)
        new = date.fromordinal(at)
        if not month_first or new.day > 12:
            break
    for i, value in zip(order, (f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}")):
        parts[i] = value
    return mark.join(parts)


#: Kind, pattern and pseudonym; a pseudonym of None means: not a valid value.
KINDS: list[tuple[str, str, Callable[[str, bytes, bool], str | None]]] = [
    # A name is only sought from its first character, so a long run is read once.
    ("mail", rf"(?<![{NAME}])[{NAME}]++@(?:[{LETTERS}0-9-]+\.)+[{LETTERS}]{{2,}}", _mail),
    ("iban", r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _iban),
    ("token", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,64}(?![A-Za-z0-9])", _token),
    ("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    ("date", r"(?<![\d./-])(?:\d{4}(?P<m>[-/.])\d{2}(?P=m)\d{2}|\d{2}(?P<k>[-/.])\d{2}(?P=k)\d{4})(?![/-]?\d)", _date),
    ("social", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!-?\d)", _social),
    ("card", r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)", _card),
    ("phone", r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?(?:\(\d{2,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
              r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)", _phone),
]
FOUND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern, _ in KINDS))
MAY_HOLD = re.compile(rb"[0-9@]")


def pseudonymise(text: str, key: bytes, back: bool = False) -> tuple[str, int]:
    """The text with its personal values replaced, and how many there were.

    ``back`` undoes the replacement of values whose format tells their kind. Of
    a card number right beside other long numbers, the new digits can by chance
    read as another value, which is then not undone.
    """
    out, done, at, n = [], 0, 0, 0
    while match := FOUND.search(text, at):
        at = match.end()
        for start, end in _spans(match.lastgroup, match[0]):
            value = _pseudonym(match.lastgroup, match[0][start:end], key, back)
            if value is not None:
                out += [text[done:match.start() + start], value]
                done = at = match.start() + end
                n += 1
                break
        else:
            if match.lastgroup in ("card", "iban"):  # a value may begin at a later group
                at = match.start() + 1
    return "".join([*out, text[done:]]), n


@lru_cache(100_000)
def _pseudonym(kind: str, value: str, key: bytes, back: bool) -> str | None:
    return next(f for k, _, f in KINDS if k == kind)(value, key, back)


def pseudonymise_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """Documents with personal values replaced under ``key`` (up to 64 bytes).

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Returns
    one row per row of ``docs``: ``doc_id``, ``text`` and ``n_replaced``. NULL
    texts stay NULL; numbers that fail validation stay as they are.
    """
    def row(raw: bytes) -> tuple[str | bytes, int]:
        return pseudonymise(raw.decode("utf-8", "replace"), key) if MAY_HOLD.search(raw) else (
            raw.decode("utf-8", "replace"), 0)

    known = map_texts(docs.where("text IS NOT NULL"), row, {"text": "string", "n_replaced": "long"})
    return known.unionByName(docs.where("text IS NULL").select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_replaced")))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents under the session's key.

    The key is the setting ``spark.meteoscope.pseudonymKey``. Without it, a new
    random key holds for this result alone, so its pseudonyms link documents
    within it but cannot be undone or compared with another run.
    """
    key = spark.conf.get(KEY_SETTING, None)
    return pseudonymise_documents(documents(spark, data_dir),
                                  key.encode() if key else secrets.token_bytes(32))
