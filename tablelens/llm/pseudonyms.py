"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Each valid value is mapped to another valid one by a keyed Feistel permutation of all values of its kind.
The same value gets the same pseudonym in every document and whatever its punctuation, different values
never share one, and who holds the key can undo it.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablelens.llm.words import text_blocks
from tablelens.llm.work_tables import short_batches
from tablelens.sources.tables import read_table

KEY_SETTING = "spark.tablelens.pseudonymKey"
ROUNDS = 8
PHONE = r"(?<![\d+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
CARD_SHAPES = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4)}
FIRST_DAY, DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # to the end of 2099


def permute(value: int, size: int, key: bytes, kind: str, undo: bool = False) -> int:
    """Map a number below ``size`` to another one, one to one.

    The Feistel network permutes the next larger even power of two; a result outside the range is
    permuted again until it falls inside.
    """
    half = max((max(size - 1, 1).bit_length() + 1) // 2, 1)
    mask, width = (1 << half) - 1, (half + 7) // 8 + 1
    while True:
        left, right = value >> half, value & mask
        for k in reversed(range(ROUNDS)) if undo else range(ROUNDS):
            known = left if undo else right
            digest = hashlib.blake2b(known.to_bytes(width, "big"), key=key, person=f"{kind}{k}".encode()[:16], digest_size=min(width + 8, 64)).digest()
            other = (right if undo else left) ^ int.from_bytes(digest, "big") & mask
            left, right = (other, left) if undo else (right, other)
        value = left << half | right
        if value < size:
            return value


def _walk(value: int, size: int, key: bytes, kind: str, valid: Callable[[int], bool], undo: bool) -> int:
    while True:
        value = permute(value, size, key, kind, undo)
        if valid(value):
            return value


def check_digit(payload: str) -> str:
    """The Luhn digit that makes a card number valid."""
    total = sum(sum(divmod(int(c) * 2, 10)) if k % 2 == 0 else int(c) for k, c in enumerate(reversed(payload)))
    return str(-total % 10)


def _refill(text: str, digits: str) -> str:
    """The text with its digits replaced in order; all other signs stay."""
    new = iter(digits)
    return re.sub(r"\d", lambda _: next(new), text, flags=re.ASCII)


def _phone_valid(number: int) -> bool:
    """Whether the number can be in use; others are taken for phone numbers only behind a country code."""
    return number // 10**9 >= 2 and number // 10**6 % 10 >= 2


def _holds_phone(text: str) -> bool:
    found = (re.sub(r"\D", "", m[0]) for m in re.finditer(PHONE, text, re.ASCII))
    return any(len(digits) > 10 or _phone_valid(int(digits)) for digits in found)


def _card_span(run: str) -> tuple[int, int] | None:
    """Where a valid card number stands in a run of digit groups.

    Next to it can stand an expiry date, a security code or another number. Single groups and parts grouped as
    cards usually are come first, then the whole run, then other parts whose groups have three digits or more. Of these, parts that
    hold a phone number are no cards.
    """
    groups = [m.span() for m in re.finditer(r"\d+", run, re.ASCII)]
    parts = []
    for i in range(len(groups)):
        for j in range(i + 1, len(groups) + 1):
            shape = tuple(b - a for a, b in groups[i:j])
            whole = j - i == len(groups)
            if 13 <= sum(shape) <= 19 and (whole or min(shape) >= 3):
                parts.append((j - i > 1 and shape not in CARD_SHAPES, not whole, i, -j, groups[i][0], groups[j - 1][1]))
    for unusual, *_, start, end in sorted(parts):
        digits = re.sub(r"\D", "", run[start:end])
        if check_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1 and (not unusual or not _holds_phone(run[start:end])):
            return start, end
    return None


def _card(run: str, key: bytes, undo: bool) -> tuple[int, int, str] | None:
    """Start, end and pseudonym of the run's card number. The pseudonym is found at the same place again."""
    span = _card_span(run)
    if span is None:
        return None
    start, end = span
    digits = re.sub(r"\D", "", run[start:end])
    middle = int(digits[1:-1])
    while True:
        middle = permute(middle, 10 ** (len(digits) - 2), key, f"card{len(digits)}", undo)
        payload = digits[0] + str(middle).zfill(len(digits) - 2)
        new = _refill(run[start:end], payload + check_digit(payload))
        if _card_span(run[:start] + new + run[end:]) == span:
            return start, end, new


def _phone(text: str, key: bytes, undo: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    country, number = digits[:-10], int(digits[-10:])
    valid = _phone_valid(number)
    if not valid and not country:
        return None
    return _refill(text, country + str(_walk(number, 10**10, key, "phone", lambda n: _phone_valid(n) == valid, undo)).zfill(10))


def _address_public(number: int) -> bool:
    return 1 <= number >> 24 <= 223 and number >> 24 != 127


def _address(text: str, key: bytes, undo: bool) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    number = int.from_bytes(bytes(parts), "big")
    public = _address_public(number)
    return ".".join(map(str, _walk(number, 1 << 32, key, "address", lambda n: _address_public(n) == public, undo).to_bytes(4, "big")))


def _date(text: str, key: bytes, undo: bool) -> str | None:
    sign = re.search(r"\D", text)[0]
    order = {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}[sign]
    try:
        day = datetime.datetime.strptime(text, order).date().toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < DAYS:
        return None
    new = datetime.date.fromordinal(FIRST_DAY + permute(day, DAYS, key, "date", undo))
    return {"-": f"{new:%Y-%m-%d}", ".": f"{new:%d.%m.%Y}", "/": f"{new:%m/%d/%Y}"}[sign]


def _mail(text: str, key: bytes, undo: bool) -> str | None:
    """Permute the letters and digits before the @; case, other signs and the domain stay."""
    name, _, domain = text.rpartition("@")
    bases = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in name]
    value = size = 0
    size = 1
    for c, base in zip(name.lower(), bases, strict=True):
        value = value * base + (int(c) if base == 10 else ord(c) - 97 if base == 26 else 0)
        size *= base
    value = permute(value, size, key, "mail", undo)
    out = []
    for c, base in zip(reversed(name), reversed(bases), strict=True):
        value, place = divmod(value, base)
        new = str(place) if base == 10 else chr(97 + place) if base == 26 else c
        out.append(new.upper() if c.isupper() else new)
    return "".join(reversed(out)) + "@" + domain


KINDS: list[tuple[str, str, Callable[[str, bytes, bool], str | tuple[int, int, str] | None]]] = [
    ("mail", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _mail),
    ("date", r"(?<![\d.])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\d]|\.\d)", _date),
    ("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)", _address),
    ("phone", PHONE, _phone),
    ("card", r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d]|-\d)", _card),
]
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern, _ in KINDS), re.ASCII)
_RULES = {kind: rule for kind, _, rule in KINDS}
_HINT = re.compile(r"[0-9@]")
_FIRST_GROUP = re.compile(r"\D*\d*", re.ASCII)


def pseudonymise(text: str, key: bytes, undo: bool = False) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with all valid values replaced, and each one's kind, start and length."""
    found = []
    if not _HINT.search(text):
        return text, found

    out, done, at = [], 0, 0
    while match := _ANY.search(text, at):
        new = _RULES[match.lastgroup](match[0], key, undo)
        if new is None:  # another value can start at the next group of digits
            at = _FIRST_GROUP.match(text, match.start()).end()
            continue
        start, end, new = new if isinstance(new, tuple) else (0, len(match[0]), new)
        start, at = match.start() + start, match.start() + end
        found.append((match.lastgroup, start, at - start))
        out += [text[done:start], new]
        done = at
    return "".join([*out, text[done:]]), found


def pseudonymised(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal values in every whole text of (doc_id, text).

    Returns doc_id, text, n_values and found (kind, start and length of each value in the old text).
    Kinds: card numbers with a right check digit, phone numbers of the North American plan (behind a country
    code, any ten digits), IPv4 addresses, calendar dates of 1900 to 2099 and e-mail names. Public addresses
    stay public and others do not become so. Null texts stay null.
    """
    short_batches(docs)
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                part = batch.slice(block.first, len(block))
                done = [pseudonymise(t, key) if t is not None else (None, []) for t in part.column("text").to_pylist()]
                found = [[dict(zip(("kind", "start", "length"), f, strict=True)) for f in values] for _, values in done]
                columns = [part.column("doc_id"), pa.array([t for t, _ in done], pa.string()), pa.array(map(len, found), pa.int32()), pa.array(found, kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_values", "found"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, text string, n_values int, found array<struct<kind: string, start: int, length: int>>"
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal values replaced.

    The secret key, of up to 64 bytes, is the session's setting KEY_SETTING. Without one, a random key is drawn
    for this run and kept nowhere: equal values are still linked, but nobody can undo the pseudonyms.
    """
    key = spark.conf.get(KEY_SETTING, None)
    return pseudonymised(read_table(spark, folder, "documents"), key.encode() if key else secrets.token_bytes(32))
