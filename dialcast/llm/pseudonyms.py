"""Replace personal numbers in texts by pseudonyms of the same format.

What is found is validated (calendar dates, address octets, card checksums)
and then permuted within its own format by a keyed Feistel network. The
permutation is one to one, so a value has the same pseudonym in every document
and different values never share one; the key's owner can reverse it.
"""

from __future__ import annotations

import datetime
import re
import secrets
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
#: Digits of a long secret that are permuted together.
LONGEST_PART = 128
_FIRST_DAY, _LAST_DAY = datetime.date(1900, 1, 1), datetime.date(2099, 12, 31)

_FOUND = re.compile(
    r"""(?ix)
    (?P<email> (?<![\w.+-]) \w [\w.+-]{0,63} @ (?:[a-z0-9-]{1,63}\.){1,8} [a-z]{2,24} (?![\w-]) )
  | (?P<secret> (?<![0-9a-z]) [0-9a-f]{32,} (?![0-9a-z]) )
  | (?P<date> (?<![\w./-]) (?: \d{4}-\d\d?-\d\d? | \d{4}/\d\d?/\d\d? | \d\d?-\d\d?-\d{4} | \d\d?/\d\d?/\d{4}
                             | \d\d?\.\d\d?\.\d{4} ) (?! [.-]?\d | / | \w) )
  | (?P<address> (?<![\w.-]) (?:\d{1,3}\.){3} \d{1,3} (?! \.?\d | \w) )
  | (?P<card> (?<![\w.-]) (?: \d{4} (?: [ -]?\d{4} ){2} [ -]? \d{1,7} | \d{4} [ -] \d{6} [ -] \d{4,5} ) (?! [.-]?\d | \w) )
  | (?P<social> (?<![\w.-]) \d{3}-\d\d-\d{4} (?! [.-]?\d | \w) )
  | (?P<phone> (?<![\w.-]) (?: \+\d{1,3}[ .-]? )? (?: \(\d{2,4}\) | \d{3} ) [ .-]? \d{3} [ .-] \d{4} (?! [.-]?\d | \w)
             | (?<![\w.-]) \+\d{9,15} (?! [.-]?\d | \w) )
    """
)
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ")
#: A text without any of these holds nothing to find.
_HINT = re.compile(r"\d\d|\d\.|@|[0-9a-fA-F]{32}")


def permute(digits: list[int], radices: list[int], key: bytes, backwards: bool = False) -> list[int]:
    """A keyed permutation of all digit strings with the given radices."""
    half = len(digits) // 2
    sides = []
    for part, bases in ((digits[:half], radices[:half]), (digits[half:], radices[half:])):
        number = 0
        for digit, base in zip(part, bases, strict=True):
            number = number * base + digit
        sides.append(number)
    sizes = [prod(radices[:half]), prod(radices[half:])]
    for turn in reversed(range(ROUNDS)) if backwards else range(ROUNDS):
        side, other = turn % 2, 1 - turn % 2
        text = f"{turn}:{radices}:{sides[other]}".encode()
        # 16 bytes more than the side needs, so that every value is as likely.
        mask = b"".join(
            blake2b(text, key=key, salt=block.to_bytes(4, "little")).digest()
            for block in range((sizes[side].bit_length() + 128) // 512 + 1)
        )
        shift = int.from_bytes(mask, "little")
        sides[side] = (sides[side] - shift if backwards else sides[side] + shift) % sizes[side]
    out: list[int] = []
    for number, bases in zip(sides, (radices[:half], radices[half:]), strict=True):
        part = []
        for base in reversed(bases):
            number, digit = divmod(number, base)
            part.append(digit)
        out += part[::-1]
    return out


def checksum_holds(digits: list[int]) -> bool:
    """Luhn's rule for card numbers."""
    doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _fill(pattern: str, digits: list[int]) -> str:
    left = iter(digits)
    return "".join(str(next(left)) if c.isdigit() else c for c in pattern)


def _digits(value: str, key: bytes, back: bool, keep: Callable[[list[int]], object] | None = None) -> str:
    """Permute the digits of a value; ``keep`` of the result equals that of the value."""
    digits = [int(c) for c in value if c.isdigit()]
    radices, wanted = [10] * len(digits), keep and keep(digits)
    digits = permute(digits, radices, key, back)
    while keep and keep(digits) != wanted:
        digits = permute(digits, radices, key, back)
    return _fill(value, digits)


def _phone(value: str, key: bytes, back: bool) -> str:
    country = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d\d|", value)[0]
    return country + _digits(value[len(country) :], key, back)


def _address(value: str, key: bytes, back: bool) -> str | None:
    octets = [int(part) for part in value.split(".")]
    return ".".join(map(str, permute(octets, [256] * 4, key, back))) if max(octets) < 256 else None


def _read_date(value: str) -> tuple[str, datetime.date] | None:
    """A date and the order of its parts. Day before month, unless only the other way is a date."""
    parts = re.split("[-/.]", value)
    for order in ("ymd",) if len(parts[0]) == 4 else ("dmy", "mdy"):
        year, month, day = (int(parts[order.index(part)]) for part in "ymd")
        try:
            date = datetime.date(year, month, day)
        except ValueError:
            continue
        return (order, date) if _FIRST_DAY <= date <= _LAST_DAY else None
    return None


def _date(value: str, key: bytes, back: bool) -> str | None:
    if (read := _read_date(value)) is None:
        return None
    order, date = read
    days, number = (_LAST_DAY - _FIRST_DAY).days + 1, (date - _FIRST_DAY).days
    lengths = [len(part) for part in re.split("[-/.]", value)]
    mark = value[lengths[0]]
    while True:  # the next number of the cycle that is a date of this form again
        high, low = permute([number // 272, number % 272], [272, 272], key, back)
        number = high * 272 + low
        if number < days:
            other = _FIRST_DAY + datetime.timedelta(number)
            parts = {"y": other.year, "m": other.month, "d": other.day}
            texts = [f"{parts[part]:0{length}}" for part, length in zip(order, lengths, strict=True)]
            if list(map(len, texts)) == lengths and _read_date(text := mark.join(texts)) == (order, other):
                return text


def _characters(value: str, key: bytes, back: bool) -> str:
    """Permute each character within its alphabet; case and signs stay."""
    alphabets = [next((a for a in _ALPHABETS if c.lower() in a), c.lower()) for c in value]
    digits = [alphabet.index(c.lower()) for c, alphabet in zip(value, alphabets, strict=True)]
    permuted = permute(digits, [len(alphabet) for alphabet in alphabets], key, back)
    changed = [alphabet[digit] for alphabet, digit in zip(alphabets, permuted, strict=True)]
    return "".join(new.upper() if c.isupper() else new for c, new in zip(value, changed, strict=True))


def _email(value: str, key: bytes, back: bool) -> str:
    name, _, domain = value.partition("@")
    return f"{_characters(name, key, back)}@{domain}"


def _is_random(digits: str) -> bool:
    """Whether hexadecimal digits vary as those of a key do."""
    return len(set(digits)) >= 5


def _secret(value: str, key: bytes, back: bool) -> str | None:
    """Permute the digits, in parts of at most 128 where there are more."""
    digits = value.lower()
    if not _is_random(digits):
        return None
    size = -(-len(digits) // -(-len(digits) // LONGEST_PART))
    parts = range(0, len(digits), size)
    keys = [key if not start else blake2b(start.to_bytes(8, "little"), key=key, digest_size=32).digest() for start in parts]
    while True:
        changed = [
            permute([int(c, 16) for c in digits[start : start + size]], [16] * len(digits[start : start + size]), part, back)
            for start, part in zip(parts, keys, strict=True)
        ]
        digits = "".join(f"{d:x}" for part in changed for d in part)
        if _is_random(digits):
            return digits.upper() if value.isupper() else digits


_KINDS: dict[str, Callable[[str, bytes, bool], str | None]] = {
    "email": _email,
    "secret": _secret,
    "date": _date,
    "address": _address,
    "card": lambda value, key, back: _digits(value, key, back, checksum_holds),
    "social": _digits,
    "phone": _phone,
}


@lru_cache(maxsize=1 << 16)
def pseudonym(kind: str, value: str, key: bytes, backwards: bool = False) -> str | None:
    """The pseudonym of a value, or the value of a pseudonym; null if it isn't a valid one of its kind."""
    return _KINDS[kind](value, blake2b(kind.encode(), key=key, digest_size=32).digest(), backwards)


def replace_in_text(text: str, key: bytes, backwards: bool = False) -> tuple[str, Counter[str]]:
    """The text with pseudonyms, and how many values of each kind were replaced."""
    counts: Counter[str] = Counter()

    def put(match: re.Match[str]) -> str:
        other = pseudonym(match.lastgroup, match[0], key, backwards)
        if other is None:
            return match[0]
        counts[match.lastgroup] += 1
        return other

    return (_FOUND.sub(put, text) if _HINT.search(text) else text), counts


def pseudonymise(
    docs: DataFrame, key: bytes | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Replace e-mail names, secrets, dates, addresses, card, social security and phone numbers.

    ``key`` (up to 64 bytes) decides the pseudonyms: keep it to have the same
    ones in later runs, or leave it out for a random one. Returns one row per
    input row: the id, ``text`` with pseudonyms, ``n_replaced`` and ``kinds``
    (count per kind). A text that holds nothing stays as it is, null and empty
    ones too, and texts of any length are searched whole. Rows that share an id
    are answered one by one; other columns are ignored. No rows give no rows.

    Of ``12/11/1990`` the day is taken to come first, and the month where only
    that is a date. Years are 1900 to 2099.
    """
    secret = secrets.token_bytes(32) if key is None else key

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kinds = [], []
            for value in batch.column(1):
                text, counts = (None, Counter()) if (given := value.as_py()) is None else replace_in_text(given, secret)
                texts.append(text)
                kinds.append(sorted(counts.items()))
            totals = [sum(n for _, n in found) for found in kinds]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(texts, pa.string()),
                    pa.array(totals, pa.int64()),
                    pa.array(kinds, pa.map_(pa.string(), pa.int64())),
                ],
                ["doc_id", "text", "n_replaced", "kinds"],
            )

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(replace, "doc_id long, text string, n_replaced long, kinds map<string, long>")
