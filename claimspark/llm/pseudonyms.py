"""Format-preserving pseudonyms for personal data in texts, by a keyed Feistel permutation.

A value found in a text is read as a number below the size of its format
(all valid card numbers of its length, all days of two centuries, all
addresses of its shape) and exchanged for another number below that size.
The exchange is a permutation that depends on a secret key: equal values get
equal pseudonyms in every document, different values different ones, and the
pseudonym is as valid as the value was.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import prod

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.session import ship_package

ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049


def permute(value: int, size: int, key: bytes, kind: str, valid: Callable[[int], bool] | None = None) -> int:
    """A keyed permutation of the numbers below ``size``, or of the ``valid`` ones among them.

    A balanced Feistel network permutes the next power of four; it is
    applied again until the result is below ``size`` and valid.
    """
    if size < 2:
        return value
    half = ((size - 1).bit_length() + 1) // 2
    mask = (1 << half) - 1
    width = (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            told = hashlib.blake2b(right.to_bytes(width), key=key, person=f"{kind}{i}".encode()[:16],
                                   digest_size=min(64, width + 8)).digest()
            left, right = right, left ^ (int.from_bytes(told) & mask)
        value = left << half | right
        if value < size and (valid is None or valid(value)):
            return value


def permute_text(text: str, key: bytes, kind: str, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> str:
    """Exchange the characters that belong to an alphabet within it; others keep their place."""
    of = [next((a for a in alphabets if c in a), None) for c in text]
    value = 0
    for c, a in zip(text, of, strict=True):
        if a:
            value = value * len(a) + a.index(c)
    value = permute(value, prod(len(a) for a in of if a), key, kind)
    out = []
    for c, a in zip(reversed(text), reversed(of), strict=True):
        if a:
            value, at = divmod(value, len(a))
            c = a[at]
        out.append(c)
    return "".join(reversed(out))


def _refill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order; separators stay."""
    given = iter(digits)
    return "".join(next(given) if c in DIGITS else c for c in pattern)


def _digits(text: str) -> str:
    return "".join(c for c in text if c in DIGITS)


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` a valid card number."""
    total = sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
    return str(-total % 10)


def card(text: str, key: bytes) -> str | None:
    """13 to 19 digits with a right check digit; the first digit (the network) stays."""
    digits = _digits(text)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    size = 10 ** (len(digits) - 2)
    middle = permute(int(digits[1:-1]), size, key, f"card{len(digits)}")
    body = digits[0] + str(middle).zfill(len(digits) - 2)
    return _refill(text, body + luhn_digit(body))


def phone(text: str, key: bytes) -> str | None:
    """Ten-digit numbers with or without +1, whatever their first digit, and other + numbers.

    The country code stays; for other + numbers that is their first group.
    """
    digits = _digits(text)
    if not text.startswith("+") or digits[0] == "1":
        lead, digits = digits[:-10], digits[-10:]
        if len(digits) != 10 or lead not in ("", "1"):
            return None
        number = permute(int(digits), 10 ** 10, key, "phone")
        return _refill(text, lead + str(number).zfill(10))
    lead = _digits(re.match(r"\+\d{1,3}", text)[0])
    rest = digits[len(lead):]
    if not 7 <= len(digits) <= 15 or len(rest) < 5:
        return None
    return _refill(text, lead + str(permute(int(rest), 10 ** len(rest), key, f"phone{lead}")).zfill(len(rest)))


def ip_address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    number = permute(int.from_bytes(bytes(parts)), 1 << 32, key, "ip")
    return ".".join(map(str, number.to_bytes(4)))


def social_security(text: str, key: bytes) -> str | None:
    """ddd-dd-dddd with an area, group and serial that can be issued."""

    def issued(n: int) -> bool:
        area, group, serial = n // 10 ** 6, n // 10 ** 4 % 100, n % 10 ** 4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    number = int(_digits(text))
    return _refill(text, str(permute(number, 10 ** 9, key, "ssn", issued)).zfill(9)) if issued(number) else None


def bank_account(text: str, key: bytes) -> str | None:
    """An international account number with right check digits; the country stays."""
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or _account_check(plain[:2], plain[4:]) != plain[2:4]:
        return None
    body = permute_text(plain[4:], key, "iban" + plain[:2])
    fresh = iter(plain[:2] + _account_check(plain[:2], body) + body)
    return "".join(c if c == " " else next(fresh) for c in text)


def _account_check(country: str, body: str) -> str:
    number = int("".join(str(int(c, 36)) for c in body + country + "00"))
    return str(98 - number % 97).zfill(2)


def date(text: str, key: bytes) -> str | None:
    """A day from 1900 to 2099, year first or last; where day and month could be either, the first is the month."""
    parts = re.split(r"([-/.])", text)
    first = len(parts[0]) == 4
    year, a, b = (int(parts[i]) for i in ((0, 2, 4) if first else (4, 0, 2)))
    month_first = first or a <= 12 and parts[1] != "."
    try:
        day = dt.date(year, *((a, b) if month_first else (b, a))).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < DAYS:
        return None
    # Only days whose written form is read back the same way keep the exchange a permutation.
    short = min(len(parts[2]), len(parts[0] if not first else parts[4])) == 1

    def reads_back(n: int) -> bool:
        other = dt.date.fromordinal(n + FIRST_DAY)
        return (first or month_first or other.day > 12 or parts[1] == ".") and not (short and min(other.day, other.month) > 9)

    new = dt.date.fromordinal(permute(day, DAYS, key, "date", reads_back if reads_back(day) else None) + FIRST_DAY)
    pad = (lambda n: str(n)) if short else (lambda n: f"{n:02d}")
    a, b = (new.month, new.day) if month_first else (new.day, new.month)
    sep = parts[1]
    return f"{new.year}{sep}{pad(a)}{sep}{pad(b)}" if first else f"{pad(a)}{sep}{pad(b)}{sep}{new.year}"


def email(text: str, key: bytes) -> str:
    """Name and domain are exchanged apart, so addresses of one domain still share it; the last label stays."""
    name, _, domain = text.rpartition("@")
    host, dot, top = domain.rpartition(".")
    return f"{permute_text(name, key, 'name')}@{permute_text(host.lower(), key, 'host')}{dot}{top}"


def secret(text: str, key: bytes) -> str:
    """A credential's characters are exchanged within hexadecimal digits if it has no others, else by class."""
    alphabets = ("0123456789abcdef",) if set(text) <= set("0123456789abcdef") else (DIGITS, LOWER, UPPER)
    return permute_text(text, key, "secret", alphabets)


def access_key(text: str, key: bytes) -> str:
    return text[:4] + permute_text(text[4:], key, "access", (UPPER + DIGITS,))


EMAIL = re.compile(r"[A-Za-z0-9_%+][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
SECRET = re.compile(r"(?i)\b(?:password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]\s*[\"']?([^\s\"',;]{6,})")
#: Forms that hold digits, in the order in which they are tried at one place.
NUMBERS: tuple[tuple[str, Callable[[str, bytes], str | None]], ...] = (
    (r"(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])", access_key),
    (r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?(?![A-Za-z0-9])", bank_account),
    (r"\d{4}-\d{1,2}-\d{1,2}(?![\w-])|\d{4}/\d{1,2}/\d{1,2}(?![\w/])|\d{1,2}([-/.])\d{1,2}\1\d{4}(?!\w)", date),
    (r"\d{3}-\d{2}-\d{4}(?![\w-])", social_security),
    (r"\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", ip_address),
    (r"\d(?:[ -]?\d){12,18}(?!\w|-[^\W\d])", card),
    (r"\+\d{1,3}(?:[ .-]?(?:\(\d{1,4}\)|\d{1,4})){2,6}(?!\w)|(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)", phone),
)
_COMPILED = [(re.compile(pattern), change) for pattern, change in NUMBERS]
_START = re.compile(r"(?<![\w.+-])(?:[A-Z]{2}\d\d|AKIA|ASIA|\+\d|\(?\d)")
_MARK = re.compile(r"[0-9@=:]")


@lru_cache(maxsize=100_000)
def _changed(which: int, found: str, key: bytes) -> str | None:
    return _COMPILED[which][1](found, key)


def _value_at(which: int, text: str, start: int, end: int, key: bytes) -> tuple[int, str] | None:
    """End and pseudonym of the longest value of a form at ``start``.

    Digits that follow a value, such as a card's expiry date, can look like a
    part of it. So what is no value as a whole is tried again up to each
    separator inside it.
    """
    pattern = _COMPILED[which][0]
    while hit := pattern.match(text, start, end):
        if (value := _changed(which, hit[0], key)) is not None:
            return hit.end(), value
        end = max(text.rfind(c, start + 1, hit.end()) for c in " .-")
        if end < 0:
            break
    return None


def pseudonymise(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with every value exchanged, and how many there were; a null or empty text stays as it is."""
    if not text or not _MARK.search(text):
        return text, 0
    count = 0

    def whole(m: re.Match) -> str:
        nonlocal count
        count += 1
        return email(m[0], key)

    def credential(m: re.Match) -> str:
        nonlocal count
        count += 1
        return m[0][:m.start(1) - m.start()] + secret(m[1], key) + m[0][m.end(1) - m.start():]

    fixed: list[tuple[int, int, str]] = []
    if "@" in text:
        fixed += [(m.start(), m.end(), whole(m)) for m in EMAIL.finditer(text)]
    if "=" in text or ":" in text:
        fixed += [(m.start(), m.end(), credential(m)) for m in SECRET.finditer(text)]
    done, out, at = 0, [], 0
    fixed.sort()
    for start, end, new in [*fixed, (len(text), len(text), "")]:
        if start < done:
            continue
        at = done
        while (m := _START.search(text, at, start)) is not None:
            for which in range(len(_COMPILED)):
                if found := _value_at(which, text, m.start(), start, key):
                    out += [text[done:m.start()], found[1]]
                    done = at = found[0]
                    count += 1
                    break
            else:
                # Not a value: go on after this run of digits.
                at = m.end()
                while at < start and text[at] in DIGITS:
                    at += 1
        out += [text[done:start], new]
        done = end
    return "".join(out), count


def pseudonyms(text: Column, key: bytes) -> Column:
    """A struct for each text: the ``text`` with pseudonyms and the number of ``values`` exchanged."""

    @F.pandas_udf("text string, values int")
    def exchanged(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([pseudonymise(t, key) for t in batch], columns=["text", "values"])

    return exchanged(text)


def pseudonymise_documents(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in the ``text`` column; all other columns and rows stay."""
    ship_package(docs.sparkSession)
    return docs.withColumn(text, pseudonyms(F.col(text), key)["text"])
