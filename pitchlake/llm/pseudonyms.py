"""Format-preserving pseudonyms for personal data.

E-mail addresses, phone, card and bank account numbers (IBAN), IPv4 addresses, dates and
credentials are found by pattern and validated. Numbers that only look alike, such as years
in a row, decimals and version numbers, stay. A keyed Feistel network then permutes each value
among all values of its own format: a card number keeps its length and a right check
digit, a date stays a real date in the same notation, a letter stays a letter. Under
one key equal values always get equal pseudonyms, in every document, so records stay
linked; without the key the permutation can't be undone.

A NULL text stays NULL, an empty one empty, and text around the values is unchanged.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
import string
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

#: E-mail addresses, credentials, and places where one of ``NUMBERS`` may start.
VALUES = re.compile(
    r"""
    (?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})
  | (?P<credential>(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![0-9A-Za-z])
      | (?<![A-Za-z0-9])(?i:password|passwd|secret|token|api_?key)\s?[=:]\s?"?[^\s"]{8,}"?)
  | (?P<iban>(?<![A-Za-z0-9])[A-Z]{2}\d\d(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))
  | (?P<number>(?<!\d)[+(]?\d(?=[\d\x20()./-]{6}))
    """,
    re.VERBOSE | re.ASCII,
)
#: Numbers in their usual notation, in the order in which they are tried at a position.
USUAL = [
    (kind, re.compile(pattern, re.ASCII))
    for kind, pattern in (
        ("ip", r"(?<![\w.])(?<!ersion )(?<!elease )(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)"),
        ("date", r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?!\d|[./-]\d)"),
        ("ssn", r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"),
        ("card", r"(?<![\d-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d|-\d)"),
        ("phone", r"(?<!\w)\+\d{9,15}(?!\d)"),
        ("phone", r"(?<!\w)(?:\+\d{1,3}[ .-]?|1[ .-])?(?:\(\d{3}\)|\d{3})[ .-]?[1-9]\d\d[ .-]\d{4}(?!\d|[.-]\d)"),
        ("phone", r"(?<!\w)0\d{1,4}[ .-]\d{3,4}[ .-]\d{3,4}(?!\d|[.-]\d| \d{4})"),
    )
]
#: Numbers in other groupings. These patterns can reach into the number behind the next space.
NUMBERS = USUAL + [
    (kind, re.compile(pattern, re.ASCII))
    for kind, pattern in (
        ("phone", r"(?<!\w)\+\d{1,4}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ ./-]?\d(?<!\d{6} \d)){4,13}(?!\d|[.-]\d)"),
        *(("card", rf"(?<![\d-])\d{{4,}}(?:[ -]\d{{4,}}){{{n}}}(?!\d|-\d)") for n in (3, 2, 1)),
        ("card", r"(?<![\d-])\d(?:[ -]?\d){12,18}(?!\d|-\d)"),
        ("phone", r"(?<!\w)(?:\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]\d{3,4}(?!\d|[.-]\d)"),
    )
]
#: A country code, also where no separator follows it.
COUNTRY = re.compile(r"\+(?:\d{1,3}(?=\D)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})", re.ASCII)
CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
CLASS_OF = {c: own for own in CLASSES for c in own}


class Permutation:
    """A keyed permutation of 0 .. size-1 for any size: a balanced Feistel network over the
    next even number of bits, applied again while the result lies outside."""

    def __init__(self, key: bytes):
        self.key = key

    def __call__(self, value: int, size: int, kind: str) -> int:
        if size < 2:
            return value
        half = (max(2, (size - 1).bit_length()) + 1) // 2
        mask, n_bytes = (1 << half) - 1, (half + 7) // 8
        while True:
            left, right = value >> half, value & mask
            for step in range(ROUNDS):
                seed = f"{kind}/{size}/{step}/{right}".encode()
                noise = hashlib.shake_256(self.key + seed).digest(n_bytes)
                left, right = right, left ^ int.from_bytes(noise, "big") & mask
            value = left << half | right
            if value < size:
                return value


def luhn_digit(digits: str) -> str:
    """The check digit that follows the digits of a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_check(country: str, account: str) -> str:
    """The two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{account}{country}00')) % 97:02}"


class Pseudonyms:
    def __init__(self, key: bytes):
        self.permute = Permutation(key)
        self.replace_value = lru_cache(1 << 16)(self._replace_value)

    def characters(self, value: str, kind: str) -> str:
        """Permutes all ASCII letters and digits together, each within its class."""
        number, size = 0, 1
        for c in value:
            if own := CLASS_OF.get(c):
                number, size = number * len(own) + own.index(c), size * len(own)
        number, out = self.permute(number, size, kind), []
        for c in reversed(value):
            if own := CLASS_OF.get(c):
                number, at = divmod(number, len(own))
                c = own[at]
            out.append(c)
        return "".join(reversed(out))

    def card(self, value: str) -> str | None:
        digits = re.sub(r"\D", "", value)
        # Payment cards begin with 2 to 6.
        if not 13 <= len(digits) <= 19 or digits[0] not in "23456" or luhn_digit(digits[:-1]) != digits[-1]:
            return None
        body = self.characters(digits[:-1], "card")
        new = iter(body + luhn_digit(body))
        return re.sub(r"\d", lambda _: next(new), value)

    def date(self, value: str) -> str | None:
        form = "%Y-%m-%d" if value[4] == "-" else f"%d{value[2]}%m{value[5]}%Y"
        try:
            day = datetime.datetime.strptime(value, form).toordinal()
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        new = FIRST_DAY + self.permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date")
        return datetime.date.fromordinal(new).strftime(form)

    def ip(self, value: str) -> str | None:
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return None
        new = self.permute(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip")
        return ".".join(str(b) for b in new.to_bytes(4, "big"))

    def email(self, value: str) -> str:
        name, _, top = value.rpartition(".")
        return f"{self.characters(name.lower(), 'email')}.{top}"

    def phone(self, value: str) -> str | None:
        if not 9 <= sum(c.isdigit() for c in value) <= 15:
            return None
        country = code.end() if (code := COUNTRY.match(value)) else 0
        return value[:country] + self.characters(value[country:], "phone")

    def credential(self, value: str) -> str:
        head = re.match(r"AKIA|\w+\s?[=:]\s?", value).group()
        return head + self.characters(value[len(head) :], "credential")

    def iban(self, value: str) -> str | None:
        plain = value.replace(" ", "")
        if not 15 <= len(plain) <= 34 or iban_check(plain[:2], plain[4:]) != plain[2:4]:
            return None
        account = self.characters(plain[4:], "iban")
        new = iter(plain[:2] + iban_check(plain[:2], account) + account)
        return "".join(c if c == " " else next(new) for c in value)

    def ssn(self, value: str) -> str:
        return self.characters(value, "ssn")

    def _replace_value(self, kind: str, value: str) -> str | None:
        make: Callable[[str], str | None] = getattr(self, kind)
        return make(value)

    def next_number(self, text: str, match: re.Match[str]) -> int | None:
        """Where a number in usual notation starts inside the match and ends with it or behind it."""
        at = match.start()
        while (at := text.find(" ", at, match.end()) + 1) > 0:
            for kind, pattern in USUAL:
                other = pattern.match(text, at)
                if other and other.end() >= match.end() and self.replace_value(kind, other.group()):
                    return at
        return None

    def number(self, text: str, start: int) -> tuple[int, str] | None:
        """End and pseudonym of the number that starts here, if it is valid as any kind."""
        for i, (kind, pattern) in enumerate(NUMBERS):
            match = pattern.match(text, start)
            if match and i >= len(USUAL) and (end := self.next_number(text, match)):
                match = pattern.match(text, start, end)
            if match and (new := self.replace_value(kind, match.group())) is not None:
                return match.end(), new
        return None

    def account(self, value: str, start: int) -> tuple[int, str] | None:
        """End and pseudonym of the IBAN that begins here; words in capitals may follow it."""
        while value:
            if (new := self.replace_value("iban", value)) is not None:
                return start + len(value), new
            value = value.rpartition(" ")[0]
        return None

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values it held."""
        out, found, done, at = [], 0, 0, 0
        while match := VALUES.search(text, at):
            start, kind = match.start(), match.lastgroup
            if kind == "number":
                value = self.number(text, start)
            elif kind == "iban":
                value = self.account(match.group(), start)
            else:
                value = match.end(), self.replace_value(kind, match.group())
            if value is None:
                # What has the form of an account number is replaced whole or not at all.
                at = match.end() if kind == "iban" else start + 1
                continue
            out += text[done:start], value[1]
            found += 1
            done = at = value[0]
        return "".join([*out, text[done:]]), found


def pseudonymize_texts(docs: DataFrame, key: bytes | None = None, text: str = "text", count: str | None = None) -> DataFrame:
    """The documents with personal data in ``text`` replaced, and if ``count`` is given, a column
    of that name with the number of values. Without a key a new one is drawn for this call and
    kept nowhere: values are then linked within the result only."""
    key = key or secrets.token_bytes(32)

    @F.pandas_udf("text string, n int")
    def replace(texts: pd.Series) -> pd.DataFrame:
        names = Pseudonyms(key)
        return pd.DataFrame([(None, 0) if t is None else names.replace(t) for t in texts], columns=["text", "n"])

    kept = [c for c in docs.columns if c != count]
    new = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), replace(F.col(f"`{text}`")).alias("new"))
    columns = [F.col("new.text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in kept]
    return new.select(*columns, *([F.col("new.n").alias(count)] if count else []))
