"""Replace personal data by keyed pseudonyms of the same format.

A value is read as a number below the count of all values of its format, that number is permuted
with a keyed Feistel network, and the result is written in the same format. Equal values therefore
get equal pseudonyms in every document, different values never share one, and whoever holds the key
can turn them back.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterable, Iterator
from datetime import date, datetime, timedelta
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.shared import read_table, small_batches

FEISTEL_ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049
MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December")


class Permutation:
    """A keyed permutation of the numbers below ``size``, for each ``kind`` of value another one."""

    def __init__(self, key: bytes, kind: str, size: int) -> None:
        self.size, self.left = size, isqrt(size - 1) + 1 if size > 1 else 1
        self.right = -(-size // self.left)
        self.hash = blake2b(f"{kind}:{size}".encode(), key=key)

    def _part(self, turn: int, half: int, limit: int) -> int:
        state = self.hash.copy()
        state.update(b"%d:%d" % (turn, half))
        return int.from_bytes(state.digest(), "big") % limit

    def forward(self, value: int) -> int:
        while True:
            a, b = divmod(value, self.right)
            for turn in range(0, FEISTEL_ROUNDS, 2):
                a = (a + self._part(turn, b, self.left)) % self.left
                b = (b + self._part(turn + 1, a, self.right)) % self.right
            value = a * self.right + b
            if value < self.size:
                return value

    def backward(self, value: int) -> int:
        while True:
            a, b = divmod(value, self.right)
            for turn in range(FEISTEL_ROUNDS - 2, -1, -2):
                b = (b - self._part(turn + 1, a, self.right)) % self.right
                a = (a - self._part(turn, b, self.left)) % self.left
            value = a * self.right + b
            if value < self.size:
                return value


def _check_digit(digits: str) -> str:
    """The Luhn digit that makes ``digits`` plus itself valid."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


#: Characters of an account number (IBAN) by country. Other lengths count only if this one fails its check.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_MONTH = "|".join(MONTHS)
#: Formats in the order in which they are tried at a position. Cards in their usual groups come early;
#: digits in any other groups are read as a card only where nothing else fits.
FORMATS = {
    "email": r"(?<![\w.+%-])[\w.+%-]+@[\w-]+(?:\.[\w-]+)+",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w.+-])(?:[0-9]{13,19}|[0-9]{4}(?:(?: [0-9]{4}){3}|(?:-[0-9]{4}){3}| [0-9]{6} [0-9]{4,5}|-[0-9]{6}-[0-9]{4,5}))(?!\w|-(?![0-9])|\.[0-9])",
    "address": r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9])",
    "date": r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}(?:\.[0-9]{2}\.|/[0-9]{2}/)[0-9]{4}|[1-9][0-9]? (?:MONTH) [0-9]{4})(?![\w/-]|\.[0-9])",
    "social": r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
    "phone": r"(?<![\w+(])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3}[ .-]?[0-9]{4}|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5})(?![\w-])",
    "digits": r"(?<![\w.+-])[0-9](?:[ -]?[0-9]){12,18}(?!\w|-(?![0-9])|\.[0-9])",
}
PATTERNS = {name: re.compile(pattern.replace("MONTH", _MONTH)) for name, pattern in FORMATS.items()}
ANY_FORMAT = re.compile("|".join(pattern.pattern for pattern in PATTERNS.values()))
SOCIAL = PATTERNS["social"]
#: Country codes of phone numbers: those of one and two digits, and three digits for all others.
COUNTRY_CODE = re.compile("[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{1,3}")
#: The session setting that holds the key.
KEY_SETTING = "spark.meridian.pseudonymKey"
#: Formats that end a longer run of digits where they start inside it.
INNER = ("card", "address", "date", "social", "phone")


class Pseudonyms:
    """Replaces the personal data of a text under a key, or with ``undo`` turns pseudonyms back."""

    def __init__(self, key: str, undo: bool = False) -> None:
        self.key, self.undo, self.cached = blake2b(key.encode()).digest(), undo, {}

    def replace(self, text: str) -> str:
        if not re.search(r"[0-9@]", text):
            return text
        out, done, at = [], 0, 0
        while found := ANY_FORMAT.search(text, at):
            start = found.start()
            value = self._value(text, start, FORMATS)
            if value:
                out += text[done:start], value[1]
                done = at = value[0]
            else:
                at = start + 1
        return "".join([*out, text[done:]])

    def _value(self, text: str, start: int, formats: Iterable[str]) -> tuple[int, str] | None:
        """End and pseudonym of the value that starts at ``start``, if one passes the checks of its format."""
        for name in formats:
            found = PATTERNS[name].match(text, start)
            for end in self._ends(name, found) if found else ():
                new = getattr(self, f"_{name}")(text[start:end])
                if new is not None:
                    return end, new
        return None

    def _ends(self, name: str, found: re.Match[str]) -> Iterator[int]:
        """Where a value of the format may end: at the end of the match or at a separator in it."""
        text, start, end = found.string, found.start(), found.end()
        if name == "iban":
            ends = [end, *(i for i in range(end - 1, start, -1) if text[i] == " ")]
            usual = IBAN_LENGTHS.get(text[start : start + 2])
            yield from sorted(ends, key=lambda i: len(text[start:i].replace(" ", "")) != usual)
        elif name == "digits":
            if not any(self._value(text, i, INNER) for i in _group_starts(text, start, end)):
                yield from (i for i in range(end, start + 12, -1) if i == end or text[i] in " -")
        elif name == "phone" and text[start] == "+":
            inner = (i - 1 for i in _group_starts(text, start, end) if self._value(text, i, INNER[:-1]))
            yield next((i for i in inner if PATTERNS["phone"].fullmatch(text[start:i])), end)
        else:
            yield end

    def _permuted(self, kind: str, size: int, value: int) -> int:
        found = self.cached.get((kind, size))
        if not found:
            if len(self.cached) > 10_000:
                self.cached.clear()
            found = self.cached[kind, size] = Permutation(self.key, kind, size)
        return found.backward(value) if self.undo else found.forward(value)

    def _characters(self, kind: str, text: str, fixed: int = 0) -> str:
        """Permute the ASCII letters and digits after the first ``fixed`` characters, each within its class."""
        classes = [("0", 10) if "0" <= c <= "9" else ("a", 26) if "a" <= c <= "z" else ("A", 26) if "A" <= c <= "Z" else None for c in text]
        classes[:fixed] = [None] * fixed
        value, size = 0, 1
        for c, own in zip(text, classes, strict=True):
            if own:
                value, size = value * own[1] + ord(c) - ord(own[0]), size * own[1]
        value = self._permuted(f"{kind}:{''.join(own[0] if own else '-' for own in classes)}", size, value)
        out = list(text)
        for i in range(len(text) - 1, -1, -1):
            if classes[i]:
                value, digit = divmod(value, classes[i][1])
                out[i] = chr(ord(classes[i][0]) + digit)
        return "".join(out)

    def _email(self, text: str) -> str:
        name, _, domain = text.partition("@")
        small = "".join(c.lower() if c.isascii() else c for c in name)
        new = "".join(c.upper() if "A" <= old <= "Z" else c for c, old in zip(self._characters("email", small), name, strict=True))
        return f"{new}@{domain}"

    def _iban(self, text: str) -> str | None:
        plain = text.replace(" ", "")
        if not 15 <= len(plain) <= 34 or _iban_check(plain[:2], plain[4:]) != plain[2:4]:
            return None
        account = self._characters(f"iban {plain[:2]}", plain[4:])
        return _laid_out(plain[:2] + _iban_check(plain[:2], account) + account, text)

    def _card(self, text: str) -> str | None:
        digits = re.sub("[ -]", "", text)
        if _check_digit(digits[:-1]) != digits[-1]:
            return None
        number = self._characters("card", digits[:-1])
        return _laid_out(number + _check_digit(number), text)

    def _digits(self, text: str) -> str | None:
        return self._card(text) if len(re.sub("[ -]", "", text)) >= 13 else None

    def _address(self, text: str) -> str | None:
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, self._permuted("address", 1 << 32, int.from_bytes(parts, "big")).to_bytes(4, "big")))

    def _date(self, text: str) -> str | None:
        layout = "%Y-%m-%d" if text[4] == "-" else f"%d{text[2]}%m{text[2]}%Y" if text[2] in "./" else "%d %B %Y"
        try:
            day = (datetime.strptime(text, layout).date() - FIRST_DAY).days
        except ValueError:
            return None
        if not 0 <= day < DAYS:
            return None
        found = (FIRST_DAY + timedelta(self._permuted("date", DAYS, day))).strftime(layout)
        return found.lstrip("0") if " " in text else found

    def _social(self, text: str) -> str:
        text = self._characters("social", text)
        while not SOCIAL.fullmatch(text):
            text = self._characters("social", text)
        return text

    def _phone(self, text: str) -> str:
        digits = re.sub("[^0-9]", "", text)
        country = COUNTRY_CODE.match(digits)[0] if text[0] == "+" else ""
        return _laid_out(country + self._characters(f"phone {country}", digits[len(country) :]), text)


def _group_starts(text: str, start: int, end: int) -> list[int]:
    """Places after ``start`` and before ``end`` where a group of digits follows a blank or hyphen."""
    return [i for i in range(start + 1, end) if text[i - 1] in " -" and text[i].isdigit()]


def _laid_out(characters: str, layout: str) -> str:
    """``characters`` with the spaces and punctuation of ``layout``."""
    left = iter(characters)
    return "".join(next(left) if c.isalnum() else c for c in layout)


def pseudonymised(docs: DataFrame, key: str, undo: bool = False) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all other columns stay as they are.

    Covered are e-mail names, payment cards with a valid check digit, account numbers (IBAN) with
    valid check digits, IPv4 addresses, phone and social security numbers, and existing dates from
    1900 to 2099. Mail domains and country codes stay. Text that only looks like such a value but
    fails its check is left alone. Values may stand side by side: each is read by itself, so it has the
    same pseudonym there as alone. A phone number keeps its pseudonym in every layout, and an e-mail name in either case. Of a card and a short number after it, the number stays. ``n_chars`` changes only with the length of addresses and of
    written months, and is brought up to date if the table has it.

    Null and empty texts stay as they are; repeated rows are treated alike; an empty table gives an
    empty result.
    """
    small_batches(docs.sparkSession)
    fields = docs.schema.fields
    at = next(i for i, field in enumerate(fields) if field.name == "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key, undo)
        for batch in batches:
            texts = pa.array([x and names.replace(x) for x in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    done = docs.mapInArrow(run, docs.schema)
    if "n_chars" not in docs.columns:
        return done
    kind = dict(docs.dtypes)["n_chars"]
    return done.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.coalesce(F.length("text"), F.lit(0)).cast(kind)))


def session_key(spark: SparkSession) -> str:
    """The key from the setting ``spark.meridian.pseudonymKey``; without it a new one that nobody knows."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex()


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal data replaced by pseudonyms of the same format."""
    return pseudonymised(read_table(spark, data_dir, "documents"), session_key(spark))
