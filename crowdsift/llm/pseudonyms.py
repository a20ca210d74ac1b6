"""Format-preserving pseudonyms for personal data in texts.

Each recognised value is checked for validity, read as an integer of its own format's range, and
permuted within that range by a keyed Feistel network with cycle walking. A pseudonym therefore looks
like the value it replaces and passes the same checks, and equal values get equal pseudonyms in every
document, so records stay linked without revealing whom they are about.

| kind | valid if | what is permuted |
|---|---|---|
| card | 13 to 19 digits whose Luhn checksum holds | all digits but the last, which is recomputed |
| phone | `+`, country code, 7 to 14 more digits | the digits after the country code |
| local | a national phone number, as (212) 555-0147, 212-555-0147 or 020 7946 0958 | the digits behind the area code and the next digit |
| iban | an account number whose checksum holds | digits and letters after the check digits, which are recomputed |
| ssn | a social security number, as 123-45-6789, of the ranges in use | its place among all valid numbers |
| ip | four numbers up to 255 | all 32 bits |
| date | a calendar date from 1900 to 2099, as 2024-01-31, 31/01/2024 or 31.01.2024 | the day, within those years |
| email | one `@` and a dotted domain | letters and digits before the `@` |
| secret | letters and digits assigned to a name such as token, password or key | its letters and digits |

A card number may stand next to other numbers. In a run of digit groups, one group that passes the check
alone is the card number. Else the whole run is tried, then its shorter parts, longest first from each
group on. Account numbers are found in the same way. The search goes on right behind what was replaced.

Defined cases: a null text stays null; values that fail their check stay as they are; separators, signs
and letter case stay in place. Values with only a few possible forms (a one-letter mailbox) can map to
themselves. Work grows in proportion to the text's length, also without any white space.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import string
import warnings
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crowdsift.llm import tables

KEY_SETTING = "spark.crowdsift.pseudonymKey"
ROUNDS = 8
_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY

# One alternative for each kind of value.
PATTERN = re.compile(
    r"(?P<email>(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"
    r"|(?P<secret>(?<![A-Za-z])(?:token|secret|password|passwd|pwd|api[_-]?key|key)\s*[=:]\s*[\"']?[A-Za-z0-9_+/-]{8,})"
    r"|(?P<phone>\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"  # then other country codes, up to an ip
    r"|\+\d{1,3}(?:[ .-]?(?!\d{1,3}(?:\.\d{1,3}){3}(?!\d))\(?\d{2,4}\)?){2,5}(?!\d))"
    r"|(?P<iban>(?<![A-Za-z0-9])(?-i:[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9]))"
    r"|(?P<ssn>(?<!\d)(?<!\d-)\d{3}-\d\d-\d{4}(?!-?\d))"
    r"|(?P<local>(?<!\d)(?<!\d[.-])(?:\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\d{3}(?P<a>[.-])\d{3}(?P=a)\d{4}"
    r"|0\d{1,4}(?P<b>[ .-])\d{2,4}(?:(?P=b)\d{2,4}){1,3})(?![.-]?\d))"
    r"|(?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d))"
    r"|(?P<date>(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?!\d))"
    r"|(?P<card>(?<!\d)\d(?:[ -]?\d){12,18}(?!\d))",
    re.IGNORECASE,
)
_FIRST_GROUP = re.compile(r"[+(]?(?:\d+|[A-Za-z]+\d*)")
_LONG_GROUP = re.compile(r"\d{13,}")
_LAST_GROUP = re.compile(r"[ -][A-Z0-9]+\Z")


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of the integers below `size`."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            block = right.to_bytes(half // 8 + 1, "big") + bytes([turn]) + size.to_bytes(size.bit_length() // 8 + 1, "big")
            digest = hashlib.blake2b(block, key=key, digest_size=half // 8 + 1).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _permute_characters(text: str, key: bytes, alphabets: tuple[str, ...]) -> str:
    """Permute the characters that belong to one of the alphabets; each stays within its own."""
    places = [(i, a, a.index(c)) for i, c in enumerate(text) for a in alphabets if c in a]
    size = value = 0
    for _, alphabet, code in places:
        value = value * len(alphabet) + code
        size = (size or 1) * len(alphabet)
    if size < 2:
        return text
    value, out = permute(value, size, key), list(text)
    for i, alphabet, _ in reversed(places):
        value, code = divmod(value, len(alphabet))
        out[i] = alphabet[code]
    return "".join(out)


def _characters(text: str, key: bytes) -> str:
    return _permute_characters(text, key, (string.digits, string.ascii_lowercase, string.ascii_uppercase))


def luhn_digit(digits: str) -> str:
    """The check digit that completes these digits."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        doubled = int(c) * (2 - i % 2)
        total += doubled - 9 if doubled > 9 else doubled
    return str(-total % 10)


def _card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    if len(digits) < 13 or luhn_digit(digits[:-1]) != digits[-1]:
        return text
    changed = _permute_characters(digits[:-1], key, (string.digits,))
    rest = iter(changed + luhn_digit(changed))
    return re.sub(r"\d", lambda _: next(rest), text)


def _phone(text: str, key: bytes) -> str:
    code = re.match(r"\+\d{1,3}", text)[0]
    rest = text[len(code) :]
    if not 7 <= len(re.sub(r"\D", "", rest)) <= 14:
        return text
    return code + _permute_characters(rest, key, (string.digits,))


def _local(text: str, key: bytes) -> str:
    if not 9 <= len(re.sub(r"\D", "", text)) <= 11:
        return text
    start = re.match(r"\(?\d+\W+\d", text).end()
    return text[:start] + _permute_characters(text[start:], key, (string.digits,))


def iban_check(country: str, account: str) -> str:
    """The two check digits of an account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{account}{country}00')) % 97:02}"


def _iban(text: str, key: bytes) -> str:
    plain = text.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if not 11 <= len(account) <= 30 or iban_check(country, account) != check:
        return text
    changed = _characters(account, key)
    rest = iter(country + iban_check(country, changed) + changed)
    return "".join(c if c == " " else next(rest) for c in text)


def _ssn(text: str, key: bytes) -> str:
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return text
    place = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    place, serial = divmod(permute(place, 898 * 99 * 9999, key), 9999)
    area, group = divmod(place, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _ip(text: str, key: bytes) -> str:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return text
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key).to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str:
    form = "%Y-%m-%d" if text[4] == "-" else f"%d{text[2]}%m{text[2]}%Y"
    try:
        day = datetime.datetime.strptime(text, form).date().toordinal() - _FIRST_DAY
    except ValueError:
        return text
    if not 0 <= day < _DAYS:
        return text
    return datetime.date.fromordinal(permute(day, _DAYS, key) + _FIRST_DAY).strftime(form)


def _email(text: str, key: bytes) -> str:
    name, _, domain = text.partition("@")
    return f"{_characters(name, key)}@{domain}"


def _secret(text: str, key: bytes) -> str:
    value = re.search(r"[A-Za-z0-9_+/-]+$", text)
    if re.fullmatch("[0-9a-f]+", value[0]):
        return text[: value.start()] + _permute_characters(value[0], key, ("0123456789abcdef",))
    return text[: value.start()] + _characters(value[0], key)


_KINDS: dict[str, Callable[[str, bytes], str]] = {
    "email": _email, "secret": _secret, "phone": _phone, "local": _local, "iban": _iban, "ssn": _ssn,
    "ip": _ip, "date": _date, "card": _card,
}


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: bytes) -> str:
    """The value that replaces a matched one; the same value if its check fails."""
    return _KINDS[kind](value, hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest())


def pseudonymise(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with pseudonyms, and the kind of each replaced value in order."""
    kinds: list[str] = []
    parts, done, at = [], 0, 0
    while match := PATTERN.search(text, at):
        kind, value, start = match.lastgroup, match[0], match.start()
        if kind == "card" and (alone := _LONG_GROUP.search(value)) and pseudonym(kind, alone[0], key) != alone[0]:
            value, start = alone[0], start + alone.start()
        new = pseudonym(kind, value, key)
        while kind in ("card", "iban", "local") and new == value and (last := _LAST_GROUP.search(value)):
            value = value[: last.start()]
            new = pseudonym(kind, value, key)
        if new != value:
            kinds.append(kind)
            parts += [text[done:start], new]
            done = at = start + len(value)
        else:  # the groups behind the first may begin another value
            group = _FIRST_GROUP.match(text, start)
            at = group.end() if group else match.end()
    return "".join([*parts, text[done:]]), kinds


_DIGIT_OR_AT = re.compile(r"[0-9@]|(?i:token|secret|passw|pwd|key)")


def _replace(batches: Iterator[pa.RecordBatch], key: bytes, column: str, kinds_column: str | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, kinds = [], []
        for text in batch[column].to_pylist():
            found: list[str] = []
            if text and _DIGIT_OR_AT.search(text):
                text, found = pseudonymise(text, key)
            texts.append(text)
            kinds.append(found)
        at = batch.schema.get_field_index(column)
        columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
        names = list(batch.schema.names)
        if kinds_column:
            columns.append(pa.array(kinds, pa.list_(pa.string())))
            names.append(kinds_column)
        yield pa.RecordBatch.from_arrays(columns, names=names)


def session_key(spark: SparkSession) -> bytes:
    """The secret of this corpus, from the session setting; pseudonyms of different keys don't match."""
    secret = spark.conf.get(KEY_SETTING, None)
    if not secret:
        warnings.warn(f"{KEY_SETTING} is not set: anyone can compute these pseudonyms", stacklevel=2)
        secret = "crowdsift"
    return hashlib.blake2b(secret.encode(), digest_size=32).digest()


def replace_personal_data(docs: DataFrame, key: bytes, column: str = "text", kinds_column: str | None = None) -> DataFrame:
    """The same rows and columns with pseudonyms in `column`; `kinds_column`, if named, is added and
    lists the kinds of the values replaced."""
    added = [T.StructField(kinds_column, T.ArrayType(T.StringType()))] if kinds_column else []
    schema = T.StructType([*docs.schema.fields, *added])
    return docs.mapInArrow(lambda batches: _replace(batches, key, column, kinds_column), schema)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data, and what kinds were replaced."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, session_key(spark), kinds_column="kinds")
