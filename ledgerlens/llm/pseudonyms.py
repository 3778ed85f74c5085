"""Format-preserving pseudonyms for personal data in text.

Card, account, phone and social security numbers, IP and e-mail addresses, dates and
credentials are validated and replaced by another value of the same format. The
replacement is a keyed Feistel permutation of all values of the format, so equal
values stay equal across documents and different ones stay different.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import date
from hashlib import blake2b
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlens.llm.frames import add_columns

ROUNDS = 8
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()


class Permutation:
    """Keyed one-to-one maps of ``range(size)`` onto itself, one for each format."""

    def __init__(self, key: bytes):
        self.key = blake2b(key, digest_size=32).digest()

    def _draw(self, kind: str, size: int, turn: int, half: int) -> int:
        data = f"{kind}|{size}|{turn}|{half}".encode()
        return int.from_bytes(blake2b(data, digest_size=64, key=self.key).digest())

    def _feistel(self, value: int, size: int, kind: str, back: bool = False) -> int:
        """Balanced Feistel rounds on two digits of base ``ceil(sqrt(size))``, repeated until in range."""
        base = isqrt(size - 1) + 1 if size > 1 else 1
        while True:
            left, right = divmod(value, base)
            for turn in range(ROUNDS):
                if back:
                    left, right = (right - self._draw(kind, size, ROUNDS - 1 - turn, left)) % base, left
                else:
                    left, right = right, (left + self._draw(kind, size, turn, right)) % base
            value = left * base + right
            if value < size:
                return value

    def other(self, value: int, size: int, kind: str) -> int:
        """The value's successor in a keyed order of the whole range: never the value itself if there are two."""
        return self._feistel((self._feistel(value, size, kind) + 1) % size, size, kind, back=True)

    def spell(self, text: str, alphabets: Sequence[str], kind: str) -> str:
        """Permute a string whose i-th character comes from the i-th alphabet."""
        value = 0
        for char, alphabet in zip(text, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(char)
        value = self.other(value, prod(map(len, alphabets)), kind)
        chars = []
        for alphabet in reversed(alphabets):
            value, i = divmod(value, len(alphabet))
            chars.append(alphabet[i])
        return "".join(reversed(chars))


def _alphabet(char: str) -> str:
    return next((a for a in (DIGITS, LOWER, UPPER) if char in a), char)


def _within(text: str, new: str) -> str:
    """Put new digits in the places of a number's digits, keeping its separators."""
    digits = iter(new)
    return "".join(next(digits) if char in DIGITS else char for char in text)


def _digits(text: str) -> str:
    return "".join(char for char in text if char in DIGITS)


def _luhn(digits: str) -> int:
    """The sum that a valid card number leaves at a multiple of 10."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10


def card(text: str, keyed: Permutation) -> str | None:
    digits = _digits(text)
    if _luhn(digits) or digits[0] not in "3456":
        return None
    body = digits[0] + keyed.spell(digits[1:-1], [DIGITS] * (len(digits) - 2), "card")
    return _within(text, body + str(-_luhn(body + "0") % 10))


def account(text: str, keyed: Permutation) -> str | None:
    """International bank account number."""
    def rest(code: str) -> int:
        return int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97

    plain = text.replace(" ", "")
    if rest(plain) != 1:
        return None
    body = keyed.spell(plain[4:], [_alphabet(char) for char in plain[4:]], "account")
    new = iter(plain[:2] + f"{98 - rest(plain[:2] + '00' + body):02d}" + body)
    return "".join(char if char == " " else next(new) for char in text)


def phone(text: str, keyed: Permutation) -> str | None:
    digits = _digits(text)
    country = len(_digits(re.match(r"(?:\+\d+(?=\D))?", text)[0]))
    if not 10 <= len(digits) <= 15:
        return None
    own = digits[country:]
    return _within(text, digits[:country] + keyed.spell(own, [DIGITS] * len(own), "phone"))


def social(text: str, keyed: Permutation) -> str | None:
    def valid(digits: str) -> bool:
        return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"

    new = _digits(text)
    if not valid(new):
        return None
    while not valid(new := keyed.spell(new, [DIGITS] * 9, "social")):
        pass
    return _within(text, new)


def address(text: str, keyed: Permutation) -> str | None:
    """IPv4 address."""
    parts = [int(part) for part in text.split(".")]
    if max(parts) > 255 or any(len(part) > 1 and part[0] == "0" for part in text.split(".")):
        return None
    return ".".join(map(str, keyed.other(int.from_bytes(bytes(parts)), 1 << 32, "address").to_bytes(4)))


def day(text: str, keyed: Permutation) -> str | None:
    """Full numeric date; a day that could also be a month is read as day first, after a year as last."""
    parts = re.split(r"[-./]", text)
    year_first = len(parts[0]) == 4
    order = (0, 1, 2) if year_first else (2, 1, 0) if int(parts[1]) <= 12 else (2, 0, 1)
    try:
        number = date(*(int(parts[i]) for i in order)).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= number < DAYS:
        return None
    while True:
        number = keyed.other(number, DAYS, "day")
        new = date.fromordinal(FIRST_DAY + number)
        if order != (2, 0, 1) or new.day > 12:  # else it would read as day first
            break
    values = dict(zip(order, (new.year, new.month, new.day), strict=True))
    return "".join(f"{values[i]:0{2 + 2 * (i == order[0])}d}" + text[sum(map(len, parts[:i + 1])) + i:][:1] for i in range(3))


def mail(text: str, keyed: Permutation) -> str | None:
    name, _, domain = text.rpartition("@")
    return keyed.spell(name, [_alphabet(char) for char in name], "mail") + "@" + domain


def _secret_alphabets(value: str) -> list[str]:
    for hexadecimal in (DIGITS + LOWER[:6], DIGITS + UPPER[:6]):
        if set(value) <= set(hexadecimal):
            return [hexadecimal] * len(value)
    return [_alphabet(char) for char in value]


def credential(text: str, keyed: Permutation) -> str | None:
    """The value after a name such as ``token =``, or a cloud access key."""
    at = max((m.end() for m in re.finditer(r"[=:]\s*[\"']?", text[:-8])), default=4)
    value = text[at:]
    own = _secret_alphabets(value)
    while _secret_alphabets(value := keyed.spell(value, own, "credential")) != own:  # else two secrets could become one
        pass
    return text[:at] + value


Kind = Callable[[str, Permutation], str | None]
#: Per search: what a text must contain for it, its pattern with a group per kind, and the kinds.
SEARCHES: tuple[tuple[re.Pattern[str], re.Pattern[str], dict[str, Kind]], ...] = (
    (re.compile("@"), re.compile(r"(?P<mail>[A-Za-z0-9_.+%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"), {"mail": mail}),
    (re.compile("AKIA"), re.compile(r"(?P<credential>\bAKIA[0-9A-Z]{16}\b)"), {"credential": credential}),
    (re.compile("[=:]"), re.compile(r"(?P<credential>(?i:password|passwd|secret|token|api_?key)[\"']?\s*[=:]\s*[\"']?[A-Za-z0-9+/_-]{8,})"),
     {"credential": credential}),
    (re.compile("[0-9]"), re.compile(r"""(?<![\w.+-])(?:
        (?P<account>[A-Z]{2}\d\d(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?)(?!\w)
        |(?P<day>\d{4}([-./])\d\d?\3\d\d?|\d\d?([-./])\d\d?\4\d{4})(?![\w-])
        |(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\w)
        |(?P<social>\d{3}-\d\d-\d{4})(?![\w-])
        |(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3}[ .-]?\d{4}|\+\d{10,15})(?![\w-])
        |(?P<card>\d(?:[ -]?\d){12,18})(?![\w-])
        )""", re.VERBOSE),
     {"account": account, "day": day, "address": address, "social": social, "phone": phone, "card": card}),
)


def pseudonymise(text: str, keyed: Permutation) -> tuple[str, int]:
    """The text with all personal data replaced, and the number of replacements."""
    count = 0

    def replace(match: re.Match[str]) -> str:
        nonlocal count
        new = kinds[match.lastgroup](match[0], keyed)
        count += new is not None
        return match[0] if new is None else new

    for needed, pattern, kinds in SEARCHES:
        if needed.search(text):
            text = pattern.sub(replace, text)
    return text, count


def replace_personal_data(df: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """Replace personal data in a text column and add ``replaced``, the number of replacements.

    Null and empty texts stay as they are, with 0. An input column ``replaced`` is
    replaced. Whoever has the key can undo the permutation; keep it secret.
    """
    at = df.columns.index(text_column)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        keyed = Permutation(key)
        done = [(None, 0) if text is None else pseudonymise(text, keyed) for text in batch.column(at).to_pylist()]
        return [pa.array([text for text, _ in done], pa.string()), pa.array([n for _, n in done], pa.int32())]

    added = T.StructType([T.StructField(text_column, T.StringType()), T.StructField("replaced", T.IntegerType())])
    return add_columns(df, compute, added).select(
        *[c for c in df.columns if c.lower() != "replaced"], "replaced")
