"""Format-preserving pseudonyms for personal data in texts.

Values that pass their format's check (card and account numbers, phone numbers, network addresses, dates
and the like) are replaced by other valid values of the same format: a keyed Feistel network permutes the
set of values that have the format. The same value becomes the same pseudonym in every document, so links
between documents stay, and whoever holds the key can undo it: the same steps with the network run backwards
restore every value. Everything else in a text is left alone.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import math
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_table

ROUNDS = 8
DIGITS, NOT_ZERO, AREA_START, LOWER = "0123456789", "123456789", "23456789", "abcdefghijklmnopqrstuvwxyz"
AREA_OTHER = "01"
FIRST_DAY, DAYS = datetime.date(1900, 1, 1), 73_049  # up to 2099-12-31

# Characters of an international bank account number, by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24,
    "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29,
    "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23, "TN": 24,
    "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}
_IBANS = "|".join(
    rf"{country}[0-9]{{2}}(?:\ ?[0-9a-z]{{4}}){{{length // 4 - 1}}}" + (rf"\ ?[0-9a-z]{{{length % 4}}}" if length % 4 else "")
    for country, length in IBAN_LENGTHS.items()
)

# One alternative per format, tried in this order. The checks below decide whether a match is such a value.
FORMATS = re.compile(
    # The part of a mail address before @ has at most 64 characters, so long unbroken texts take linear time.
    r"""(?P<email>[a-z0-9][a-z0-9._%+-]{0,63}+@[a-z0-9-]+(?:\.[a-z0-9-]+)*\.[a-z]{2,})
    |(?P<secret>(?<=["'= :])[0-9a-f]{32,128}(?![0-9a-z]))
    |(?P<iban>\b(?=[a-z]{2}[0-9]{2})(?:"""
    + _IBANS
    + r"""|[a-z]{2}[0-9]{2}(?:\ ?[0-9]{4}){2,7}(?:\ ?[0-9]{1,3})?)(?![0-9a-z]))
    |(?P<phone>\+1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])
        |\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])
        |(?<![0-9+.-])(?:\([2-9][0-9]{2}\)\ ?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}(?![0-9]))
    |(?P<ip>(?<![0-9])(?<![0-9][.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9]))
    |(?P<date>(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-][0-9]{4})(?![0-9]|[./-][0-9]))
    |(?P<ssn>(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9]))
    |(?P<card>(?<![0-9])(?<![0-9][.-])(?:[1-9][0-9]{12,18}|[1-9][0-9]{3}(?:[ -][0-9]{4}){3}
        |[1-9][0-9]{3}[ -][0-9]{6}[ -][0-9]{5})(?![0-9]))""",
    re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# What a text must hold for any format to match.
HINT = re.compile(r"@|[0-9][0-9./ ()-]{6}|[0-9a-f]{32}", re.IGNORECASE)


class Feistel:
    """A keyed permutation of the numbers below any given size, or with ``undo`` its inverse."""

    def __init__(self, key: bytes, undo: bool = False):
        self.undo = undo
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def __call__(self, value: int, size: int, tweak: str) -> int:
        """The number that ``value`` becomes among ``size`` numbers; each ``tweak`` has its own permutation."""
        if size < 2:
            return value
        low = math.isqrt(size - 1) + 1
        high = -(-size // low)
        while True:  # the network permutes low * high numbers; follow it until it is back below size
            left, right = divmod(value, low)
            if self.undo:
                for n in reversed(range(0, ROUNDS, 2)):
                    right = (right - self._mixed(n + 1, left, size, tweak)) % low
                    left = (left - self._mixed(n, right, size, tweak)) % high
            else:
                for n in range(0, ROUNDS, 2):
                    left = (left + self._mixed(n, right, size, tweak)) % high
                    right = (right + self._mixed(n + 1, left, size, tweak)) % low
            value = left * low + right
            if value < size:
                return value

    def _mixed(self, n: int, half: int, size: int, tweak: str) -> int:
        message = f"{n}:{half:x}:{size:x}:{tweak}".encode()
        return int.from_bytes(hashlib.blake2b(message, key=self.key, digest_size=64).digest())


def _spelled(text: str, alphabets: list[str], cipher: Feistel, tweak: str) -> str:
    """``text`` with every character that has an alphabet replaced by one of the same alphabet."""
    value, size = 0, 1
    for char, letters in zip(text, alphabets, strict=True):
        if letters:
            value, size = value * len(letters) + letters.index(char), size * len(letters)
    value = cipher(value, size, tweak)
    out = list(text)
    for i in reversed(range(len(text))):
        if alphabets[i]:
            value, at = divmod(value, len(alphabets[i]))
            out[i] = alphabets[i][at]
    return "".join(out)


def _alphabet(char: str) -> str:
    return next((a for a in (DIGITS, LOWER, LOWER.upper()) if char in a), "")


def luhn_digit(digits: str) -> str:
    """The check digit that makes a card number of ``digits`` valid."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refilled(text: str, digits: str) -> str:
    """``text`` with its digits replaced in turn by ``digits``."""
    rest = iter(digits)
    return "".join(next(rest) if c in DIGITS else c for c in text)


def _card(text: str, cipher: Feistel) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = _spelled(digits[:-1], [NOT_ZERO] + [DIGITS] * (len(digits) - 2), cipher, "card")
    return _refilled(text, body + luhn_digit(body))


def iban_check(country: str, body: str) -> str:
    """The two check digits of an account number; letters count as 10 to 35."""
    number = int("".join(str(int(c, 36)) for c in f"{body}{country}00" if c != " "))
    return f"{98 - number % 97:02d}"


def _iban(text: str, cipher: Feistel) -> str | None:
    country, body = text[:2], text[4:]
    if iban_check(country, body) != text[2:4]:
        return None
    body = _spelled(body, [_alphabet(c) for c in body], cipher, f"iban {country.upper()}")
    return f"{country}{iban_check(country, body)}{body}"


def _phone(text: str, cipher: Feistel) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 8 <= len(digits) <= 15:
        return None
    code = re.match(r"\+[0-9]{1,3}(?=[ .(-])|\+[0-9]|", text)[0]
    rest = text[len(code) :]
    # An area or exchange that starts with 2-9 keeps doing so, and so does one that starts with 0 or 1.
    starts = {m.start(): AREA_START if m[0] in AREA_START else AREA_OTHER for m in re.finditer(r"(?<![0-9])[0-9]", rest)}
    alphabets = [starts.get(i, DIGITS) if c in DIGITS else "" for i, c in enumerate(rest)]
    return code + _spelled(rest, alphabets, cipher, f"phone {code}")


def _ip(text: str, cipher: Feistel) -> str | None:
    parts = text.split(".")
    if any(int(p) > 255 or (len(p) > 1 and p[0] == "0") for p in parts):
        return None
    return str(ipaddress.IPv4Address(cipher(int(ipaddress.IPv4Address(text)), 1 << 32, "ip")))


def _date(text: str, cipher: Feistel) -> str | None:
    layouts = ("%Y-%m-%d",) if text[4] == "-" and text[:4].isdigit() else tuple(f"{a}{text[2]}{b}{text[5]}%Y" for a, b in (("%d", "%m"), ("%m", "%d")))
    for layout in layouts:
        try:
            day = (datetime.datetime.strptime(text, layout).date() - FIRST_DAY).days
        except ValueError:
            continue
        while 0 <= day < DAYS:
            day = cipher(day, DAYS, "date")
            moved = FIRST_DAY + datetime.timedelta(days=day)
            # A date that can only be read month first becomes another such date.
            if layout == layouts[0] or moved.day > 12:
                return moved.strftime(layout)
    return None


def _ssn(text: str, cipher: Feistel) -> str | None:
    digits = text.replace("-", "")
    valid = lambda d: d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
    if not valid(digits):
        return None
    while True:
        digits = _spelled(digits, [DIGITS] * 9, cipher, "ssn")
        if valid(digits):
            return _refilled(text, digits)


def _email(text: str, cipher: Feistel) -> str:
    name, _, host = text.partition("@")
    return f"{_spelled(name, [_alphabet(c) for c in name], cipher, f'email {host.lower()}')}@{host}"


def _secret(text: str, cipher: Feistel) -> str | None:
    if text.isdigit() or text.isalpha():
        return None
    hexadecimal = DIGITS + ("ABCDEF" if text.upper() == text else "abcdef")
    if not set(text) <= set(hexadecimal):
        return None
    while True:
        text = _spelled(text, [hexadecimal] * len(text), cipher, "secret")
        if not (text.isdigit() or text.isalpha()):
            return text


REPLACE: dict[str, Callable[[str, Feistel], str | None]] = {
    "email": _email,
    "secret": _secret,
    "iban": _iban,
    "phone": _phone,
    "ip": _ip,
    "date": _date,
    "ssn": _ssn,
    "card": _card,
}


def pseudonymise(text: str, cipher: Feistel) -> tuple[str, list[str]]:
    """The text with its personal values replaced, and the format of each, in order."""
    kinds: list[str] = []
    if not HINT.search(text):
        return text, kinds

    def replaced(match: re.Match) -> str:
        value = REPLACE[match.lastgroup](match[0], cipher)
        if value is None:
            return match[0]
        kinds.append(match.lastgroup)
        return value

    return FORMATS.sub(replaced, text), kinds


def replace_personal_data(
    docs: DataFrame, key: bytes, undo: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's text with personal values replaced by pseudonyms under ``key``, or with ``undo`` restored from them.

    Returns ``doc_id, text, kinds``, one row per input row; ``kinds`` names the format of each replaced
    value in order and is empty for a clean text, which comes back unchanged. A null text stays null.
    Runs with the same key agree. Other columns of the input are not carried and may have any name.
    """

    @F.arrow_udf("struct<text:string,kinds:array<string>>")
    def replaced(texts: pa.Array) -> pa.Array:
        cipher = Feistel(key, undo)
        found = [(None, []) if (t := text.as_py()) is None else pseudonymise(t, cipher) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([t for t, _ in found], pa.string()), pa.array([k for _, k in found], pa.list_(pa.string()))], ["text", "kinds"]
        )

    return docs.select(F.col(id_col).alias("doc_id"), replaced(F.col(text_col)).alias("r")).select("doc_id", "r.text", "r.kinds")


def pseudonymous_documents(spark: SparkSession, base_dir: str, key: bytes = b"replace this key in production") -> DataFrame:
    """All documents with their personal data replaced."""
    return replace_personal_data(read_table(spark, base_dir, "documents"), key)
