"""Replacing personal data by pseudonyms of the same format.

Card and account numbers, social security and telephone numbers, IP addresses, dates,
mail addresses and secrets are found by pattern and check.  Each is then permuted within its
own format by a keyed Feistel network, so a card number becomes another valid card number
and a date another date.  A permutation gives equal values equal pseudonyms, whichever
document they stand in, and different values different ones; without the key
nobody can go back.

Numbers that fail their check stay as they are: times in milliseconds, book and order numbers.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import re
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
BLOCK = 24  # characters that are permuted at once; longer values are chained
_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY

# By kind, tried in this order at each place: what the value looks like.
PATTERNS = (
    ("email", r"(?<![\w.+-])[\w.+-]+@(?:[\w-]+\.)+[A-Za-z]{2,}"),
    ("secret", r"(?i:password|passwd|pwd|secret|token|api[_-]?key)\s*[:=]\s*[\"']?(?P<secret>[\w+/=-]{8,})|\bAKIA(?P<access>[A-Z0-9]{16})\b"),
    ("iban", r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    ("ip", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)|(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])"),
    ("date", r"(?<![\d-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d-])|(?<![\d/])[0-3]?\d/[0-3]?\d/(?:19|20)\d\d(?![\d/])"),
    ("ssn", r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"),
    ("card", r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"),
    # With a country code, with a trunk zero, or ten digits as in North America.
    ("phone", r"(?<!\w)\+\d(?:[ .-]?\(?\d+\)?){1,6}(?![\w-])|(?<![\w.-])(?:\(0\d{1,4}\)|0\d{1,5})[ /.-]\d{3,8}(?:[ .-]\d{2,8})*(?![\w-])"
              r"|(?<![\w.-])(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-]?)[2-9]\d\d[ .-]?\d{4}(?![\w-])"),
)
_ANY = re.compile("|".join(f"(?P<{kind}_>{pattern})" for kind, pattern in PATTERNS), re.ASCII)
_PHONE, _SSN = (re.compile(dict(PATTERNS)[kind], re.ASCII) for kind in ("phone", "ssn"))
_HINT = re.compile("[0-9@=:]|AKIA")  # no value is without one of these
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
# Calling codes of one and two digits; all others have three.
_CALLING_CODES = re.compile("1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")


class Permutation:
    """A keyed permutation of the numbers from 0 to ``size - 1``, for any size up to 2**256."""

    def __init__(self, key: bytes, domain: str, size: int):
        self.key = hashlib.blake2b(domain.encode(), key=key, digest_size=32).digest()
        self.size = size
        self.low = 1
        while self.low * self.low < size:
            self.low *= 2

    def _round(self, i: int, half: int, tweak: bytes) -> int:
        data = i.to_bytes(1, "big") + tweak + half.to_bytes(32, "big")
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=32).digest(), "big")

    def __call__(self, value: int, tweak: bytes = b"") -> int:
        """The number that ``value`` becomes; each ``tweak`` gives a permutation of its own."""
        # The network permutes a square of a power of two; values outside the wanted range go round again.
        while True:
            left, right = divmod(value, self.low)
            for i in range(ROUNDS):
                left, right = right, (left + self._round(i, right, tweak)) % self.low
            value = left * self.low + right
            if value < self.size:
                return value


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a card number."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        x = int(d) * (2 if i % 2 == 0 else 1)
        total += x - 9 if x > 9 else x
    return str(-total % 10)


class Pseudonymizer:
    """Finds personal data in texts and permutes it."""

    def __init__(self, key: bytes):
        self.key = key
        self.permutations: dict[tuple[str, int], Permutation] = {}

    def _permuted(self, domain: str, value: int, size: int, tweak: bytes = b"") -> int:
        made = self.permutations.get((domain, size))
        if made is None:
            made = self.permutations[domain, size] = Permutation(self.key, domain, size)
        return made(value, tweak)

    def _digits(self, domain: str, digits: str, valid: Callable[[str], object] = lambda digits: True) -> str:
        """Other digits of the same number, which are ``valid`` too."""
        while digits:
            digits = str(self._permuted(f"{domain}{len(digits)}", int(digits), 10 ** len(digits))).zfill(len(digits))
            if valid(digits):
                break
        return digits

    def _characters(self, domain: str, text: str) -> str:
        """Digits and ASCII letters permuted, each within its kind of character; the rest stays.

        Long texts are permuted in blocks, from the first to the last and back again.  Each time a block's
        permutation depends on the blocks before it, so every character depends on all others.
        """
        kinds = [s for c in text for s in _ALPHABETS if c in s]
        characters = [c for c in text if any(c in s for s in _ALPHABETS)]
        blocks = []
        for start in range(0, len(kinds), BLOCK):
            value, size = 0, 1
            for s, c in zip(kinds[start : start + BLOCK], characters[start : start + BLOCK]):
                value, size = value * len(s) + s.index(c), size * len(s)
            blocks.append((value, size))
        for way in ("", "back") if len(blocks) > 1 else ("",):
            seen, done = b"", []
            for value, size in blocks:
                done.append((self._permuted(domain + way, value, size, seen), size))
                seen = hashlib.blake2b(seen + done[-1][0].to_bytes(32, "big"), digest_size=16).digest()
            blocks = done[::-1] if len(done) > 1 else done
        made = []
        for i, (value, _) in enumerate(blocks):
            block = []
            for s in reversed(kinds[i * BLOCK : (i + 1) * BLOCK]):
                value, at = divmod(value, len(s))
                block.append(s[at])
            made += reversed(block)
        left = iter(made)
        return "".join(next(left) if any(c in s for s in _ALPHABETS) else c for c in text)

    @staticmethod
    def _refilled(text: str, digits: str) -> str:
        left = iter(digits)
        return "".join(next(left) if c.isdigit() else c for c in text)

    def _email(self, text: str) -> str:
        name, _, host = text.rpartition("@")
        host, _, top = host.rpartition(".")
        return f"{self._characters('name', name)}@{self._characters('host', host)}.{top}"

    def _ip(self, text: str) -> str | None:
        try:
            address = ipaddress.ip_address(text)
        except ValueError:
            return None
        value, size = int(address), 1 << address.max_prefixlen
        if address.version == 6 and value < 2:
            return None  # "::" and "::1" name no one
        return str(type(address)(self._permuted(f"ip{address.version}", value, size)))

    def _iban(self, text: str) -> str | None:
        def rest(number: str) -> int:
            return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97

        if rest(text.replace(" ", "")) != 1:
            return None
        made = self._characters("iban", text[4:])
        check = 98 - rest(f"{text[:2]}00{made}".replace(" ", ""))
        return f"{text[:2]}{check:02}{made}"

    def _ssn(self, text: str) -> str:
        made = self._digits("ssn", text.replace("-", ""), lambda d: _SSN.fullmatch(f"{d[:3]}-{d[3:5]}-{d[5:]}"))
        return self._refilled(text, made)

    def _date(self, text: str) -> str | None:
        for form in ("%Y-%m-%d",) if "-" in text else ("%m/%d/%Y", "%d/%m/%Y"):
            try:
                day = datetime.datetime.strptime(text, form).date()
            except ValueError:
                continue
            while True:
                moved = self._permuted("date", day.toordinal() - _FIRST_DAY, _DAYS)
                day = datetime.date.fromordinal(moved + _FIRST_DAY)
                # Day first is only read where month first is impossible, so it stays so.
                if form[:2] != "%d" or day.day > 12:
                    return day.strftime(form)
        return None

    @staticmethod
    def _card_end(text: str, start: int, end: int) -> int:
        """Where the card number at ``start`` ends, if other digits up to ``end`` may follow it.

        That is the first border of digit groups with a valid check digit, so a card ends at
        the same place whatever follows it.  Without one, another value that follows is left out.
        """
        borders = [i for i in range(start, end) if text[i] in " -" and sum(map(str.isdigit, text[start:i])) >= 13]
        for border in (*borders, end):
            digits = re.sub(r"\D", "", text[start:border])
            if luhn_digit(digits[:-1]) == digits[-1]:
                return border
        for border in borders:
            after = _ANY.match(text, border + 1)
            if after and after.lastgroup in ("ip_", "date_"):
                return border
        return end

    def _card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        # Payment cards start with 2 to 6, and those of 13 digits with 4.
        issued = digits[0] in "23456" if len(digits) > 13 else digits[0] == "4"
        if not issued or luhn_digit(digits[:-1]) != digits[-1]:
            return None
        body = digits[0] + self._digits("card", digits[1:-1])
        return self._refilled(text, body + luhn_digit(body))

    def _phone(self, text: str) -> str | None:
        """Calling code and trunk zeros stay, so the pseudonym doesn't depend on how the number is written."""
        digits = re.sub(r"\D", "", text)
        if not 8 <= len(digits) <= 15:
            return None
        kept = re.match("0*", digits)[0]
        if text[0] == "+" or kept == "00":
            code = _CALLING_CODES.match(digits, len(kept))
            kept = digits[: code.end() if code else len(kept) + 3]
        number = digits[len(kept) :]
        american = kept in ("", "1", "001")
        valid = re.compile("[2-9]..[2-9]" if american and re.match("[2-9]..[2-9]", number) else "[1-9]" if number[:1] != "0" else "")
        return self._refilled(text, kept + self._digits("phone", number, valid.match))

    def __call__(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with pseudonyms, and how many of each kind."""
        counts: Counter = Counter()

        parts, at = [], 0
        match = _ANY.search(text) if _HINT.search(text) else None
        while match:
            kind, (start, end) = match.lastgroup.rstrip("_"), match.span()
            if kind == "secret":
                start, end = match.span("secret" if match["secret"] else "access")
                made = self._characters("secret", text[start:end])
            elif kind == "card":
                end = self._card_end(text, start, end)
                made = self._card(text[start:end])
                phone = _PHONE.match(text, start) if made is None else None
                if phone:
                    kind, end, made = "phone", phone.end(), self._phone(phone[0])
            else:
                made = getattr(self, f"_{kind}")(text[start:end])
            if made is not None:
                counts[kind] += 1
                parts += text[at:start], made
                at = end
            match = _ANY.search(text, end)
        return "".join(parts) + text[at:], dict(counts)


def pseudonymize(docs: DataFrame, key: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id, its ``text`` with pseudonyms, ``n_replaced`` and the number of each kind in ``kinds``.

    Null stays null and empty stays empty.  Rows that repeat get a row each; other
    columns are ignored.  Keep ``key`` secret, and keep it: only the same key gives
    the same pseudonyms again.
    """

    def run(batches):
        change = Pseudonymizer(key)
        for batch in batches:
            rows = [(None, {}) if t is None else change(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([t for t, _ in rows], pa.string()),
                    pa.array([sum(n.values()) for _, n in rows], pa.int64()),
                    pa.array([list(n.items()) for _, n in rows], pa.map_(pa.string(), pa.int64())),
                ],
                names=["id", "text", "n_replaced", "kinds"],
            )

    slim = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = f"id {slim.schema['id'].dataType.simpleString()}, text string, n_replaced bigint, kinds map<string,bigint>"
    return slim.mapInArrow(run, schema).withColumnRenamed("id", doc_id)
