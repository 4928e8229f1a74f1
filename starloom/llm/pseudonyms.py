"""Replace personal data by pseudonyms of the same format.

A value is read as a number within the range of its format, that number is permuted by a keyed
Feistel network, and the result is written in the same format. Equal values get equal
pseudonyms in every document, different values different ones, and checks such as a card's last
digit still hold. Candidates must be valid for their kind before they are replaced.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator
from math import prod

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.names import free_name

ROUNDS = 8


class Permutation:
    """Keyed permutations of 0..size-1 for any size; ``purpose`` separates the kinds of data."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key).digest()

    def __call__(self, value: int, size: int, purpose: str) -> int:
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for step in range(ROUNDS):
                message = f"{purpose}:{size}:{step}:{right}".encode()
                digest = hashlib.blake2b(message, key=self.key, digest_size=(half + 7) // 8 + 8)
                left, right = right, left ^ (int.from_bytes(digest.digest()) & mask)
            value = left << half | right
            # Walking on from outside the range ends inside it, as the network permutes.
            if value < size:
                return value


def characters(text: str, permute: Permutation, purpose: str, alphabet: str | None = None) -> str:
    """Permute letters among letters and digits among digits; all else and the case stay.

    Texts of over 256 characters are permuted piece by piece.
    """
    if len(text) > 256:
        return "".join(characters(text[at:at + 256], permute, f"{purpose}:{at}", alphabet)
                       for at in range(0, len(text), 256))
    kinds = [alphabet or ("0123456789" if c.isdigit() else "abcdefghijklmnopqrstuvwxyz")
             if c.isascii() and c.isalnum() else "" for c in text]
    number = 0
    for c, kind in zip(text.lower(), kinds):
        if kind:
            number = number * len(kind) + kind.index(c)
    shape = "".join("." if not k else "9" if len(k) == 10 else "a" for k in kinds)
    number = permute(number, prod(len(k) for k in kinds if k), f"{purpose}:{shape}")
    out = []
    for c, kind in zip(reversed(text), reversed(kinds)):
        if kind:
            number, at = divmod(number, len(kind))
            out.append(kind[at].upper() if c.isupper() else kind[at])
        else:
            out.append(c)
    return "".join(reversed(out))


def _refill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in pattern)


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(text: str, permute: Permutation) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = characters(digits[:-1], permute, "card")
    return _refill(text, body + luhn_digit(body))


def _iban(text: str, permute: Permutation) -> str | None:
    plain = text.replace(" ", "")
    remainder = lambda s: int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97
    if not 15 <= len(plain) <= 34 or remainder(plain) != 1:
        return None
    body = characters(plain[4:], permute, "iban" + plain[:2])
    whole = iter(plain[:2] + f"{98 - remainder(plain[:2] + '00' + body):02d}" + body)
    return "".join(c if c == " " else next(whole) for c in text)


def _ssn(text: str, permute: Permutation) -> str | None:
    area, group, serial = (int(x) for x in text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = 898  # 001 to 899 without 666
    number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    number, serial = divmod(permute(number, areas * 99 * 9999, "ssn"), 9999)
    area, group = divmod(number, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _address(text: str, permute: Permutation) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    number = permute(int.from_bytes(bytes(parts)), 1 << 32, "ip")
    return ".".join(map(str, number.to_bytes(4)))


FIRST_DAY, DAYS = dt.date(1900, 1, 1), (dt.date(2100, 1, 1) - dt.date(1900, 1, 1)).days


def _date(text: str, permute: Permutation) -> str | None:
    a, mark, b, _, c = re.split(r"([-/.])", text)
    year_first = len(a) == 4
    month_first = not year_first and int(b) > 12
    year, month, day = (a, b, c) if year_first else (c, a, b) if month_first else (c, b, a)
    try:
        number = (dt.date(int(year), int(month), int(day)) - FIRST_DAY).days
    except ValueError:
        return None
    if not 0 <= number < DAYS:
        return None
    while True:
        number = permute(number, DAYS, "date")
        new = FIRST_DAY + dt.timedelta(number)
        # With a smaller day, a month-first pseudonym would read as another, day-first date.
        if not month_first or new.day > 12:
            break
    order = ("%Y", "%m", "%d") if year_first else ("%m", "%d", "%Y") if month_first else ("%d", "%m", "%Y")
    return new.strftime(mark.join(order))


def _phone(text: str, permute: Permutation) -> str | None:
    country = re.match(r"\+\d{1,3}(?=\D)|", text)[0]
    local = text[len(country):]
    if not 7 <= sum(map(str.isdigit, text)) <= 15:
        return None
    return country + characters(local, permute, "phone")


def _email(text: str, permute: Permutation) -> str | None:
    name, at, domain = text.partition("@")
    own = name.lstrip("._%+-")  # punctuation in front is no part of the address
    return name[:len(name) - len(own)] + characters(own, permute, "email") + at + domain if own else None


def _secret(text: str, permute: Permutation) -> str | None:
    if text.isalpha() or len(set(text.lower())) < 6:
        return None
    hexadecimal = re.fullmatch(r"[0-9a-fA-F]+", text)
    return characters(text, permute, "secret", "0123456789abcdef" if hexadecimal else None)


# Kind, pattern and replacement; at one place the first kind whose value is valid applies. A group
# named ``run`` in a look-ahead may take in what stands behind the value: the run is tried whole, then
# without its last groups, and again from each later place where the pattern fits.
KINDS: list[tuple[str, str, Callable[[str, Permutation], str | None]]] = [
    # Starts at the first character of a run only, and never goes back in it: long runs are read once.
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+", _email),
    ("secret", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{32,}(?![A-Za-z0-9_-])", _secret),
    ("iban", r"\b(?=(?P<run>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b)", _iban),
    # The usual groups of a card come first, so that an expiry date or code next to it stays apart.
    ("card", r"(?<!\d)(?=(?P<run>\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{4,5})|\d{13,19})(?!\d))", _card),
    ("card", r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])", _card),
    ("card", r"(?<!\d)(?=(?P<run>\d{4,}([ -])\d{4,}(?:\2\d{4,}){0,2}(?:\2\d{1,3})?)(?!\d))", _card),
    ("ssn", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _ssn),
    ("ip", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    ("date", r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}([/.-])\d{2}\1\d{4})(?![\d/-])", _date),
    ("phone", r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
              r"|(?=(?P<run>\+\d{1,3}(?:[ .-]?\d{2,4}){2,5})(?!\d))"
              r"|(?<![\d-])\d{3}[.-]\d{3}[.-]\d{4}(?!\d)", _phone),
]
_kinds = [(kind, re.compile(pattern), replace) for kind, pattern, replace in KINDS]
_any = re.compile(r"[0-9@]")
_last_group = re.compile(r"[ .-][^ .-]+$")


def _candidates(found: re.Match) -> Iterator[str]:
    """The matched text; a run is followed by what is left of it without its last groups."""
    run = found.groupdict().get("run")
    yield run or found[0]
    while run and (cut := _last_group.search(run)):
        run = run[:cut.start()]
        yield run


def pseudonymise(text: str | None, permute: Permutation) -> tuple[str | None, list[dict]]:
    """The text with pseudonyms, and what was replaced: kind, start and end in the original."""
    if not text or not _any.search(text):
        return text, []
    taken: list[tuple[int, int, str, str]] = []
    covered = bytearray(len(text))
    for kind, pattern, replace in _kinds:
        for m in pattern.finditer(text):
            for value in _candidates(m):
                start, end = m.start(), m.start() + len(value)
                if covered.find(1, start, end) < 0:
                    new = replace(value, permute)
                    if new is not None:
                        covered[start:end] = b"\1" * (end - start)
                        taken.append((start, end, kind, new))
                        break
    out, at = [], 0
    for start, end, _, new in sorted(taken):
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]]), [{"kind": k, "start": a, "end": b} for a, b, k, _ in sorted(taken)]


def replace_personal_data(docs: DataFrame, key: str, text: str = "text",
                          output: str = "private") -> DataFrame:
    """Add a struct of the new ``text`` and the ``found`` spans of each whole text.

    A null text stays null. Keep ``key`` secret: whoever has it can undo the pseudonyms.
    """
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        permute = Permutation(key.encode())
        for batch in texts:
            yield pd.DataFrame([pseudonymise(t, permute) for t in batch], columns=["text", "found"])

    result = "text string, found array<struct<kind:string,start:int,end:int>>"
    return docs.withColumn(output, F.pandas_udf(run, result).asNondeterministic()(F.col(text)))


def _session_key(docs: DataFrame) -> str:
    """The session's ``spark.starloom.pseudonym.key``; without it, a key anyone can read here."""
    return docs.sparkSession.conf.get("spark.starloom.pseudonym.key", "set your own key")


def private_documents(docs: DataFrame) -> DataFrame:
    """Each document's text with pseudonyms and the number of replaced values."""
    made = replace_personal_data(docs.select("doc_id", "text"), _session_key(docs))
    return made.select("doc_id", "private.text", F.size("private.found").alias("n_replaced"),
                       F.array_join(F.array_sort(F.array_distinct("private.found.kind")), ",")
                       .alias("kinds"))


def with_pseudonyms(docs: DataFrame) -> DataFrame:
    """``docs`` with pseudonyms in the texts and ``n_chars`` counted anew."""
    private = free_name(docs, "private")
    made = replace_personal_data(docs, _session_key(docs), output=private)
    changes = {"text": F.col(f"{private}.text")}
    if "n_chars" in docs.columns:
        changes["n_chars"] = F.when(F.size(f"{private}.found") > 0, F.length(f"{private}.text")
                                    ).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return made.withColumns(changes).select(docs.columns)
