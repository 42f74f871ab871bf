"""Personal data in texts, disguised forms included, by its place in the source text.

Four kinds are looked for: e-mail addresses, IPv4 addresses, card numbers and
phone numbers. They are first found as written. Then a chain of transducers
rewrites the text towards its plain form: lookalike characters become ASCII,
invisible ones go, spelled digits become digits, and "name (at) host dot org"
becomes an address. Each transducer keeps a list of what it changed, so a span
of the rewritten text leads back to the characters that it was written with.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL_CHARS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What a digit adds to the card checksum when it is doubled.
DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

#: Cyrillic and Greek letters, and signs, that look like an ASCII character.
LOOKALIKES = {
    "а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "о": "o", "р": "p", "ѕ": "s", "у": "y",
    "х": "x", "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "К": "K", "М": "M", "О": "O", "Р": "P",
    "Т": "T", "Х": "X", "α": "a", "ι": "i", "ν": "v", "ο": "o", "ρ": "p", "Α": "A", "Β": "B", "Ε": "E", "Η": "H",
    "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Χ": "X", "Ζ": "Z", "․": ".", "。": ".",
    "‐": "-", "‑": "-", "–": "-", "−": "-", " ": " ", " ": " ", " ": " ",
}
#: Soft hyphen, zero-width characters and the byte order mark.
INVISIBLE = "­​‌‍⁠﻿"
#: Zero to nine in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
AT_WORDS, DOT_WORDS = ("at", "arroba", "arobase"), ("dot", "punkt", "point", "punto")
#: Words after a plain "at" that begin a place, not a host name.
ARTICLES = ("a", "an", "the", "this", "that", "my", "our", "your", "his", "her", "their")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(DOUBLED[v] for v in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right. Each ``@`` is looked at once, with what stands before and after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(LOCAL_CHARS))
        free = at + 1
        if start < at and (host := HOST.match(text, at + 1)):
            yield Span("email", start, host.end())
            free = host.end()
        at = text.find("@", free)


def plain_spans(text: str) -> list[Span]:
    """Personal data as written: leftmost matches of each kind that don't overlap, without those that fail a check."""
    found = list(emails(text))
    for m in IP.finditer(text):
        parts = (part.lstrip("0") for part in m[0].split("."))
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(Span("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(Span("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(Span("phone", *m.span()))
    return found


class Edit(NamedTuple):
    """``text[start:end]`` was replaced by ``new``."""

    start: int
    end: int
    new: str


class Rewritten:
    """A text after some edits, with the way back from its places to those of the source."""

    def __init__(self, source: str, edits: list[Edit]):
        parts, done, length = [], 0, 0
        self.edits, self.starts, self.ends = edits, [], []
        for start, end, new in edits:
            parts += [source[done:start], new]
            length += start - done
            self.starts.append(length)
            length += len(new)
            self.ends.append(length)
            done = end
        self.text = "".join([*parts, source[done:]])

    def back(self, span: Span) -> Span:
        """The span of source characters that a span of the rewritten text stands for."""
        i = bisect_right(self.ends, span.start)  # the first edit that ends after the start
        if i < len(self.edits) and self.starts[i] <= span.start:
            start = self.edits[i].start
        else:
            start = span.start + (self.edits[i - 1].end - self.ends[i - 1] if i else 0)
        i = bisect_left(self.starts, span.end) - 1  # the last edit that starts before the end
        if i >= 0 and self.ends[i] >= span.end:
            end = self.edits[i].end
        else:
            end = span.end + (self.edits[i].end - self.ends[i] if i >= 0 else 0)
        return Span(span.kind, start, end)


def _any(words: tuple[str, ...] | list[str]) -> str:
    return "(?:" + "|".join(sorted(words, key=len, reverse=True)) + ")"


CHARACTERS = {**LOOKALIKES, **dict.fromkeys(INVISIBLE, ""),
              **{chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}}  # full-width forms
UNUSUAL = re.compile("[" + re.escape("".join(CHARACTERS)) + "]")

DIGITS = {word: str(value) for words in DIGIT_WORDS for value, word in enumerate(words.split())}
DIGIT = rf"(?:{_any(list(DIGITS))}(?![^\W_])|[0-9]+)"
DOT = rf"(?:\.|\ {_any(DOT_WORDS)}\ )"
SPELLED = re.compile(rf"(?<![^\W_])(?:plus\ |\+\ ?)?{DIGIT}(?:(?:[ -]|{DOT}){DIGIT})+", re.IGNORECASE)
SPELLED_PART = re.compile(rf"(?P<plus>plus\ )|(?P<dot>{DOT})|(?P<digit>{_any(list(DIGITS))})|(?P<gap>[ -])", re.IGNORECASE)

LABEL = r"[A-Za-z0-9-]{1,63}"
IN_BRACKETS = r"\s{{0,2}}[\[({{<]\s?{}\s?[\])}}>]\s{{0,2}}"
HIDDEN_AT = IN_BRACKETS.format(rf"(?:@|{_any(AT_WORDS)})")
HIDDEN_DOT = rf"(?:{IN_BRACKETS.format(rf'(?:\.|{_any(DOT_WORDS)})')}|\s{_any(DOT_WORDS)}\s)"
#: An address after its first part: a sign or a bracketed word before any host, or a plain "at" before a spelled dot.
ADDRESS = re.compile(
    rf"(?<=[A-Za-z0-9_%+-])(?:(?P<at>{HIDDEN_AT}|@)(?={LABEL}(?:\.|{HIDDEN_DOT})[A-Za-z0-9])"
    rf"|(?P<word>\s{_any(AT_WORDS)}\s)(?!{_any(ARTICLES)}\s)(?={LABEL}{HIDDEN_DOT}[A-Za-z]))"
    rf"(?P<host>{LABEL}(?:(?:\.|{HIDDEN_DOT}){LABEL})+)", re.IGNORECASE)
DOT_IN_HOST = re.compile(HIDDEN_DOT, re.IGNORECASE)
#: A dot word in a name before the sign: "jane dot doe (at) ...".
DOT_IN_NAME = re.compile(rf"(?<=[A-Za-z0-9]){HIDDEN_DOT}(?={LABEL}(?:{HIDDEN_AT}|@))", re.IGNORECASE)


def usual_characters(text: str) -> list[Edit]:
    """Lookalikes and full-width forms to ASCII; invisible characters to nothing."""
    return [] if text.isascii() else [Edit(*m.span(), CHARACTERS[m[0]]) for m in UNUSUAL.finditer(text)]


def written_digits(text: str) -> list[Edit]:
    """Runs of spelled digits to numerals: "plus four nine" to "+49", "one dot two" to "1.2"."""
    edits = []
    for run in SPELLED.finditer(text):
        if any(c.isalpha() for c in run[0]):
            for m in SPELLED_PART.finditer(text, *run.span()):
                new = {"plus": "+", "dot": ".", "gap": ""}.get(m.lastgroup)
                edits.append(Edit(*m.span(), DIGITS[m[0].lower()] if new is None else new))
    return edits


def plain_addresses(text: str) -> list[Edit]:
    """"name (at) host dot org" to "name@host.org"."""
    edits = []
    for m in ADDRESS.finditer(text):
        sign = "at" if m["at"] else "word"
        edits.append(Edit(*m.span(sign), "@"))
        edits += [Edit(*dot.span(), ".") for dot in DOT_IN_HOST.finditer(text, *m.span("host"))]
    if edits:
        edits += [Edit(*m.span(), ".") for m in DOT_IN_NAME.finditer(text)]
        edits = sorted(set(edits))
        edits = [e for before, e in zip([None, *edits], edits) if before is None or e.start >= before.end]
    return edits


TRANSDUCERS: tuple[Callable[[str], list[Edit]], ...] = (usual_characters, written_digits, plain_addresses)


def disguised_spans(text: str) -> list[Span]:
    """Personal data that shows once the text is rewritten, by its place in ``text``.

    Such a span has to stand apart from other letters and digits, as half a
    word of another script may look like an address.
    """
    steps: list[Rewritten] = []
    for transducer in TRANSDUCERS:
        now = steps[-1].text if steps else text
        if edits := transducer(now):
            steps.append(Rewritten(now, edits))
    if not steps:
        return []
    found, last = [], steps[-1].text
    for span in plain_spans(last):
        if not (last[span.start - 1:span.start].isalnum() or last[span.end:span.end + 1].isalnum()):
            for step in reversed(steps):
                span = step.back(span)
            found.append(span)
    return found


def all_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """``(kind, start, end, plain)`` by kind and place; disguised ones are those that no plain one covers."""
    plain = plain_spans(text)
    rows = [(*span, True) for span in plain]
    for new in set(disguised_spans(text)):
        if not any(p.kind == new.kind and p.start <= new.start and new.end <= p.end for p in plain):
            rows.append((*new, False))
    return sorted(rows, key=lambda row: (KINDS.index(row[0]), *row[1:3]))


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``personal_data`` to every row: its spans as ``(kind, start, end, plain)``, by kind and then place.

    Kinds come in the order of ``KINDS``; places count code points, the end
    excluded. ``plain`` tells spans found as written from disguised ones. A
    disguised span may reach beyond a plain one that holds only a part of it.
    Null and empty texts have no spans. An existing column of that name is
    replaced, all others pass through.
    """
    @F.pandas_udf("array<struct<kind:string,start:int,end:int,plain:boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(all_spans)

    return docs.withColumn("personal_data", spans(F.coalesce(F.col(text_column), F.lit(""))))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts and a digest of the plain spans, then all spans, disguised ones too."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    plain = F.filter("personal_data", lambda s: s["plain"])
    counts = [count_of(F.col("plain"), kind).alias(f"n_{kind}") for kind in KINDS]
    return (found.select("doc_id", "personal_data", plain.alias("plain"))
            .select("doc_id", *counts, F.sha2(span_list(F.col("plain")), 256).alias("base_sha256"),
                    span_list(F.col("personal_data")).alias("spans")))
