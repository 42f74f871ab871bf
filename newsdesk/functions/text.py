"""String expressions: packed lists, tokens, cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unwrap_list(packed: Column | str) -> Column:
    """``List(a, b)`` text to ``array('a', 'b')``.

    Only the leading ``List(`` and the final ``)`` are removed, so brackets
    inside a name stay. ``List()`` gives an empty array and null gives null.
    """
    inner = F.regexp_replace(F.regexp_replace(_col(packed), r"^List\(", ""), r"\)\z", "")
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, ", ", -1))


def whitespace_tokens(text: Column | str) -> Column:
    """Tokens of ``text`` split at runs of white space, without empty tokens."""
    return F.array_remove(F.split(F.trim(_col(text)), r"\s+", -1), "")


def upper_tokens(text: Column | str) -> Column:
    """White-space tokens, upper-cased."""
    return whitespace_tokens(F.upper(_col(text)))


def fold_whitespace(text: Column | str) -> Column:
    """Replace each run of white space by one space and trim."""
    return F.trim(F.regexp_replace(_col(text), r"\s+", " "))


def ascii_only(text: Column | str, strip_digits: bool = False) -> Column:
    """Drop characters with code point 0 or above 126, and optionally digits."""
    pattern = r"[^\x01-\x7E]" if not strip_digits else r"[^\x01-\x2F\x3A-\x7E]"
    return F.regexp_replace(_col(text), pattern, "")
