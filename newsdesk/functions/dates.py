"""Story dates from free-form date lines.

Accepted forms, after trimming spaces:

* an optional weekday and comma, then ``D Mon YYYY`` (English month
  abbreviation), with any time and offset after it ignored;
* ``YYYY-MM-DD`` followed by anything (ISO timestamps);
* eight digits ``YYYYMMDD``;
* six digits ``YYMMDD``, where ``00``-``30`` mean 20YY and ``31``-``99`` 19YY.

The date is taken as written: an offset never moves the calendar day.
Anything else, and impossible dates such as 2023-02-29, give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations in calendar order.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

DAY_MON_YEAR = r"^(?:[A-Za-z]+,\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(?:\s.*)?$"
ISO_PREFIX = r"^(\d{4})-(\d{2})-(\d{2})"
EIGHT_DIGITS = r"^(\d{4})(\d{2})(\d{2})$"
SIX_DIGITS = r"^(\d{2})(\d{2})(\d{2})$"

EPOCH_1601 = "1601-01-01"


def _ymd(year: Column, month: Column, day: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", year.cast("int"), month.cast("int"), day.cast("int"))
    return F.try_to_date(text, "yyyy-MM-dd")


def _month_number(abbrev: Column) -> Column:
    lookup = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(lookup, F.upper(abbrev))


def story_date(date_line: Column | str) -> Column:
    """The calendar date written in ``date_line``, or null."""
    text = F.trim(F.col(date_line) if isinstance(date_line, str) else date_line)

    def grab(pattern: str, i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    yy = grab(SIX_DIGITS, 1).cast("int")
    return (F.when(text.rlike(DAY_MON_YEAR),
                   _ymd(grab(DAY_MON_YEAR, 3), _month_number(grab(DAY_MON_YEAR, 2)), grab(DAY_MON_YEAR, 1)))
            .when(text.rlike(ISO_PREFIX), _ymd(grab(ISO_PREFIX, 1), grab(ISO_PREFIX, 2), grab(ISO_PREFIX, 3)))
            .when(text.rlike(EIGHT_DIGITS), _ymd(grab(EIGHT_DIGITS, 1), grab(EIGHT_DIGITS, 2), grab(EIGHT_DIGITS, 3)))
            .when(text.rlike(SIX_DIGITS),
                  _ymd(F.when(yy <= 30, yy + 2000).otherwise(yy + 1900), grab(SIX_DIGITS, 2), grab(SIX_DIGITS, 3))))


def day_number(date: Column | str) -> Column:
    """Days since 1601-01-01 plus one, so 1601-01-01 is day 1."""
    d = F.col(date) if isinstance(date, str) else date
    return (F.datediff(d, F.to_date(F.lit(EPOCH_1601))) + 1).cast("int")


def yyyymmdd(text: Column | str) -> Column:
    """``YYYYMMDD`` text to a date; null or malformed text gives null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(r"^\d{8}$"), F.try_to_date(t, "yyyyMMdd"))
