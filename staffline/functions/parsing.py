"""Parsing raw text fields: hours, clock times and dates.

Raw exports are keyed in by hand, so every parser returns null for text it
cannot read instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MDY_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
CLOCK_TIME = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


# White space as Java regular expressions define it: blank, tab, newline,
# vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_hours(c: Column) -> Column:
    """Hours worked from text: the trimmed text as a double if it is a plain
    decimal number, else null (so ``N/A``, ``8h``, ``NaN`` and blanks are null)."""
    t = strip_space(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def clock_seconds(c: Column) -> Column:
    """Seconds since midnight of a ``H:mm`` or ``H:mm:ss`` time of day; null if
    the text is no such time (hour above 23, minute or second above 59).

    One match checks the whole text and the parts are then cut out unchecked:
    Java never compiles generated code that grows too long, and a row may hold four times."""
    colon = F.instr(c, ":")
    h = F.substring_index(c, ":", 1).try_cast("int")
    m = c.substr(colon + 1, F.lit(2)).try_cast("int")
    sec = F.coalesce(c.substr(colon + 4, F.lit(2)).try_cast("int"), F.lit(0))
    return F.when(c.rlike(CLOCK_TIME), h * 3600 + m * 60 + sec)


def signed_hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` as times of day, in hours rounded half to even to two
    decimals; no wrap past midnight, so it is negative when ``later`` is earlier."""
    # 36 seconds are a hundredth of an hour: one division of whole seconds keeps ties exact.
    return F.rint((clock_seconds(later) - clock_seconds(earlier)) / F.lit(36.0)) / F.lit(100.0) + F.lit(0.0)


def parse_iso_date(c: Column) -> Column:
    """A ``yyyy-MM-dd`` date, else null; there is no year 0000."""
    # For text of this shape a cast reads the same dates as a pattern, much faster.
    return F.when(c.rlike(ISO_DATE) & (c >= "0001"), c.try_cast("date"))


def first_token(c: Column) -> Column:
    """The first white-space-separated token of the text, or null if there is none."""
    tok = F.regexp_extract(c, r"^\s*(\S+)", 1)
    return F.when(tok != "", tok)


def parse_mdy_date(c: Column) -> Column:
    """A ``M/D/YYYY`` date (month and day with one or two digits), else null."""
    return F.when(c.rlike(MDY_DATE), F.try_to_date(c, "M/d/yyyy"))


def year_month(d: Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(d, "yyyy-MM")
