"""Column expressions for the per-post fields that counting reads.

All are built-in Spark expressions, so they run inside the JVM next to the
scan; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that makes a text count as empty: space, tab, CR and LF.
BLANK_PATTERN = r"\A[ \t\r\n]*\z"

# The hour in a posting time: all of the fourth field before its first colon.
# One pattern, searched once a post, is far cheaper than splitting the text twice.
HOUR_PATTERN = r"\A[^ ]* [^ ]* [^ ]* (2[0-3]|[01]?[0-9])(?=[: ]|\z)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Lower-case the text and split it at every single space.

    Lower-casing is Unicode's locale-free mapping (``İ`` becomes ``i`` plus
    U+0307) with no normalization.  Every space separates, so leading,
    trailing and doubled spaces give empty tokens; tabs, newlines, ``#`` and
    punctuation stay inside their token.  A null text gives a null array.
    """
    return F.split(F.lower(_col(text)), " ", -1)


def utc_hour(created_at: Column | str) -> Column:
    """The posting hour written in ``Www Mmm dd HH:mm:ss +0000 yyyy`` text.

    Takes the fourth single-space-separated field up to its first colon and
    returns it when it is one or two ASCII digits worth 0-23; anything else
    (null, empty, ISO layout, a doubled space) gives null.
    """
    return F.regexp_extract(_col(created_at), HOUR_PATTERN, 1).try_cast("int")


def local_hour(hour: Column | str, utc_offset: Column | str) -> Column:
    """Shift a UTC hour by an offset in seconds, floored to whole hours, into 0-23.

    Flooring goes down, so -12600 (-3:30) shifts by -4 and 19800 (+5:30) by +5.
    Null when either input is null.
    """
    shift = F.floor(_col(utc_offset) / F.lit(3600)).cast("int")
    return F.pmod(_col(hour) + shift, F.lit(24)).cast("int")


def utc_month(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp in UTC, whatever the session time zone."""
    day = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.substring(F.date_from_unix_date(day).cast("string"), 1, 7)


def utc_month_of_millis(millis: Column | str) -> Column:
    """``yyyy-MM`` in UTC of epoch milliseconds; far outside the calendar, some other text."""
    day = F.floor(_col(millis) / F.lit(86_400_000))
    day = F.greatest(F.lit(-100_000_000), F.least(F.lit(100_000_000), day)).cast("int")
    return F.substring(F.date_from_unix_date(day).cast("string"), 1, 7)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """A plain fraction (not a percentage); null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or only spaces, tabs, CR and LF."""
    return _col(text).rlike(BLANK_PATTERN)


def integer_text(value: Column | str, to: str = "int") -> Column:
    """An integer written as text (sign allowed, surrounding blanks trimmed), else null."""
    v = F.trim(_col(value))
    return F.when(v.rlike(r"\A[+-]?[0-9]+\z"), v.try_cast(to))


# Exact layout of a posting time: ``Www Mmm dd HH:mm:ss +hhmm yyyy``.
CREATED_AT_LAYOUT = r"\A[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"


def posted_at(created_at: Column | str) -> Column:
    """The posting instant written in ``created_at``; null unless it has the exact layout."""
    c = _col(created_at)
    parsed = F.try_to_timestamp(F.substring(c, 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(c.rlike(CREATED_AT_LAYOUT), parsed)


def local_weekday(ts: Column | str, utc_offset: Column | str) -> Column:
    """ISO weekday (1 = Monday ... 7 = Sunday) of an instant shifted by an offset in seconds.

    Computed from epoch days, so the session time zone plays no part.
    """
    days = F.floor((F.unix_seconds(_col(ts)) + _col(utc_offset)) / F.lit(86400))
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")
