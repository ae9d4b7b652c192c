"""Scalar column steps: weeks, epoch milliseconds, release names, address checks.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.  Time arithmetic works on epoch microseconds, which makes the
results independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_MS = 1_000
_US_PER_SECOND = 1_000_000
_US_PER_DAY = 86_400 * _US_PER_SECOND
_US_PER_WEEK = 7 * _US_PER_DAY
# 1970-01-01 was a Thursday; shifting by three days aligns weeks to Monday 00:00 UTC.
_MONDAY_SHIFT_US = 3 * _US_PER_DAY

WEEK_MS = _US_PER_WEEK // _US_PER_MS
DAY_MS = _US_PER_DAY // _US_PER_MS

# An address fit for directory lookup: ASCII letters, digits and _ . + = - before
# one @, a domain whose last label has two or more letters, and at most one final
# line feed.  \z is the very end of the text (a carriage return does not pass).
ADDRESS_PATTERN = r"^[A-Za-z0-9_.+=-]+@([A-Za-z0-9-]+\.)*[A-Za-z]{2,}\n?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of Monday 00:00 UTC of the week holding ``ts``; NULL stays NULL."""
    us = F.unix_micros(_col(ts))
    monday_us = us - F.pmod(us + F.lit(_MONDAY_SHIFT_US), F.lit(_US_PER_WEEK))
    return (monday_us / F.lit(_US_PER_MS)).cast("bigint")


def epoch_ms(ts: Column | str) -> Column:
    """Whole epoch seconds times 1000: the fraction of a second is dropped."""
    us = F.unix_micros(_col(ts))
    second_us = us - F.pmod(us, F.lit(_US_PER_SECOND))
    return (second_us / F.lit(_US_PER_MS)).cast("bigint")


def day_start_ms(d: Column | str) -> Column:
    """Epoch milliseconds of midnight UTC of a DATE value."""
    return F.unix_date(_col(d)).cast("bigint") * F.lit(DAY_MS)


def release_of(distribution: Column | str) -> Column:
    """Release name: the distribution up to its first hyphen ('' if it starts with one)."""
    return F.substring_index(_col(distribution), "-", 1)


def pocket_of(distribution: Column | str) -> Column:
    """Pocket: the text after the first hyphen, '' without one, NULL for NULL."""
    d = _col(distribution)
    return F.when(d.isNull(), F.lit(None).cast("string")).otherwise(
        F.regexp_extract(d, r"(?s)^[^-]*-(.*)\z", 1)
    )


def is_valid_address(email: Column | str) -> Column:
    """True when the whole address matches :data:`ADDRESS_PATTERN`."""
    return _col(email).rlike(ADDRESS_PATTERN)


def strip_outer_space(text: Column | str) -> Column:
    """Removes leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+\z", "")


def address_domain(email: Column | str) -> Column:
    """Lower-cased text after the last '@', without one final LF or CR; NULL without '@'."""
    e = _col(email)
    tail = F.regexp_replace(F.substring_index(e, "@", -1), r"[\n\r]\z", "")
    return F.when(F.instr(e, "@") > 0, F.lower(tail))


def gmt_text(ms: Column | str) -> Column:
    """Renders epoch milliseconds as e.g. 'Tue, 30 Jan 2024 17:51:50 GMT' (session zone UTC)."""
    return F.date_format(F.timestamp_millis(_col(ms)), "EEE, dd MMM yyyy HH:mm:ss 'GMT'")
