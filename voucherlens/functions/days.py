"""Day arithmetic on UTC timestamps.

Both measures work on microseconds since the epoch, so neither depends on the
session time zone:

* calendar days count UTC date boundaries crossed (23:59 to 00:01 is one day);
* elapsed days count whole 24-hour periods, rounded toward minus infinity
  (one hour in the future is -1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(n: Column, d: int) -> Column:
    return (n - F.pmod(n, F.lit(d))) / F.lit(d)


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the timestamp's UTC date, as a long."""
    return _floor_div(F.unix_micros(_as_col(ts)), MICROS_PER_DAY).cast("long")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def utc_year(ts: Column | str) -> Column:
    """The UTC calendar year of a timestamp."""
    return F.year(utc_date(ts))


def utc_month_start(ts: Column | str) -> Column:
    """The first day of the timestamp's UTC calendar month."""
    return F.trunc(utc_date(ts), "month")


def calendar_days(end: Column | str, start: Column | str) -> Column:
    """UTC date of ``end`` minus UTC date of ``start``, in days (int)."""
    return (utc_day_number(end) - utc_day_number(start)).cast("int")


def elapsed_days(start: Column | str, as_of: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``as_of``, rounded down (long)."""
    diff = F.unix_micros(as_of) - F.unix_micros(_as_col(start))
    return _floor_div(diff, MICROS_PER_DAY).cast("long")


def utc_timestamp_literal(text: str) -> Column:
    """A timestamp literal read as UTC, e.g. ``'2021-01-01 00:00:00'``."""
    return F.lit(text.strip().replace(" ", "T") + "Z").cast("timestamp")
