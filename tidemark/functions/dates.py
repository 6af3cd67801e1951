"""Date expressions: UTC calendar days, filing-name dates and named periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Named periods of the price model, relative to an as-of date.
PERIODS = ("last_30_days", "last_year", "year_to_date", "last_month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the date's calendar month."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "MM")


def as_date(value: str | dt.date | Column) -> Column:
    """A date literal from a string, a ``date`` or an existing Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def period_predicate(date_col: Column | str, period: str, as_of: Column) -> Column:
    """Rows inside a named period relative to ``as_of``.

    * ``last_30_days``: date >= as_of - 30 days, no upper bound.
    * ``last_year``: date >= as_of - 365 days (days, not a calendar year).
    * ``year_to_date``: date >= 1 January of as_of's year.
    * ``last_month``: the whole calendar month before as_of's month.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    if period == "last_30_days":
        return d >= F.date_sub(as_of, 30)
    if period == "last_year":
        return d >= F.date_sub(as_of, 365)
    if period == "year_to_date":
        return d >= F.trunc(as_of, "YEAR")
    if period == "last_month":
        this_month = F.trunc(as_of, "MM")
        return (d >= F.add_months(this_month, -1)) & (d < this_month)
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def two_digit_date(text: Column) -> Column:
    """Read ``MM-dd-yy`` (exactly two digits each) as a date.

    Years 70-99 are 19xx and 00-69 are 20xx. Any other shape, or a day that
    does not exist (02-30), gives NULL.
    """
    pattern = r"^(\d{2})-(\d{2})-(\d{2})$"
    mm = F.regexp_extract(text, pattern, 1)
    dd = F.regexp_extract(text, pattern, 2)
    yy = F.regexp_extract(text, pattern, 3)
    year = F.when(yy.cast("int") >= 70, F.lit(1900)).otherwise(F.lit(2000)) + yy.cast("int")
    iso = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), mm, dd)
    return F.when(text.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))
