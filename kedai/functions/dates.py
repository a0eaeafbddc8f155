"""Date expressions. Reporting dates are parameters; nothing reads the clock.

Date filters are written as ranges on the raw column so they reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    """A reporting date from a date, a datetime or ``YYYY-MM-DD`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def midnight(day: dt.date) -> dt.datetime:
    """The first instant of ``day``."""
    return dt.datetime(day.year, day.month, day.day)


def ts_lit(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, comparable with the ledger's timestamps.

    Built from text, so neither the Python process's nor the session's time
    zone shifts it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_second(col: Column) -> Column:
    """A ``timestamp_ntz`` cut to whole seconds, without passing through a time zone."""
    seconds = F.date_part(F.lit("SECOND"), col)
    return col - F.make_dt_interval(secs=seconds - F.floor(seconds))


def parse_day_key(day_key: Column) -> Column:
    """Date of a ``YYYYMMDD`` integer key; NULL for NULL, other digit counts or impossible dates.

    The key is split arithmetically and checked against the month's length
    before ``make_date`` runs, so no text is parsed and no row raises.
    """
    year = F.floor(day_key / 10000).cast("int")
    month = (F.floor(day_key / 100) % 100).cast("int")
    day = (day_key % 100).cast("int")
    month_ok = day_key.between(10000000, 99999999) & month.between(1, 12)
    month_days = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(month_ok, F.when(day.between(1, month_days), F.make_date(year, month, day)))


def start_of_previous_year(as_of: dt.date) -> dt.datetime:
    """1 January, 00:00, of the year before ``as_of``'s year."""
    return dt.datetime(as_of.year - 1, 1, 1)


def on_or_after(col: Column, start: dt.datetime) -> Column:
    """``col >= start`` on the raw column, so Parquet can skip older row groups."""
    return col >= ts_lit(start)


def due_in_days(col: Column, as_of: dt.date, days: int) -> Column:
    """``date(col) - as_of = days``, as a half-open range on the raw timestamp."""
    lo = midnight(as_of + dt.timedelta(days=days))
    hi = lo + dt.timedelta(days=1)
    return (col >= ts_lit(lo)) & (col < ts_lit(hi))


def month_start(col: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(col), "month")


def day_month_year(col: Column) -> Column:
    """``dd-MM-yyyy`` text of a date or timestamp."""
    return F.date_format(col, "dd-MM-yyyy")


def refresh_month(as_of: dt.date) -> tuple[int, int] | None:
    """The month refreshed on ``as_of``: the previous one on the 1st, the current one on the 15th."""
    if as_of.day == 1:
        prev = as_of - dt.timedelta(days=1)
        return prev.year, prev.month
    if as_of.day == 15:
        return as_of.year, as_of.month
    return None
